"""Reconciliation jobs against their reference SQL, on clean and odd tables."""

from __future__ import annotations

import pytest

from claimforge.queries import reconciliation as q
from tests.conftest import assert_same_rows, data_dir, rows_of, sql_rows

CASES = [
    (q.eligible_claim_lines, q.ELIGIBLE_CLAIM_LINES_SQL),
    (q.claims_without_excluded_codes, q.CLAIMS_WITHOUT_EXCLUDED_CODES_SQL),
    (q.claims_with_other_code, q.CLAIMS_WITH_OTHER_CODE_SQL),
    (q.resolved_line_networks, q.RESOLVED_LINE_NETWORKS_SQL),
    (q.network_level_by_network, q.NETWORK_LEVEL_BY_NETWORK_SQL),
    (q.line_network_mismatches, q.LINE_NETWORK_MISMATCHES_SQL),
    (q.claim_network_mismatches_legacy, q.CLAIM_NETWORK_MISMATCHES_LEGACY_SQL),
    (q.mismatch_tracking_rows, q.MISMATCH_TRACKING_ROWS_SQL),
    (q.mismatch_tracking_rows_legacy, q.MISMATCH_TRACKING_ROWS_LEGACY_SQL),
    (q.duplicate_network_map_codes, q.DUPLICATE_NETWORK_MAP_CODES_SQL),
    (q.missing_network_overrides, q.MISSING_NETWORK_OVERRIDES_SQL),
    (q.missing_network_overrides_legacy, q.MISSING_NETWORK_OVERRIDES_LEGACY_SQL),
    (q.corrected_network_overrides, q.CORRECTED_NETWORK_OVERRIDES_SQL),
    (q.corrected_network_overrides_legacy, q.CORRECTED_NETWORK_OVERRIDES_LEGACY_SQL),
    (q.daily_mismatch_report, q.DAILY_MISMATCH_REPORT_SQL),
    (q.mismatch_summary_by_network, q.MISMATCH_SUMMARY_BY_NETWORK_SQL),
    (q.override_change_log, q.OVERRIDE_CHANGE_LOG_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    source = data_dir(folder)
    assert_same_rows(rows_of(job(spark, source)), sql_rows(source, sql))
