"""Network reconciliation jobs over a folder of tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from claimforge.functions.columns import ts_literal
from claimforge.operators import reconcile as rc
from claimforge.operators.reconcile import report_order
from claimforge.plans.daily_run import daily_run
from claimforge.plans.reconcile_run import append_rows, counts_frame, reconcile_run
from claimforge.rules import (DEFAULT_CREDENTIAL, DEFAULT_NOW, DEFAULT_RULES, DEFAULT_RUN_ID,
                              DEFAULT_SINCE, DEFAULT_USER, Rules)
from claimforge.session import run_dir
from claimforge.sinks.reports import read_report, write_report
from claimforge.sources.tables import TableSet, read_table

Stamp = dt.datetime | str


def eligible_claim_lines(spark: SparkSession, source_dir: str, since: Stamp = DEFAULT_SINCE,
                         rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Service lines that reconciliation may look at."""
    return rc.eligible_lines(rc.ReconTables.from_folder(spark, source_dir), rules, since)


def claims_without_excluded_codes(spark: SparkSession, source_dir: str,
                                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Claims carrying none of the excluded result codes."""
    t = TableSet(spark, source_dir)
    return rc.without_excluded_codes(t["claims"].select("claim_id"), t["claim_codes"], rules)


def claims_with_other_code(spark: SparkSession, source_dir: str,
                           rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Claims carrying at least one known result code that is not excluded."""
    t = TableSet(spark, source_dir)
    return rc.with_other_code(t["claims"].select("claim_id"), t["claim_codes"],
                              t["result_codes"], rules)


def resolved_line_networks(spark: SparkSession, source_dir: str, since: Stamp = DEFAULT_SINCE,
                           rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Base, override, expected and effective network of each eligible key."""
    return rc.resolve_networks(rc.ReconTables.from_folder(spark, source_dir), rules, since)


def network_level_by_network(spark: SparkSession, source_dir: str,
                             rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Network level written with an override of each network."""
    return rc.network_levels(TableSet(spark, source_dir)["networks"], rules)


def line_network_mismatches(spark: SparkSession, source_dir: str, since: Stamp = DEFAULT_SINCE,
                            rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Current detection: result keys whose effective network is wrong."""
    return rc.line_mismatches(rc.ReconTables.from_folder(spark, source_dir), rules, since)


def claim_network_mismatches_legacy(spark: SparkSession, source_dir: str,
                                    now: Stamp = DEFAULT_NOW,
                                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Legacy detection: one row per recently changed claim with a wrong line."""
    return rc.claim_mismatches(rc.ReconTables.from_folder(spark, source_dir), rules, now)


def mismatch_tracking_rows(spark: SparkSession, source_dir: str, since: Stamp = DEFAULT_SINCE,
                           user: str = DEFAULT_USER, now: Stamp = DEFAULT_NOW,
                           rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Queue rows for the current detection, one per mismatched result key."""
    found = rc.line_mismatches(rc.ReconTables.from_folder(spark, source_dir), rules, since)
    return rc.tracking_rows(found, user, now, "current")


def mismatch_tracking_rows_legacy(spark: SparkSession, source_dir: str,
                                  user: str = DEFAULT_USER, now: Stamp = DEFAULT_NOW,
                                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Queue rows for the legacy detection, keeping the claim's last editor."""
    found = rc.claim_mismatches(rc.ReconTables.from_folder(spark, source_dir), rules, now)
    return rc.tracking_rows(found, user, now, "legacy")


def duplicate_network_map_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map codes with more than one row; reconciliation expects one network per code."""
    return rc.duplicate_map_codes(TableSet(spark, source_dir)["network_map"])


def missing_network_overrides(spark: SparkSession, source_dir: str,
                              since: Stamp = DEFAULT_SINCE, user: str = DEFAULT_USER,
                              now: Stamp = DEFAULT_NOW,
                              rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Current insert step: new overrides for keys without one."""
    return rc.missing_overrides(rc.ReconTables.from_folder(spark, source_dir), rules, since,
                                user, now)


def missing_network_overrides_legacy(spark: SparkSession, source_dir: str,
                                     user: str = DEFAULT_USER, now: Stamp = DEFAULT_NOW,
                                     rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Legacy insert step, without the result-code exclusion."""
    return rc.missing_overrides_legacy(rc.ReconTables.from_folder(spark, source_dir), rules,
                                       now, user)


def corrected_network_overrides(spark: SparkSession, source_dir: str,
                                since: Stamp = DEFAULT_SINCE,
                                rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Current update step: overrides naming a wrong network, in their new state."""
    return rc.correct_overrides(rc.ReconTables.from_folder(spark, source_dir), rules, since)


def corrected_network_overrides_legacy(spark: SparkSession, source_dir: str,
                                       now: Stamp = DEFAULT_NOW,
                                       rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Legacy update step: overrides whose effective network is wrong."""
    return rc.correct_overrides_legacy(rc.ReconTables.from_folder(spark, source_dir), rules,
                                       now)


def next_network_overrides(spark: SparkSession, source_dir: str, since: Stamp = DEFAULT_SINCE,
                           user: str = DEFAULT_USER, now: Stamp = DEFAULT_NOW,
                           rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The whole override table after one current reconciliation run."""
    t = rc.ReconTables.from_folder(spark, source_dir)
    enlarged = rc.with_inserted(t.overrides, rc.missing_overrides(t, rules, since, user, now),
                                now)
    fixed = rc.correct_overrides(t.with_overrides(enlarged), rules, since, keep_old_id=True)
    return rc.with_corrections(enlarged, fixed)


def mismatch_summary_by_network(spark: SparkSession, source_dir: str,
                                since: Stamp = DEFAULT_SINCE,
                                rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Current mismatches counted per expected and effective network, for the daily summary."""
    found = rc.line_mismatches(rc.ReconTables.from_folder(spark, source_dir), rules, since)
    return rc.mismatch_summary(found)


def override_change_log(spark: SparkSession, source_dir: str, since: Stamp = DEFAULT_SINCE,
                        rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Old and new network and level of each override the update step corrects."""
    return rc.override_changes(rc.ReconTables.from_folder(spark, source_dir), rules, since)


def unrepaired_mismatches(spark: SparkSession, source_dir: str, since: Stamp = DEFAULT_SINCE,
                          rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Mismatches that a whole run leaves and later runs log again, and why."""
    return rc.unrepaired(rc.ReconTables.from_folder(spark, source_dir), rules, since)


def daily_mismatch_report(spark: SparkSession, source_dir: str,
                          now: Stamp = DEFAULT_NOW) -> DataFrame:
    """Queue rows logged today, newest first."""
    return rc.daily_report(TableSet(spark, source_dir)["mismatch_queue"], now)


# Reference SQL (DuckDB) -------------------------------------------------------

_ELIGIBLE = """
  SELECT c.* FROM claims c
  WHERE c.modified_date >= TIMESTAMP '{since}'
    AND c.adjudication_status_id NOT IN (4, 15)"""

_MAP = """
  SELECT DISTINCT lower(rtrim(repriced_network)) AS code_key, provider_network_id,
         provider_network_nm FROM network_map"""

_NO_EXCLUDED = """
    AND NOT EXISTS (SELECT 1 FROM claim_codes x WHERE x.claim_id = c.claim_id
                    AND x.result_code_id IN (1470, 1838, 1634))"""

_OTHER_CODE = """
    AND EXISTS (SELECT 1 FROM claim_codes x JOIN result_codes rcd USING (result_code_id)
                WHERE x.claim_id = c.claim_id AND x.result_code_id NOT IN (1470, 1838, 1634))"""

_RESOLVED = """
  SELECT c.claim_id, c.claim_ud, c.repriced_network, c.modified_user_name,
         l.claim_procedure_id, l.claim_line_sequence, k.adjudication_result_key_id,
         k.provider_network_id AS base_network_id, bn.provider_network_nm AS B,
         o.adjudication_result_key_id AS o_key, o.provider_network_id AS override_network_id,
         onw.provider_network_nm AS O, m.provider_network_id AS map_id,
         m.provider_network_nm AS E, o.network_level_id AS old_level,
         o.created_user_name AS o_cu, o.created_date AS o_cd, o.modified_user_name AS o_mu,
         o.modified_date AS o_md, o.active AS o_active
  FROM ({eligible}{codes}) c
  JOIN claim_lines l ON l.claim_id = c.claim_id AND l.is_negated = false
  {key_join} result_keys k ON k.claim_procedure_id = l.claim_procedure_id
  LEFT JOIN networks bn ON bn.provider_network_id = k.provider_network_id
  LEFT JOIN {overrides} o ON o.adjudication_result_key_id = k.adjudication_result_key_id
  LEFT JOIN networks onw ON onw.provider_network_id = o.provider_network_id
  {map_join} ({map}) m ON m.code_key = lower(rtrim(c.repriced_network))"""


def _resolved(since: str, codes: str = "", key_join: str = "JOIN",
              map_join: str = "JOIN", overrides: str = "network_overrides") -> str:
    return _RESOLVED.format(eligible=_ELIGIBLE.format(since=since), codes=codes,
                            key_join=key_join, map_join=map_join, map=_MAP,
                            overrides=overrides)


_DIFF = "lower(rtrim(coalesce({a}, ''))) <> lower(rtrim(coalesce({b}, '')))"
_LEVEL = ("CASE WHEN {c} IN (9, 10, 12) THEN 2 WHEN {c} IN (8, 11) THEN 1 "
          "ELSE {otherwise} END")

LINE_NETWORK_MISMATCHES_SQL = f"""
SELECT claim_id, claim_ud, repriced_network, claim_line_sequence, adjudication_result_key_id,
       B AS ark_network, O AS arko_network, E AS expected_network
FROM (
  SELECT *, row_number() OVER (PARTITION BY adjudication_result_key_id
                               ORDER BY E ASC NULLS FIRST) AS rn
  FROM ({_resolved('2025-10-24 00:00:00', _NO_EXCLUDED)}) r
  WHERE coalesce(O, B) IS NOT NULL AND {_DIFF.format(a='coalesce(O, B)', b='E')}
) WHERE rn = 1
"""

CLAIM_NETWORK_MISMATCHES_LEGACY_SQL = f"""
SELECT claim_id, claim_ud, repriced_network, modified_user_name, B AS ark_network,
       O AS arko_network, E AS expected_network
FROM (
  SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY claim_procedure_id,
         adjudication_result_key_id NULLS FIRST, E NULLS FIRST, O NULLS FIRST) AS rn
  FROM ({_resolved('2026-06-29 12:00:00', _OTHER_CODE, 'LEFT JOIN', 'LEFT JOIN')}) r
  WHERE ({_DIFF.format(a='B', b='E')} OR (O IS NOT NULL AND {_DIFF.format(a='O', b='E')}))
    AND (override_network_id IS NULL
         OR (map_id IS NOT NULL AND override_network_id <> map_id))
) WHERE rn = 1
"""

RESOLVED_LINE_NETWORKS_SQL = f"""
SELECT claim_id, claim_procedure_id, adjudication_result_key_id, base_network_id,
       B AS base_network, override_network_id, O AS override_network,
       map_id AS expected_network_id, E AS expected_network,
       coalesce(O, B) AS effective_network
FROM ({_resolved('2025-10-24 00:00:00', '', 'JOIN', 'LEFT JOIN')}) r
"""

ELIGIBLE_CLAIM_LINES_SQL = """
SELECT l.claim_procedure_id, l.claim_id, l.claim_line_sequence, c.claim_ud,
       c.repriced_network, c.adjudication_status_id, c.modified_date
FROM claim_lines l JOIN claims c ON c.claim_id = l.claim_id
WHERE c.modified_date >= TIMESTAMP '2025-10-24 00:00:00' AND l.is_negated = false
  AND c.adjudication_status_id NOT IN (4, 15)
"""

CLAIMS_WITHOUT_EXCLUDED_CODES_SQL = """
SELECT claim_id FROM claims c
WHERE NOT EXISTS (SELECT 1 FROM claim_codes x WHERE x.claim_id = c.claim_id
                  AND x.result_code_id IN (1470, 1838, 1634))
"""

CLAIMS_WITH_OTHER_CODE_SQL = """
SELECT claim_id FROM claims c
WHERE EXISTS (SELECT 1 FROM claim_codes x JOIN result_codes r USING (result_code_id)
              WHERE x.claim_id = c.claim_id AND x.result_code_id NOT IN (1470, 1838, 1634))
"""

NETWORK_LEVEL_BY_NETWORK_SQL = f"""
SELECT provider_network_id, provider_network_nm,
       {_LEVEL.format(c='provider_network_id', otherwise='NULL')}::INTEGER AS network_level_id
FROM networks
"""

MISMATCH_TRACKING_ROWS_SQL = f"""
SELECT claim_id, claim_ud, repriced_network, ark_network, arko_network, expected_network,
       true AS to_process, 'svc_netrecon' AS created_user_name,
       TIMESTAMP '2026-06-30 12:00:00' AS created_date,
       TIMESTAMP '2026-06-30 12:00:00' AS modified_date, 'svc_netrecon' AS modified_user_name
FROM ({LINE_NETWORK_MISMATCHES_SQL}) d
"""

MISMATCH_TRACKING_ROWS_LEGACY_SQL = f"""
SELECT claim_id, claim_ud, repriced_network, ark_network, arko_network, expected_network,
       true AS to_process, 'svc_netrecon' AS created_user_name,
       TIMESTAMP '2026-06-30 12:00:00' AS created_date,
       TIMESTAMP '2026-06-30 12:00:00' AS modified_date, modified_user_name
FROM ({CLAIM_NETWORK_MISMATCHES_LEGACY_SQL}) d
"""

DUPLICATE_NETWORK_MAP_CODES_SQL = """
SELECT min(repriced_network) AS repriced_network, count(*) AS rows,
       count(DISTINCT (provider_network_id, provider_network_nm)) AS networks
FROM network_map GROUP BY lower(rtrim(repriced_network)) HAVING count(*) > 1
"""

_INSERT_COLUMNS = f"""
  adjudication_result_key_id, map_id AS provider_network_id,
  ({_LEVEL.format(c='map_id', otherwise='NULL')})::INTEGER AS network_level_id,
  3 AS network_reason_id, 3 AS level_reason_id, 'svc_netrecon' AS created_user_name,
  'svc_netrecon' AS modified_user_name, TIMESTAMP '2026-06-30 12:00:00' AS modified_date,
  true AS active"""

MISSING_NETWORK_OVERRIDES_SQL = f"""
SELECT DISTINCT {_INSERT_COLUMNS}
FROM ({_resolved('2025-10-24 00:00:00', _NO_EXCLUDED)}) r
WHERE o_key IS NULL AND {_DIFF.format(a='B', b='E')}
"""

MISSING_NETWORK_OVERRIDES_LEGACY_SQL = f"""
SELECT DISTINCT {_INSERT_COLUMNS}
FROM ({_resolved('2026-06-29 12:00:00')}) r
WHERE o_key IS NULL AND {_DIFF.format(a='B', b='E')}
"""

_UPDATE_SELECT = f"""
SELECT adjudication_result_key_id, min(map_id) AS provider_network_id,
       ({_LEVEL.format(c='min(map_id)', otherwise='any_value(old_level)')})::INTEGER
         AS network_level_id,
       3 AS network_reason_id, 3 AS level_reason_id, any_value(o_cu) AS created_user_name,
       any_value(o_cd) AS created_date, any_value(o_mu) AS modified_user_name,
       any_value(o_md) AS modified_date, any_value(o_active) AS active"""

def _corrected_sql(overrides: str = "network_overrides", old_id: bool = False) -> str:
    extra = ", override_network_id AS old_network_id" if old_id else ""
    return f"""
{_UPDATE_SELECT}{extra}
FROM ({_resolved('2025-10-24 00:00:00', _OTHER_CODE, overrides=overrides)}) r
WHERE o_key IS NOT NULL AND O IS NOT NULL AND {_DIFF.format(a='O', b='E')}
GROUP BY adjudication_result_key_id, override_network_id
"""


def _corrected_legacy_sql(overrides: str = "network_overrides", old_id: bool = False) -> str:
    extra = ", override_network_id AS old_network_id" if old_id else ""
    return f"""
{_UPDATE_SELECT}{extra}
FROM ({_resolved('2026-06-29 12:00:00', overrides=overrides)}) r
WHERE o_key IS NOT NULL AND {_DIFF.format(a='coalesce(O, B)', b='E')}
GROUP BY adjudication_result_key_id, override_network_id
"""


CORRECTED_NETWORK_OVERRIDES_SQL = _corrected_sql()
CORRECTED_NETWORK_OVERRIDES_LEGACY_SQL = _corrected_legacy_sql()

_OVERRIDE_COLS = ("adjudication_result_key_id, provider_network_id, network_level_id, "
                  "network_reason_id, level_reason_id, created_user_name, created_date, "
                  "modified_user_name, modified_date, active")


def _enlarged(missing_sql: str) -> str:
    return f"""enlarged AS (
  SELECT {_OVERRIDE_COLS} FROM network_overrides
  UNION ALL
  SELECT adjudication_result_key_id, provider_network_id, network_level_id, network_reason_id,
         level_reason_id, created_user_name, TIMESTAMP '2026-06-30 12:00:00' AS created_date,
         modified_user_name, modified_date, active
  FROM ({missing_sql}) m)"""


NEXT_NETWORK_OVERRIDES_SQL = f"""
WITH {_enlarged(MISSING_NETWORK_OVERRIDES_SQL)},
fixed AS ({_corrected_sql('enlarged', old_id=True)})
SELECT e.adjudication_result_key_id,
       CASE WHEN f.adjudication_result_key_id IS NULL THEN e.provider_network_id
            ELSE f.provider_network_id END AS provider_network_id,
       CASE WHEN f.adjudication_result_key_id IS NULL THEN e.network_level_id
            ELSE f.network_level_id END AS network_level_id,
       CASE WHEN f.adjudication_result_key_id IS NULL THEN e.network_reason_id
            ELSE f.network_reason_id END AS network_reason_id,
       CASE WHEN f.adjudication_result_key_id IS NULL THEN e.level_reason_id
            ELSE f.level_reason_id END AS level_reason_id,
       e.created_user_name, e.created_date, e.modified_user_name, e.modified_date, e.active
FROM enlarged e LEFT JOIN fixed f
  ON f.adjudication_result_key_id = e.adjudication_result_key_id
 AND f.old_network_id IS NOT DISTINCT FROM e.provider_network_id
"""

UNREPAIRED_MISMATCHES_SQL = f"""
WITH next_overrides AS ({NEXT_NETWORK_OVERRIDES_SQL})
SELECT claim_id, claim_ud, adjudication_result_key_id, B AS ark_network, O AS arko_network,
       E AS expected_network,
       CASE WHEN EXISTS (SELECT 1 FROM network_map m
                         WHERE lower(rtrim(m.repriced_network)) = lower(rtrim(r.repriced_network))
                           AND m.provider_network_id = override_network_id) THEN 'map'
            WHEN NOT EXISTS (SELECT 1 FROM networks n WHERE n.provider_network_id = override_network_id)
              THEN 'override' ELSE 'code' END AS reason
FROM ({_resolved('2025-10-24 00:00:00', _NO_EXCLUDED, overrides='next_overrides')}) r
WHERE coalesce(O, B) IS NOT NULL AND {_DIFF.format(a='coalesce(O, B)', b='E')}
QUALIFY row_number() OVER (PARTITION BY adjudication_result_key_id
                           ORDER BY E NULLS FIRST, O NULLS FIRST) = 1
"""

RECONCILE_NETWORKS_CURRENT_SQL = f"""
WITH {_enlarged(MISSING_NETWORK_OVERRIDES_SQL)}
SELECT 'tracking' AS step, (SELECT count(*) FROM ({MISMATCH_TRACKING_ROWS_SQL})) AS rows
UNION ALL SELECT 'insert', (SELECT count(*) FROM ({MISSING_NETWORK_OVERRIDES_SQL}))
UNION ALL SELECT 'update', (SELECT count(*) FROM ({_corrected_sql('enlarged')}))
"""

RECONCILE_NETWORKS_LEGACY_SQL = f"""
WITH {_enlarged(MISSING_NETWORK_OVERRIDES_LEGACY_SQL)}
SELECT 'tracking' AS step, (SELECT count(*) FROM ({MISMATCH_TRACKING_ROWS_LEGACY_SQL})) AS rows
UNION ALL SELECT 'insert', (SELECT count(*) FROM ({MISSING_NETWORK_OVERRIDES_LEGACY_SQL}))
UNION ALL SELECT 'update', (SELECT count(*) FROM ({_corrected_legacy_sql('enlarged')}))
"""

APPEND_TRACKING_ROWS_SQL = f"""
SELECT (SELECT count(*) FROM ({MISMATCH_TRACKING_ROWS_SQL})) AS appended,
       (SELECT count(*) FROM mismatch_queue)
       + (SELECT count(*) FROM ({MISMATCH_TRACKING_ROWS_SQL})) AS total
"""

READ_RECENT_CLAIMS_SQL = """
SELECT claim_id, claim_ud, repriced_network, adjudication_status_id, modified_date FROM claims
WHERE modified_date >= TIMESTAMP '2025-10-24 00:00:00'
"""

DAILY_MISMATCH_REPORT_SQL = """
SELECT * FROM mismatch_queue WHERE created_date >= TIMESTAMP '2026-06-30 00:00:00'
ORDER BY created_date DESC, claim_id
"""


# Runs that write their outputs --------------------------------------------------

def read_recent_claims(spark: SparkSession, source_dir: str,
                       columns: tuple[str, ...] = ("claim_id", "claim_ud", "repriced_network",
                                                   "adjudication_status_id", "modified_date"),
                       since: Stamp = DEFAULT_SINCE) -> DataFrame:
    """The claim source with a column list and a recent-change filter (pushed to the scan)."""
    return read_table(spark, TableSet(spark, source_dir).path("claims"), list(columns),
                      F.col("modified_date") >= ts_literal(since))


def _run(spark, source_dir, output_dir, name, rules, since, user, now, variant):
    t = rc.ReconTables.from_folder(spark, source_dir)
    queue = TableSet(spark, source_dir)["mismatch_queue"]
    out = output_dir or run_dir(spark, name)
    return counts_frame(spark, reconcile_run(spark, t, queue, out, rules, since, user, now,
                                             variant))


def reconcile_networks_current(spark: SparkSession, source_dir: str,
                               since: Stamp = DEFAULT_SINCE, user: str = DEFAULT_USER,
                               now: Stamp = DEFAULT_NOW, rules: Rules = DEFAULT_RULES,
                               output_dir: str | None = None) -> DataFrame:
    """One current reconciliation run; writes the next queue and overrides, counts steps."""
    return _run(spark, source_dir, output_dir, "reconcile_current", rules, since, user, now,
                "current")


def reconcile_networks_legacy(spark: SparkSession, source_dir: str, user: str = DEFAULT_USER,
                              now: Stamp = DEFAULT_NOW, rules: Rules = DEFAULT_RULES,
                              output_dir: str | None = None) -> DataFrame:
    """One legacy reconciliation run with the one-day lookback, all or nothing."""
    return _run(spark, source_dir, output_dir, "reconcile_legacy", rules, None, user, now,
                "legacy")


def append_tracking_rows(spark: SparkSession, source_dir: str, since: Stamp = DEFAULT_SINCE,
                         user: str = DEFAULT_USER, now: Stamp = DEFAULT_NOW,
                         rules: Rules = DEFAULT_RULES, run_id: str = DEFAULT_RUN_ID,
                         output_dir: str | None = None) -> DataFrame:
    """Append this run's tracking rows to the queue, as a partition of their own; count them."""
    queue = TableSet(spark, source_dir)["mismatch_queue"]
    rows = mismatch_tracking_rows(spark, source_dir, since, user, now, rules)
    out = output_dir or run_dir(spark, "append_tracking_rows")
    appended, total = append_rows(spark, queue, rows, f"{out}/mismatch_queue",
                                  run_id)
    return spark.createDataFrame([(appended, total)], "appended long, total long")


def write_mismatch_report(spark: SparkSession, source_dir: str, now: Stamp = DEFAULT_NOW,
                          prefix: str = "mismatch_results_",
                          output_dir: str | None = None) -> DataFrame:
    """Export today's mismatch report as a dated CSV and read the file back as lines."""
    out = output_dir or run_dir(spark, "mismatch_report")
    report = rc.daily_report(TableSet(spark, source_dir)["mismatch_queue"], now)
    path = write_report(spark, report, report_order(), f"{out}/reports", now, prefix)
    if path is None:
        return spark.createDataFrame([], "file_name string, line_number int, line string")
    return read_report(spark, path)


def daily_reconciliation_run(spark: SparkSession, source_dir: str, since: Stamp = DEFAULT_SINCE,
                             user: str = DEFAULT_USER, now: Stamp = DEFAULT_NOW,
                             adjudicate: bool = False, rules: Rules = DEFAULT_RULES,
                             credential: str | None = None,
                             output_dir: str | None = None) -> DataFrame:
    """The daily job; returns today's report rows of the resulting queue."""
    t = rc.ReconTables.from_folder(spark, source_dir)
    queue = TableSet(spark, source_dir)["mismatch_queue"]
    out = output_dir or run_dir(spark, "daily_reconciliation_run")
    done = daily_run(spark, t, queue, out, rules, since, user,
                     credential or DEFAULT_CREDENTIAL, now, adjudicate)
    return rc.daily_report(spark.read.parquet(done.queue_path), now).orderBy(*report_order())

_REPORT_FIELD = ("'\"' || replace(coalesce({v}, ''), '\"', '\"\"') || '\"'")
_REPORT_VALUES = [
    "claim_id::VARCHAR", "claim_ud", "repriced_network", "ark_network", "arko_network",
    "expected_network", "CASE WHEN to_process THEN 'True' WHEN NOT to_process THEN 'False' END",
    "created_user_name", "strftime(created_date, '%Y-%m-%d %H:%M:%S')",
    "strftime(modified_date, '%Y-%m-%d %H:%M:%S')", "modified_user_name"]
_REPORT_HEADER = ",".join(f'"{c}"' for c in rc.QUEUE_COLUMNS)

WRITE_MISMATCH_REPORT_SQL = f"""
SELECT 'mismatch_results_20260630.csv' AS file_name, 1 AS line_number,
       '{_REPORT_HEADER}' AS line
UNION ALL
SELECT 'mismatch_results_20260630.csv', (1 + row_number() OVER (
         ORDER BY created_date DESC, claim_id, claim_ud NULLS FIRST,
         repriced_network NULLS FIRST, ark_network NULLS FIRST, arko_network NULLS FIRST,
         expected_network NULLS FIRST, to_process NULLS FIRST, created_user_name NULLS FIRST,
         modified_date NULLS FIRST, modified_user_name NULLS FIRST))::INTEGER,
       {" || ',' || ".join(_REPORT_FIELD.format(v=v) for v in _REPORT_VALUES)}
FROM mismatch_queue WHERE created_date >= TIMESTAMP '2026-06-30 00:00:00'
"""

DAILY_RECONCILIATION_RUN_SQL = f"""
SELECT claim_id, claim_ud, repriced_network, ark_network, arko_network, expected_network,
       CASE WHEN to_process THEN false ELSE to_process END AS to_process, created_user_name,
       created_date, modified_date, modified_user_name
FROM (SELECT * FROM mismatch_queue UNION ALL SELECT * FROM ({MISMATCH_TRACKING_ROWS_SQL}))
WHERE created_date >= TIMESTAMP '2026-06-30 00:00:00'
ORDER BY created_date DESC, claim_id
"""

MISMATCH_SUMMARY_BY_NETWORK_SQL = f"""
SELECT expected_network, coalesce(arko_network, ark_network) AS effective_network,
       count(*) AS result_keys, count(DISTINCT claim_id) AS claims
FROM ({LINE_NETWORK_MISMATCHES_SQL}) d GROUP BY 1, 2
"""

OVERRIDE_CHANGE_LOG_SQL = f"""
SELECT adjudication_result_key_id, override_network_id AS old_network_id,
       min(map_id) AS new_network_id, any_value(old_level) AS old_level_id,
       ({_LEVEL.format(c='min(map_id)', otherwise='any_value(old_level)')})::INTEGER
         AS new_level_id
FROM ({_resolved('2025-10-24 00:00:00', _OTHER_CODE)}) r
WHERE o_key IS NOT NULL AND O IS NOT NULL AND {_DIFF.format(a='O', b='E')}
GROUP BY adjudication_result_key_id, override_network_id
"""
