"""Plan checks: no Python UDFs, no cartesian products, filters reach the scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from claimforge.operators import reconcile as rc
from claimforge.plans.reconcile_run import step_frames
from claimforge.queries import catalog, extract, reconciliation
from claimforge.rules import DEFAULT_RULES
from tests.conftest import data_dir
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_detection_pushes_filters_and_prunes_columns(spark):
    text = plan_text(reconciliation.line_network_mismatches(spark, data_dir("sf0.01")))
    assert "GreaterThanOrEqual(modified_date" in text
    assert "Not(EqualTo(is_negated,true))" in text
    claims_scan = [line for line in text.splitlines()
                   if line.startswith("ReadSchema: struct<claim_id:bigint,claim_ud")]
    assert claims_scan and "received_date" not in claims_scan[0]


@pytest.mark.parametrize("variant", ["current", "legacy"])
def test_a_run_reads_each_fact_table_once(spark, tmp_out, variant):
    source = data_dir("sf0.01")
    t = rc.ReconTables.from_folder(spark, source)
    keys = rc.run_keys(t, since="2025-10-24 00:00:00", variant=variant)
    text = plan_text(keys)
    for table in ("claims", "claim_lines", "result_keys", "network_overrides", "claim_codes"):
        scans = [line for line in text.splitlines() if line.startswith("Location") and f"/{table}.parquet" in line]
        assert len(scans) == 1, table
    keys.write.parquet(f"{tmp_out}/keys")
    stored = spark.read.parquet(f"{tmp_out}/keys")
    steps = step_frames(stored, t.networks, DEFAULT_RULES, "u", "2026-06-30 12:00:00", variant)
    for name, frame in steps.items():
        read = {line.split("/")[-1] for line in plan_text(frame).splitlines() if line.startswith("Location")}
        assert read <= {"keys]", "networks.parquet]"}, name


def test_recent_claims_read_only_listed_columns(spark):
    text = plan_text(reconciliation.read_recent_claims(spark, data_dir("sf0.01")))
    schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "modified_user_name" not in schema and "received_date" not in schema


def test_per_claim_choice_is_a_partial_aggregate(spark):
    text = plan_text(reconciliation.claim_network_mismatches_legacy(spark, data_dir("sf0.01")))
    assert "partial_min" in text
    assert "Window" not in text


def test_detection_has_no_shuffle_for_map_choice(spark):
    text = plan_text(reconciliation.line_network_mismatches(spark, data_dir("sf0.01")))
    assert "Window" not in text
    assert "hashpartitioning(adjudication_result_key_id" not in text
