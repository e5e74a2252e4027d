"""Reconciliation runs: step counts and next tables against SQL, laws, reports."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from claimforge.operators import reconcile as rc
from claimforge.plans.reconcile_run import append_rows, appended_table
from claimforge.queries import reconciliation as q
from claimforge.sinks.files import read_lines, write_text_file
from tests.conftest import assert_same_rows, data_dir, rows_of, sql_rows

CASES = [
    (q.read_recent_claims, q.READ_RECENT_CLAIMS_SQL),
    (q.next_network_overrides, q.NEXT_NETWORK_OVERRIDES_SQL),
    (q.unrepaired_mismatches, q.UNREPAIRED_MISMATCHES_SQL),
    (q.reconcile_networks_current, q.RECONCILE_NETWORKS_CURRENT_SQL),
    (q.reconcile_networks_legacy, q.RECONCILE_NETWORKS_LEGACY_SQL),
    (q.append_tracking_rows, q.APPEND_TRACKING_ROWS_SQL),
    (q.write_mismatch_report, q.WRITE_MISMATCH_REPORT_SQL),
    (q.daily_reconciliation_run, q.DAILY_RECONCILIATION_RUN_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    source = data_dir(folder)
    assert_same_rows(rows_of(job(spark, source)), sql_rows(source, sql))


def test_run_writes_next_tables(spark, sf001, tmp_out):
    out = f"{tmp_out}/run"
    counts = {r.step: r.rows for r in
              q.reconcile_networks_current(spark, sf001, output_dir=out).collect()}
    queue = spark.read.parquet(f"{sf001}/mismatch_queue.parquet")
    assert spark.read.parquet(f"{out}/mismatch_queue").count() == queue.count() + counts[
        "tracking"]
    nxt = spark.read.parquet(f"{out}/network_overrides")
    assert_same_rows(rows_of(nxt), rows_of(q.next_network_overrides(spark, sf001)))
    assert not [p for p in os.listdir(tmp_out) if "staging" in p]


def test_appended_rows_are_the_only_ones_written(spark, odd, tmp_out):
    queue = spark.read.parquet(f"{odd}/mismatch_queue.parquet")
    path = f"{tmp_out}/queue"
    for run, count, total in (("a", 3, 3), ("b", 2, 5), ("b", 4, 7)):
        rows = queue.limit(count)
        assert append_rows(spark, queue, rows, path, run) == (count, queue.count() + total)
    assert spark.read.parquet(path).count() == 7
    assert appended_table(spark, queue, path).count() == queue.count() + 7
    assert append_rows(spark, queue, queue.limit(0), path, "c") == (0, queue.count() + 7)


def test_a_kept_mismatch_has_its_first_reason(spark, sf001):
    found = q.unrepaired_mismatches(spark, sf001)
    t = rc.ReconTables.from_folder(spark, sf001)
    after = t.with_overrides(q.next_network_overrides(spark, sf001))
    again = rc.line_mismatches(after, since="2025-10-24 00:00:00")
    key = "adjudication_result_key_id"
    assert_same_rows(rows_of(found.select(key)), rows_of(again.select(key)))
    assert {r.reason for r in found.select("reason").distinct().collect()} >= {"map", "code"}


def test_second_insert_adds_nothing(spark, sf001):
    t = rc.ReconTables.from_folder(spark, sf001)
    nxt = q.next_network_overrides(spark, sf001)
    again = rc.missing_overrides(t.with_overrides(nxt), since="2025-10-24 00:00:00",
                                 user="u", now="2026-06-30 12:00:00")
    assert again.count() == 0


def test_failed_run_leaves_no_output(spark, sf001, tmp_out):
    from claimforge.plans.reconcile_run import reconcile_run
    t = rc.ReconTables.from_folder(spark, sf001)
    broken = spark.read.parquet(f"{sf001}/mismatch_queue.parquet").withColumn(
        "claim_id", F.assert_true(F.lit(False)))
    with pytest.raises(Exception):
        reconcile_run(spark, t, broken, f"{tmp_out}/run", since="2025-10-24 00:00:00",
                      user="u", now="2026-06-30 12:00:00")
    assert os.listdir(tmp_out) == []


def test_daily_run_outputs(spark, sf001, tmp_out):
    from claimforge.plans.daily_run import daily_run
    t = rc.ReconTables.from_folder(spark, sf001)
    queue = spark.read.parquet(f"{sf001}/mismatch_queue.parquet")
    kw = dict(since="2025-10-24 00:00:00", user="u", credential="c",
              now="2026-06-30 12:00:00", adjudicate=True, outbox_path=f"{tmp_out}/outbox")
    first = daily_run(spark, t, queue, f"{tmp_out}/a", **kw)
    daily_run(spark, t, queue, f"{tmp_out}/b", **kw)
    outbox = spark.read.parquet(f"{tmp_out}/outbox")
    pending = spark.read.parquet(first.reconcile.queue_path).filter("to_process").count()
    assert outbox.count() == 2 * pending
    drained = spark.read.parquet(first.queue_path)
    assert drained.filter("to_process").count() == 0
    assert first.report_path.endswith("mismatch_results_20260630.csv")
    with open(first.report_path.replace("file:", ""), encoding="utf-8") as fh:
        assert len(fh.read().splitlines()) == first.reported_rows + 1


def test_report_file_is_sorted_and_read_in_blocks(spark, tmp_out):
    lines = spark.range(0, 20_000, 1, 7).select(F.hash("id").alias("key"), F.concat(F.lit("line é "), F.hash("id")).alias("line"))
    write_text_file(spark, lines, ["key"], f"{tmp_out}/report.csv")
    want = [r.line for r in lines.orderBy("key").collect()]
    with open(f"{tmp_out}/report.csv", encoding="utf-8") as file:
        assert file.read() == "\n".join(want) + "\n"
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        got = read_lines(spark, f"{tmp_out}/report.csv").withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted((r.line_number, r.line) for r in got) == list(enumerate(want, 1))
    assert {r.file_name for r in got} == {"report.csv"} and len({r.task for r in got}) > 1
