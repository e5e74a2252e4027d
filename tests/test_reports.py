"""Reports against their reference SQL, and sends that must not lose commands."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import json

import pytest
from pyspark.sql import functions as F

from claimforge.functions.text import csv_fields
from claimforge.operators import queues as qu
from claimforge.operators import reports as ops
from claimforge.plans.queue_runs import drain_run, mass_run
from claimforge.queries import quality, reports
from claimforge.sinks.arrow_fs import arrow_uri
from claimforge.sinks.outbox import read_outbox, snapshot_id, write_outbox
from claimforge.sources.tables import TableSet
from tests.conftest import assert_same_rows, rows_of, sql_rows

REPORTS = [
    (reports.repair_rate_by_day, reports.REPAIR_RATE_BY_DAY_SQL),
    (reports.replacement_payment_changes, reports.REPLACEMENT_PAYMENT_CHANGES_SQL),
    (reports.claim_turnaround_report, reports.CLAIM_TURNAROUND_REPORT_SQL),
    (reports.claim_families, reports.CLAIM_FAMILIES_SQL),
    (reports.network_payment_report, reports.NETWORK_PAYMENT_REPORT_SQL)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job, sql", REPORTS, ids=lambda x: getattr(x, "__name__", ""))
def test_report_matches_reference_sql(spark, request, job, sql, folder):
    folder = request.getfixturevalue(folder)
    assert_same_rows(rows_of(job(spark, folder)), sql_rows(folder, sql))


def test_families_connect_through_missing_claims(spark):
    claims = spark.createDataFrame([(2, "N2"), (3, "n3 "), (5, "N3"), (7, "x"), (8, "y"), (9, "z")], "claim_id long, claim_ud string")
    items = spark.createDataFrame([(1, 2), (1, 3), (8, 9), (9, 8), (9, None), (7, 7)], "claim_id long, new_claim_id long")
    got = {tuple(r) for r in ops.claim_families(claims, items).collect()}
    assert got == {(2, 2, 3), (3, 2, 3), (5, 2, 3), (7, 7, 1), (8, 8, 2), (9, 8, 2)}
    assert ops.claim_families(claims.limit(0), items.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_letters_add_up(spark, request, folder, tmp_out):
    folder = request.getfixturevalue(folder)
    got = {(r.claim_id, r.new_claim_id): r for r in reports.overpayment_letters(spark, folder, tmp_out).collect()}
    paid = collections.Counter()
    lines = collections.defaultdict(set)
    for claim, line, net in sql_rows(folder, "SELECT claim_id, claim_line_sequence, coalesce(net_payment, 0) "
                                     "FROM claim_lines LEFT JOIN result_amounts USING (claim_procedure_id)"):
        lines[claim].add(line)
        paid[claim, line] += net
    want = sql_rows(folder, f"SELECT p.*, claim_ud FROM ({reports.REPLACEMENT_PAYMENT_CHANGES_SQL}) p "
                            "JOIN claims USING (claim_id) WHERE change < 0")
    assert len(want) == len(got) > 0
    for old, new, before, after, change, number in want:
        row = got[old, new]
        letter = json.loads(row.letter, parse_float=decimal.Decimal)
        assert (row.claim_ud, row.overpaid) == (number, -change) and letter["claim_ud"] == number
        assert (letter["paid"], letter["due"], letter["overpaid"]) == (before, after, -change)
        assert [(x["line"], x["paid"], x["due"]) for x in letter["lines"]] == [
            (line, paid[old, line], paid[new, line]) for line in sorted(lines[old] | lines[new])]


def test_csv_fields(spark):
    # Made-up lines: empty first field, text after a closing quote, an unclosed quote, a long field.
    cases = {",e@x.org,555,Main St": [None, "e@x.org", "555", "Main St"], ",,,": [None] * 4,
             '"a,b"c,d,e,f': ['"a,b"c', "d", "e", "f"], '"open, x,y,z': ['"open, x,y,z'],
             '"say ""hi"", Bob",2': ['say "hi", Bob', "2"], f'"{"x," * 50_000}",2': ["x," * 50_000, "2"]}
    rows = spark.createDataFrame([(line,) for line in cases], "line string")
    got = {row.line: row.f for row in rows.select("line", csv_fields(F.col("line")).alias("f")).collect()}
    assert got == cases


def _queue(spark, claims):
    rows = [(c, True, dt.datetime(2026, 1, 1)) for c in claims]
    return spark.createDataFrame(rows, "claim_id long, to_process boolean, created_date timestamp_ntz")


def test_repeated_run_id_replaces_only_its_commands(spark, tmp_out):
    path = f"{tmp_out}/outbox"
    for run, claims in (("r1", [1, 2]), ("r2", [3]), ("r2", [3, 4, 5])):
        got = drain_run(spark, _queue(spark, claims), path, f"{tmp_out}/{run}-{len(claims)}", "u", "c",
                        False, run)
        assert sorted(r.claim_id for r in got.collect()) == claims
    assert sorted((r.run_id, r.claim_id) for r in read_outbox(spark, path).collect()) == [
        ("r1", 1), ("r1", 2), ("r2", 3), ("r2", 4), ("r2", 5)]


def test_empty_drain_sends_nothing_and_keeps_the_outbox(spark, tmp_out):
    path = f"{tmp_out}/outbox"
    assert drain_run(spark, _queue(spark, []), path, f"{tmp_out}/a", "u", "c", True, "r1").count() == 0
    assert read_outbox(spark, path).count() == 0
    assert write_outbox(qu.drain_commands(_queue(spark, [1]), "u", "c", False, "r1"), path, "r1")
    assert drain_run(spark, _queue(spark, []), path, f"{tmp_out}/b", "u", "c", True, "r1").count() == 0
    assert read_outbox(spark, path).count() == 1


def test_rows_after_the_given_time_wait_for_the_next_drain(spark, tmp_out):
    late = spark.createDataFrame([(9, True, dt.datetime(2026, 1, 3))], _queue(spark, []).schema)
    queue = _queue(spark, [1, 2]).unionByName(late)
    sent = drain_run(spark, queue, f"{tmp_out}/outbox", f"{tmp_out}/queue", "u", "c", False, "r1",
                     as_of="2026-01-02 00:00:00")
    assert sorted(r.claim_id for r in sent.collect()) == [1, 2]
    left = spark.read.parquet(f"{tmp_out}/queue").filter("to_process")
    assert [r.claim_id for r in left.collect()] == [9]


def test_snapshots_have_their_own_run_ids(spark):
    a, b = _queue(spark, [1, 2]), _queue(spark, [2, 1])
    assert snapshot_id(a, "run") == snapshot_id(b, "run") != snapshot_id(_queue(spark, [1, 2, 3]), "run")


def test_mass_run_marks_exactly_the_sent_rows(spark, odd, tmp_out):
    items = TableSet(spark, odd)["batch_items"]
    sent = mass_run(spark, items, f"{tmp_out}/outbox", f"{tmp_out}/items", "u", "c", "r", "2026-06-30 12:00:00")
    after = spark.read.parquet(f"{tmp_out}/items")
    for phase, flag, claim in ((1, "to_negate", "claim_id"), (2, "to_clear", "new_claim_id")):
        want = items.filter(F.col(flag) & F.col(claim).isNotNull()).select("item_id", claim)
        assert_same_rows(rows_of(sent.filter(F.col("phase") == phase).select("item_id", "claim_id")), rows_of(want))
        assert after.filter(F.col(flag)).count() == items.filter(F.col(flag) & F.col(claim).isNull()).count()
    assert sent.filter("phase = 3").count() == 1


def test_contract_check_sees_delivered_types(spark, sf001, tmp_out):
    t = TableSet(spark, sf001)
    wide = t["result_amounts"].limit(5).withColumn("net_payment", F.lit("1e17").cast("decimal(38,4)"))
    wide.write.parquet(f"{tmp_out}/in/result_amounts.parquet")
    t["claim_lines"].write.parquet(f"{tmp_out}/in/claim_lines.parquet")
    found = quality.amount_column_violations(spark, f"{tmp_out}/in").filter("rule = 'decimal_range'")
    assert found.count() == 5
    counts = {r.outcome: r.rows for r in quality.amounts_contract_check(spark, f"{tmp_out}/in").collect()}
    assert counts["decimal_range"] == 5 and counts["accepted"] == 0
    wide.limit(0).write.parquet(f"{tmp_out}/none/result_amounts.parquet")
    t["claim_lines"].write.parquet(f"{tmp_out}/none/claim_lines.parquet")
    counts = quality.amounts_contract_check(spark, f"{tmp_out}/none").collect()
    assert len(counts) == 6 and not any(r.rows for r in counts)


def test_output_paths_for_arrow():
    assert arrow_uri("file:/tmp/x") == "file:///tmp/x"
    assert arrow_uri("s3a://bucket/x") == "s3://bucket/x"
    with pytest.raises(ValueError):
        arrow_uri("/tmp/x")
