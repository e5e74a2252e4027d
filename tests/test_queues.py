"""Queue, batch and command jobs: reference SQL, XML well-formedness, outbox retries."""

from __future__ import annotations

import datetime as dt
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from claimforge.operators import queues as qu
from claimforge.queries import queues as q
from tests.conftest import assert_same_rows, data_dir, rows_of, sql_rows

CASES = [
    (q.pending_queue_claims, q.PENDING_QUEUE_CLAIMS_SQL),
    (q.pending_queue_claims_distinct, q.PENDING_QUEUE_CLAIMS_DISTINCT_SQL),
    (q.mark_queue_processed, q.MARK_QUEUE_PROCESSED_SQL),
    (q.select_batch_claims, q.SELECT_BATCH_CLAIMS_SQL),
    (q.mark_batch_done, q.MARK_BATCH_DONE_SQL),
    (q.manual_claim_batch, q.MANUAL_CLAIM_BATCH_SQL),
    (q.next_batch_items, q.NEXT_BATCH_ITEMS_SQL),
    (q.batch_pending_counts, q.BATCH_PENDING_COUNTS_SQL),
    (q.clear_claim_commands, q.CLEAR_CLAIM_COMMANDS_SQL),
    (q.adjudicate_claim_commands, q.ADJUDICATE_CLAIM_COMMANDS_SQL),
    (q.negate_claim_commands, q.NEGATE_CLAIM_COMMANDS_SQL),
    (q.adjudicate_queue_command, q.ADJUDICATE_QUEUE_COMMAND_SQL),
    (q.drain_mismatch_queue, q.DRAIN_MISMATCH_QUEUE_SQL),
    (q.write_command_outbox, q.WRITE_COMMAND_OUTBOX_SQL),
    (q.process_claim_batch, q.PROCESS_CLAIM_BATCH_SQL),
    (q.queue_age_report, q.QUEUE_AGE_REPORT_SQL),
    (q.batch_progress, q.BATCH_PROGRESS_SQL),
    (q.claim_network_history, q.CLAIM_NETWORK_HISTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql):
    source = data_dir(folder)
    assert_same_rows(rows_of(job(spark, source)), sql_rows(source, sql))


def test_command_values_are_escaped(spark):
    claims = spark.createDataFrame([(7,)], "claim_id long")
    user = 'a<&b"\''
    body = qu.adjudicate_commands(claims, user).collect()[0]["body"]
    root = ET.fromstring(body.encode("utf-8"))
    assert root.tag == "AdjudicateClaim"
    assert [c.tag for c in root] == ["InternalId", "SecurityUserCredential", "Username",
                                     "SendResponse"]
    assert [c.text for c in root] == ["7", user, user, "false"]


def test_negate_has_empty_procedures(spark):
    claims = spark.createDataFrame([(11,)], "claim_id long")
    root = ET.fromstring(qu.negate_commands(claims, "u").collect()[0]["body"])
    assert [c.tag for c in root] == ["InternalId", "Procedures", "SecurityUserCredential",
                                     "Username", "SendResponse"]
    assert root.find("Procedures").text is None and len(root.find("Procedures")) == 0


def _items(spark, rows):
    return spark.createDataFrame(rows, ", ".join(
        ["item_id long", "batch_id int", "claim_id long", "new_claim_id long",
         "to_negate boolean", "to_clear boolean", "to_adjudicate boolean",
         "negate_time timestamp_ntz", "clear_time timestamp_ntz",
         "adjudicate_time timestamp_ntz"]))


def test_limit_marks_every_row_of_a_sent_claim(spark):
    items = _items(spark, [(1, 1, 5, 50, None, True, None, None, None, None),
                           (2, 1, 5, 50, None, True, None, None, None, None),
                           (3, 1, 6, 60, None, True, None, None, None, None)])
    sel = qu.select_batch(items, 1, "clear", limit=1)
    assert [tuple(r) for r in sel.collect()] == [(1, 50)]
    now = dt.datetime(2026, 1, 2, 3, 4, 5)
    marked = {r.item_id: r for r in qu.mark_batch_done(items, sel, 1, "clear", False, now)
              .collect()}
    assert marked[1].to_clear is False and marked[2].to_clear is False
    assert marked[2].clear_time == now and marked[3].to_clear is True


def test_clear_only_row_is_marked_unless_compat(spark):
    items = _items(spark, [(1, 1, 5, 50, None, True, False, None, None, None)])
    sel = qu.select_batch(items, 1, "clear")
    now = dt.datetime(2026, 1, 1)
    fixed = qu.mark_batch_done(items, sel, 1, "clear", False, now).collect()[0]
    compat = qu.mark_batch_done(items, sel, 1, "clear", False, now,
                                flag_column="to_adjudicate").collect()[0]
    assert fixed.to_clear is False and compat.to_clear is True


def test_null_new_id_gets_no_command_and_stays_pending(spark):
    items = _items(spark, [(1, 1, 5, None, True, True, True, None, None, None)])
    cmds, state = qu.process_batch(items, 1, user="u", credential="c", run_id="r",
                                   now=dt.datetime(2026, 1, 1))
    assert [(r.phase, r.claim_id) for r in cmds.collect()] == [(1, 5)]
    row = state.collect()[0]
    assert row.to_negate is False and row.to_clear is True and row.to_adjudicate is True


def test_outbox_retry_replaces_its_commands(spark, tmp_out):
    from claimforge.sinks.outbox import read_outbox, write_outbox
    path = f"{tmp_out}/outbox"
    def mk(run, n):
        return spark.createDataFrame(
            [(run, 1, "clear", i, "b") for i in range(n)],
            "run_id string, phase int, action string, claim_id long, body string")
    assert write_outbox(mk("r1", 3), path, "r1")
    assert write_outbox(mk("r2", 2), path, "r2")
    assert write_outbox(mk("r2", 2), path, "r2")
    counts = {r.run_id: r["count"] for r in read_outbox(spark, path).groupBy("run_id")
              .count().collect()}
    assert counts == {"r1": 3, "r2": 2}


def test_marking_twice_equals_once(spark, sf001):
    queue = spark.read.parquet(f"{sf001}/mismatch_queue.parquet")
    once = qu.mark_processed(queue)
    assert_same_rows(rows_of(qu.mark_processed(once)), rows_of(once))
    assert once.count() == queue.count()
    assert once.filter(F.col("to_process")).count() == 0


def test_claim_history_shows_repairs_that_did_not_stick(spark):
    queue = spark.createDataFrame(
        [(1, "N1", "A", None, "B", True, dt.datetime(2026, 1, 1)),
         (1, "N1", "A", None, "B", False, dt.datetime(2026, 1, 3)),
         (2, "N2", "C", "D", "E", True, dt.datetime(2026, 1, 2))],
        "claim_id long, claim_ud string, ark_network string, arko_network string, "
        "expected_network string, to_process boolean, created_date timestamp_ntz")
    lines = spark.createDataFrame([(10, 1), (20, 2), (30, 3)],
                                  "claim_procedure_id long, claim_id long")
    keys = spark.createDataFrame([(100, 10), (200, 20), (300, 30)],
                                 "adjudication_result_key_id long, claim_procedure_id long")
    overrides = spark.createDataFrame(
        [(100, dt.datetime(2026, 1, 2)), (200, dt.datetime(2026, 1, 1)),
         (300, dt.datetime(2026, 2, 1))],
        "adjudication_result_key_id long, modified_date timestamp_ntz")
    got = {(r.claim_id, r.logged_at.day): r for r in
           qu.claim_network_history(queue, lines, keys, overrides).collect()}
    assert set(got) == {(1, 1), (1, 3), (2, 2)}
    first, second, other = got[(1, 1)], got[(1, 3)], got[(2, 2)]
    assert (first.repaired_after, first.logged_again) == (True, True)
    assert (second.repaired_after, second.logged_again) == (False, False)
    assert (other.repaired_after, other.logged_again) == (False, False)
    assert other.logged_network == "D" and first.logged_network == "A"
    assert first.log_rows == 1 and first.pending_rows == 1 and second.pending_rows == 0


def test_outbox_recognises_runs_with_special_characters(spark, tmp_out):
    from claimforge.sinks.outbox import read_outbox, write_outbox
    path = f"{tmp_out}/outbox"
    run = "2026/01/01 a=b"
    cmds = spark.createDataFrame([(run, 1, "clear", 1, "b")],
                                 "run_id string, phase int, action string, claim_id long, "
                                 "body string")
    assert write_outbox(cmds, path, run)
    assert write_outbox(cmds, path, run)
    assert [r.run_id for r in read_outbox(spark, path).collect()] == [run]


def test_drain_retry_after_send_sends_nothing_twice(spark, sf001, tmp_out):
    from claimforge.plans.queue_runs import drain_run
    from claimforge.sinks.outbox import read_outbox, write_outbox
    queue = spark.read.parquet(f"{sf001}/mismatch_queue.parquet")
    outbox, marked = f"{tmp_out}/outbox", f"{tmp_out}/mismatch_queue"
    # The first attempt published its commands and failed before writing the queue.
    write_outbox(qu.drain_commands(queue, "u", "c", True, "r1"), outbox, "r1")
    sent = read_outbox(spark, outbox).count()
    got = drain_run(spark, queue, outbox, marked, "u", "c", True, "r1")
    assert got.count() == sent == read_outbox(spark, outbox).count()
    assert_same_rows(rows_of(spark.read.parquet(marked)), rows_of(qu.mark_processed(queue)))
    with pytest.raises(Exception, match="already exists|ALREADY_EXISTS"):
        drain_run(spark, queue, outbox, marked, "u", "c", True, "r1")
    assert read_outbox(spark, outbox).count() == sent


def test_batch_adjudicates_the_queue_with_one_command(spark, sf001, tmp_out):
    from claimforge.queries import queues as jobs
    each = rows_of(jobs.process_claim_batch(spark, sf001, output_dir=f"{tmp_out}/each"))
    whole = rows_of(jobs.process_claim_batch(spark, sf001, output_dir=f"{tmp_out}/whole",
                                             queue_wide=True))
    assert [r[2:5] for r in whole if r[1] == 3] == [("adjudicate_queue", None, None)]
    assert_same_rows([r for r in whole if r[1] < 3], [r for r in each if r[1] < 3])
    assert_same_rows(*[rows_of(spark.read.parquet(f"{tmp_out}/{run}/batch_items"))
                       for run in ("each", "whole")])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_servers_get_about_the_same_work(spark, folder, tmp_out):
    source = data_dir(folder)
    plan = rows_of(q.adjudication_server_plan(spark, source, output_dir=tmp_out))
    assert_same_rows([row[:2] for row in plan], sql_rows(source, """
        SELECT claim_id, (SELECT count(*) FROM claim_lines l WHERE l.claim_id = w.claim_id)
        FROM (SELECT DISTINCT new_claim_id AS claim_id FROM batch_items
              WHERE to_adjudicate AND new_claim_id IS NOT NULL) w"""))
    loads = [sum(max(lines, 1) for _, lines, at in plan if at == server) for server in (1, 2, 3, 4)]
    assert max(loads) - min(loads) <= max(lines for _, lines, _ in plan)
    assert_same_rows(rows_of(q.adjudication_server_plan(spark, source)), plan)
    sent = spark.read.parquet(f"{tmp_out}/outbox").select("claim_id", "server", "action")
    assert_same_rows(rows_of(sent), [(claim, server, "adjudicate") for claim, _, server in plan])
