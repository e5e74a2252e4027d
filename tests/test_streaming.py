"""Streams equal the batch result, also across a stop and a restart."""

from __future__ import annotations

import pyarrow.parquet as pq

from pyspark.sql import functions as F

from claimforge.operators import queues as qu
from claimforge.operators import reconcile as rc
from claimforge.streaming import mismatch_detection as md
from claimforge.streaming import queue_commands as qc
from tests.conftest import assert_same_rows, rows_of


def _split(spark, path, folder, parts):
    """Write a table as ``parts`` files; returns the file-name order."""
    table = pq.read_table(path)
    n = table.num_rows
    step = (n + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{folder}/part-{i:03d}.parquet")


def test_queue_stream_survives_restart(spark, sf001, tmp_out):
    src = f"{tmp_out}/queue"
    import os
    os.makedirs(src)
    table = pq.read_table(f"{sf001}/mismatch_queue.parquet")
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), f"{src}/a.parquet")
    schema = spark.read.parquet(f"{sf001}/mismatch_queue.parquet").schema
    args = dict(outbox=f"{tmp_out}/outbox", checkpoint=f"{tmp_out}/ckpt", user="u",
                credential="c", adjudicate=True, max_files_per_trigger=1)
    qc.stream_commands(spark, src, schema, **args)
    qc.stream_commands(spark, src, schema, **args)
    pq.write_table(table.slice(half), f"{src}/b.parquet")
    qc.stream_commands(spark, src, schema, **args)
    got = rows_of(qc.read_commands(spark, f"{tmp_out}/outbox"))
    queue = spark.read.parquet(f"{sf001}/mismatch_queue.parquet")
    want = rows_of(qu.drain_commands(queue, "u", "c", True).select(*qc.COMMAND_COLUMNS))
    assert_same_rows(got, want)


def test_detection_stream_equals_batch(spark, sf001, tmp_out):
    import os
    src = f"{tmp_out}/claims"
    os.makedirs(src)
    _split(spark, f"{sf001}/claims.parquet", src, 3)
    t = rc.ReconTables.from_folder(spark, sf001)
    schema = t.claims.schema
    args = dict(output=f"{tmp_out}/out", checkpoint=f"{tmp_out}/ckpt",
                max_files_per_trigger=2)
    md.stream_mismatches(spark, src, schema, t, "u", **args)
    md.stream_mismatches(spark, src, schema, t, "u", **args)
    cols = ["claim_id", "claim_ud", "repriced_network", "ark_network", "arko_network",
            "expected_network", "to_process", "created_user_name", "modified_user_name"]
    got = rows_of(md.read_mismatches(spark, f"{tmp_out}/out").select(*cols))
    want = rows_of(rc.tracking_rows(rc.line_mismatches(t, since=None), "u",
                                    "2026-01-01 00:00:00").select(*cols))
    assert_same_rows(got, want)
    batches = spark.read.parquet(f"{tmp_out}/out").select("batch_id").distinct().count()
    assert batches == 2
    assert spark.read.parquet(f"{tmp_out}/out").filter(F.col("created_date").isNull()).count() == 0


def test_replayed_detection_batch_is_written_once(spark, sf001, tmp_out):
    import os
    src = f"{tmp_out}/claims"
    os.makedirs(src)
    _split(spark, f"{sf001}/claims.parquet", src, 2)
    t = rc.ReconTables.from_folder(spark, sf001)
    args = dict(output=f"{tmp_out}/out", checkpoint=f"{tmp_out}/ckpt",
                max_files_per_trigger=1)
    md.stream_mismatches(spark, src, t.claims.schema, t, "u", **args)
    before = rows_of(md.read_mismatches(spark, f"{tmp_out}/out"))
    commits = sorted(int(f) for f in os.listdir(f"{tmp_out}/ckpt/commits") if f.isdigit())
    # Forget that the last batch finished, as after a failure before its commit.
    os.remove(f"{tmp_out}/ckpt/commits/{commits[-1]}")
    os.remove(f"{tmp_out}/ckpt/commits/.{commits[-1]}.crc")
    md.stream_mismatches(spark, src, t.claims.schema, t, "u", **args)
    assert_same_rows(rows_of(md.read_mismatches(spark, f"{tmp_out}/out")), before)


def test_registered_stream_jobs(spark, sf001):
    from claimforge.queries import streams
    from tests.conftest import sql_rows
    got = rows_of(streams.stream_queue_commands(spark, sf001))
    assert_same_rows(got, sql_rows(sf001, streams.STREAM_QUEUE_COMMANDS_SQL))
    logged = streams.stream_mismatch_detection(spark, sf001)
    t = rc.ReconTables.from_folder(spark, sf001)
    assert logged.count() == rc.line_mismatches(t, since=None).count()
