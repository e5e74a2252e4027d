"""Queue drains and batch runs that publish commands and the next table state."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from claimforge.functions.columns import ts_literal
from claimforge.operators import queues as qu
from claimforge.sinks.outbox import read_outbox, write_outbox


def drain_run(spark: SparkSession, queue: DataFrame, outbox_path: str, queue_path: str,
              user: str, credential: str, adjudicate: bool, run_id: str,
              as_of: dt.datetime | str | None = None,
              namespace: str | None = None) -> DataFrame:
    """Send the pending queue, then write the queue with the sent rows marked.

    The outbox is written first; the queue version is written only after it,
    so a failed send leaves every row pending. ``queue`` is one snapshot
    (an immutable table version): commands and marks come from the same rows.
    Retrying with the same ``run_id`` replaces the run's commands; a run whose queue
    version already exists fails instead of replacing it. With nothing pending, no
    command is written. With ``as_of``, only rows created until then are sent and
    marked. Returns this run's commands as stored in the outbox.
    """
    due = queue if as_of is None else queue.filter(F.col("created_date") <= ts_literal(as_of))
    commands = qu.drain_commands(due, user, credential, adjudicate, run_id, namespace)
    sent = write_outbox(commands, outbox_path, run_id)
    qu.mark_processed(queue, as_of).write.mode("errorifexists").parquet(queue_path)
    return (read_outbox(spark, outbox_path).filter(F.col("run_id") == run_id)
            .filter(F.lit(sent)).select("run_id", "phase", "action", "claim_id", "body"))


def batch_run(spark: SparkSession, items: DataFrame, outbox_path: str, items_path: str,
              batch_id: int, actions, user: str, credential: str, run_id: str,
              now: dt.datetime | str, use_original: bool = False, limit: int | None = None,
              namespace: str | None = None, queue_wide: bool = False) -> DataFrame:
    """Process one batch: publish each phase's commands, then the marked batch table."""
    commands, state = qu.process_batch(items, batch_id, actions, user, credential, run_id, now,
                                       use_original, limit, namespace, queue_wide)
    sent = write_outbox(commands, outbox_path, run_id)
    state.write.mode("errorifexists").parquet(items_path)
    return (read_outbox(spark, outbox_path).filter(F.col("run_id") == run_id)
            .filter(F.lit(sent))
            .select("run_id", "phase", "action", "item_id", "claim_id", "body"))


def mass_run(spark: SparkSession, items: DataFrame, outbox_path: str, items_path: str, user: str,
             credential: str, run_id: str, now: dt.datetime | str,
             namespace: str | None = None) -> DataFrame:
    """Process all batches, adjudicating with one queue-wide command; then write the next table."""
    commands, state = qu.process_all_batches(items, user, credential, run_id, now, namespace)
    write_outbox(commands, outbox_path, run_id)
    state.write.mode("errorifexists").parquet(items_path)
    return (read_outbox(spark, outbox_path).filter(F.col("run_id") == run_id)
            .select("run_id", "phase", "action", "batch_id", "item_id", "claim_id", "body"))
