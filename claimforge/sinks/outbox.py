"""The command outbox: commands stored by run and destination (see ``sinks.runs``).

Consumers read the partition of their action. Give each snapshot of a queue a
``run_id`` of its own (``snapshot_id``): a later run then can't replace commands
that still wait.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from claimforge.sinks.runs import read_runs, write_run

COMMANDS = ("phase int, batch_id int, item_id long, claim_id long, body string, "
            "run_id string, action string")


def write_outbox(commands: DataFrame, path: str, run_id: str) -> bool:
    """Store run ``run_id``'s commands in ``path`` by run and action; False when there are none."""
    return write_run(commands.filter(F.col("run_id") == run_id), path, run_id, ("action",))


def snapshot_id(rows: DataFrame, prefix: str) -> str:
    """A run id for a snapshot: equal for the same rows in any order, else different."""
    same = rows.select(F.xxhash64(*rows.columns).cast("decimal(38,0)").alias("h")).agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("h"), F.lit(0)).alias("h")).first()
    return f"{prefix}-{same.n}-{int(same.h) % (1 << 64):016x}"


def read_outbox(spark: SparkSession, path: str) -> DataFrame:
    """The outbox (columns of ``COMMANDS``); without any run, an empty table."""
    return read_runs(spark, path, COMMANDS)
