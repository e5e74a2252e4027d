"""Streaming drain of the mismatch queue.

The queue is read as an append-only stream of files. Every pending row
becomes a clear command (and an adjudicate command when asked) exactly once:
the stream's checkpoint records which files were consumed, so it takes the
place of resetting the pending flag. The file sink commits each batch
through its metadata log, so a restart after a stop neither loses nor
repeats commands. ``availableNow`` processes what is there and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from claimforge.operators import queues as qu

COMMAND_COLUMNS = ["phase", "action", "claim_id", "body"]


def command_stream(queue_stream: DataFrame, user: str, credential: str,
                   adjudicate: bool = False, namespace: str | None = None) -> DataFrame:
    """Commands for the pending rows of a queue stream (phase 1 clear, phase 2 adjudicate)."""
    pending = qu.pending_claims(queue_stream)
    out = (qu.clear_commands(pending, user, credential, namespace)
           .select(F.lit(1).alias("phase"), "action", "claim_id", "body"))
    if adjudicate:
        out = out.unionByName(qu.adjudicate_commands(pending, user, namespace)
                              .select(F.lit(2).alias("phase"), "action", "claim_id", "body"))
    return out


def stream_commands(spark: SparkSession, queue_path: str, schema: StructType, outbox: str,
                    checkpoint: str, user: str, credential: str, adjudicate: bool = False,
                    max_files_per_trigger: int | None = None,
                    namespace: str | None = None) -> None:
    """Run the drain stream until it has caught up with the queue files, then stop."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    commands = command_stream(reader.parquet(queue_path), user, credential, adjudicate,
                              namespace)
    query = (commands.writeStream.format("parquet")
             .option("checkpointLocation", checkpoint)
             .option("path", outbox)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_commands(spark: SparkSession, outbox: str) -> DataFrame:
    """The committed commands of the stream's outbox."""
    return spark.read.parquet(outbox).select(*COMMAND_COLUMNS)
