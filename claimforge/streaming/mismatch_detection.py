"""Streaming mismatch detection for claims as they arrive or change.

Claims are read as a stream; the other reconciliation tables are static.
Each micro-batch runs the current detection with no date filter (arrival is
what makes a claim recent) and writes its tracking rows to a staging folder
of its own, then renames it to the folder named by the batch id. A batch
folder thus appears whole or not at all; a batch replayed after a failure
finds its folder and writes nothing, so output is neither added twice nor
replaced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from claimforge.operators import reconcile as rc
from claimforge.operators.reconcile import QUEUE_COLUMNS, ReconTables
from claimforge.rules import DEFAULT_RULES, Rules
from claimforge.sinks import fs


def detect_batch(batch: DataFrame, t: ReconTables, user: str,
                 rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Tracking rows for one batch of claims, stamped with the processing time."""
    found = rc.line_mismatches(t.with_claims(batch), rules, since=None)
    stamp = F.current_timestamp().cast("timestamp_ntz")
    return (rc.tracking_rows(found, user, "1970-01-01 00:00:00", "current")
            .withColumn("created_date", stamp).withColumn("modified_date", stamp)
            .select(*QUEUE_COLUMNS))


def stream_mismatches(spark: SparkSession, claims_path: str, schema: StructType,
                      t: ReconTables, user: str, output: str, checkpoint: str,
                      rules: Rules = DEFAULT_RULES,
                      max_files_per_trigger: int | None = None) -> None:
    """Run detection over the claim stream until caught up, then stop."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        target = f"{output}/batch_id={batch_id}"
        if fs.exists(session, target):
            return
        staging = f"{output}/_staging/{batch_id}-{uuid.uuid4().hex}"
        try:
            detect_batch(batch, t, user, rules).write.mode("errorifexists").parquet(staging)
            fs.rename(session, staging, target)
        finally:
            fs.delete(session, staging)

    query = (reader.parquet(claims_path).writeStream
             .foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_mismatches(spark: SparkSession, output: str) -> DataFrame:
    """All tracking rows the stream has written, one set per batch id."""
    return spark.read.parquet(output).select(*QUEUE_COLUMNS)
