"""Tables that grow by runs: each run's rows are a partition ``run_id=...`` of their own.

Adding a run writes its own rows only, however large the table is. Writing a ``run_id``
again replaces that run's rows and no others, so a retry never duplicates a row. What
it replaces is moved to a hidden folder of the table, not deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from claimforge.session import open_partitions
from claimforge.sinks import fs

#: Partitions of a run that a task writes at once; with more, Spark sorts the rest by partition.
OPEN_FILES = 8


def run_folder(spark: SparkSession, path: str, run_id: str) -> str:
    """The partition folder of ``run_id``, escaped as Spark names partition folders."""
    utils = spark.sparkContext._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils
    return f"{path.rstrip('/')}/run_id={utils.escapePathName(run_id)}"


def write_run(rows: DataFrame, path: str, run_id: str, partitions: tuple[str, ...] = ()) -> bool:
    """Store ``rows`` in the table ``path`` as run ``run_id``, split further by ``partitions``.

    Returns False, changing nothing, when there are no rows. The run is written to a
    staging folder of its own (ignored by readers) and renamed into place, so it
    appears whole or not at all. No repartition by value: each write task adds its own
    file to every partition it holds, so one with most of the rows is still written by
    all tasks in parallel.
    """
    spark = rows.sparkSession
    target = run_folder(spark, path, run_id)
    tag = uuid.uuid4().hex
    staging = f"{path.rstrip('/')}/_staging-{tag}"
    try:
        with open_partitions(spark, OPEN_FILES):
            (rows.withColumn("run_id", F.lit(run_id)).write.mode("errorifexists")
             .partitionBy("run_id", *partitions).parquet(staging))
        written = run_folder(spark, staging, run_id)
        if not fs.exists(spark, written):
            return False
        if fs.exists(spark, target):
            fs.rename(spark, target, run_folder(spark, f"{path.rstrip('/')}/_replaced-{tag}", run_id))
        fs.rename(spark, written, target)
    finally:
        fs.delete(spark, staging)
    return True


def read_runs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All runs of a table; without any, an empty table."""
    if not any("/run_id=" in folder for folder in fs.list_dirs(spark, path)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(path)
