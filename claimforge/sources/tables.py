"""Table access.

Production tables are either Parquet datasets (one folder or file per table)
or database tables read over JDBC. ``read_table`` covers both; ``TableSet``
names the tables of one folder so jobs can ask for them by name.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from claimforge.schemas import SCHEMAS
from claimforge.sinks import fs


def read_table(spark: SparkSession, source: str | dict[str, Any],
               columns: list[str] | None = None,
               where: Column | str | None = None,
               partitioning: dict[str, Any] | None = None) -> DataFrame:
    """Read a table with a column list and a filter, as every job's entry point does.

    ``source`` is a Parquet path, or a dict of JDBC options (``url``,
    ``dbtable`` or ``query``, credentials). For JDBC, ``partitioning`` gives
    ``partitionColumn``, ``lowerBound``, ``upperBound`` and ``numPartitions``
    so the read is split over executors. Column list and filter are pushed to
    the Parquet scan or into the database query by Catalyst.
    """
    if isinstance(source, dict):
        reader = spark.read.format("jdbc")
        for key, value in {**source, **(partitioning or {})}.items():
            reader = reader.option(key, value)
        df = reader.load()
    else:
        df = spark.read.parquet(source)
    if where is not None:
        df = df.filter(where)
    if columns:
        df = df.select(*columns)
    return df


@dataclass(frozen=True)
class TableSet:
    """The Parquet tables of one folder, ``<folder>/<name>.parquet``.

    Known tables are read with their declared schema (no inference); set
    ``declared`` to False to read whatever schema the files carry.
    """

    spark: SparkSession
    folder: str
    declared: bool = True

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        reader = self.spark.read
        if self.declared and name in SCHEMAS:
            reader = reader.schema(SCHEMAS[name])
        return reader.parquet(self.path(name))


_SMALL_PLANS: dict[tuple, bool] = {}
# Above this many input files a size check is not remembered.
MAX_STAMPED_FILES = 100


def bounded_broadcast(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast hint for a dimension whose size is checked first.

    The row count is checked with a bounded scan (at most ``max_rows + 1``
    rows are counted). Above the bound the frame is returned unchanged, so the
    join falls back to a shuffle join planned by Catalyst and AQE. The answer
    is remembered per session, plan and input files (path, length and
    modification time), so a job that joins the same dimension several times
    checks it once, and a dimension rewritten since is checked again. A frame
    over more than ``MAX_STAMPED_FILES`` files is checked every time.
    """
    spark = df.sparkSession
    files = sorted(df.inputFiles())
    key = None
    if len(files) <= MAX_STAMPED_FILES:
        key = (spark.sparkContext.applicationId, df.semanticHash(), max_rows,
               tuple((f, *fs.stamp(spark, f)) for f in files))
    small = _SMALL_PLANS.get(key) if key else None
    if small is None:
        small = df.limit(max_rows + 1).count() <= max_rows
        if key:
            _SMALL_PLANS[key] = small
    return F.broadcast(df) if small else df


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts for a table stored as a folder or one file.

    The stream source watches folders; a table kept as a single file is
    watched through a glob that matches exactly that file.
    """
    if fs.is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path
