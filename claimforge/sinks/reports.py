"""Date-stamped CSV reports for operators.

A report is one UTF-8 file ``<prefix>yyyyMMdd.csv`` with a header; every
field is quoted with inner quotes doubled, NULL is ``""``, booleans are
``True``/``False`` and timestamps are whole seconds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from claimforge.functions.columns import as_datetime
from claimforge.functions.formatting import csv_line, report_text
from claimforge.sinks import fs
from claimforge.sinks.files import read_lines, write_text_file


def report_file_name(run_date: dt.datetime | dt.date | str, prefix: str) -> str:
    return f"{prefix}{as_datetime(run_date):%Y%m%d}.csv"


def write_report(spark: SparkSession, df: DataFrame, order: list, folder: str,
                 run_date: dt.datetime | dt.date | str,
                 prefix: str = "mismatch_results_") -> str | None:
    """Write ``df`` in ``order`` as the dated report; create the folder if missing.

    An empty report writes no file and returns None; otherwise the file path.
    """
    if df.isEmpty():
        return None
    fs.mkdirs(spark, folder)
    fields = df.schema.fields
    header = ",".join('"' + f.name.replace('"', '""') + '"' for f in fields)
    body = df.select(F.lit(1).alias("_part"),
                     csv_line([report_text(F.col(f.name), f.dataType) for f in fields])
                     .alias("line"), *df.columns)
    head = spark.createDataFrame([(0, header)], "_part int, line string")
    lines = body.unionByName(head, allowMissingColumns=True)
    path = f"{folder.rstrip('/')}/{report_file_name(run_date, prefix)}"
    write_text_file(spark, lines, [F.col("_part")] + list(order), path)
    return path


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """A written report as (file_name, line_number, line)."""
    return read_lines(spark, path)
