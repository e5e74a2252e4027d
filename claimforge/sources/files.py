"""Delimited files and raw files read straight from storage.

The jobs in ``queries.files`` work on uploads kept as table rows; these
readers load the same kinds of files from a folder or glob, with Spark's
parallel file splits doing the work.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from claimforge.session import run_dir
from claimforge.shipping import ship_package
from claimforge.sinks import fs
from claimforge.sinks.arrow_fs import open_folder
from claimforge.sinks.files import read_lines

CORRUPT = "_corrupt_record"
# Headers of id lists are sent to every task only for up to this many files.
MOST_HEADERS = 10_000


def load_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ",",
                   header: bool = True, encoding: str = "utf-8",
                   line_sep: str | None = None) -> DataFrame:
    """Positional load with a declared schema; empty fields stay NULL.

    No schema is inferred. ``encoding`` selects the code page; Windows code
    pages need ``spark.sql.legacy.javaCharsets`` on the session.
    """
    reader = (spark.read.schema(schema).option("sep", sep).option("header", header)
              .option("encoding", encoding).option("mode", "PERMISSIVE")
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False))
    if line_sep:
        reader = reader.option("lineSep", line_sep)
    return reader.csv(path)


class TooManyRejects(ValueError):
    """A load found more bad records than its error budget allows."""


def load_with_rejects(spark: SparkSession, path: str, schema: StructType,
                      max_errors: int = 10, quote: str = '"', sep: str = ",",
                      header: bool = True) -> tuple[DataFrame, DataFrame]:
    """Load, setting malformed records aside; fail above ``max_errors`` rejects.

    A record is malformed when it does not have exactly the schema's fields
    or a value does not parse as its type. Returns (good rows, rejects with
    the raw record text). The parsed records are stored as a table of the run, so the
    files are parsed once for the reject count and both outputs.
    """
    with_corrupt = StructType(schema.fields + [StructField(CORRUPT, StringType(), True)])
    raw = (spark.read.schema(with_corrupt).option("sep", sep).option("header", header)
           .option("quote", quote).option("escape", quote).option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", CORRUPT)
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .csv(path)
           .withColumn("_file", F.col("_metadata.file_path")))
    parsed = run_dir(spark, "parsed-records")
    raw.write.parquet(parsed)
    raw = spark.read.schema(raw.schema).parquet(parsed)
    bad = F.col(CORRUPT).isNotNull()
    counts = raw.agg(F.count_if(bad).alias("rejects")).first()
    if counts["rejects"] > max_errors:
        raise TooManyRejects(f"{counts['rejects']} bad records, budget {max_errors}")
    good = raw.filter(~bad).select(*[f.name for f in schema.fields])
    rejects = raw.filter(bad).select(F.col("_file").alias("file_path"),
                                     F.col(CORRUPT).alias("record"))
    return good, rejects


def read_raw_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file: its path, whole content and length in characters."""
    return (spark.read.text(path, wholetext=True)
            .select(F.col("_metadata.file_path").alias("file_path"),
                    F.col("value").alias("content"),
                    F.length("value").cast("int").alias("chars")))


def load_id_list_files(spark: SparkSession, path: str) -> DataFrame:
    """Single-column id lists read from files: trimmed, no blanks or header lines.

    The rules are those of ``operators.files.load_id_list``, but lines are read in splits, so
    a file may be of any size.
    """
    lines = (spark.read.text(path)
             .select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("file_name"),
                     F.struct(F.col("_metadata.file_block_start").alias("block"),
                              F.monotonically_increasing_id().alias("id")).alias("place"),
                     F.trim("value").alias("claim_ud"))
             .filter("claim_ud <> ''"))
    headers = lines.groupBy("path").agg(F.lower(F.min_by("claim_ud", "place")).alias("header"))
    if len(lines.inputFiles()) <= MOST_HEADERS:  # a header for each file
        headers = F.broadcast(headers)
    return (lines.join(headers, "path").filter(F.lower("claim_ud") != F.col("header"))
            .select("file_name", "claim_ud"))


def count_breaks(block_bytes: int):
    """The task that counts a block's line breaks; a break belongs to the block it ends in."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for path, start in zip(batch["path"], batch["start"], strict=True):
                folder, _, name = path.rpartition("/")
                filesystem, base = open_folder(folder)
                with filesystem.open_input_file(f"{base}/{name}") as file:
                    file.seek(max(start - 1, 0))
                    data = file.read(block_bytes + (start > 0))
                own = data[1:] if start else data
                rows.append((path, data.count(b"\r\n"), own.count(b"\n")))
            yield pd.DataFrame(rows, columns=["path", "crlf", "lf"])

    return count


def split_lines_of_files(spark: SparkSession, path: str, header: bool = True,
                         block_bytes: int = 1 << 26) -> DataFrame:
    """Lines of text files, each split at its own break: (file_name, line_number, line).

    The rules are those of ``operators.files.split_lines``: CRLF if a file has any, else LF if it
    has any, else CR; the first line is skipped by position, lines are trimmed and empty ones
    dropped. Both steps, finding the breaks and reading the lines, work on blocks of a file,
    so one of many gigabytes is read by many tasks. Needs uncompressed UTF-8 files whose
    paths the executors can open.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").load(path).select("path", "length")  # contents stay unread
    starts = F.explode(F.sequence(F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(block_bytes)))
    blocks = files.select("path", starts.alias("start")).repartition(F.col("path"), F.col("start"))
    found = (blocks.mapInPandas(count_breaks(block_bytes), "path string, crlf long, lf long")
             .groupBy("path").agg(F.sum("crlf").alias("crlf"), F.sum("lf").alias("lf")))
    style = F.when(F.col("crlf") > 0, "\r\n").when(F.col("lf") > 0, "\n").otherwise("\r")
    # One path for each file, which Spark keeps on the driver anyway to plan the read.
    styles = {row["style"]: row["paths"] for row in
              found.groupBy(style.alias("style")).agg(F.collect_list("path").alias("paths")).collect()}
    out = spark.createDataFrame([], "file_name string, line_number int, line string")
    for line_sep, paths in styles.items():
        out = out.unionByName(read_lines(spark, [fs.literal(p) for p in paths], line_sep))
    out = out.withColumn("line", F.trim("line")).filter("line <> ''")
    return out.filter("line_number > 1") if header else out
