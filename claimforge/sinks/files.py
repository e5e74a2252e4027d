"""Named output files: one file per key, or one report file.

Spark writes a dataset as a folder of part files. Operators and downstream
tools here expect named files (``<claim_ud>.csv``, ``<prefix>yyyyMMdd.csv``),
so the rows are written by Spark into a staging folder of this run and each
part file is then renamed into place (a metadata step, no data through the
driver). Files already in the output folder are left alone: a target that
exists before the run is an error, never replaced.
"""

from __future__ import annotations

import shutil
import uuid

import pandas as pd
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from claimforge.shipping import ship_package
from claimforge.sinks import fs
from claimforge.sinks.arrow_fs import open_folder

# Timestamps in exported CSV files keep their microseconds.
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
COPY_BYTES = 1 << 24


def write_files_by_key(spark: SparkSession, lines: DataFrame, key: str, order: list[str],
                       out_dir: str, suffix: str = ".csv", line_sep: str = "\r\n",
                       partitions: int | None = None, header: str | None = None) -> DataFrame:
    """Write one text file ``<key><suffix>`` per key value: the ``header``, then lines in ``order``.

    Rows are hash-partitioned on the key and sorted, so every key's lines are
    contiguous in exactly one task (a file has one writer); see
    ``partition_writer`` for how each task publishes its files. When a
    conflict fails the job, files other tasks already published stay (all of
    them made by this run). Only per-file counts come back, through a small
    manifest written by the same job. Returns (key, file_name, lines).
    """
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    folder = fs.qualified(spark, out_dir).rstrip("/")
    ship_package(spark)
    run = uuid.uuid4().hex
    schema = f"{key} string, file_name string, lines int"
    write_partition = partition_writer(folder, run, key, suffix, line_sep, header)

    manifest = f"{folder}/_manifest-{run}"
    try:
        (lines.select(F.col(key).cast("string").alias("_key"), "line", *order)
         .repartition(n, "_key").sortWithinPartitions("_key", *order)
         .select("_key", "line")
         .mapInPandas(lambda batches: write_partition(batches), schema)
         .write.mode("errorifexists").parquet(manifest))
    except BaseException:
        # Temporary files of failed tasks; their names hold this run's id.
        fs.delete_matching(spark, f"{folder}/.*{suffix}.{run}.tmp")
        raise
    finally:
        fs.delete(spark, f"{folder}/_run-{run}")
    return spark.read.parquet(manifest)


def partition_writer(folder: str, run: str, key: str, suffix: str, line_sep: str,
                     header: str | None = None):
    """The per-task step of ``write_files_by_key`` for run ``run``.

    The task streams its keys' lines (``_key``, ``line``, sorted by key) into
    hidden temporary files, then checks that none of its target files existed
    before the run and only then moves them into place: files already in the
    folder are never replaced, and a conflict fails the task before any of its
    files is published. A marker per partition, in a folder private to the run,
    records that the check passed, so a retried task may replace the files its
    earlier attempt published. ``partition_id`` defaults to the running task's.
    """

    def write_partition(batches, partition_id: int | None = None):
        filesystem, base = open_folder(folder)
        if partition_id is None:
            partition_id = TaskContext.get().partitionId()
        filesystem.create_dir(f"{base}/_run-{run}", recursive=True)
        marker = f"{base}/_run-{run}/{partition_id}.checked"

        def exists(path):
            return filesystem.get_file_info(path).type != pafs.FileType.NotFound

        checked_before = exists(marker)
        staged = []
        state = {"key": None, "stream": None, "tmp": None, "count": 0}

        def finish():
            if state["stream"] is None:
                return
            state["stream"].close()
            staged.append((state["key"], state["tmp"], f"{state['key']}{suffix}", state["count"]))
            state.update(stream=None, tmp=None, count=0)

        for batch in batches:
            for value, part in batch.groupby("_key", sort=False):
                if value != state["key"]:
                    finish()
                    state["key"] = value
                    state["tmp"] = f"{base}/.{value}{suffix}.{run}.tmp"
                    state["stream"] = filesystem.open_output_stream(state["tmp"])
                    if header is not None:
                        state["stream"].write((header + line_sep).encode("utf-8"))
                        state["count"] += 1
                text = line_sep.join(part["line"].tolist()) + line_sep
                state["stream"].write(text.encode("utf-8"))
                state["count"] += len(part)
        finish()
        if not checked_before:
            clash = next((name for _, _, name, _ in staged if exists(f"{base}/{name}")), None)
            if clash is not None:
                for _, tmp, _, _ in staged:
                    filesystem.delete_file(tmp)
                raise FileExistsError(f"{base}/{clash}")
            filesystem.open_output_stream(marker).close()
        for _, tmp, name, _ in staged:
            filesystem.move(tmp, f"{base}/{name}")
        yield pd.DataFrame([(k, name, c) for k, _, name, c in staged],
                           columns=[key, "file_name", "lines"])

    return write_partition


def _refuse_existing(spark: SparkSession, path: str) -> None:
    if fs.exists(spark, path):
        raise FileExistsError(path)


def write_text_file(spark: SparkSession, lines: DataFrame, order: list, path: str,
                    line_sep: str = "\n") -> None:
    """Write the ``line`` column in ``order`` as one named text file.

    The sorted lines are first written as part files, by as many tasks as the
    sort has; one more task then only copies their bytes into the single file.
    An existing file at ``path`` is an error; it is never replaced.
    """
    _refuse_existing(spark, path)
    staging = fs.qualified(spark, f"{path}._staging-{uuid.uuid4().hex}")
    ship_package(spark)
    try:
        (lines.orderBy(*order).select("line")
         .write.mode("errorifexists").option("lineSep", line_sep).option("compression", "none").text(staging))
        # Part files are numbered in the order of the sort.
        names = sorted((part.rpartition("/")[2] for part in fs.list_files(spark, staging)),
                       key=lambda name: int(name.split("-")[1]))
        join = part_joiner(staging, names)
        whole = spark.range(0, 1, 1, 1).mapInPandas(lambda batches: join(batches), "name string").first()
        fs.rename(spark, f"{staging}/{whole['name']}", path)
    finally:
        fs.delete(spark, staging)


def part_joiner(folder: str, names: list[str]):
    """The task that copies the files ``names`` of ``folder`` one after the other into a new one there."""

    def join_parts(batches):
        for _ in batches:
            filesystem, base = open_folder(folder)
            name = f"whole-{uuid.uuid4().hex}"
            with filesystem.open_output_stream(f"{base}/{name}", compression=None) as target:
                for part in names:
                    with filesystem.open_input_stream(f"{base}/{part}", compression=None) as source:
                        shutil.copyfileobj(source, target, COPY_BYTES)
            yield pd.DataFrame({"name": [name]})

    return join_parts


def write_csv_file(spark: SparkSession, df: DataFrame, order: list, path: str) -> None:
    """Write a frame as one UTF-8 CSV file with header, rows in ``order``.

    Quotes are used where needed and doubled inside values; NULL is written
    as an empty field and empty text as ``""``, so a read with the same
    schema returns the values unchanged. The file is put together as in
    ``write_text_file``; an existing one at ``path`` is an error and never replaced.
    """
    options = {"escape": '"', "timestampNTZFormat": TIMESTAMP_FORMAT, "timestampFormat": TIMESTAMP_FORMAT,
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    names = F.to_csv(F.struct(*[F.lit(name).alias(name) for name in df.columns]), options)
    header = df.sparkSession.range(1).select(F.lit(0).alias("_part"), names.alias("line"))
    rows = df.select(F.lit(1).alias("_part"), F.to_csv(F.struct(*df.columns), options).alias("line"), *df.columns)
    write_text_file(spark, rows.unionByName(header, allowMissingColumns=True), [F.col("_part"), *order], path)


def read_csv_file(spark: SparkSession, path: str, schema) -> DataFrame:
    # An unquoted empty field reads as the null marker, a quoted one as empty text.
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("nullValue", "\x01").option("emptyValue", "")
            .option("timestampNTZFormat", TIMESTAMP_FORMAT)
            .option("timestampFormat", TIMESTAMP_FORMAT)
            .option("multiLine", True).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(path))


def read_lines(spark: SparkSession, path: str | list[str], line_sep: str = "\n") -> DataFrame:
    """The lines of text files as (file_name, line_number, line), numbered within each file.

    Tasks read the files in blocks. Row ids ascend by one within a block, so a line's
    number is its place in the block plus the lines of all blocks before.
    """
    lines = (spark.read.option("lineSep", line_sep).text(path)
             .select(F.col("_metadata.file_path").alias("path"), "_metadata.file_name",
                     F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("id"), F.col("value").alias("line")))
    blocks = lines.groupBy("path", "block").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("path").orderBy("block")) - F.col("n")
    shifts = blocks.select("path", "block", (before - F.col("first") + 1).alias("shift"))
    return (lines.join(shifts, ["path", "block"])
            .select("file_name", (F.col("id") + F.col("shift")).cast("int").alias("line_number"), "line"))
