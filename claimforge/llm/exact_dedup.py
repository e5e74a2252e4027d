"""Exact deduplication with keyed state that never expires.

Documents first land in a table: each row gets a stable number (its content locator)
and the SHA-256 digest of its normalised text. A stream then folds the landed rows
into disk-backed (RocksDB) state keyed by digest. A digest's state is the document
that stays, with its locator, and the number of copies. Copies are combined before
they are shuffled to their key, so a text that fills a third of the corpus is cheap.
A later run over new documents with the same state folder goes on where it stopped.

Digests only propose. Where several documents share one, their full texts are
compared, and texts that differ in spite of equal digests are separated.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from claimforge.llm.tasks import map_batches
from claimforge.session import run_dir

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def sha256(text: bytes) -> bytes:
    return hashlib.sha256(text).digest()


def land(docs: DataFrame, store: str, digest: Callable[[bytes], bytes] = sha256) -> DataFrame:
    """Append ``docs`` to the landing table of ``store`` and return the whole table.

    Columns: ``locator``, ``doc_id``, ``digest`` (of the text with A to Z lower-cased, null as
    empty) and ``doc``, the original row with all its columns.
    """
    row = F.struct(*[docs[name] for name in docs.columns]).alias("doc")
    rows = docs.select("doc_id", row)
    place = [name.lower() for name in docs.columns].index("text")
    schema = StructType([rows.schema["doc_id"], StructField("digest", BinaryType()), rows.schema["doc"]])

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            text = pc.ascii_lower(pc.fill_null(pc.struct_field(part.column(1), place), ""))
            digests = pa.array([digest(value.as_buffer()) for value in text], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column(0), digests, part.column(1)],
                                             ["doc_id", "digest", "doc"])

    locator = F.concat(F.lit(uuid.uuid4().hex + "-"), F.monotonically_increasing_id())
    landed = rows.transform(map_batches, run, schema).select(locator.alias("locator"), "*")
    landed.write.mode("append").parquet(f"{store}/landed")
    return docs.sparkSession.read.schema(landed.schema).parquet(f"{store}/landed")


def fold(spark: SparkSession, landed: DataFrame, store: str) -> DataFrame:
    """Stream new rows of the landing table into the keyed state; return the state.

    One row for each digest: ``digest``, ``keep`` (largest doc_id with its locator) and
    ``copies``.
    """
    own = spark.newSession()  # the state store is chosen for this stream only
    own.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    own.conf.set("spark.sql.streaming.stateStore.unloadOnCommit", "true")
    own.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    arrivals = own.readStream.schema(landed.schema).parquet(f"{store}/landed")
    query = (arrivals.groupBy("digest")
             .agg(F.max(F.struct("doc_id", "locator")).alias("keep"), F.count("*").alias("copies"))
             .writeStream.format("noop").outputMode("update").trigger(availableNow=True)
             .option("checkpointLocation", f"{store}/state").start())
    query.awaitTermination()
    state = spark.read.format("statestore").load(f"{store}/state")
    return state.select("key.digest", F.col("value.max").alias("keep"),
                        F.col("value.count").alias("copies"))


def _listed(digests: DataFrame, folder: str) -> DataFrame:
    """Short keys of the digests, as a table: Spark knows its size, and sends a short one to the texts."""
    digests.select(F.xxhash64("digest").alias("key")).write.parquet(folder)
    return digests.sparkSession.read.schema("key long").parquet(folder)


def _several(landed: DataFrame, keys: DataFrame, text: Column) -> DataFrame:
    """Digests that stand for more than one ``text``, among those with ``keys``.

    A key that two digests share only brings texts that need no comparison. In hex, the digest
    is a new key: each task first drops its own copies of a text, and Spark may split the join
    where one text fills much of the corpus.
    """
    texts = (landed.join(keys, F.xxhash64("digest") == F.col("key"), "left_semi")
             .select(F.hex("digest").alias("hex"), text.alias("text")).distinct())
    return (texts.groupBy("hex").agg(F.count("*").alias("texts")).where("texts > 1")
            .select(F.unhex("hex").alias("digest")))


def decide(docs: DataFrame, store: str | None = None,
           digest: Callable[[bytes], bytes] = sha256) -> tuple[DataFrame, DataFrame]:
    """The landing table, and for each of its rows the copy that stays.

    Decisions: ``locator``, ``doc_id``, ``digest``, ``keep`` (doc_id and locator of the row
    that stays: the largest doc_id; of repeated rows, one) and ``copies``. Null texts
    count as empty; a null doc_id is smaller than any other. ``store`` names the folder of
    an earlier run to go on from; by default each run has its own.
    """
    spark = docs.sparkSession
    store = store or run_dir(spark, "exact-dedup")
    landed = land(docs, store, digest)
    state = fold(spark, landed, store)
    rows = landed.select("locator", "doc_id", "digest")
    text = F.coalesce("doc.text", F.lit(""))
    normalised = F.translate(text, ascii_uppercase, ascii_lowercase)
    found = run_dir(spark, "exact-dedup")
    copied = _listed(state.where("copies > 1"), f"{found}/copied")
    # Most copies are spelled alike; only the others need their texts normalised.
    spelled = _listed(_several(landed, copied, text), f"{found}/spelled")
    _several(landed, spelled, normalised).write.parquet(f"{found}/clashes")
    clashes = spark.read.schema("digest binary").parquet(f"{found}/clashes")
    if clashes.isEmpty():
        return landed, rows.join(state, "digest")
    unlike = (landed.join(clashes, "digest", "left_semi")
              .select("locator", "doc_id", "digest", normalised.alias("text")))
    texts = unlike.groupBy("digest", "text").agg(
        F.max(F.struct("doc_id", "locator")).alias("keep"), F.count("*").alias("copies"))
    apart = (unlike.join(texts, ["digest", "text"])
             .select("digest", "locator", "doc_id", "keep", "copies"))
    return landed, (rows.join(clashes, "digest", "left_anti").join(state, "digest")
                    .select(apart.columns).unionByName(apart))


def deduplicate(docs: DataFrame, store: str | None = None) -> DataFrame:
    """The rows of ``docs`` without exact copies, with all their columns."""
    landed, decisions = decide(docs, store)
    stays = decisions.where("locator = keep.locator").select("locator")
    return landed.join(stays, "locator", "left_semi").select("doc.*")
