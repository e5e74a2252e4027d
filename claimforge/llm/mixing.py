"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents are shuffled by a hash, laid end to end and cut into blocks
of equal length in words. The schedule has one slot for each block of the mix. Slot
``n`` goes to the source in whose share of the unit interval the ``n``-th van der
Corput point falls, so every stretch of the mix is close to the target weights. A slot's
rank among its source's slots says which block it takes; after the last block, the
source starts a second pass. The rank has a closed form, so slots are made in
parallel and no task ever sees all slots or documents of a large source.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimforge.llm.tasks import map_batches
from claimforge.session import run_dir

#: Weights of the sources in name order, repeating.
WEIGHTS = (5, 2, 1)
#: Length of the mix as a multiple of all input.
SHARE = 1.5
#: Times a source may be passed through.
MAX_PASSES = 2
BLOCK_WORDS = 64
WORD = r"[^ \t-\r]+"


def targets(sizes: list[int], weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
            most: float = MAX_PASSES) -> list[float]:
    """Words to take from each source: shares by weight, none above ``most`` times its size.

    What a source can't take is shared again among the others, by weight.
    """
    weight = np.array([w for w, _ in zip(cycle(weights), sizes)], float)
    limit = most * np.array(sizes, float)
    out, open_ = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    while open_.any():
        left = share * sum(sizes) - out[~open_].sum()
        out[open_] = left * weight[open_] / weight[open_].sum()
        above = open_ & (out > limit)
        if not above.any():
            break
        out[above] = limit[above]
        open_ &= ~above
    return out.tolist()


def _reversed_bits(n: np.ndarray, bits: int) -> np.ndarray:
    out = np.zeros_like(n)
    for i in range(bits):
        out |= (n >> i & 1) << (bits - 1 - i)
    return out


def points_below(n: np.ndarray, bound: np.ndarray, bits: int) -> np.ndarray:
    """How many of the first ``n`` van der Corput points (as ``bits``-bit integers) are below ``bound``."""
    out = np.where(n >> bits & 1, bound, 0)  # all points, if n is 2**bits
    for i in range(bits):
        # The numbers that agree with n above bit i and have 0 there, where n has 1: their
        # points are evenly spaced.
        first = _reversed_bits(n >> (i + 1) << (i + 1), bits)
        spaced = -((first - bound) >> (bits - i))
        out += np.where(n >> i & 1, np.clip(spaced, 0, 1 << i), 0)
    return out


def schedule(sources: DataFrame, slots: int, ends: list[int], bits: int) -> DataFrame:
    """(slot, source_no, rank) for ``slots`` slots.

    ``ends`` has the upper end of each source's share of ``2**bits``; ``sources`` only gives the
    session.
    """
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        high = np.array(ends, np.int64)
        low = np.concatenate([[0], high[:-1]])
        for part in parts:
            slot = part.column(0).to_numpy()
            source = np.searchsorted(high, _reversed_bits(slot, bits), "right")
            rank = points_below(slot, high[source], bits) - points_below(slot, low[source], bits)
            yield pa.RecordBatch.from_arrays(list(map(pa.array, (slot, source, rank))),
                                             ["slot", "source_no", "rank"])

    return sources.sparkSession.range(slots).transform(map_batches, run, "slot long, source_no long, rank long")


def _laid_out(sized: DataFrame, folder: str) -> DataFrame:
    """``sized`` with ``start``: words of the source before each document, in shuffled order."""
    spark = sized.sparkSession
    (sized.repartitionByRange("source_no", "shuffled")
     .withColumn("part", F.spark_partition_id()).write.parquet(f"{folder}/sorted"))
    rows = spark.read.schema(f"{_ddl(sized)}, part int").parquet(f"{folder}/sorted")
    parts = rows.groupBy("source_no", "part").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source_no").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source_no", "part", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("base"))
    # A group is what one range partition holds of a source, however large the source is.
    within = (Window.partitionBy("source_no", "part").orderBy("shuffled", "doc_id", "digest")
              .rowsBetween(Window.unboundedPreceding, -1))
    inside = F.coalesce(F.sum("size").over(within), F.lit(0))
    return (rows.withColumn("inside", inside).join(parts, ["source_no", "part"])
            .withColumn("start", F.col("base") + F.col("inside")).drop("base", "inside", "part"))


def _ddl(frame: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in frame.dtypes)


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
        block_words: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """The mix, and its sources.

    The mix has a row for each document's part in each slot that takes it: ``slot``,
    ``doc_id``, ``digest`` (tells apart texts with equal ids), ``source_no``, ``start``, ``size``
    and ``words``. Documents no slot takes, empty and null texts among them, have one row
    with a null slot. Repeated rows count once each. Sources: ``source_no``, ``source``,
    ``source_size``, ``target``; names are ordered by code point, null last. The mix depends
    on the rows alone, not on their order or partitions.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "mixing")
    sized = docs.select(
        "doc_id", F.col("source").cast("string").alias("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", "text").alias("digest"))
    sized.write.parquet(f"{folder}/sized")
    sized = spark.read.schema(_ddl(sized)).parquet(f"{folder}/sized")
    totals = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
              .orderBy(F.col("source").asc_nulls_last()).collect())  # a row for each source
    wanted = targets([row["source_size"] for row in totals], weights, share)
    sources = spark.createDataFrame(
        [(i, row["source"], row["source_size"], target)
         for i, (row, target) in enumerate(zip(totals, wanted, strict=True))],
        "source_no long, source string, source_size long, target double")
    slots = round(sum(wanted) / block_words)
    bits = max(20, slots.bit_length() + 6)
    ends = np.cumsum(wanted) / max(sum(wanted), 1) * (1 << bits)
    ends = [*map(round, ends[:-1].tolist()), *[1 << bits] * bool(wanted)]

    laid = _laid_out(sized.join(sources.select("source_no", F.col("source").alias("name")),
                                F.col("source").eqNullSafe(F.col("name")))
                     .select("source_no", "doc_id", "digest", "size",
                             F.xxhash64("digest").alias("shuffled")), folder)
    first, last = F.expr(f"start div {block_words}"), F.expr(f"(start + size - 1) div {block_words}")
    blocks = F.when(F.col("size") > 0, F.sequence(first, last))
    begin = F.greatest("start", F.col("block") * block_words)
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words)
    pieces = (laid.select("*", F.explode_outer(blocks).alias("block"))
              .select("source_no", "doc_id", "digest", "start", "size", "block",
                      (end - begin).alias("words")))
    count = F.expr(f"(source_size + {block_words - 1}) div {block_words}")
    taken = (schedule(docs, slots, ends, bits)
             .join(sources.select("source_no", count.alias("blocks")), "source_no")
             .where(F.col("rank") < MAX_PASSES * F.col("blocks"))
             .select("slot", "source_no", (F.col("rank") % F.col("blocks")).alias("block")))
    return pieces.join(taken, ["source_no", "block"], "left"), sources


def taken_words(docs: DataFrame, **options) -> DataFrame:
    """A row for each document: what the mix takes of it, with its source's size and target."""
    mixed, sources = mix(docs, **options)
    words = F.sum(F.when(F.col("slot").isNotNull(), F.col("words")).otherwise(0))
    # Empty documents share their start with others; each row of them is still one group's count.
    key = ["source_no", "doc_id", "digest", "start", "size"]
    grouped = mixed.groupBy(*key).agg(words.alias("taken"), F.count("*").alias("rows"))
    copies = F.when(F.col("size") == 0, F.col("rows")).otherwise(1).cast("int")
    return (grouped.withColumn("row", F.explode(F.array_repeat(F.lit(0), copies)))
            .join(sources, "source_no")
            .select("doc_id", "digest", "size", "source", "source_size", "target", "taken"))


def remix(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with each row as often as the mix takes its text, to the nearest whole number."""
    times = (taken_words(docs, **options).groupBy(F.col("doc_id").alias("taken_id"), "digest")
             .agg(F.expr("cast(round(sum(taken) / greatest(sum(size), 1)) as int)").alias("times")))
    row = F.struct(*[docs[name] for name in docs.columns]).alias("doc")
    rows = docs.select(F.xxhash64("doc_id", "text").alias("own_digest"), row)
    same = F.col("doc.doc_id").eqNullSafe(F.col("taken_id")) & (F.col("own_digest") == F.col("digest"))
    return (rows.join(times, same).where("times > 0")
            .select("doc", F.explode(F.sequence(F.lit(1), "times"))).select("doc.*"))
