"""Token-id files compressed with Re-Pair grammars.

A table of shards holds the ids of whole documents in ascending doc_id order. Within
a shard, frequent pairs of neighbouring symbols are replaced again and again by new
symbols. The shard keeps one rule (two symbols) and the expansion length of each new
symbol, so any stretch of ids is decoded without the rest: lengths lead to the first
symbol needed, and only the symbols in the stretch are expanded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimforge.llm.tasks import map_batches
from claimforge.llm.tokens import batches, text_encoder, tokenizer_path

END_ID = 2
#: A shard is closed by the document that brings it to this many ids.
SHARD_IDS = 2_000_000
#: Uses a pair needs: a rule costs two symbols and a length.
MIN_USES = 16

SHARDS = ("vocabulary long, rules binary, expansions binary, symbols binary, "
          "doc_ids array<long>, doc_ends array<long>")
_BUCKETS = 20


@dataclass
class Grammar:
    """Symbols below ``vocabulary`` are ids; symbol ``vocabulary + i`` stands for ``rules[i]``."""

    vocabulary: int
    rules: np.ndarray       # (n, 2)
    expansions: np.ndarray  # ids each rule stands for
    symbols: np.ndarray

    def lengths(self) -> np.ndarray:
        """Ids that each symbol of the sequence stands for."""
        new = self.symbols >= self.vocabulary
        out = np.ones(len(self.symbols), np.int64)
        out[new] = self.expansions[self.symbols[new] - self.vocabulary]
        return out

    def expanded(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rules end to end, and where each rule's begin.

        A rule uses only earlier symbols, so each rule is filled from two finished stretches.
        """
        starts = np.cumsum(self.expansions) - self.expansions
        flat = np.empty(int(self.expansions.sum()), np.int64)
        place, size = starts.tolist(), self.expansions.tolist()
        for at, pair in zip(place, self.rules.tolist(), strict=True):
            for symbol in pair:
                rule = symbol - self.vocabulary
                if rule < 0:
                    flat[at] = symbol
                    at += 1
                else:
                    flat[at:at + size[rule]] = flat[place[rule]:place[rule] + size[rule]]
                    at += size[rule]
        return flat, starts

    def within(self, first: int, last: int) -> Grammar:
        """The symbols from ``first`` to ``last``, with only the rules that they need."""
        needed = np.zeros(len(self.rules), bool)
        used = np.unique(self.symbols[first:last])
        while len(new := used[used >= self.vocabulary] - self.vocabulary):
            needed[new] = True
            used = np.unique(self.rules[new])
        number = np.concatenate([np.arange(self.vocabulary), self.vocabulary + np.cumsum(needed) - 1])
        return Grammar(self.vocabulary, number[self.rules[needed]], self.expansions[needed],
                       number[self.symbols[first:last]])

    def decode(self, begin: int = 0, end: int | None = None) -> np.ndarray:
        """The ids from ``begin`` to ``end``, without expanding the others."""
        ends = np.cumsum(self.lengths())
        end = int(ends[-1]) if end is None and len(ends) else end or 0
        if begin >= end:
            return np.empty(0, np.int64)
        first, last = np.searchsorted(ends, [begin, end - 1], "right")
        part = self.within(first, last + 1)
        flat, starts = part.expanded()
        flat = np.concatenate([np.arange(self.vocabulary), flat])
        starts = np.concatenate([np.arange(self.vocabulary), starts + self.vocabulary])
        lengths = part.lengths()
        done = np.cumsum(lengths)
        place = np.repeat(starts[part.symbols] - done + lengths, lengths)
        place += np.arange(len(place))
        skipped = begin - int(ends[first] - lengths[0])
        return flat[place[skipped:skipped + end - begin]]


def _pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Neighbouring symbols packed in 64 bits."""
    pairs = first.astype(np.uint64)
    pairs <<= 32
    pairs |= second
    return pairs


def _buckets(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A bucket for each pair of symbols; different pairs may share one."""
    hashes = first * np.uint32(0x9E3779B1)
    hashes ^= second * np.uint32(0x85EBCA77)
    hashes >>= np.uint32(32 - _BUCKETS)
    return hashes.astype(np.intp)


def _often(buckets: np.ndarray, least: int) -> np.ndarray:
    """Places that can hold a pair found ``least`` times or more.

    A bucket's count is never below its pairs', so only the pairs in full buckets need sorting
    and counting one by one.
    """
    return np.flatnonzero((np.bincount(buckets, minlength=1 << _BUCKETS) >= least)[buckets])


def _apart(pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent pairs where no symbol comes first in one and second in another.

    Their uses can't overlap, so all can be replaced at once. A pair of equal symbols overlaps
    only itself, if no other pair has its symbol.
    """
    side: dict[int, int] = {}
    taken = []
    for pair in pairs[np.argsort(-counts, kind="stable")].tolist():
        a, b = pair >> 32, pair & 0xFFFFFFFF
        if a == b and a not in side:
            side[a] = 2
            taken.append(pair)
        elif a != b and side.get(a, 0) == 0 and side.get(b, 1) == 1:
            side[a], side[b] = 0, 1
            taken.append(pair)
    return np.sort(np.array(taken, np.uint64))


def _every_other(places: np.ndarray, equal: np.ndarray) -> np.ndarray:
    """Which uses can be replaced: all, but of overlapping ``equal`` pairs every other one from the left."""
    follows = np.zeros(len(places), bool)
    follows[1:] = equal[1:] & equal[:-1] & (places[1:] == places[:-1] + 1)
    index = np.arange(len(places))
    return (index - np.maximum.accumulate(np.where(follows, 0, index))) % 2 == 0


def compress(ids: np.ndarray, vocabulary: int, min_uses: int = MIN_USES) -> Grammar:
    """The Re-Pair grammar of one shard's ids: pairs are replaced until none has ``min_uses`` uses.

    A pair never grows more frequent once both its symbols exist. So after the first pass,
    only pairs with a new symbol and those frequent before are counted.
    """
    symbols = ids.astype(np.uint32)
    rules, size = [np.empty((0, 2), np.int64)], vocabulary
    lengths = np.ones(vocabulary, np.int64)
    at = np.arange(len(symbols) - 1)
    while True:
        first, second = symbols[at], symbols[at + 1]
        buckets = _buckets(first, second)
        often = _often(buckets, min_uses)
        at, buckets, pairs = at[often], buckets[often], _pairs(first[often], second[often])
        found, counts = np.unique(pairs, return_counts=True)
        chosen = _apart(found[counts >= min_uses], counts[counts >= min_uses])
        if not len(chosen):
            break
        # A bucket leads to one chosen pair; others that share it wait for the next pass.
        own, one = np.unique(_buckets((chosen >> 32).astype(np.uint32), chosen.astype(np.uint32)), return_index=True)
        chosen = chosen[one]
        a, b = (chosen >> 32).astype(np.int64), (chosen & 0xFFFFFFFF).astype(np.int64)
        rule_of = np.zeros(1 << _BUCKETS, np.int32)
        rule_of[own] = np.arange(len(own))
        rule = rule_of[buckets]
        used = np.flatnonzero(chosen[rule] == pairs)
        replaced, rule = at[used], rule[used]
        apart = _every_other(replaced, (a == b)[rule])
        replaced = replaced[apart]
        symbols[replaced] = size + rule[apart]
        count_next = np.zeros(len(symbols), bool)
        count_next[at] = True
        count_next[replaced] = True
        count_next[np.maximum(replaced, 1) - 1] = True
        stays = np.ones(len(symbols), bool)
        stays[replaced + 1] = False
        symbols = symbols[stays]
        at = np.flatnonzero(count_next[stays][:-1])
        rules.append(np.column_stack([a, b]))
        lengths = np.concatenate([lengths, lengths[a] + lengths[b]])
        size += len(chosen)
    return Grammar(vocabulary, np.concatenate(rules), lengths[vocabulary:], symbols.astype(np.int64))


def _shard(grammar: Grammar, names: list[int | None], ends: np.ndarray) -> pa.RecordBatch:
    """One row of the table; symbols take the fewest bytes that hold them, little-endian."""
    width = "<u2" if grammar.vocabulary + len(grammar.rules) <= 1 << 16 else "<u4"
    parts = [grammar.rules.astype("<u4"), grammar.expansions.astype("<u4"), grammar.symbols.astype(width)]
    return pa.RecordBatch.from_arrays(
        [pa.array([grammar.vocabulary]), *[pa.array([x.tobytes()], pa.binary()) for x in parts],
         pa.array([names], pa.list_(pa.int64())), pa.array([ends.tolist()], pa.list_(pa.int64()))],
        [field.split()[0] for field in SHARDS.split(", ")])


def opened(row: dict) -> Grammar:
    """The grammar in a row of the shard table."""
    rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2).astype(np.int64)
    wide = row["vocabulary"] + len(rules) > 1 << 16
    return Grammar(row["vocabulary"], rules, np.frombuffer(row["expansions"], "<u4").astype(np.int64),
                   np.frombuffer(row["symbols"], "<u4" if wide else "<u2").astype(np.int64))


def write(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = END_ID,
          shard_ids: int = SHARD_IDS) -> None:
    """Write the ids of every whole text, each followed by ``end_id``, as shards in ``folder``.

    Null texts count as empty. Rows with a null doc_id come first; repeated ids are
    ordered by their text's hash.
    """
    path = tokenizer or tokenizer_path()

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(path)
        vocabulary = len(encoder.opens[" "])
        names, held, size = [], [], 0
        for part in parts:
            texts, ids_of = part.column(1).to_pylist(), part.column(0).to_pylist()
            for some in batches(texts):
                for name, ids in zip(ids_of[some], encoder.encode(texts[some]), strict=True):
                    names.append(name)
                    held.append(np.append(ids, end_id).astype(np.uint32))
                    size += len(held[-1])
                    if size >= shard_ids:
                        yield _shard(compress(np.concatenate(held), vocabulary), names,
                                     np.cumsum([len(x) for x in held]))
                        names, held, size = [], [], 0
        if held:
            yield _shard(compress(np.concatenate(held), vocabulary), names,
                         np.cumsum([len(x) for x in held]))

    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("tie"))
    (rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
     .select("doc_id", "text").transform(map_batches, run, SHARDS)
     # The number grows with the order of the shards.
     .withColumn("part", F.spark_partition_id()).withColumn("shard", F.monotonically_increasing_id())
     .write.parquet(folder))


def read(spark: SparkSession, folder: str) -> DataFrame:
    """A row for each document of the files: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it; the checksum is that of its ids as
    little-endian unsigned 32-bit integers.
    """
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for row in part.to_pylist():
                raw = opened(row).decode().astype("<u4")
                ends = np.array(row["doc_ends"], np.int64)
                begins = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(raw[a:b]) for a, b in zip(begins.tolist(), ends.tolist())]
                size = len(ends)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(size, row["part"], np.int32)), pa.array(np.full(size, row["shard"])),
                     pa.array(row["doc_ids"], pa.int64()), *map(pa.array, (begins, ends - begins)),
                     pa.array(sums, pa.int64())],
                    ["part", "shard", "doc_id", "inside", "n_tokens", "ids_crc32"])

    shards = spark.read.schema(f"{SHARDS}, part int, shard long").parquet(folder)
    docs = shards.transform(map_batches, run, "part int, shard long, doc_id long, inside long, n_tokens long, "
                                  "ids_crc32 long")
    # Two small running sums, over parts and over the shards of a part, give each shard its start.
    sizes = shards.select("part", "shard", F.element_at("doc_ends", -1).alias("ids"))
    earlier = (Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("ids").alias("ids")).select(
        "part", F.coalesce(F.sum("ids").over(Window.orderBy("part").rowsBetween(*earlier)),
                           F.lit(0)).alias("base"))
    within = Window.partitionBy("part").orderBy("shard").rowsBetween(*earlier)
    starts = (sizes.withColumn("before", F.coalesce(F.sum("ids").over(within), F.lit(0)))
              .join(parts, "part").select("shard", (F.col("base") + F.col("before")).alias("first")))
    return docs.join(starts, "shard").select("doc_id", (F.col("first") + F.col("inside")).alias("start"),
                                             "n_tokens", "ids_crc32")
