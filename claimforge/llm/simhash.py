"""SimHash near-duplicates by an inverted index over fingerprint bytes.

Two 64-bit fingerprints that differ in at most four bits agree in at least four of
their eight bytes. The index lists fingerprints by shared positional bytes. As a
single byte says little, lists are kept for sets of three positions, chosen so that
any four positions contain one of them: 20 lists a fingerprint find every pair
with four bytes in common. Within a list, the agreeing bytes of each pair are
tallied, pairs with too few are dropped, and the rest are verified bit by bit.

Equal fingerprints are one entry of the index, and a list reports only as many links
as it takes to connect its members, so groups of copies never turn into all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimforge.operators.components import components
from claimforge.llm.tasks import map_batches
from claimforge.session import run_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
BYTES = 8
SEED = 42
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles: the bits set in more than half their hashes."""
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[shingle_words - 1:] if len(words) >= shingle_words else ends[-1:]
    pieces = [joined[a:b] for a, b in zip(starts.tolist(), last.tolist())]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, pieces, repeat(SEED)), np.uint64, len(pieces))
    ones = np.zeros(64, np.int64)
    for begin in range(0, len(hashes), 1 << 16):
        some = hashes[begin:begin + (1 << 16)].astype("<u8")
        bits = np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, digest, bits): the fingerprint of every whole text as a signed 64-bit integer.

    ``digest`` tells apart texts with the same id.
    """
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            bits = [fingerprint(text, shingle_words) for text in part.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:2], pa.array(np.array(bits, np.uint64).view(np.int64))],
                ["doc_id", "digest", "bits"])

    return (docs.select("doc_id", F.xxhash64("doc_id", "text").alias("digest"), "text")
            .transform(map_batches, run, "doc_id long, digest long, bits long"))


def index_positions() -> list[tuple[int, int, int]]:
    """The 20 sets of three byte positions, one of which lies in any four positions.

    The positions form a ring of three groups. A set is a whole group, or two of a
    group and one of the next.
    """
    groups = [range(0, 3), range(3, 6), range(6, BYTES)]
    sets = [tuple(group) for group in groups if len(group) == 3]
    for i, group in enumerate(groups):
        sets += [(a, b, c) for a, b in combinations(group, 2) for c in groups[(i + 1) % 3]]
    return sets


def _entry(positions: tuple[int, ...]) -> Column:
    """List key: which positions, and the fingerprint's bytes there."""
    mask = sum(0xFF << 8 * i for i in positions)
    signed = mask - (1 << 64) if mask >> 63 else mask
    return F.struct(F.lit(sum(1 << i for i in positions)).alias("positions"),
                    F.col("bits").bitwiseAND(F.lit(signed)).alias("bytes"))


def connect(bits: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the distinct fingerprints of one list, one less than each group has.

    A member's partners leave the list of those still to be found, so a dense group
    costs little more than one pass.
    """
    left, ours, theirs = bits, [], []
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            one = queue.pop()
            differ = left ^ one
            common = (differ.view(np.uint8).reshape(-1, BYTES) == 0).sum(1)
            close = np.flatnonzero(common >= BYTES - max_bits)
            close = close[np.bitwise_count(differ[close]) <= max_bits]
            if len(close):
                found = left[close]
                ours.append(np.full(len(found), one))
                theirs.append(found)
                queue.extend(found)
                left = np.delete(left, close)
    none = np.empty(0, np.uint64)
    return np.concatenate([none, *ours]), np.concatenate([none, *theirs])


def links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b): links between fingerprints at most ``max_bits`` (up to 4) apart.

    ``distinct`` has one row for each fingerprint in ``bits``. Enough links are returned to
    connect all that are reachable from each other.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the index finds pairs that differ in 0 to 4 bits")

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept_keys, kept_bits = np.empty((0, 2), np.int64), np.empty(0, np.uint64)

        def found(keys: np.ndarray, bits: np.ndarray) -> pa.RecordBatch:
            new = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
            starts = np.concatenate([[0], new])
            ends = np.concatenate([new, [len(bits)]])
            pairs = [connect(bits[a:b], max_bits) for a, b in
                     zip(starts.tolist(), ends.tolist()) if b - a > 1]
            both = [np.concatenate([np.empty(0, np.uint64), *side]).view(np.int64)
                    for side in (zip(*pairs) if pairs else ((), ()))]
            return pa.RecordBatch.from_arrays(list(map(pa.array, both)), ["a", "b"])

        for part in parts:
            keys = np.column_stack([part.column(i).to_numpy() for i in range(2)]).astype(np.int64)
            keys = np.concatenate([kept_keys, keys])
            bits = np.concatenate([kept_bits, part.column(2).to_numpy().view(np.uint64)])
            # The last list may go on in the next batch.
            cut = len(keys) - int((keys[::-1] != keys[-1]).any(1).argmax()) \
                if len(keys) and (keys != keys[-1]).any() else 0
            if cut:
                yield found(keys[:cut], bits[:cut])
            kept_keys, kept_bits = keys[cut:], bits[cut:]
        if len(kept_bits):
            yield found(kept_keys, kept_bits)

    entries = distinct.select("bits", F.explode(F.array(*map(_entry, index_positions()))).alias("e"))
    return (entries.select("e.positions", "e.bytes", "bits")
            .repartition("positions", "bytes").sortWithinPartitions("positions", "bytes", "bits")
            .transform(map_batches, run, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, digest, bits, component_id, first): documents in components of close fingerprints.

    ``component_id`` is the smallest doc_id reachable, ``first`` marks its row. Null texts and
    texts without words have fingerprint zero, which links like any other. Repeated rows
    return a row each. A null doc_id is larger than any other, and a component's id only
    if it has no other. Only ``doc_id`` and ``text`` are read, so other columns can't clash.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "simhash")
    prints = fingerprints(docs, shingle_words)
    prints.write.parquet(folder)
    prints = spark.read.schema(prints.schema).parquet(folder)
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
    distinct = prints.groupBy("bits").agg(F.min(name).alias("least"))
    roots = components(links(distinct.select("bits"), max_bits))
    labelled = distinct.join(roots, distinct["bits"] == roots["node"], "left").select(
        "bits", "least", F.coalesce("root", "bits").alias("root"))
    smallest = labelled.groupBy("root").agg(F.min("least").alias("smallest"))
    return (prints.join(labelled.join(smallest, "root").select("bits", "smallest"), "bits")
            .select("doc_id", "digest", "bits", F.col("smallest.doc_id").alias("component_id"),
                    (F.col("doc_id").eqNullSafe(F.col("smallest.doc_id"))
                     & (F.col("digest") == F.col("smallest.digest"))).alias("first")))


def representatives(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest id of each component, with all its columns.

    Rows that repeat its id and text stay with it.
    """
    stays = near_duplicates(docs, shingle_words, max_bits).where("first").select(
        F.col("doc_id").alias("kept_id"), F.col("digest").alias("kept_digest"))
    same = (docs["doc_id"].eqNullSafe(F.col("kept_id"))
            & (F.xxhash64(docs["doc_id"], docs["text"]) == F.col("kept_digest")))
    return docs.join(stays, same, "left_semi")
