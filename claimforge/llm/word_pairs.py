"""How rare each text's word pairs are among all other texts.

Every pair of neighbouring words counts, in every whole text, so the table of pairs
grows with the corpus. It is never in one place: pairs are dealt by their hash to
parts, each part counts the texts that hold a pair, and sends back one sum for each
text. Words in a random order form pairs that hardly any other text has.

A text's rarity is minus the mean of log(n + 0.5) over its different pairs, where n is
the number of other texts with the pair. Up to a constant, that is the log perplexity of
its pairs in an additively smoothed model of the other texts. Copies of a text count as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.llm.tasks import map_batches
from claimforge.llm.tokens import batches

#: Characters whose pairs are packed together.
BATCH_CHARS = 4_000_000
#: Words whose pairs one part counts; with more words there are more parts, and longer hashes.
PART_WORDS = 1 << 26
#: Parts are at least two to this power.
MIN_BITS = 5
#: Up to so many copied texts are sent to all tasks; with more, Spark chooses the join.
FEW_COPIES = 2_000_000
#: Added to the number of other texts, so that a pair without any has a logarithm.
UNSEEN = 0.5

_PACKED = "part int, batch long, pairs binary, sizes binary, shares binary, digests binary"
_SUMS = "batch long, sums binary, sizes binary, digests binary"


def hashed_pairs(texts: list[str], bits: int) -> np.ndarray:
    """The different word pairs of each text, sorted: part (``bits``), text, 32 more bits of the pair's hash."""
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pa.array(texts, pa.large_string())))
    coded = lists.flatten().dictionary_encode()
    names = coded.dictionary.to_pylist()
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, names), np.uint64, len(names))[coded.indices.to_numpy()]
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(lists.offsets.to_numpy()))
    pairs = (words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])[text[1:] == text[:-1]]
    text = text[1:][text[1:] == text[:-1]]
    keys = pairs >> (64 - bits) << (64 - bits) | text << 32 | pairs << bits >> 32
    keys.sort()
    return keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys


def _pack(docs: DataFrame, bits: int) -> DataFrame:
    """The pairs of (digest, copies, text) rows, a row for each part and batch of texts."""
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch = TaskContext.get().partitionId() << 32
        for part in parts:
            texts = [text or "" for text in part.column(2).to_pylist()]
            digests, copies = part.column(0).to_numpy(), part.column(1).to_numpy()
            for some in batches(texts, BATCH_CHARS):
                keys = hashed_pairs(texts[some], bits)
                ends = np.searchsorted(keys, np.arange(1, 1 << bits, dtype=np.uint64) << (64 - bits))
                shares = (1 / copies[some]).astype("<f4").tobytes()
                rows = []
                for i, found in enumerate(np.split(keys, ends)):
                    text = (found << bits >> (32 + bits)).astype(np.int64)
                    sizes = np.bincount(text, minlength=some.stop - some.start)
                    rows.append((i, batch, found.astype("<u4").tobytes(), _planes(sizes), shares,
                                 None if i else digests[some].tobytes()))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(
                        zip(*rows), (pa.int32(), pa.int64(), *[pa.binary()] * 4), strict=True)],
                    [field.split()[0] for field in _PACKED.split(", ")])
                batch += 1

    return docs.select("digest", "copies", "text").transform(map_batches, run, _PACKED)


def _planes(numbers: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on, which compresses small numbers well."""
    return numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _numbers(planes: pa.Scalar) -> np.ndarray:
    return np.frombuffer(planes.as_buffer(), np.uint8).reshape(4, -1).T.copy().view("<u4")[:, 0]


def _count(table: pa.Table) -> pa.Table:
    """For one part, the sum of log(n + 0.5) over the pairs of each text."""
    pairs = [np.frombuffer(row.as_buffer(), "<u4") for row in table["pairs"]]
    sizes = [_numbers(row) for row in table["sizes"]]
    shares = [np.repeat(np.frombuffer(row.as_buffer(), "<f4"), n)
              for row, n in zip(table["shares"], sizes, strict=True)]
    known = np.concatenate(pairs)
    known.sort()
    starts = np.flatnonzero(np.append(True, known[1:] != known[:-1])) if len(known) else np.zeros(0, np.int64)
    texts = np.diff(starts, append=len(known)).astype(float)
    known = known[starts]
    for found, share in zip(pairs, shares, strict=True):
        copied = share < 1
        np.subtract.at(texts, np.searchsorted(known, found[copied]), 1 - share[copied].astype(float))
    logs = np.log(np.maximum(np.rint(texts) - 1, 0) + UNSEEN)
    sums = [np.bincount(np.repeat(np.arange(len(n)), n), logs[np.searchsorted(known, found)], len(n))
            .astype("<f4").tobytes() for found, n in zip(pairs, sizes, strict=True)]
    return pa.table({"batch": table["batch"], "sums": pa.array(sums, pa.binary()),
                     "sizes": table["sizes"], "digests": table["digests"]})


def _rate(table: pa.Table) -> pa.Table:
    """The rarity of each text of one batch, from the sums of all parts."""
    sums = sum(np.frombuffer(row.as_buffer(), "<f4").astype(float) for row in table["sums"])
    sizes = sum(_numbers(row).astype(np.int64) for row in table["sizes"])
    digests = np.frombuffer(table["digests"].drop_null()[0].as_buffer(), np.int64)
    some = sizes > 0
    return pa.table({"digest": digests[some], "pair_rarity": -sums[some] / sizes[some]})


def rarity(docs: DataFrame, scores: DataFrame) -> DataFrame:
    """(digest, pair_rarity) of each different text with two words or more.

    ``docs`` has a digest and a text, ``scores`` the digest and number of words of the same rows.
    """
    words = scores.agg(F.sum("n_words")).first()[0] or 0
    bits = max(MIN_BITS, (words // PART_WORDS).bit_length())
    copied = scores.groupBy("digest").agg(F.count("*").alias("copies")).where("copies > 1")
    if copied.count() <= FEW_COPIES:
        copied = F.broadcast(copied)
    counted = docs.join(copied, "digest", "left").withColumn("copies", F.coalesce("copies", F.lit(1)))
    return (_pack(counted, bits).groupBy("part").applyInArrow(_count, _SUMS)
            .groupBy("batch").applyInArrow(_rate, "digest long, pair_rarity double")
            .dropDuplicates(["digest"]))
