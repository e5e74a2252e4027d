"""Compressing vectors to short codes, one for each of their parts.

Vectors are cut into parts, and every part position has a codebook; a part's code is the
nearest entry. Codebooks start as the parts of the first vectors and move to the mean of
their parts in a few rounds. All values are whole numbers, so results don't depend on how
rows are spread over tasks.

Finding the nearest entry uses fixed pivots. A part's distances to them are computed once
and stored with the vector. In each round, the distances from the pivots to the entries are
new, and by the triangle inequality the difference of the two bounds a part's distance to
an entry from below. The entry with the smallest bound is evaluated first, then only those
whose bound does not exceed its distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimforge.llm.tasks import map_batches
from claimforge.session import run_dir

PARTS = 16
ENTRIES = 64
ROUNDS = 2
PIVOTS = 4
#: Components become whole numbers after multiplication with this.
SCALE = 256
#: Larger components are an error: squared distances would not fit 64 bits.
MOST = 1 << 20
#: Rows compared at a time.
MOST_ROWS = 4096


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    apart = a - b
    return np.einsum("...i,...i->...", apart, apart)


def choose_pivots(book: np.ndarray, count: int) -> np.ndarray:
    """Entries far from each other: each has the largest summed distance to those before it."""
    chosen, summed = [0], np.zeros(len(book))
    while len(chosen) < min(count, len(book)):
        summed += np.sqrt(squared(book, book[chosen[-1]]))
        summed[chosen] = -1
        chosen.append(int(summed.argmax()))
    return book[chosen]


def nearest(parts: np.ndarray, to_pivots: np.ndarray, pivots: np.ndarray,
            book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each part's nearest entry (the lower index of equals) and its squared distance.

    ``to_pivots`` has the squared distances of the parts to the pivots.
    """
    near = np.sqrt(to_pivots).astype(np.float32)
    of_entries = np.sqrt(squared(book, pivots[:, None])).astype(np.float32)
    bounds = np.zeros((len(parts), len(book)), np.float32)
    for mine, theirs in zip(near.T, of_entries, strict=True):
        np.maximum(bounds, np.abs(mine[:, None] - theirs), out=bounds)
    rows = np.arange(len(parts))
    best = squared(parts, book[bounds.argmin(axis=1)])
    # Rounding of the roots must not exclude an equally near entry.
    most = np.sqrt(best) + 1e-6 * (1 + near.max(axis=1) + of_entries.max())
    at = np.flatnonzero(bounds <= most.astype(np.float32)[:, None])
    row, entry = np.divmod(at, len(book))
    distances = np.full(bounds.shape, np.iinfo(np.int64).max)
    distances.ravel()[at] = squared(parts.take(row, axis=0), book.take(entry, axis=0))
    codes = distances.argmin(axis=1)
    return codes, distances[rows, codes]


def _whole(vector: Column) -> Column:
    """Components as whole numbers; null if the vector or a component is null or not finite."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is the largest
    return F.when(usable, F.transform(vector, lambda x: F.when(
        F.abs(x) < MOST, F.floor(x.cast("double") * SCALE).cast("int")).otherwise(
        F.raise_error(F.lit(f"vector component of {MOST} or more")).cast("int"))))


def _tables(batch: pa.RecordBatch, parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Stretches of a batch with their parts and squared pivot distances: rows by parts by values."""
    for begin in range(0, len(batch), MOST_ROWS):
        some = batch.slice(begin, MOST_ROWS)
        yield some, *[some.column(name).flatten().to_numpy().astype(np.int64).reshape(len(some), parts, -1)
                      for name in ("whole", "to_pivots")]


def encode(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
           rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors(vec_id, embedding, label)``, and the codebooks (parts by entries by values).

    Codes: ``vec_id``, ``label``, ``codes`` (an entry's index for each part) and ``error``, the
    squared distances to those entries, summed. Vectors that are null or hold a null or
    non-finite component have no row. Shorter vectors count as filled up with zeros, to the
    longest one's length or the next multiple of ``parts``. Codebooks start from the smallest
    ids (null last; of equal ids, the smaller vector), fewer if there are fewer vectors. An
    entry without parts stays as it is. Repeated rows count once each, other columns are
    ignored. Only codebooks and their sums pass through Spark's driver.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "vector-codes")
    usable = vectors.select("vec_id", "label", _whole(F.col("embedding")).alias("whole")).dropna(subset=["whole"])
    width = -(-(usable.agg(F.max(F.size("whole"))).first()[0] or 0) // parts) * parts
    usable = usable.withColumn("whole", F.concat("whole", F.array_repeat(F.lit(0), F.lit(width) - F.size("whole"))))
    start = usable.orderBy(F.asc_nulls_last("vec_id"), "whole").limit(entries).select("whole").collect()
    books = np.array([row["whole"] for row in start], np.int64).reshape(len(start), parts, -1 if start else 0)
    books = books.transpose(1, 0, 2).copy()
    result = f"vec_id {dict(vectors.dtypes)['vec_id']}, label {dict(vectors.dtypes)['label']}"
    if not start:
        return spark.createDataFrame([], f"{result}, codes array<int>, error long"), books
    pivots = np.stack([choose_pivots(book, PIVOTS) for book in books])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = batch.column("whole").flatten().to_numpy().astype(np.int64).reshape(len(batch), parts, 1, -1)
            far = np.concatenate([squared(whole[i:i + MOST_ROWS], pivots) for i in range(0, len(batch), MOST_ROWS)]
                                 or [np.zeros((0, parts, pivots.shape[1]), np.int64)])
            each = parts * pivots.shape[1]
            yield batch.append_column("to_pivots", pa.ListArray.from_arrays(
                pa.array(np.arange(len(batch) + 1) * each, pa.int32()), far.ravel()))

    stored = f"{result}, whole array<int>, to_pivots array<long>"
    map_batches(usable, measure, stored).write.parquet(f"{folder}/measured")
    measured = spark.read.schema(stored).parquet(f"{folder}/measured")

    def assign(whole: np.ndarray, to_pivots: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = [nearest(whole[:, i], to_pivots[:, i], pivots[i], books[i]) for i in range(parts)]
        return np.stack([codes for codes, _ in found], axis=1), sum(error for _, error in found)

    for _ in range(rounds):
        def add_up(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)  # the last value counts parts
            for batch in batches:
                for _, whole, to_pivots in _tables(batch, parts):
                    codes, _ = assign(whole, to_pivots, books)
                    counted = np.concatenate([whole, np.ones((*whole.shape[:2], 1), np.int64)], axis=2)
                    np.add.at(sums, (np.arange(parts), codes), counted)
            place = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(sums.ravel()[place])], ["place", "total"])

        sums = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for place, total in (map_batches(measured, add_up, "place long, total long")
                             .groupBy("place").agg(F.sum("total")).collect()):
            sums.ravel()[place] = total
        counts = sums[..., -1:]
        books = np.where(counts > 0, sums[..., :-1] // np.maximum(counts, 1), books)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some, whole, to_pivots in _tables(batch, parts):
                codes, error = assign(whole, to_pivots, books)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1) * parts, pa.int32()),
                                                 pa.array(codes.ravel(), pa.int32()))
                yield pa.RecordBatch.from_arrays([some.column("vec_id"), some.column("label"), lists, pa.array(error)],
                                                 ["vec_id", "label", "codes", "error"])

    coded = f"{result}, codes array<int>, error long"
    map_batches(measured, finish, coded).write.parquet(f"{folder}/coded")
    return spark.read.schema(coded).parquet(f"{folder}/coded"), books
