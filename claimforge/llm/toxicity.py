"""Toxicity scores from a linear classifier over character n-grams.

Texts are folded to lower case with blanks for everything but letters and digits. Their
seven-byte n-grams, present or not, are the features, hashed to a fixed table. Spark
counts in how many toxic and other texts of all labelled rows each feature occurs. The
naive Bayes log ratio of these counts scales the feature. A logistic regression over the
scaled features, fitted on a bounded sample of the labelled rows, gives the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimforge.llm.tasks import map_batches
from claimforge.llm.tokens import batches
from claimforge.session import run_dir
from claimforge.sources.tables import bounded_broadcast

NGRAM = 7
TABLE_BITS = 20
#: Standard errors a feature's log ratio must be away from zero.
LEAST_ERRORS = 3.0
#: Labelled documents that the regression is fitted on, at most. Log ratios count all of them.
MOST_ROWS = 30_000
#: Features of all these documents together, at most: 36 bytes each while fitting.
MOST_ENTRIES = 5_000_000
#: Labels sent to all tasks (about 50 bytes each); with more, documents are shuffled to them.
BROADCAST_LABELS = 2_000_000
STEPS, PENALTY = 200, 1e-4

_FOLD = np.full(256, 0x20, np.uint64)
_FOLD[ord("0"):ord("9") + 1] = np.arange(ord("0"), ord("9") + 1)
_FOLD[ord("a"):ord("z") + 1] = _FOLD[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[0x80:] = np.arange(0x80, 0x100)


def features(text: str | None) -> np.ndarray:
    """Table place of the n-gram beginning at each byte of a text with a blank on either side."""
    data = _FOLD[np.frombuffer(f" {text or ''} ".encode(), np.uint8)]
    size = len(data) - NGRAM + 1
    if size < 1:
        return np.empty(0, np.int64)
    packed = data[:size].copy()
    for i in range(1, NGRAM):
        packed <<= np.uint64(8)
        packed |= data[i:i + size]
    return (packed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


@dataclass
class Classifier:
    weights: np.ndarray  # of every place in the table, 0 for features left out
    bias: float

    def score(self, text: str | None) -> float:
        """Probability that a text is toxic."""
        found = features(text)
        total = self.weights[np.unique(found[self.weights[found] != 0])].sum()
        return float(1 / (1 + np.exp(-np.clip(self.bias + total, -30, 30))))


def count_features(labelled: DataFrame) -> DataFrame:
    """(feature, toxic, other): labelled texts of either kind that hold each feature."""
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts, labels = part.column(0).to_pylist(), part.column(1).to_numpy()
            for some in batches(texts):
                counts = np.zeros((2, 1 << TABLE_BITS), np.int64)
                for text, label in zip(texts[some], labels[some].tolist(), strict=True):
                    counts[label][np.unique(features(text))] += 1
                found = np.flatnonzero(counts.any(0))
                yield pa.RecordBatch.from_arrays(
                    list(map(pa.array, (found, counts[1][found], counts[0][found]))),
                    ["feature", "toxic", "other"])

    return (labelled.select("text", "label").transform(map_batches, run, "feature long, toxic long, other long")
            .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, label, place) of every labelled document; ``labels`` has (doc_id, label).

    ``place`` is a hash of the id, by which a sample can be drawn. Labels other than 0 and 1
    and labels without a document are left out.
    """
    known = labels.where("label in (0, 1)").select("doc_id", "label")
    return docs.select("doc_id", "text").join(bounded_broadcast(known, BROADCAST_LABELS), "doc_id").select(
        "text", "label", F.xxhash64("doc_id").alias("place"))


def _regression(row: np.ndarray, column: np.ndarray, value: np.ndarray, labels: np.ndarray,
                size: int) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic regression over sparse rows; ``row`` ascends."""
    value = value.astype(np.float32)
    filled, starts = np.unique(row, return_index=True)
    order = np.argsort(column, kind="stable")  # the same entries column by column
    used, tops = np.unique(column[order], return_index=True)
    row_of, value_of = row[order].astype(np.int32), value[order]
    slope = np.zeros(size + 1)
    w = np.zeros(size + 1)  # the bias is last
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):  # Adam
        z = np.full(len(labels), w[-1])
        if len(row):
            z[filled] += np.add.reduceat(value * w.astype(np.float32)[column], starts)
        error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels
        if len(row):
            slope[used] = np.add.reduceat(value_of * error.astype(np.float32)[row_of], tops) / len(labels)
            slope[used] += PENALTY * w[used]
        slope[-1] = error.mean()
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        w -= 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return w[:-1], float(w[-1])


def _sample(labelled: DataFrame, number: np.ndarray, most_rows: int, most_entries: int) -> pa.Table:
    """(held, label): numbered features of the documents with the smallest places, within both bounds."""
    spark = labelled.sparkSession
    first = labelled.select("place").distinct().orderBy("place").limit(most_rows)
    last = first.agg(F.max("place")).first()[0]

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            found = [np.unique(number[features(text)]) for text in part.column(0).to_pylist()]
            held = pa.array([x[x >= 0] for x in found], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([held, *part.columns[1:]], ["held", "label", "place"])

    folder = run_dir(spark, "toxicity")
    (labelled.where(F.col("place") <= last).select("text", "label", "place")
     .transform(map_batches, run, "held array<int>, label int, place long")
     .dropDuplicates(["place", "label"]).write.parquet(folder))  # a repeated row says nothing new
    rows = spark.read.parquet(folder)
    # At most two labels for each of most_rows places, so one task can add them up.
    so_far = F.sum(F.size("held")).over(Window.orderBy("place"))
    last = rows.select("place", so_far.alias("entries")).where(F.col("entries") <= most_entries).agg(
        F.max("place")).first()[0]
    return rows.where(F.col("place") <= last).orderBy("place", "label").select("held", "label").toArrow()


def train(labelled: DataFrame, most_rows: int = MOST_ROWS, most_entries: int = MOST_ENTRIES) -> Classifier:
    """Fit on ``labelled`` (text, label 0 or 1, place), as ``labelled_texts`` returns it.

    Rows with another or no label are left out. Log ratios come from all rows, the
    regression's weights from at most ``most_rows`` documents with ``most_entries`` features
    in all. Without rows of both kinds, every text scores the share of toxic rows (one half
    if there are none).
    """
    if most_rows < 1 or most_entries < 1 << TABLE_BITS:
        raise ValueError("the sample must have room for one text")
    labelled = labelled.where("label in (0, 1)").withColumn("label", F.col("label").cast("int"))
    total = labelled.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    rows, toxic = int(total[0]), int(total[1])
    weights = np.zeros(1 << TABLE_BITS)
    if not 0 < toxic < rows:
        share = (toxic + 1) / (rows + 2)
        return Classifier(weights, float(np.log(share / (1 - share))))
    p, q = F.col("toxic") + 1, F.col("other") + 1
    ratio = F.log(p / (toxic + 2)) - F.log(q / (rows - toxic + 2))
    errors = F.abs(ratio) / F.sqrt(1 / p + 1 / q)
    chosen = (count_features(labelled).where(errors >= LEAST_ERRORS)  # at most the table's size
              .select("feature", ratio.alias("ratio")).toArrow().sort_by("feature"))
    places, ratios = chosen["feature"].to_numpy(), chosen["ratio"].to_numpy()
    number = np.full(1 << TABLE_BITS, -1, np.int32)
    number[places] = np.arange(len(places))

    sample = _sample(labelled, number, most_rows, most_entries)
    held = sample["held"].combine_chunks()
    row = np.repeat(np.arange(len(sample)), pc.list_value_length(held).to_numpy())
    column = held.flatten().to_numpy()
    learned, bias = _regression(row, column, ratios[column], sample["label"].to_numpy(), len(places))
    weights[places] = learned * ratios
    return Classifier(weights.astype(np.float32), bias)


def score(docs: DataFrame, classifier: Classifier) -> DataFrame:
    """(doc_id, score) of every whole text; null texts score like empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(classifier))  # 4 MB, whatever the corpus

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Classifier(**shared.value)
        for part in parts:
            scores = [held.score(text) for text in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores, pa.float64())],
                                             ["doc_id", "score"])

    return docs.select("doc_id", "text").transform(map_batches, run, "doc_id long, score double")
