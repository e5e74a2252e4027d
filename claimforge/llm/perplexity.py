"""Document quality: counting rules, spelling and word order, judged per language.

Word order is judged by the pairs of neighbouring words of every text, looked up among
those of all other texts (``word_pairs``). That table grows with the corpus and stays
in partitions.

Spelling is judged by an interpolated modified Kneser-Ney model over the symbols
of the text's UTF-8 bytes, folded to 64 classes. Spark counts the n-grams of every
whole text. With four symbols of six bits, an n-gram is its own collision-free
24-bit hash, so the model can't exceed 64**4 entries however large the corpus is,
and may be broadcast. It is stored as sorted hash arrays with their log
probabilities and is searched by bisection.

A document is rejected when its log perplexity per symbol lies outside its
language's band: the median plus or minus ``width`` scaled median deviations, both
over distinct texts. A language with few texts takes the mean deviation of the
others, and without any others keeps all. Text above the band is gibberish to the
model; text below it repeats itself. A document is also rejected when its word pairs
are rarer than its language's median by more than ``order_width`` such deviations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.llm import word_pairs
from claimforge.llm.tasks import map_batches
from claimforge.llm.tokens import batches
from claimforge.session import run_dir

ORDER = 4
BITS = 6
#: Scaled median deviations on either side of a language's median that are kept.
BAND_WIDTH = 8.0
#: The same for the rarity of word pairs, above the median only.
ORDER_WIDTH = 5.0
#: A language with fewer distinct texts takes the deviation of the others.
FEW_TEXTS = 20
#: Characters scored at a time; the arrays of one batch take about 30 bytes each.
BATCH_CHARS = 4_000_000
#: Characters that count as symbols in the counting rules.
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

SCORES = ("doc_id long, lang string, digest long, n_words long, word_chars long, n_symbols long, "
          "n_dup_lines long, n_repeat_words long, log_perplexity double")


def _classes() -> np.ndarray:
    """The class (0 to 63) of each byte value."""
    table = np.full(256, 32)                            # other ASCII characters
    table[ord("a"):ord("z") + 1] = np.arange(26)
    table[ord("A"):ord("Z") + 1] = 26
    table[ord("0"):ord("9") + 1] = 27
    for i, mark in enumerate(" \n.,"):
        table[ord(mark)] = 28 + i
    table[list(SYMBOLS)] = 33
    table[0x80:0xC0] = 34 + np.arange(64) * 24 // 64    # continuation bytes
    table[0xC0:] = 58 + np.minimum(np.arange(64) // 8, 5)  # first bytes of a character
    return table.astype(np.int32)


CLASSES = _classes()
_LINE_START = np.full(ORDER - 1, CLASSES[ord("\n")], np.int32)


def ngrams(text: bytes) -> np.ndarray:
    """Hashes of the n-gram ending at each byte; before the text stand line feeds."""
    symbols = np.concatenate([_LINE_START, CLASSES[np.frombuffer(text, np.uint8)]])
    size = len(text)
    out = symbols[:size].copy()
    for i in range(1, ORDER):
        out <<= BITS
        out |= symbols[i:i + size]
    return out


def count_ngrams(docs: DataFrame) -> DataFrame:
    """(ngram, n) over all whole texts of ``docs``; null texts count nothing."""
    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = part.column(0).to_pylist()
            for some in batches(texts, BATCH_CHARS):
                # The texts lie end to end; a line feed before each gives it its own start.
                joined = "\n\n\n".join(text or "" for text in texts[some]).encode()
                found, n = np.unique(ngrams(joined), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["ngram", "n"])

    return (docs.select("text").transform(map_batches, count, "ngram int, n long")
            .groupBy("ngram").agg(F.sum("n").alias("n")))


@dataclass
class KneserNey:
    """Sorted hash arrays by order (index 0: single symbols)."""

    grams: list[np.ndarray]
    log_p: list[np.ndarray]
    contexts: list[np.ndarray]
    log_backoff: list[np.ndarray]

    def score(self, grams: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Log probability of each n-gram's last symbol given those before it."""
        if order == 0:
            return np.full(len(grams), -BITS * np.log(2), np.float32)
        known = self.grams[order - 1]
        if not len(known):
            return self.score(grams, 0)
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        out = self.log_p[order - 1][at]
        new = np.flatnonzero(known[at] != grams)
        if len(new):
            shorter = grams[new] & ((1 << BITS * (order - 1)) - 1)
            out[new] = self.score(shorter, order - 1)
            contexts, context = self.contexts[order - 1], grams[new] >> BITS
            at = np.minimum(np.searchsorted(contexts, context), len(contexts) - 1)
            seen = contexts[at] == context
            out[new[seen]] += self.log_backoff[order - 1][at[seen]]
        return out


def _discounts(counts: np.ndarray) -> np.ndarray:
    """Discounts for counts 0 to 3 and more, from the numbers of counts of 1 to 4."""
    n = np.bincount(np.minimum(counts, 5), minlength=6)[1:5].astype(float)
    if not n.all():  # too few n-grams for the estimate
        return np.array([0, 0.5, 0.5, 0.5])
    y = n[0] / (n[0] + 2 * n[1])
    k = np.arange(1, 4)
    return np.concatenate([[0], np.clip(k - (k + 1) * y * n[1:] / n[:-1], 0.05, k - 0.05)])


def kneser_ney(ngram: np.ndarray, count: np.ndarray) -> KneserNey:
    """The model of the counted n-grams of the highest order."""
    levels = [(ngram[order := np.argsort(ngram)], count[order])]
    for k in range(ORDER - 1, 0, -1):  # shorter ones count the symbols seen before them
        levels.append(np.unique(levels[-1][0] & ((1 << BITS * k) - 1), return_counts=True))
    model = KneserNey([], [], [], [])
    for grams, n in reversed(levels):
        discounts = _discounts(n)[np.minimum(n, 3)]
        contexts, group = np.unique(grams >> BITS, return_inverse=True)
        total = np.bincount(group, n, len(contexts))
        backoff = np.bincount(group, discounts, len(contexts)) / total if len(grams) else total
        shorter = grams & ((1 << BITS * len(model.grams)) - 1)
        lower = np.exp(model.score(shorter, len(model.grams)).astype(float))
        p = (n - discounts) / total[group] + backoff[group] * lower
        for held, values in zip((model.grams, model.log_p, model.contexts, model.log_backoff),
                                (grams, np.log(p).astype(np.float32), contexts,
                                 np.log(backoff).astype(np.float32)), strict=True):
            held.append(values)
    return model


def train(docs: DataFrame) -> KneserNey:
    """Count all of ``docs`` in Spark; at most 64**4 counts reach the driver."""
    counts = count_ngrams(docs).toArrow()
    return kneser_ney(counts["ngram"].to_numpy(), counts["n"].to_numpy())


def repeated_words(words: np.ndarray, vocabulary: int) -> int:
    """Words lying in a window of three that occurs again in the same text."""
    if len(words) < 4:
        return 0
    pairs = words[:-1] * np.int64(vocabulary) + words[1:]
    if vocabulary >= 1 << 21:  # three words of a huge vocabulary exceed 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * np.int64(vocabulary) + words[2:]
    ordered = np.sort(windows)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(again):
        return 0
    starts = np.flatnonzero(np.isin(windows, again))
    return len(np.unique(starts[:, None] + np.arange(3)))


_BLANK = np.zeros(256, bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS)] = True


def _measures(texts: list[str], model: KneserNey) -> list[np.ndarray]:
    """The columns of ``SCORES`` from ``n_words`` on, for texts of one batch."""
    lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pa.array(texts, pa.large_string())))
    coded = lists.flatten().dictionary_encode()
    words, vocabulary = coded.indices.to_numpy().astype(np.int64), len(coded.dictionary)
    ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    out = np.zeros((5, len(texts)), np.int64)
    perplexity = np.full(len(texts), np.nan)
    for i, text in enumerate(texts):
        raw = text.encode()
        data = np.frombuffer(raw, np.uint8)
        chars = len(text) - np.count_nonzero(_BLANK[data])
        if chars:
            lines = [line for line in raw.split(b"\n") if line.strip()]
            out[:, i] = (ends[i + 1] - ends[i], chars, np.count_nonzero(_SYMBOL[data]),
                         len(lines) - len(set(lines)),
                         repeated_words(words[ends[i]:ends[i + 1]], vocabulary))
        if raw:
            perplexity[i] = -model.score(ngrams(raw)).mean(dtype=float)
    return [*out, perplexity]


def score(docs: DataFrame, model: KneserNey) -> DataFrame:
    """Counting measures and log perplexity of each document (columns of ``SCORES``)."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = KneserNey(**shared.value)
        for part in parts:
            texts = [text or "" for text in part.column(3).to_pylist()]
            for some in batches(texts, BATCH_CHARS):
                measures = _measures(texts[some], held)
                size = some.stop - some.start
                yield pa.RecordBatch.from_arrays(
                    [*(column.slice(some.start, size) for column in part.columns[:3]), *map(pa.array, measures[:-1]),
                     pa.array(measures[-1], from_pandas=True)],
                    [field.split()[0] for field in SCORES.split(", ")])

    return (docs.select("doc_id", F.col("lang").cast("string").alias("lang"), _digest(docs), "text")
            .transform(map_batches, run, SCORES))


def _digest(docs: DataFrame) -> Column:
    return F.xxhash64(docs["text"]).alias("digest")


def _bands(good: DataFrame, measure: str, width: float) -> DataFrame:
    """(band_lang, lower, upper) of a measure: each language's median and ``width`` deviations around it."""
    good = good.where(F.col(measure).isNotNull())
    middle = good.groupBy("lang").agg(F.percentile_approx(measure, 0.5).alias("middle"))
    same = F.col("good.lang").eqNullSafe(F.col("middle.lang"))
    spread = (good.alias("good").join(middle.alias("middle"), same)
              .groupBy("middle.lang", "middle.middle")
              .agg(F.percentile_approx(F.abs(F.col(measure) - F.col("middle")), 0.5)
                   .alias("own"), F.count("*").alias("texts")))
    enough = F.col("texts") >= FEW_TEXTS
    common = spread.where(enough).agg((F.sum(F.col("own") * F.col("texts")) / F.sum("texts")).alias("common"))
    spread = spread.crossJoin(common).withColumn(
        "spread", F.when(enough, F.col("own")).otherwise(F.coalesce("common", F.lit(float("inf")))))
    reach = width * 1.4826 * F.greatest("spread", F.lit(0.005))
    return spread.select(F.col("lang").alias("band_lang"), (F.col("middle") - reach).alias("lower"),
                         (F.col("middle") + reach).alias("upper"))


def judge(spark: SparkSession, docs: DataFrame, width: float = BAND_WIDTH, min_words: int = MIN_WORDS,
          max_repeat_percent: int = MAX_REPEAT_PERCENT, order_width: float = ORDER_WIDTH) -> DataFrame:
    """Verdict on each document: measures, its language's bands, base_failed and kept.

    Null texts count as empty; documents without words fail the base rules. Null
    languages form a language of their own. Repeated rows get a verdict each. Only
    ``doc_id``, ``lang`` and ``text`` are read, so other columns can't clash.
    """
    folder = run_dir(spark, "perplexity")
    score(docs, train(docs)).write.parquet(f"{folder}/scores")
    scores = spark.read.schema(SCORES).parquet(f"{folder}/scores")
    word_pairs.rarity(docs.select(_digest(docs), "text"), scores).write.parquet(f"{folder}/pairs")
    rarity = spark.read.schema("digest long, pair_rarity double").parquet(f"{folder}/pairs")
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    scores = scores.withColumn("base_failed", failed).join(rarity, "digest", "left")
    # A text counts once, however many copies of it there are: copies have no spread.
    good = scores.where(~F.col("base_failed")).dropDuplicates(["lang", "digest"])
    bands = _bands(good, "log_perplexity", width)
    rarest = _bands(good, "pair_rarity", order_width).select(
        F.col("band_lang").alias("order_lang"), F.col("upper").alias("rarest"))
    inside = (F.col("log_perplexity").between(F.col("lower"), F.col("upper"))
              & (F.coalesce("pair_rarity", "rarest") <= F.col("rarest")))
    return (scores.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
            .join(rarest, F.col("lang").eqNullSafe(F.col("order_lang")), "left")
            .drop("band_lang", "order_lang")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False))))


def passing(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """The documents that ``judge`` keeps, with all their columns."""
    kept = judge(spark, docs, **options).where("kept").select(
        F.col("doc_id").alias("kept_id"), F.col("lang").alias("kept_lang"), F.col("digest").alias("kept_digest"))
    # With the id, copies of one text are dealt to many tasks, and a clashing digest does no harm.
    same = (docs["doc_id"].eqNullSafe(F.col("kept_id")) & (_digest(docs) == F.col("kept_digest"))
            & docs["lang"].cast("string").eqNullSafe(F.col("kept_lang")))
    return docs.join(kept, same, "left_semi")
