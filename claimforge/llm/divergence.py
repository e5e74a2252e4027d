"""How the words of a language's sources differ from one another.

Terms are runs of letters; every character outside ASCII counts as a letter. One table
passed to ``bytes.translate`` lowers A to Z and blanks all other ASCII characters, so that
``bytes.split`` yields the terms and a ``Counter`` of each document their counts. Only
terms that occur are sent on and added up.

The share of a term in a source is smoothed, in parts of 10**9, and two shares p and q
differ by floor((p - q)**2 / q). All arithmetic is in whole numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimforge.llm.tasks import map_batches
from claimforge.llm.tokens import batches
from claimforge.session import run_dir

#: A term needs this many documents of its language.
MIN_DOCS = 3
#: Terms reported for each source.
TOP_TERMS = 200
#: Cells of a table of shares (terms by sources) compared at a time.
MOST_CELLS = 1_000_000

_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return text.translate(_LETTERS).split()


def shares(count: np.ndarray, total: np.ndarray | int, kept: int) -> np.ndarray:
    """1 + floor(10**9 * (count + 1) / (total + kept)), exact for totals up to 9 * 10**15."""
    whole, rest = np.divmod(count + 1, total + kept)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total + kept)
        whole = whole * 1000 + digits
    return whole + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, count, docs): occurrences, and documents with the term."""
    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            langs, sources = (part.column(i).dictionary_encode() for i in (0, 1))
            groups = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
            texts = part.column(2).cast(pa.binary()).to_numpy(zero_copy_only=False)
            for some in batches(texts):
                found, counts, distinct = [], [], []
                for text in texts[some]:
                    of_doc = Counter(terms(text))
                    found.extend(of_doc.keys())
                    counts.extend(of_doc.values())
                    distinct.append(len(of_doc))
                summed = (pa.table({"group": np.repeat(groups[some], distinct), "count": pa.array(counts, pa.int64()),
                                    "term": pa.array(found, pa.binary())})
                          .group_by(["group", "term"], use_threads=False)
                          .aggregate([("count", "sum"), ("count", "count")]))
                group = summed["group"].to_numpy()
                yield from pa.table({
                    "lang": langs.dictionary.take(pa.array(group // max(len(sources.dictionary), 1))),
                    "source": sources.dictionary.take(pa.array(group % max(len(sources.dictionary), 1))),
                    "term": summed["term"], "count": summed["count_sum"],
                    "docs": summed["count_count"]}).to_batches()

    return (docs.transform(map_batches, run, "lang string, source string, term binary, count long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")))


def _counts(batch: pa.RecordBatch, places: dict[str, dict[str, int]]) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """The batch's terms by language, with their counts as a table of terms by sources."""
    langs = batch.column(0).to_numpy(zero_copy_only=False)
    for lang in sorted(set(langs)):
        most = max(1, MOST_CELLS // len(places[lang]))
        mine = np.flatnonzero(langs == lang)
        for begin in range(0, len(mine), most):
            rows = batch.take(pa.array(mine[begin:begin + most]))
            lists = rows.column(2)
            entries = lists.flatten()
            sizes = np.diff(lists.offsets.to_numpy())
            table = np.zeros((len(rows), len(places[lang])), np.int64)
            at = [places[lang][source] for source in entries.field("source").to_pylist()]
            table[np.repeat(np.arange(len(rows)), sizes), at] = entries.field("count").to_numpy()
            yield lang, rows.column(1), table


def audit(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    Rows with ``part`` = ``pair`` compare a source with each other source of its language:
    the divergence summed over all terms that at least ``min_docs`` documents of the language
    hold. Rows with ``part`` = ``term`` list the ``top`` terms that the source uses more than its
    language does. Ranks go by value, then by item.

    Null languages, sources and texts count as empty ones. Sources without terms are compared
    too. Repeated rows count once each, other columns are ignored, and an empty table gives no
    rows. One row for each source of a language passes through Spark's driver; the result has
    the square of that.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "divergence")
    docs = docs.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
                         for name in ("lang", "source", "text")])
    sources = docs.select("lang", "source").distinct()
    # A term's list has an entry for each source that uses it, however often.
    (count_terms(docs).groupBy("lang", "term")
     .agg(F.collect_list(F.struct("source", "count")).alias("uses"), F.sum("docs").alias("docs"))
     .where(F.col("docs") >= min_docs).select("lang", F.col("term").cast("string").alias("term"), "uses")
     .write.parquet(f"{folder}/terms"))
    kept = (spark.read.schema("lang string, term string, uses array<struct<source: string, count: long>>")
            .parquet(f"{folder}/terms"))
    used = kept.select("lang", F.explode("uses").alias("use")).groupBy("lang", "use.source").agg(
        F.sum("use.count").alias("total"))
    sizes = dict(kept.groupBy("lang").count().collect())
    places: dict[str, dict[str, int]] = {}
    totals: dict[str, list[int]] = {}
    for lang, source, total in sources.join(used, ["lang", "source"], "left").collect():
        places.setdefault(lang, {})[source] = len(places.get(lang, ()))
        totals.setdefault(lang, []).append(total or 0)

    def pairs(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for part in parts:
            for lang, _, table in _counts(part, places):
                p = shares(table, np.array(totals[lang]), sizes[lang])
                found = np.stack([divergence(p[:, [i]], p).sum(axis=0) for i in range(p.shape[1])])
                sums[lang] = sums.get(lang, 0) + found
        for lang, found in sums.items():
            names = list(places[lang])
            for name, row in zip(names, found.tolist(), strict=True):
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(row), "source": [name] * len(row),
                                                  "item": names, "value": row})

    def typical(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for lang, names, table in _counts(part, places):
                p = shares(table, np.array(totals[lang]), sizes[lang])
                q = shares(table.sum(axis=1, keepdims=True), sum(totals[lang]), sizes[lang])
                row, at = np.nonzero((table > 0) & (p > q))
                source = pa.array(list(places[lang]), pa.string()).take(pa.array(at))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(at), pa.string()), source, names.take(pa.array(row)),
                     pa.array(divergence(p, q)[row, at])], ["lang", "source", "item", "value"])

    schema = "lang string, source string, item string, value long"
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    # Every two sources of a language have a row, also when the language keeps no term.
    all_pairs = sources.join(sources.withColumnRenamed("source", "item"), "lang").withColumn("value", F.lit(0))
    compared = (all_pairs.unionByName(map_batches(kept, pairs, schema)).where("source <> item")
                .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
                .withColumn("part", F.lit("pair")).withColumn("rank", rank))
    listed = (map_batches(kept, typical, schema).withColumn("part", F.lit("term"))
              .withColumn("rank", rank).where(F.col("rank") <= top))
    return compared.unionByName(listed).select("lang", "source", "part", "item", "value", "rank")
