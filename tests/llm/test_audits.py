"""URL rules, source divergence and vector codes on small made-up rows, against brute-force versions."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import random
import re

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from claimforge.llm import divergence, queries, url_rules, vector_codes
from tests.conftest import assert_same_rows, data_dir, rows_of

URLS = [None, "", "no scheme", "http://", "https://Example.ORG/es/1?x=/en/1", "https://example.org/en/1",
        "https://a.b.example.org/en/123#top", "http://notexample.org/es/1", "http://example.org", "http://example.org?q",
        "//example.org/es/", "x://com/de/", "http://com./de/", "http://shop.COM/fr/é/🙂", "http://shop.com:80/fr/",
        "http://.org/a", "http://example.org/a\nb", "a://b://example.org/es/", "http://org/" + "long/" * 50_000]


def _judged(url, rules, otherwise="allow"):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), len(h), h + p, verdict) for h, p, verdict in rules if None not in (h, p, verdict)
            and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[2:] if fits else (None, otherwise))


RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"), ("b.example.org", "", "allow"),
         ("org", "/a", "allow"), ("org", "/a", "block"), (None, "/", "block"), ("org", None, "block")]


@pytest.mark.parametrize("rules", [RULES, RULES[:5], RULES[-2:], []])
def test_urls_are_judged_by_the_longest_rule(spark, rules):
    pages = spark.createDataFrame([(i % 15, url, "h", "allow") for i, url in enumerate(URLS + URLS[4:7])] + [
        (None, URLS[5], None, None)], "page_id long, url string, host string, verdict string")
    listed = spark.createDataFrame(rules, "host string, path string, verdict string")
    want = [(row.page_id, *_judged(row.url, rules)) for row in pages.collect()]
    assert_same_rows(rows_of(url_rules.judge(pages, listed)), want)
    assert url_rules.judge(pages.limit(0), listed).count() == 0


def test_many_rules_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(url_rules, "MOST_BROADCAST", 3)
    pages = spark.createDataFrame([(i, url) for i, url in enumerate(URLS)], "page_id long, url string")
    listed = spark.createDataFrame(RULES, "host string, path string, verdict string")
    assert_same_rows(rows_of(url_rules.judge(pages, listed)), [(i, *_judged(url, RULES)) for i, url in enumerate(URLS)])


@pytest.mark.parametrize("job, sql", [(queries.url_verdicts, queries.URL_VERDICTS_SQL),
                                      (queries.source_divergence, queries.SOURCE_DIVERGENCE_SQL)])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_jobs_equal_their_sql(spark, job, sql, folder):
    tables = duckdb.connect()
    for name in ("pages", "documents"):
        tables.execute(f"CREATE VIEW {name} AS FROM '{os.path.join(data_dir(folder), name)}.parquet'")
    assert_same_rows(rows_of(job(spark, data_dir(folder))), tables.execute(sql).fetchall())


def _audited(docs, min_docs, top):
    """The audit of (lang, source, text) rows with plain dictionaries and Python's whole numbers."""
    uses, holding, out = collections.defaultdict(collections.Counter), collections.Counter(), []
    for row in docs:
        lang, source, text = (value or "" for value in row)
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        uses[lang, source].update(found)
        holding.update({(lang, term) for term in found})
    for lang, source in uses:
        kept = [term for (of, term), n in holding.items() if of == lang and n >= min_docs]
        mine = {name: counts for (of, name), counts in uses.items() if of == lang}

        def share(counts, term, kept=kept):
            return 1 + 10**9 * (counts[term] + 1) // (sum(counts[t] for t in kept) + len(kept))

        def value(a, b, term, share=share):
            return (share(a, term) - share(b, term)) ** 2 // share(b, term)

        whole = sum(mine.values(), collections.Counter())
        pairs = [(-sum(value(mine[source], mine[name], t) for t in kept), name.encode()) for name in mine if name != source]
        typical = [(-value(mine[source], whole, t), t.encode()) for t in kept
                   if mine[source][t] and share(mine[source], t) > share(whole, t)]
        for part, listed in (("pair", sorted(pairs)), ("term", sorted(typical)[:top])):
            out += [(lang, source, part, item.decode(), -v, i + 1) for i, (v, item) in enumerate(listed)]
    return out


def test_divergence_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(divergence, "MOST_CELLS", 20)  # several stretches for each batch
    pick = random.Random(5)
    words = "River BEND old-mill herons, fish_ é É 你好 don't a1b x".split()
    rows = [(pick.choice(["en", "de", None]), pick.choice(["a", "b", "c", None, "É"]),
             " ".join(pick.choices(words, k=pick.randint(0, 30)))) for _ in range(60)]
    rows += [("en", "a", None), ("en", "quiet", ""), ("fr", "a", "once only"), ("fr", "b", None), ("fr", "b", None),
             ("en", "a", "Fish " * 200_000), rows[0], rows[0]]
    docs = spark.createDataFrame([(*row, "x", 1) for row in rows],
                                 "lang string, source string, text string, term string, count int").repartition(3)
    assert_same_rows(rows_of(divergence.audit(docs, top=4)), _audited(rows, 3, 4))
    assert divergence.audit(docs.limit(0)).count() == 0


def test_shares_are_exact_for_large_counts():
    counts, total, kept = np.array([0, 7, 10**12, 4 * 10**15]), 5 * 10**15, 10**8
    want = [1 + 10**9 * (int(c) + 1) // (total + kept) for c in counts]
    assert divergence.shares(counts, total, kept).tolist() == want


def _compressed(rows, parts, entries, rounds):
    """(vec_id, label, codes, error) and codebooks, with every distance evaluated."""
    kept = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    size = max(len(v) for *_, v in kept)
    each = -(-size // parts)
    kept = [(i, label, v + [0] * (each * parts - len(v))) for i, label, v in kept]
    start = sorted(kept, key=lambda row: (row[0] is None, row[0] or 0, row[2]))[:entries]
    cut = [[v[p * each:(p + 1) * each] for p in range(parts)] for *_, v in kept]
    books = [[v[p * each:(p + 1) * each] for *_, v in start] for p in range(parts)]
    for step in range(rounds + 1):
        found = [[min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(books[p]))
                  for p, part in enumerate(v)] for v in cut]
        for p in range(parts if step < rounds else 0):
            for k in range(len(books[p])):
                mine = [v[p] for v, codes in zip(cut, found) if codes[p][1] == k]
                books[p][k] = [sum(x) // len(mine) for x in zip(*mine)] if mine else books[p][k]
    return [(i, label, tuple(k for _, k in codes), sum(d for d, _ in codes))
            for (i, label, _), codes in zip(kept, found)], books


@pytest.mark.parametrize("count, entries", [(150, 12), (5, 12)])
def test_vector_codes_equal_brute_force(spark, count, entries):
    pick = random.Random(3)
    rows = [(i, [pick.choice([-0.5, 0.25, pick.gauss(0, 1)]) for _ in range(11)], pick.choice([1, 2, None]))
            for i in range(count)]
    rows += [rows[2], rows[2], (3, None, 1), (4, [0.5, None], 1), (5, [float("nan")] * 11, 1), (6, [float("-inf")] * 11, 2),
             (None, [0.1] * 11, None), (1, [0.3, 0.1], 2), (7, [], 2)]
    vectors = spark.createDataFrame([(*row, "x") for row in rows],
                                    "vec_id long, embedding array<double>, label int, whole string").repartition(3)
    coded, books = vector_codes.encode(vectors, parts=4, entries=entries)
    want, want_books = _compressed(rows, 4, entries, 2)
    assert_same_rows(rows_of(coded), want)
    assert books.tolist() == want_books


def test_vector_codes_of_odd_tables(spark):
    schema = "vec_id long, embedding array<float>, label int"
    for rows, kept in (([], 0), ([(1, None, 1)], 0), ([(1, [], None)], 1)):
        coded, _ = vector_codes.encode(spark.createDataFrame(rows, schema))
        assert coded.count() == kept
    with pytest.raises(Exception, match="vector component"):
        vector_codes.encode(spark.createDataFrame([(1, [1e30], 1)], schema))


def test_bounds_keep_the_nearest_entry():
    pick = np.random.default_rng(1)
    parts, book = pick.integers(-300, 300, (2000, 4)), pick.integers(-300, 300, (64, 4))
    pivots = vector_codes.choose_pivots(book, 4)
    to_pivots = vector_codes.squared(parts[:, None], pivots)
    codes, distances = vector_codes.nearest(parts, to_pivots, pivots, book)
    every = vector_codes.squared(parts[:, None], book)
    assert codes.tolist() == every.argmin(axis=1).tolist()
    assert distances.tolist() == every.min(axis=1).tolist()


def test_compressed_vectors_job(spark):
    found = queries.compressed_vectors(spark, data_dir("odd")).cache()
    vectors = spark.read.parquet(os.path.join(data_dir("odd"), "embeddings.parquet"))
    want, books = _compressed([tuple(r) for r in vectors.select("vec_id", "embedding", "label").collect()], 16, 64, 2)
    by_label = collections.Counter()
    for _, label, _, error in want:
        by_label[label] += error
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    assert_same_rows(rows_of(found), [(i, bytes(codes).hex(), error, by_label[label], digest)
                                      for i, label, codes, error in want])
    assert found.where(F.length("code") != 32).count() == 0
