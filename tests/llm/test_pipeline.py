"""The whole pipeline on small made-up documents: what is dropped, what stays, and where it lands."""

from __future__ import annotations

import collections
import random

import corpus_pipeline
from claimforge.llm.tokens import TextEncoder, tokenizer_path

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()


def test_pipeline_keeps_one_of_each_text_and_packs_it_whole(spark, tmp_out):
    pick = random.Random(5)
    words = ["".join(pick.choices(SYLLABLES, k=pick.randint(1, 4))) for _ in range(2000)]
    good = [" ".join(pick.choices(words, k=pick.randint(80, 600))) for _ in range(60)]
    texts = dict(enumerate(good))
    texts |= {100: good[0], 101: good[0].upper(), 102: good[0]}     # the largest id of equal texts stays
    texts |= {200: "much too short", 201: "again and again " * 80, 202: None, 203: ""}
    texts |= {None: " ".join(pick.choices(words, k=300))}
    rows = [(i, text, "en", ["a", "b", None][n % 3], len(text or "")) for n, (i, text) in enumerate(texts.items())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_out}/documents.parquet")

    got = corpus_pipeline.run(spark, tmp_out).collect()
    ids = {r.doc_id for r in got}
    assert not ids & {0, 100, 101, 200, 201, 202, 203}
    assert len(ids) > 40
    encoder = TextEncoder(tokenizer_path())
    lengths = {i: len(encoder.encode([texts[i]])[0]) + 1 for i in ids}
    total, bins = collections.Counter(), collections.defaultdict(list)
    for r in got:
        total[r.doc_id] += r.length
        bins[r.sequence_id].append((r.offset, r.length))
    assert all(total[i] in (lengths[i], 2 * lengths[i]) for i in ids)
    for places in bins.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048


def test_pipeline_of_an_empty_table(spark, tmp_out):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_out}/documents.parquet")
    assert corpus_pipeline.run(spark, tmp_out).count() == 0
