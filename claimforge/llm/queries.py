"""Named corpus jobs ``(spark, folder) -> DataFrame`` over the tables of a folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimforge.llm import (divergence, exact_dedup, mixing, packing, perplexity, personal_data, simhash,
                            token_files, toxicity, url_rules, vector_codes, warc)
from claimforge.session import run_dir


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counting measures, log perplexity, its language's band and the verdict of each document."""
    return perplexity.judge(spark, documents(spark, folder)).drop("digest")


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as grammar-compressed token ids, and reads each one's place and checksum."""
    files = run_dir(spark, "token-files")
    token_files.write(documents(spark, folder), files)
    return token_files.read(spark, files)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts by kind, spans, and a digest of the patterned ones."""
    model = personal_data.train(personal_data.examples(spark))
    found = personal_data.find(documents(spark, folder), model)

    def joined(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def only(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s.kind.isin(*kinds))

    return found.select(
        "doc_id", *[F.size(only(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS],
        F.sha2(joined(only(*personal_data.KINDS)), 256).alias("base_sha256"),
        joined("spans").alias("spans"), F.size(only("secret")).cast("long").alias("n_secret"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of each document; a fifth of all ids is held out from training."""
    docs = documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    labelled = toxicity.labelled_texts(docs, labels.select("doc_id", F.col("toxic").alias("label")))
    scores = toxicity.score(docs, toxicity.train(labelled))
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the copy of its text that stays."""
    _, decisions = exact_dedup.decide(documents(spark, folder).select("doc_id", "text"))
    return decisions.select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("locator") == F.col("keep.locator")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 2,048 tokens."""
    return packing.pack(documents(spark, folder)).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id reachable over close ones."""
    found = simhash.near_duplicates(documents(spark, folder))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
                        "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.taken_words(documents(spark, folder)).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to web archives and reads what each record says."""
    files = run_dir(spark, "archives")
    warc.write(spark.read.parquet(f"{folder}/pages.parquet"), files)
    return warc.read(spark, files).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                          "refers_to")


#: Hosts and paths whose pages are wanted or not.
URL_RULES = """VALUES
  ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
  ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
  AS rules(host, path, verdict)"""


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's host and path, the longest rule that fits them, and whether the page is allowed."""
    return url_rules.judge(spark.read.parquet(f"{folder}/pages.parquet"), spark.sql(f"SELECT * FROM {URL_RULES}"))


URL_VERDICTS_SQL = f"""
WITH cut AS (
  SELECT row_number() OVER () AS n, page_id,
         CASE WHEN contains(url, '://') THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest
  FROM pages),
parts AS (
  SELECT n, page_id, regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path,
         translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                   'abcdefghijklmnopqrstuvwxyz') AS host FROM cut)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts p LEFT JOIN (SELECT * FROM ({URL_RULES.replace("AS rules", ") AS rules")}) r
  ON (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY n ORDER BY length(r.host || r.path) DESC) = 1
"""


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far each language's sources differ in their words, and the words typical of each."""
    return divergence.audit(documents(spark, folder))


# Sums of squares need more than 64 bits on the way.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS n, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         coalesce(text, '') AS text FROM documents),
found AS (
  SELECT n, lang, source, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
         'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term FROM found GROUP BY ALL HAVING count(DISTINCT n) >= 3),
sizes AS (SELECT lang, count(*) AS v FROM kept GROUP BY lang),
uses AS (SELECT lang, source, term, count(*) AS uses FROM found SEMI JOIN kept USING (lang, term) GROUP BY ALL),
sources AS (SELECT DISTINCT lang, source FROM docs),
cells AS (
  SELECT s.lang, s.source, k.term, coalesce(u.uses, 0) AS uses,
         sum(coalesce(u.uses, 0)) OVER (PARTITION BY s.lang, s.source) AS n,
         sum(coalesce(u.uses, 0)) OVER (PARTITION BY s.lang, k.term) AS all_uses,
         sum(coalesce(u.uses, 0)) OVER (PARTITION BY s.lang) AS all_n, v
  FROM sources s JOIN kept k USING (lang) JOIN sizes USING (lang)
  LEFT JOIN uses u ON u.lang = s.lang AND u.source = s.source AND u.term = k.term),
shares AS (
  SELECT lang, source, term, uses, 1 + (1000000000 * (uses + 1)::HUGEINT) // (n + v) AS p,
         1 + (1000000000 * (all_uses + 1)::HUGEINT) // (all_n + v) AS q FROM cells),
pairs AS (
  SELECT s.lang, s.source, o.source AS item,
         coalesce((SELECT sum((a.p - b.p) * (a.p - b.p) // b.p) FROM shares a JOIN shares b
                   ON a.lang = b.lang AND a.term = b.term
                   WHERE a.lang = s.lang AND a.source = s.source AND b.source = o.source), 0) AS value
  FROM sources s JOIN sources o ON s.lang = o.lang AND s.source <> o.source),
listed AS (SELECT lang, source, term AS item, (p - q) * (p - q) // q AS value FROM shares WHERE uses > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM (SELECT *, 'pair' AS part FROM pairs UNION ALL SELECT *, 'term' FROM listed)
QUALIFY part = 'pair' OR rank <= 200
"""


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's code and error, its label's error, and a digest of the codebooks."""
    coded, books = vector_codes.encode(spark.read.parquet(f"{folder}/embeddings.parquet"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    of_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    code = F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0"))
    return coded.join(of_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.array_join(code, "").alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))
