"""Judging URLs by rules on hosts and path prefixes.

A rule fits its host, all of that host's subdomains, and every path that starts with its
own. So a URL is expanded into expressions: each suffix of its host with each start of its
path, in the lengths that rules have. Expressions are looked up in two steps. The first
compares only a short prefix of their digests, which drops nearly all of them and keeps the
list that every task holds small. The second confirms full digests. Of several rules that
fit, the longest decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimforge.sources.tables import bounded_broadcast

#: Verdict on URLs that no rule fits.
OTHERWISE = "allow"
#: Hex digits of a digest that the first step compares.
SHORT = 8
#: Rules, or short prefixes of them, are sent to every task only up to this many.
MOST_BROADCAST = 1_000_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case, with any port) and path; both empty without a ``://``."""
    place = F.locate("://", url)
    rest = F.when(place > 0, F.substring(url, place + 3, F.length(url))).otherwise("")
    return (F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), _UPPER, _LOWER),
            F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("/"), path), 256)  # a host holds no slash


def judge(pages: DataFrame, rules: DataFrame, otherwise: str = OTHERWISE) -> DataFrame:
    """(page_id, host, path, rule, verdict) for each row of ``pages(page_id, url)``.

    ``rules`` has ``host``, ``path`` (empty, or from a slash on) and ``verdict`` (``allow`` or
    ``block``). The longest rule that fits, in characters of host and path, gives the verdict;
    of equally long ones, the one with the longer host. If a rule is listed with both verdicts,
    it blocks. Without a fitting rule, ``rule`` is null and the verdict is ``otherwise``. Rules
    with a null never fit.

    Null, empty and malformed URLs have an empty host and path. Repeated rows are judged one
    by one, and other columns are ignored. Only the lengths of rules (labels of the host,
    characters of the path) pass through Spark's driver: one row for each pair that occurs.
    """
    rules = rules.dropna(subset=["host", "path", "verdict"]).select(
        F.translate("host", _UPPER, _LOWER).alias("host"), "path", "verdict")
    lengths = rules.select(F.size(F.split("host", r"\.")).alias("labels"),
                           F.length("path").alias("chars")).distinct().collect()
    host, path = host_and_path(F.col("url"))
    urls = pages.select("page_id", F.coalesce(host, F.lit("")).alias("host"),
                        F.coalesce(path, F.lit("")).alias("path"))
    if not lengths:
        return urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit(otherwise).alias("verdict"))

    labels = F.split("host", r"\.")
    shapes = F.array(*[F.struct(F.lit(row["labels"]).alias("labels"), F.lit(row["chars"]).alias("chars"))
                       for row in lengths])
    fitting = F.filter(shapes, lambda s: (s.labels <= F.size(labels)) & (s.chars <= F.length("path")))
    expressions = F.transform(fitting, lambda s: _digest(
        F.array_join(F.slice(labels, -s.labels, s.labels), "."), F.substring(F.col("path"), F.lit(1), s.chars)))
    listed = rules.groupBy(_digest(F.col("host"), F.col("path")).alias("digest")).agg(
        F.max(F.struct(F.length(F.concat("host", "path")).alias("length"), F.length("host").alias("host_length"),
                       F.concat("host", "path").alias("rule"), "verdict")).alias("best"))  # block > allow
    short = F.substring("digest", 1, SHORT)
    begins = listed.select(short.alias("short")).distinct()
    best = (urls.select("host", "path", F.explode(expressions).alias("digest")).withColumn("short", short)
            .join(bounded_broadcast(begins, MOST_BROADCAST), "short", "left_semi")
            .join(bounded_broadcast(listed, MOST_BROADCAST), "digest")
            .groupBy("host", "path").agg(F.max("best").alias("best")))
    return urls.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"))
