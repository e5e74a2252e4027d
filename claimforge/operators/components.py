"""Connected components of a link table, by star contraction in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimforge.session import run_dir


def _smallest(links: DataFrame) -> DataFrame:
    """(a, m): the smallest of each node ``a`` and its partners ``b``."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links(a, b)``; root is its component's smallest node.

    Each round links the larger partners of every node to its smallest one, then
    does the same with the smaller partners, until nothing changes (a few rounds,
    about the logarithm of the longest chain). Rounds are written to the shared
    folder, so lost executors cost no more than one round. Links of a node with
    itself and repeated links are fine; an empty table gives no rows.
    """
    spark = links.sparkSession
    folder = run_dir(spark, "components")

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{folder}/{name}")

    down = F.struct(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    now = written(links.where("a <> b").select(down.alias("l")).select("l.*").distinct(), "0")
    state, step = None, 0
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state:
            return (now.select(F.col("a").alias("node"), F.col("b").alias("root"))
                    .unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("root")))
                    .distinct())
        state, step = mark, step + 1
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.join(_smallest(both), "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        large = written(large, f"{step}-large")
        lowest = _smallest(large)
        small = (large.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), "m")
                 .unionByName(lowest)
                 .select("a", F.col("m").alias("b")).where("a <> b").distinct())
        now = written(small, f"{step}-small")
