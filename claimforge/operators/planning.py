"""New work for claim batches: requested claims as a batch, and claims spread over servers."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from claimforge.functions.columns import name_key
from claimforge.operators.queues import BATCH_COLUMNS
from claimforge.operators.sequence import number_rows


def manual_batch(requested: DataFrame, claims: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A new batch of the requested claim numbers, and the requests that no claim has.

    Each claim with a requested number (ignoring case and trailing spaces) gives one row,
    flagged to be cleared and adjudicated under its original id. Ids go on after those of
    ``items``, in order of claim id.
    """
    wanted = requested.select(name_key("claim_ud").alias("number")).distinct()
    numbers = claims.select("claim_id", name_key("claim_ud").alias("number"))
    last = items.agg(F.max("item_id").alias("item"), F.max("batch_id").alias("batch")).first()
    rows = number_rows(numbers.join(wanted, "number", "left_semi").select("claim_id"), [F.col("claim_id").asc()],
                       None, "item_id", last["item"] or 0)
    values = {"item_id": F.col("item_id"), "batch_id": F.lit((last["batch"] or 0) + 1),
              "claim_id": F.col("claim_id"), "to_negate": F.lit(False), "to_clear": F.lit(True),
              "to_adjudicate": F.lit(True)}
    kinds = dict(items.dtypes)
    batch = rows.select(*[values.get(name, F.lit(None)).cast(kinds[name]).alias(name) for name in BATCH_COLUMNS])
    unknown = (requested.withColumn("number", name_key("claim_ud"))
               .join(numbers.select("number"), "number", "left_anti").drop("number"))
    return batch, unknown


def server_plan(items: DataFrame, claim_lines: DataFrame, servers: int = 4) -> DataFrame:
    """(claim_id, lines, server) for every claim that waits for adjudication in any batch.

    Claims are dealt to the servers in turn, those with most lines first. So no server has more
    work than another by more than the largest claim: each of its claims but the first is no
    larger than the one before on the other server. The plan depends on the rows alone.
    """
    waiting = (items.filter(F.col("to_adjudicate") & F.col("new_claim_id").isNotNull())
               .select(F.col("new_claim_id").alias("claim_id")).distinct())
    counts = (claim_lines.join(waiting, "claim_id", "left_semi").groupBy("claim_id")
              .agg(F.count("*").alias("lines")))
    loads = waiting.join(counts, "claim_id", "left").select("claim_id", F.coalesce("lines", F.lit(0)).alias("lines"))
    turn = number_rows(loads, [F.greatest("lines", F.lit(1)).desc(), F.col("claim_id").asc()], None, "turn", -1)
    return turn.select("claim_id", "lines", (F.col("turn") % servers + 1).cast("int").alias("server"))
