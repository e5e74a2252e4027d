"""Reports on how claims move: repairs that hold, payment changes, turnaround."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from claimforge.functions.columns import name_key, ts_literal
from claimforge.operators.components import components
from claimforge.operators.reconcile import network_names

TARGET_SHARE = 0.9


def repair_rate(queue: DataFrame, lines: DataFrame, keys: DataFrame, overrides: DataFrame) -> DataFrame:
    """Per logging day: claims logged, those changed afterwards, those logged again later.

    A claim's latest override change and latest logging day decide both, so claims are
    reduced to one row before they are joined.
    """
    logged = (queue.filter(F.col("created_date").isNotNull())
              .groupBy("claim_id", F.to_date("created_date").alias("logged_on"))
              .agg(F.min("created_date").alias("first")))
    claims = logged.groupBy("claim_id").agg(F.max("logged_on").alias("last_on"))
    changes = (lines.join(claims.select("claim_id"), "claim_id", "left_semi")
               .join(keys, "claim_procedure_id").join(overrides, "adjudication_result_key_id")
               .groupBy("claim_id").agg(F.max(F.greatest("created_date", "modified_date")).alias("changed_at")))
    return (logged.join(claims.join(changes, "claim_id", "left"), "claim_id", "left")
            .groupBy("logged_on")
            .agg(F.count("claim_id").alias("logged"),
                 F.count_if(F.col("changed_at") >= F.col("first")).alias("changed"),
                 F.count_if(F.col("last_on") > F.col("logged_on")).alias("relogged")))


def payment_changes(items: DataFrame, lines: DataFrame, amounts: DataFrame) -> DataFrame:
    """Per claim and its adjudicated replacement: net payment before, after and the change."""
    pairs = (items.filter("claim_id is not null and new_claim_id is not null and adjudicate_time is not null")
             .select("claim_id", "new_claim_id").distinct())
    wanted = pairs.select("claim_id").unionByName(pairs.select(F.col("new_claim_id").alias("claim_id"))).distinct()
    paid = (lines.join(wanted, "claim_id", "left_semi").select("claim_id", "claim_procedure_id")
            .join(amounts.select("claim_procedure_id", "net_payment"), "claim_procedure_id")
            .groupBy("claim_id").agg(F.sum("net_payment").alias("paid")))

    def payment(column: str):
        return F.coalesce(column, F.lit(0)).cast("decimal(29,4)")

    old = paid.select("claim_id", F.col("paid").alias("old_paid"))
    new = paid.select(F.col("claim_id").alias("new_claim_id"), F.col("paid").alias("new_paid"))
    return (pairs.join(old, "claim_id", "left").join(new, "new_claim_id", "left")
            .select("claim_id", "new_claim_id", payment("old_paid").alias("old_payment"),
                    payment("new_paid").alias("new_payment"))
            .withColumn("change", (F.col("new_payment") - F.col("old_payment")).cast("decimal(29,4)")))


def turnaround(claims: DataFrame, lines: DataFrame, amounts: DataFrame, now: dt.datetime | str) -> DataFrame:
    """Per month of receipt: claims adjudicated within ten business days, late and open ones.

    From a working day, the tenth working day after is two weeks later; from a weekend it is
    the Friday before that.
    """
    received = claims.select("claim_id", "received_date")
    paid = (lines.select("claim_id", "claim_procedure_id")
            .join(amounts.select("claim_procedure_id", "created_date"), "claim_procedure_id")
            .join(received, "claim_id").filter("created_date >= received_date")
            .groupBy("claim_id").agg(F.min("created_date").alias("adjudicated")))
    day = F.to_date("received_date")
    weekend = F.greatest(F.weekday(day) - 4, F.lit(0))  # Saturday 1, Sunday 2
    due = F.date_add(day, F.lit(14) - weekend)
    on_time = F.coalesce(F.to_date("adjudicated") <= due, F.lit(False))
    late = ~on_time & (due < F.to_date(ts_literal(now)))
    counts = (received.join(paid, "claim_id", "left")
              .groupBy(F.trunc(day, "month").alias("received_month"))
              .agg(F.count("*").alias("claims"), F.count_if(on_time).alias("on_time"),
                   F.count_if(late).alias("late")))
    share = F.try_divide("on_time", F.col("on_time") + F.col("late"))
    return (counts.withColumn("open", F.col("claims") - F.col("on_time") - F.col("late"))
            .withColumn("on_time_share", share).withColumn("target_met", share >= TARGET_SHARE))


def claim_families(claims: DataFrame, items: DataFrame) -> DataFrame:
    """(claim_id, family_id, members): claims connected by replacements or a shared number.

    A number's claims are all linked to its smallest id, so a number of many claims adds one link
    for each. Ids that ``claims`` lacks connect others, but don't count.
    """
    numbers = claims.select("claim_id", name_key("claim_ud").alias("number"))
    first = numbers.groupBy("number").agg(F.min("claim_id").alias("b"), F.count("*").alias("n")).filter("n > 1")
    links = (items.select(F.col("claim_id").alias("a"), F.col("new_claim_id").alias("b")).dropna()
             .unionByName(numbers.join(first, "number").select(F.col("claim_id").alias("a"), "b")))
    known = (claims.select("claim_id").join(components(links).withColumnRenamed("node", "claim_id"), "claim_id", "left")
             .select("claim_id", F.coalesce("root", "claim_id").alias("root")))
    families = known.groupBy("root").agg(F.min("claim_id").alias("family_id"), F.count("*").alias("members"))
    return known.join(families, "root").select("claim_id", "family_id", "members")


def network_payments(claims: DataFrame, lines: DataFrame, amounts: DataFrame, keys: DataFrame,
                     overrides: DataFrame, networks: DataFrame, mismatches: DataFrame) -> DataFrame:
    """Payments per month of receipt and network, and the part on keys listed in ``mismatches``.

    An amount's key is the smallest one of its line and plan iteration. Its network is the key's
    override, else its base, as far as ``networks`` knows them. Amounts are summed per line
    and plan before the joins.
    """
    line_plan = ["claim_procedure_id", "plan_iteration_index"]
    paid = amounts.groupBy(line_plan).agg(F.sum("net_payment").alias("net"),
                                          F.sum("member_expense_amount").alias("member"))
    key = (keys.groupBy(line_plan)
           .agg(F.min(F.struct("adjudication_result_key_id", "provider_network_id")).alias("k"))
           .select(*line_plan, "k.adjudication_result_key_id", F.col("k.provider_network_id").alias("base_id")))
    names = network_names(networks)
    base = names.select(F.col("provider_network_id").alias("base_id"), F.struct("*").alias("base"))
    over = names.select(F.col("provider_network_id").alias("over_id"), F.struct("*").alias("over"))
    key = (key.join(overrides.select("adjudication_result_key_id", F.col("provider_network_id").alias("over_id")),
                    "adjudication_result_key_id", "left")
           .join(mismatches.select("adjudication_result_key_id", F.lit(True).alias("wrong")),
                 "adjudication_result_key_id", "left")
           .join(base, "base_id", "left").join(over, "over_id", "left")
           .select(*line_plan, F.coalesce("over", "base").alias("network"), "wrong"))
    rows = (paid.join(lines.select("claim_procedure_id", "claim_id"), "claim_procedure_id")
            .join(key, line_plan, "left")
            .join(claims.select("claim_id", F.trunc("received_date", "month").alias("received_month")),
                  "claim_id", "left"))

    def total(column: Column | str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(29,4)")

    return (rows.groupBy("received_month", "network.provider_network_id", "network.provider_network_nm")
            .agg(F.count_distinct("claim_id").alias("claims"), total("net").alias("net_payment"),
                 total("member").alias("member_expense"),
                 total(F.when(F.col("wrong"), F.col("net"))).alias("mismatched_payment")))


def overpayment_letters(changes: DataFrame, claims: DataFrame, lines: DataFrame, amounts: DataFrame) -> DataFrame:
    """A JSON letter for each claim whose replacement was paid less, with the difference line by line.

    ``changes`` are rows of ``payment_changes``. A line is a claim's sequence number; all its
    amounts in either claim are summed.
    """
    over = (changes.filter("change < 0").join(claims.select("claim_id", "claim_ud"), "claim_id")
            .withColumn("overpaid", (-F.col("change")).cast("decimal(29,4)")))
    sides = F.explode(F.array(F.struct(F.col("claim_id").alias("of"), F.lit(True).alias("old")),
                              F.struct(F.col("new_claim_id").alias("of"), F.lit(False).alias("old")))).alias("side")
    pair = ["claim_id", "new_claim_id"]
    wanted = over.select(*pair, sides).select(*pair, "side.*")
    chosen = (lines.select(F.col("claim_id").alias("of"), "claim_procedure_id", "claim_line_sequence")
              .join(wanted.select("of").distinct(), "of", "left_semi"))
    paid = (chosen.join(amounts.select("claim_procedure_id", "net_payment"), "claim_procedure_id", "left")
            .groupBy("of", "claim_line_sequence").agg(F.coalesce(F.sum("net_payment"), F.lit(0)).alias("net")))

    def side(old: bool) -> Column:
        return F.coalesce(F.sum(F.when(F.col("old") == old, F.col("net"))), F.lit(0)).cast("decimal(29,4)")

    detail = (wanted.join(paid, "of").groupBy(*pair, F.col("claim_line_sequence").alias("line"))
              .agg(side(True).alias("paid"), side(False).alias("due"))
              .groupBy(pair).agg(F.sort_array(F.collect_list(F.struct("line", "paid", "due"))).alias("lines")))
    letter = F.to_json(F.struct("claim_ud", F.col("old_payment").alias("paid"), F.col("new_payment").alias("due"),
                                "overpaid", F.coalesce("lines", F.array()).alias("lines")))
    return over.join(detail, pair, "left").select(*pair, "claim_ud", "overpaid", letter.alias("letter"))
