"""Checks of a result-amounts delivery against the amounts table contract."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from claimforge.contracts import AMOUNTS, AMOUNT_MEASURES
from claimforge.operators import quality as dq
from claimforge.rules import DEFAULT_NOW, DEFAULT_USER
from claimforge.session import open_partitions, run_dir
from claimforge.sources.tables import TableSet

Stamp = dt.datetime | str

KEY = "adjudication_result_amount_id"
OUTCOMES = ["accepted", "not_null", "max_length", "decimal_range", "duplicate_key", "orphan"]


def _amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The delivery with the types and columns it was delivered with."""
    return TableSet(spark, source_dir, declared=False)["result_amounts"]


def assign_amount_identity(spark: SparkSession, source_dir: str,
                           start_after: int = 0) -> DataFrame:
    """Consecutive identity numbers for a delivery, after the current maximum."""
    order = [F.col("claim_procedure_id").asc(), F.col("plan_iteration_index").asc_nulls_first(),
             F.col(KEY).asc()]
    rows = _amounts(spark, source_dir).select(KEY, "claim_procedure_id", "plan_iteration_index")
    return dq.assign_identity(rows, order, start_after, "new_id").select(KEY, "new_id")


def amount_column_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, columns and rules broken: NOT NULL, name length, decimal range."""
    amounts = dq.apply_defaults(_amounts(spark, source_dir), AMOUNTS, DEFAULT_USER, DEFAULT_NOW)
    return dq.column_violations(amounts, AMOUNTS, KEY)


def duplicate_amount_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identity values used by more than one row."""
    return dq.duplicate_keys(_amounts(spark, source_dir), KEY)


def duplicate_amount_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """(line, plan iteration) pairs with more than one amounts row."""
    return dq.duplicate_keys(_amounts(spark, source_dir),
                             ["claim_procedure_id", "plan_iteration_index"])


def orphan_amount_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amount rows whose claim line does not exist."""
    t = TableSet(spark, source_dir)
    return dq.orphan_rows(t["result_amounts"], t["claim_lines"], "claim_procedure_id",
                          [KEY, "claim_procedure_id"])


def with_reasons(amounts: DataFrame, claim_lines: DataFrame) -> DataFrame:
    """Every delivered row with the list of contract rules it breaks.

    Row rules are evaluated on the row. The key and line checks run on
    narrow projections (one id column each): the duplicated ids and the
    unknown line ids are usually few, so joining them back lets AQE
    broadcast them and the wide 94-column rows are never shuffled.
    """
    rule_names = F.array_distinct(F.transform(dq.violation_list(AMOUNTS, amounts.schema),
                                              lambda v: v["rule"]))
    dup_ids = (dq.duplicate_keys(amounts.select(KEY), KEY)
               .select(F.col(KEY).alias("_dup_key"), F.lit(True).alias("_dup")))
    orphan_lines = (amounts.select("claim_procedure_id").filter(F.col("claim_procedure_id")
                                                                .isNotNull()).distinct()
                    .join(claim_lines.select("claim_procedure_id"), "claim_procedure_id",
                          "left_anti")
                    .withColumn("_orphan", F.lit(True)))
    joined = (amounts.join(dup_ids, F.col(KEY).eqNullSafe(F.col("_dup_key")), "left")
              .drop("_dup_key")
              .join(orphan_lines, "claim_procedure_id", "left"))
    return (joined.withColumn("reasons", F.concat(
                rule_names,
                F.when(F.col("_dup"), F.array(F.lit("duplicate_key"))).otherwise(F.array()),
                F.when(F.col("_orphan"), F.array(F.lit("orphan"))).otherwise(F.array())))
            .drop("_dup", "_orphan")
            .select(*amounts.columns, "reasons"))


def amounts_contract_check(spark: SparkSession, source_dir: str,
                           output_dir: str | None = None, user: str = DEFAULT_USER,
                           now: Stamp = DEFAULT_NOW) -> DataFrame:
    """Split a delivery into accepted rows and a quarantine; count each outcome.

    Columns that the delivery omits get the contract's defaults (``user``, ``now``) first.

    One scan and one write: every row goes to ``checked/status=accepted`` or
    ``checked/status=quarantine`` with its list of reasons, the accepted rows
    conformed to the contract. When the delivered types differ from the
    contract's, the quarantine keeps the rows as delivered in a second write,
    so no out-of-range value is lost. The counts then read back only the
    ``reasons`` column.
    """
    t = TableSet(spark, source_dir)
    out = output_dir or run_dir(spark, "amounts_contract_check")
    amounts = dq.apply_defaults(_amounts(spark, source_dir), AMOUNTS, user, now)
    checked = with_reasons(amounts, t["claim_lines"]).withColumn(
        "status", F.when(F.size("reasons") == 0, "accepted").otherwise("quarantine"))
    same_types = dq.conform(amounts, AMOUNTS).schema == amounts.select(
        *[c.name for c in AMOUNTS.columns]).schema
    conformed = [F.col(c.name).cast(c.data_type).alias(c.name) for c in AMOUNTS.columns]
    with open_partitions(spark, 2):
        if same_types:
            (checked.select(*conformed, "reasons", "status")
             .write.mode("errorifexists").partitionBy("status").parquet(f"{out}/checked"))
        else:
            (checked.filter(F.col("status") == "accepted").select(*conformed, "reasons", "status")
             .write.mode("errorifexists").partitionBy("status").parquet(f"{out}/checked"))
            (checked.filter(F.col("status") == "quarantine").drop("status")
             .write.mode("errorifexists").parquet(f"{out}/checked/status=quarantine"))
    reasons = spark.read.schema("reasons array<string>, status string").parquet(f"{out}/checked")
    tags = F.when(F.size("reasons") == 0, F.array(F.lit("accepted"))).otherwise(F.col("reasons"))
    counts = (reasons.select(F.explode(tags).alias("outcome")).groupBy("outcome")
              .agg(F.count(F.lit(1)).alias("rows")))
    found = {r.outcome: r.rows for r in counts.collect()}
    return spark.createDataFrame([(o, int(found.get(o, 0))) for o in OUTCOMES],
                                 "outcome string, rows long")


# Reference SQL (DuckDB) -------------------------------------------------------

_REQUIRED = ["adjudication_result_amount_id", "claim_procedure_id", "plan_iteration_index",
             "active", "created_user_name", "created_date", "modified_user_name",
             "modified_date"]

_CHECKS = (
    [f"SELECT {KEY}, '{c}' AS column_name, 'not_null' AS rule FROM result_amounts "
     f"WHERE {c} IS NULL" for c in _REQUIRED]
    + [f"SELECT {KEY}, '{c}', 'max_length' FROM result_amounts WHERE length({c}) > 128"
       for c in ("created_user_name", "modified_user_name")]
    + [f"SELECT {KEY}, '{m}', 'decimal_range' FROM result_amounts "
       f"WHERE {m} IS NOT NULL AND TRY_CAST({m} AS DECIMAL(19,4)) IS NULL"
       for m in AMOUNT_MEASURES])

AMOUNT_COLUMN_VIOLATIONS_SQL = "\nUNION ALL\n".join(_CHECKS)

DUPLICATE_AMOUNT_KEYS_SQL = f"""
SELECT {KEY}, count(*) AS rows FROM result_amounts GROUP BY {KEY} HAVING count(*) > 1
"""

DUPLICATE_AMOUNT_LINES_SQL = """
SELECT claim_procedure_id, plan_iteration_index, count(*) AS rows FROM result_amounts
GROUP BY claim_procedure_id, plan_iteration_index HAVING count(*) > 1
"""

ORPHAN_AMOUNT_ROWS_SQL = f"""
SELECT {KEY}, claim_procedure_id FROM result_amounts a
WHERE claim_procedure_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM claim_lines l WHERE l.claim_procedure_id = a.claim_procedure_id)
"""

ASSIGN_AMOUNT_IDENTITY_SQL = f"""
SELECT {KEY}, row_number() OVER (ORDER BY claim_procedure_id,
       plan_iteration_index NULLS FIRST, {KEY}) AS new_id
FROM result_amounts
"""

AMOUNTS_CONTRACT_CHECK_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, * FROM result_amounts),
v AS (SELECT DISTINCT rid, rule FROM (
        SELECT rid, 'not_null' AS rule FROM r WHERE {' OR '.join(c + ' IS NULL' for c in _REQUIRED)}
        UNION ALL SELECT rid, 'max_length' FROM r
          WHERE length(created_user_name) > 128 OR length(modified_user_name) > 128
        UNION ALL SELECT rid, 'decimal_range' FROM r WHERE false
        UNION ALL SELECT rid, 'duplicate_key' FROM r WHERE {KEY} IN (
          SELECT {KEY} FROM result_amounts GROUP BY {KEY} HAVING count(*) > 1)
        UNION ALL SELECT rid, 'orphan' FROM r WHERE claim_procedure_id IS NOT NULL
          AND claim_procedure_id NOT IN (SELECT claim_procedure_id FROM claim_lines))),
o AS (SELECT unnest(['accepted', 'not_null', 'max_length', 'decimal_range', 'duplicate_key',
                     'orphan']) AS outcome)
SELECT outcome, (CASE WHEN outcome = 'accepted'
                      THEN (SELECT count(*) FROM r WHERE rid NOT IN (SELECT rid FROM v))
                      ELSE (SELECT count(*) FROM v WHERE v.rule = o.outcome) END)::BIGINT AS rows
FROM o
"""
