"""Reports over a folder of tables, each with its reference SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from claimforge.operators import reconcile as rc
from claimforge.operators import reports
from claimforge.queries.reconciliation import LINE_NETWORK_MISMATCHES_SQL
from claimforge.rules import DEFAULT_NOW, DEFAULT_SINCE
from claimforge.session import run_dir
from claimforge.sources.tables import TableSet


def repair_rate_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """The trend of repairs: per logging day, claims logged, changed afterwards and logged again."""
    t = TableSet(spark, source_dir)
    return reports.repair_rate(t["mismatch_queue"], t["claim_lines"], t["result_keys"],
                               t["network_overrides"])


def replacement_payment_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each replaced claim was paid before and after, to find over- and underpayments."""
    t = TableSet(spark, source_dir)
    return reports.payment_changes(t["batch_items"], t["claim_lines"], t["result_amounts"])


def claim_turnaround_report(spark: SparkSession, source_dir: str,
                            now: dt.datetime | str = DEFAULT_NOW) -> DataFrame:
    """The share of claims adjudicated within ten business days, by month of receipt."""
    t = TableSet(spark, source_dir)
    return reports.turnaround(t["claims"], t["claim_lines"], t["result_amounts"], now)


def claim_families(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each claim with the family of claims that replaced one another."""
    t = TableSet(spark, source_dir)
    return reports.claim_families(t["claims"], t["batch_items"])


def network_payment_report(spark: SparkSession, source_dir: str,
                           since: dt.datetime | str = DEFAULT_SINCE) -> DataFrame:
    """What was paid per month and network, and how much of it on lines in a wrong network."""
    t = TableSet(spark, source_dir)
    found = rc.line_mismatches(rc.ReconTables.from_folder(spark, source_dir), since=since)
    return reports.network_payments(t["claims"], t["claim_lines"], t["result_amounts"], t["result_keys"],
                                    t["network_overrides"], t["networks"], found)


def overpayment_letters(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write a JSON letter for each claim that its replacement shows as overpaid."""
    t = TableSet(spark, source_dir)
    out = f"{output_dir or run_dir(spark, 'overpayment_letters')}/letters"
    letters = reports.overpayment_letters(replacement_payment_changes(spark, source_dir), t["claims"],
                                          t["claim_lines"], t["result_amounts"])
    letters.write.mode("errorifexists").json(out)
    return spark.read.schema(letters.schema).json(out)


# Reference SQL (DuckDB) -------------------------------------------------------

REPAIR_RATE_BY_DAY_SQL = """
WITH logged AS (
  SELECT DISTINCT claim_id, created_date::DATE AS logged_on,
         min(created_date) OVER (PARTITION BY claim_id, created_date::DATE) AS first
  FROM mismatch_queue WHERE created_date IS NOT NULL)
SELECT logged_on, count(claim_id) AS logged,
       count(*) FILTER (EXISTS (
         SELECT 1 FROM claim_lines l JOIN result_keys k USING (claim_procedure_id)
         JOIN network_overrides o USING (adjudication_result_key_id)
         WHERE l.claim_id = g.claim_id AND (o.created_date >= g.first OR o.modified_date >= g.first)
       )) AS changed,
       count(*) FILTER (EXISTS (
         SELECT 1 FROM mismatch_queue q
         WHERE q.claim_id = g.claim_id AND q.created_date::DATE > g.logged_on)) AS relogged
FROM logged g GROUP BY logged_on
"""

REPLACEMENT_PAYMENT_CHANGES_SQL = """
WITH paid AS (
  SELECT claim_id, sum(net_payment) AS paid
  FROM claim_lines JOIN result_amounts USING (claim_procedure_id) GROUP BY claim_id),
pairs AS (
  SELECT DISTINCT claim_id, new_claim_id FROM batch_items
  WHERE claim_id IS NOT NULL AND new_claim_id IS NOT NULL AND adjudicate_time IS NOT NULL)
SELECT p.claim_id, p.new_claim_id, coalesce(a.paid, 0)::DECIMAL(29,4) AS old_payment,
       coalesce(b.paid, 0)::DECIMAL(29,4) AS new_payment,
       (coalesce(b.paid, 0) - coalesce(a.paid, 0))::DECIMAL(29,4) AS change
FROM pairs p LEFT JOIN paid a ON a.claim_id = p.claim_id LEFT JOIN paid b ON b.claim_id = p.new_claim_id
"""

CLAIM_TURNAROUND_REPORT_SQL = """
WITH due AS (
  SELECT claim_id, received_date,
         list_filter(range(1, 20), lambda d: isodow(received_date::DATE + d::INTEGER) < 6)[10] AS days
  FROM claims),
done AS (
  SELECT d.claim_id, min(a.created_date) AS adjudicated
  FROM due d JOIN claim_lines l ON l.claim_id = d.claim_id
  JOIN result_amounts a ON a.claim_procedure_id = l.claim_procedure_id
  WHERE a.created_date >= d.received_date GROUP BY d.claim_id),
state AS (
  SELECT date_trunc('month', received_date)::DATE AS received_month,
         coalesce(adjudicated::DATE <= received_date::DATE + days::INTEGER, false) AS good,
         received_date::DATE + days::INTEGER < DATE '2026-06-30' AS past
  FROM due LEFT JOIN done USING (claim_id)),
counts AS (
  SELECT received_month, count(*) AS claims, count(*) FILTER (good) AS on_time,
         count(*) FILTER (NOT good AND past) AS late FROM state GROUP BY received_month)
SELECT *, claims - on_time - late AS open,
       CASE WHEN on_time + late > 0 THEN on_time::DOUBLE / (on_time + late) END AS on_time_share,
       CASE WHEN on_time + late > 0 THEN on_time::DOUBLE / (on_time + late) >= 0.9 END AS target_met
FROM counts
"""

CLAIM_FAMILIES_SQL = """
WITH RECURSIVE pairs AS (
  SELECT claim_id AS a, new_claim_id AS b FROM batch_items WHERE claim_id IS NOT NULL AND new_claim_id IS NOT NULL
  UNION SELECT c.claim_id, d.claim_id FROM claims c JOIN claims d ON lower(rtrim(c.claim_ud)) = lower(rtrim(d.claim_ud))),
links AS (SELECT a, b FROM pairs UNION SELECT b, a FROM pairs),
reach AS (
  SELECT claim_id AS a, claim_id AS b FROM claims
  UNION SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b)
SELECT a AS claim_id, min(b) AS family_id, count(*) AS members
FROM reach WHERE b IN (SELECT claim_id FROM claims) GROUP BY a
"""

NETWORK_PAYMENT_REPORT_SQL = f"""
WITH keyed AS (
  SELECT claim_procedure_id, plan_iteration_index, min(adjudication_result_key_id) AS id
  FROM result_keys GROUP BY ALL),
rows AS (
  SELECT date_trunc('month', c.received_date)::DATE AS received_month, coalesce(o.provider_network_id, b.provider_network_id) AS nid,
         l.claim_id, coalesce(a.net_payment, 0) AS net, coalesce(a.member_expense_amount, 0) AS member,
         k.id IN (SELECT adjudication_result_key_id FROM ({LINE_NETWORK_MISMATCHES_SQL})) AS wrong
  FROM result_amounts a JOIN claim_lines l USING (claim_procedure_id)
  LEFT JOIN claims c ON c.claim_id = l.claim_id
  LEFT JOIN keyed k ON k.claim_procedure_id = a.claim_procedure_id AND k.plan_iteration_index = a.plan_iteration_index
  LEFT JOIN result_keys r ON r.adjudication_result_key_id = k.id
  LEFT JOIN networks b ON b.provider_network_id = r.provider_network_id
  LEFT JOIN network_overrides v ON v.adjudication_result_key_id = k.id
  LEFT JOIN networks o ON o.provider_network_id = v.provider_network_id)
SELECT received_month, nid AS provider_network_id, n.provider_network_nm, count(DISTINCT claim_id) AS claims,
       sum(net)::DECIMAL(29,4) AS net_payment, sum(member)::DECIMAL(29,4) AS member_expense,
       coalesce(sum(net) FILTER (WHERE wrong), 0)::DECIMAL(29,4) AS mismatched_payment
FROM rows LEFT JOIN networks n ON n.provider_network_id = nid GROUP BY ALL
"""
