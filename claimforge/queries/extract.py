"""Claim extract jobs: requested claims' EOB rows, formatted and written per claim."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from claimforge.operators import extract as ex
from claimforge.operators import files as fl
from claimforge.session import run_dir
from claimforge.sinks.files import write_files_by_key
from claimforge.sources.tables import TableSet

log = logging.getLogger(__name__)


def _requested(t: TableSet) -> DataFrame:
    return fl.load_id_list(fl.files_named(t["upload_files"], fl.ID_LIST_PREFIX))


def claim_extract_rows(spark: SparkSession, source_dir: str,
                       exclude: tuple[str, ...] = ()) -> DataFrame:
    """EOB rows of the claim numbers named in the uploaded id lists."""
    t = TableSet(spark, source_dir)
    return ex.claim_extract(t["claims"], t["claim_lines"], t["result_amounts"], _requested(t),
                            exclude)


def format_extract_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """The extract rows as display text."""
    return ex.format_extract(claim_extract_rows(spark, source_dir))


def extract_csv_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each claim's extract as numbered CSV lines, header first."""
    return ex.extract_lines(claim_extract_rows(spark, source_dir))


def write_claim_extract_files(spark: SparkSession, source_dir: str,
                              output_dir: str | None = None) -> DataFrame:
    """One ``<claim_ud>.csv`` per requested claim with rows (CRLF line ends)."""
    out = output_dir or run_dir(spark, "claim_extract_files")
    return _write_files(spark, claim_extract_rows(spark, source_dir), out)


def _write_files(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    body, order = ex.extract_body(rows)
    return write_files_by_key(spark, body, "claim_ud", order, folder, header=ex.extract_header(rows.columns))


def claim_eob_extract(spark: SparkSession, source_dir: str,
                      output_dir: str | None = None) -> DataFrame:
    """The extract job end to end; one row per distinct requested number.

    Numbers without rows get no file, are reported with ``found`` false and
    are written to a ``missing`` table beside the files.
    """
    t = TableSet(spark, source_dir)
    out = output_dir or run_dir(spark, "claim_eob_extract")
    requested = _requested(t)
    rows = ex.claim_extract(t["claims"], t["claim_lines"], t["result_amounts"], requested)
    written = _write_files(spark, rows, f"{out}/files")
    wanted = requested.select(F.upper(F.trim("claim_ud")).alias("claim_ud")).distinct()
    # Claims whose numbers differ only in case have a file each, but were asked for once.
    found = (written.groupBy(F.upper("claim_ud").alias("claim_ud"))
             .agg(F.sum("lines").cast("int").alias("lines")))
    result = (wanted.join(found, "claim_ud", "left")
              .select("claim_ud", F.col("lines").isNotNull().alias("found"),
                      F.coalesce("lines", F.lit(0)).cast("int").alias("lines")))
    missing = result.filter(~F.col("found")).select("claim_ud")
    missing.write.mode("errorifexists").parquet(f"{out}/missing")
    count = spark.read.parquet(f"{out}/missing").count()
    if count:
        log.warning("%d requested claim numbers have no extract rows", count)
    return result


# Reference SQL (DuckDB) -------------------------------------------------------

_REQUESTED = """
  SELECT DISTINCT lower(unnest(list_filter(lines, lambda x: lower(x) <> lower(lines[1]))))
         AS want
  FROM (SELECT list_filter(list_transform(
          regexp_split_to_array(regexp_replace(content, '^\\x{FEFF}', ''), '\\r\\n|\\n|\\r'),
          lambda x: trim(x, ' ')), lambda x: x <> '') AS lines
        FROM upload_files WHERE starts_with(file_name, 'claim_ids_'))"""

CLAIM_EXTRACT_ROWS_SQL = f"""
SELECT c.claim_ud, c.claim_id, l.claim_line_sequence, l.procedure_code, a.plan_iteration_index,
       a.adjudication_result_amount_id, a.net_payment, a.contract_amount, a.deductible_amount,
       a.copay_amount, a.coinsurance_amount, a.member_expense_amount, a.is_capitated
FROM result_amounts a
JOIN claim_lines l ON l.claim_procedure_id = a.claim_procedure_id
JOIN claims c ON c.claim_id = l.claim_id
WHERE lower(c.claim_ud) IN ({_REQUESTED})
"""


def _money(col: str) -> str:
    r = f"round({col}, 2)"
    return (f"CASE WHEN {col} IS NULL THEN '' ELSE "
            f"(CASE WHEN {r} < 0 THEN '-' ELSE '' END) "
            f"|| format('{{:,}}', CAST(trunc(abs({r})) AS BIGINT)) || '.' "
            f"|| lpad(CAST(CAST((abs({r}) - trunc(abs({r}))) * 100 AS BIGINT) AS VARCHAR), 2, '0')"
            f" END")


_MONEY_COLUMNS = ["net_payment", "contract_amount", "deductible_amount", "copay_amount",
                  "coinsurance_amount", "member_expense_amount"]
_TEXT_VALUES = (
    ["coalesce(claim_ud, '')", "coalesce(claim_id::VARCHAR, '')",
     "coalesce(claim_line_sequence::VARCHAR, '')", "coalesce(procedure_code, '')",
     "coalesce(plan_iteration_index::VARCHAR, '')",
     "coalesce(adjudication_result_amount_id::VARCHAR, '')"]
    + [_money(c) for c in _MONEY_COLUMNS]
    + ["CASE WHEN is_capitated THEN '1' WHEN NOT is_capitated THEN '0' ELSE '' END"])

FORMAT_EXTRACT_VALUES_SQL = (
    "SELECT " + ", ".join(f"{v} AS {c}" for v, c in zip(_TEXT_VALUES, ex.EOB_COLUMNS))
    + f" FROM ({CLAIM_EXTRACT_ROWS_SQL}) e")

_HEADER = ",".join(f'"{c}"' for c in ex.EOB_COLUMNS)
_QUOTED = " || ',' || ".join(f"""'"' || replace({v}, '"', '""') || '"'""" for v in _TEXT_VALUES)

EXTRACT_CSV_LINES_SQL = f"""
SELECT DISTINCT claim_ud, 1 AS line_number, '{_HEADER}' AS line FROM ({CLAIM_EXTRACT_ROWS_SQL}) h
UNION ALL
SELECT claim_ud, (1 + row_number() OVER (PARTITION BY claim_ud ORDER BY claim_id,
       claim_line_sequence, plan_iteration_index NULLS FIRST,
       adjudication_result_amount_id))::INTEGER, {_QUOTED}
FROM ({CLAIM_EXTRACT_ROWS_SQL}) e
"""

WRITE_CLAIM_EXTRACT_FILES_SQL = f"""
SELECT claim_ud, claim_ud || '.csv' AS file_name, (count(*) + 1)::INTEGER AS lines
FROM ({CLAIM_EXTRACT_ROWS_SQL}) e GROUP BY claim_ud
"""

CLAIM_EOB_EXTRACT_SQL = f"""
SELECT w.claim_ud, f.lines IS NOT NULL AS found, coalesce(f.lines, 0)::INTEGER AS lines
FROM (SELECT DISTINCT upper(trim(want, ' ')) AS claim_ud FROM ({_REQUESTED}) r) w
LEFT JOIN (SELECT upper(claim_ud) AS claim_ud, lines
           FROM ({WRITE_CLAIM_EXTRACT_FILES_SQL}) x) f USING (claim_ud)
"""
