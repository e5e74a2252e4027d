"""Per-claim explanation-of-benefits (EOB) extracts.

Rows of the requested claim numbers are formatted by type and turned into
fully quoted CSV lines, one text per claim. Requests are matched before the
large joins, so only requested claims reach the line and amount joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from claimforge.functions.formatting import csv_line, display_text
from claimforge.operators.sequence import number_rows

EOB_COLUMNS = ["claim_ud", "claim_id", "claim_line_sequence", "procedure_code",
               "plan_iteration_index", "adjudication_result_amount_id", "net_payment",
               "contract_amount", "deductible_amount", "copay_amount", "coinsurance_amount",
               "member_expense_amount", "is_capitated"]
EXTRACT_ORDER = ["claim_id", "claim_line_sequence", "plan_iteration_index",
                 "adjudication_result_amount_id"]


def eob_rows(claims: DataFrame, claim_lines: DataFrame, amounts: DataFrame) -> DataFrame:
    """EOB rows: one per amounts row whose line and claim exist.

    Joined from the claims outwards (claims, their lines, the lines' amounts),
    so when ``claims`` is a small selection the large tables are only probed
    for it; the joins run in the order written.
    """
    lines = (claim_lines.select("claim_procedure_id", "claim_id", "claim_line_sequence",
                                "procedure_code")
             .join(claims.select("claim_id", "claim_ud"), "claim_id"))
    return amounts.join(lines, "claim_procedure_id").select(*EOB_COLUMNS)


def claim_extract(claims: DataFrame, claim_lines: DataFrame, amounts: DataFrame,
                  requested: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """EOB rows of the requested claim numbers (case ignored), minus ``exclude``.

    The request list is reduced to distinct keys and semi-joined to the
    claims first; a number asked for many times still gives each row once.
    """
    wanted = requested.select(F.lower("claim_ud").alias("_want")).distinct()
    picked = claims.join(wanted, F.lower(claims["claim_ud"]) == wanted["_want"], "left_semi")
    rows = eob_rows(picked, claim_lines, amounts)
    return rows.drop(*exclude) if exclude else rows


def format_extract(df: DataFrame) -> DataFrame:
    """Every column as display text, chosen by its type."""
    return df.select(*[display_text(F.col(f.name), f.dataType).alias(f.name)
                       for f in df.schema.fields])


def extract_header(columns: list[str]) -> str:
    """The quoted header line of an extract."""
    return ",".join('"' + c.replace('"', '""') + '"' for c in columns)


def extract_body(rows: DataFrame, key: str = "claim_ud",
                 order: list[str] | None = None) -> tuple[DataFrame, list[str]]:
    """One quoted ``line`` for each typed extract row, with its ``key``; and the columns to sort by.

    Lines are ordered by typed values (numbers as numbers, NULLs first), not by their text.
    """
    order = order or [c for c in EXTRACT_ORDER if c in rows.columns]
    places = [f"_o{i}" for i in range(len(order))]
    text = [display_text(F.col(f.name), f.dataType) for f in rows.schema.fields]
    return rows.select(key, csv_line(text).alias("line"),
                       *[F.col(c).alias(place) for c, place in zip(order, places, strict=True)]), places


def extract_lines(rows: DataFrame, key: str = "claim_ud",
                  order: list[str] | None = None) -> DataFrame:
    """Per claim: a quoted header line, then one quoted line per row in order.

    Lines are numbered with ``number_rows``, so a claim with a very large extract is
    spread over many tasks instead of one window partition. The header comes with a
    claim's first row, so ``rows`` are computed once.
    """
    body, places = extract_body(rows, key, order)
    numbered = number_rows(body, [F.col(place).asc_nulls_first() for place in places], [key], "_n",
                           start_after=1)
    line = F.struct(F.col("_n").cast("int").alias("line_number"), "line")
    header = F.struct(F.lit(1).alias("line_number"), F.lit(extract_header(rows.columns)).alias("line"))
    lines = F.when(F.col("_n") == 2, F.array(header, line)).otherwise(F.array(line))
    return numbered.select(key, F.explode(lines).alias("l")).select(key, "l.*")
