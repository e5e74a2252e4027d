"""Small column expressions: literals, name comparison, network levels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

from claimforge.rules import Rules, DEFAULT_RULES


def ts_literal(value: dt.datetime | dt.date | str) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def as_datetime(value: dt.datetime | dt.date | str) -> dt.datetime:
    """Normalise a parameter to a naive datetime."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def name_key(col: Column | str) -> Column:
    """Comparison key for names and codes: case and trailing spaces ignored.

    This mirrors the case-insensitive, pad-insensitive collation the claims
    database compares names with; the stored spelling is what gets output.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def blank(col: Column | str) -> Column:
    """NULL read as empty text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c, F.lit(""))


def names_differ(left: Column, right: Column) -> Column:
    """``left <> right`` with NULL read as empty, ignoring case and trailing spaces."""
    return name_key(blank(left)) != name_key(blank(right))


def network_level(network_id: Column, rules: Rules = DEFAULT_RULES,
                  otherwise: Column | None = None) -> Column:
    """Level written for a network: the rules' table, else ``otherwise`` (NULL)."""
    by_level: dict[int, list[int]] = {}
    for network, level in rules.level_by_network:
        by_level.setdefault(level, []).append(network)
    expr = None
    for level, networks in by_level.items():
        cond = network_id.isin(networks)
        expr = F.when(cond, F.lit(level)) if expr is None else expr.when(cond, F.lit(level))
    fallback = otherwise if otherwise is not None else F.lit(None).cast("int")
    return expr.otherwise(fallback).cast("int")
