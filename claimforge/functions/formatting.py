"""Display formatting: money text, packed agent dates, CSV quoting."""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import (BooleanType, DataType, DecimalType, DoubleType,
                               FloatType, TimestampNTZType, TimestampType)


def money_text(col: Column) -> Column:
    """Two decimals with thousands separators, halves rounded away from zero.

    ``format_number`` alone rounds half to even, so the value is rounded first
    (``round`` rounds half up, i.e. away from zero).
    """
    return F.format_number(F.round(col, 2), 2)


def display_text(col: Column, data_type: DataType) -> Column:
    """Display text of a value by type; NULL becomes empty text."""
    if isinstance(data_type, BooleanType):
        text = F.when(col, F.lit("1")).when(~col, F.lit("0"))
    elif isinstance(data_type, (DecimalType, DoubleType, FloatType)):
        text = money_text(col)
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(""))


def packed_datetime(date_col: Column, time_col: Column) -> Column:
    """Agent-style packed ``yyyyMMdd`` and ``HHmmss`` integers as text.

    Date 0 means the job never ran and gives ``Never``; NULL gives NULL.
    """
    d = F.lpad(date_col.cast("string"), 8, "0")
    t = F.lpad(time_col.cast("string"), 6, "0")
    text = F.concat(F.substring(d, 1, 4), F.lit("-"), F.substring(d, 5, 2), F.lit("-"),
                    F.substring(d, 7, 2), F.lit(" "), F.substring(t, 1, 2), F.lit(":"),
                    F.substring(t, 3, 2), F.lit(":"), F.substring(t, 5, 2))
    return F.when(date_col == 0, F.lit("Never")).otherwise(text)


def packed_time(time_col: Column) -> Column:
    """Packed ``HHmmss`` integer as ``HH:mm:ss``."""
    t = F.lpad(time_col.cast("string"), 6, "0")
    return F.concat(F.substring(t, 1, 2), F.lit(":"), F.substring(t, 3, 2), F.lit(":"),
                    F.substring(t, 5, 2))


def timestamp_text(col: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` with the fraction dropped."""
    return F.date_format(col, "yyyy-MM-dd HH:mm:ss")


def csv_quote(col: Column) -> Column:
    """A value in double quotes with inner double quotes doubled; NULL as ``""``."""
    return F.concat(F.lit('"'), F.replace(F.coalesce(col, F.lit("")), F.lit('"'), F.lit('""')),
                    F.lit('"'))


def report_text(col: Column, data_type: DataType) -> Column:
    """Report-file text of a value: booleans True/False, whole-second timestamps."""
    if isinstance(data_type, BooleanType):
        return F.when(col, F.lit("True")).when(~col, F.lit("False"))
    if isinstance(data_type, (TimestampNTZType, TimestampType)):
        return timestamp_text(col)
    return col.cast("string")


def csv_line(cols: list[Column]) -> Column:
    """Comma-joined, fully quoted CSV line."""
    return F.concat_ws(",", *[csv_quote(c) for c in cols])
