"""Readable labels for the agent's schedule codes."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from claimforge.functions.formatting import packed_time

# Frequency type codes of an agent schedule and their labels.
FREQUENCY_LABELS = {
    1: "One time only", 4: "Daily", 8: "Weekly", 16: "Monthly", 32: "Monthly relative",
    64: "When SQL Server Agent starts", 128: "When computer is idle",
}
# Interval labels used for frequency types 4, 8, 16 and 32: 1-7 are weekdays.
INTERVAL_LABELS = {
    1: "Sunday", 2: "Monday", 3: "Tuesday", 4: "Wednesday", 5: "Thursday", 6: "Friday",
    7: "Saturday", 8: "Day", 9: "Weekdays", 10: "Weekend days",
}
INTERVAL_FREQUENCIES = (4, 8, 16, 32)
# Sub-day type codes and their labels.
SUBDAY_LABELS = {1: "At the specified time", 2: "Seconds", 4: "Minutes", 8: "Hours"}


def _lookup(col: Column, labels: dict[int, str], otherwise: Column) -> Column:
    expr = None
    for code, label in labels.items():
        expr = F.when(col == code, label) if expr is None else expr.when(col == code, label)
    return expr.otherwise(otherwise)


def schedule_status(enabled: Column) -> Column:
    return F.when(enabled == 1, "Enabled").when(enabled == 0, "Disabled").otherwise("No Schedule")


def frequency(freq_type: Column) -> Column:
    return _lookup(freq_type, FREQUENCY_LABELS, F.lit("Unknown"))


def frequency_interval(freq_type: Column, freq_interval: Column) -> Column:
    return F.when(freq_type.isin(list(INTERVAL_FREQUENCIES)),
                  _lookup(freq_interval, INTERVAL_LABELS, freq_interval.cast("string"))
                  ).otherwise("N/A")


def subday_type(freq_subday_type: Column) -> Column:
    return _lookup(freq_subday_type, SUBDAY_LABELS, F.lit("N/A"))


def time_or_interval(freq_subday_type: Column, active_start_time: Column,
                     freq_subday_interval: Column) -> Column:
    return F.when(freq_subday_type == 1, packed_time(active_start_time)).otherwise(
        freq_subday_interval.cast("string"))


def schedule_name(name: Column, schedule_id: Column) -> Column:
    return F.when(schedule_id.isNull(), "No Schedule").otherwise(name)
