"""Calendar features on zone-less timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_label(ts: Column) -> Column:
    """'YYYY-Mmm' label of a timestamp or date, e.g. 2024-M03."""
    return F.concat(F.year(ts).cast("string"), F.lit("-M"), F.lpad(F.month(ts).cast("string"), 2, "0"))


def month_label_of(month: str) -> str:
    """'YYYY-Mmm' label of a 'yyyy-MM' month."""
    y, m = month.split("-")[:2]
    return f"{int(y)}-M{int(m):02d}"


def is_weekday(ts: Column) -> Column:
    """Monday to Friday."""
    return F.dayofweek(ts).between(2, 6)


def hour_band(hour: Column) -> Column:
    """'home' for hours 0–5 and 20–23, 'work' for 8–16, else 'others'."""
    return (
        F.when(hour.between(0, 5) | hour.between(20, 23), F.lit("home"))
        .when(hour.between(8, 16), F.lit("work"))
        .otherwise(F.lit("others"))
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when reversed), independent of the session zone."""
    return F.timestamp_diff("SECOND", start, end)
