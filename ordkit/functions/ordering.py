"""Column expressions that give values a total numeric order usable as sort keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def number_key(col: Column | str) -> Column:
    """Sort and grouping key for a double: -0.0 becomes 0.0 and every NaN the one NaN.

    Spark already orders NaN above +infinity and treats NaNs as equal; folding the
    zero sign and the NaN payload makes the key safe for hashing and literals too.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (
        F.when(F.isnan(c), F.lit(float("nan")))
        .when(c == 0.0, F.lit(0.0))
        .otherwise(c)
    )


def nulls_last(col: Column | str, fill=0) -> list[Column]:
    """Two non-null key parts that order ``col`` ascending with nulls after all values."""
    c = F.col(col) if isinstance(col, str) else col
    return [c.isNull().cast("int"), F.coalesce(c, F.lit(fill))]


def to_cents(col: Column | str) -> Column:
    """Money as integer cents: times 100, rounded half away from zero."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c * 100.0, 0).cast("long")


def utc_day(col: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))
