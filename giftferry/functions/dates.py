"""Date expressions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from giftferry.functions.columns import ColumnLike, as_column, fill_null
from giftferry.functions.text import blank_to_null

# The legacy system stores unknown dates as a placeholder date in this year.
PLACEHOLDER_YEAR = 1900


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal, which is independent of the session time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat(sep=' ')}'")


def as_date(column: ColumnLike) -> Column:
    return as_column(column).cast("date")


def format_date(column: ColumnLike, pattern: str) -> Column:
    return F.date_format(as_date(column), pattern)


def date_from_parts(
    year: ColumnLike, month: ColumnLike, day_of_month: ColumnLike
) -> Column:
    """Parse a date from year, month and day strings, returning null if invalid. A missing day defaults to 1.

    The year must have four digits (0001 or later); the month and day may have one or two.
    """
    dash = F.lit("-")
    date_str = F.concat(
        as_column(year),
        dash,
        as_column(month),
        dash,
        fill_null(blank_to_null(day_of_month), "1"),
    )
    return F.when(
        date_str.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"),
        date_str.try_cast("date"),
    )
