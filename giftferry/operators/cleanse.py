"""Row-level cleansing operators that span multiple columns. None of them triggers a shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftferry.functions.columns import case_when, flag, fill_null, quoted
from giftferry.functions.dates import timestamp_ntz_literal
from giftferry.functions.text import blank_to_null, concat_non_blank
from giftferry.operators.changes import update_where

# Timestamp range supported by the target system.
MIN_YEAR = 1753
MAX_TIMESTAMP = datetime(2500, 1, 1)


def normalize_blanks(df: DataFrame, *columns: str) -> DataFrame:
    """Replace empty strings in ``columns`` with null."""
    return df.withColumns(
        {name: F.expr(f"nullif({quoted(name)}, '')") for name in columns}
    )


def apply_corrections(
    df: DataFrame, column: str, fixes: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Where ``column`` equals a key of ``fixes``, apply that fix's column assignments. Fixes do not chain."""
    corrected = {}
    for name in dict.fromkeys(name for fix in fixes.values() for name in fix):
        rules = [
            (F.col(column) == bad_value, fix[name])
            for bad_value, fix in fixes.items()
            if name in fix
        ]
        corrected[name] = case_when(rules, default=F.col(name))
    return df.withColumns(corrected)


def order_audit_dates(
    df: DataFrame, created: str = "created_at", modified: str = "modified_at"
) -> DataFrame:
    """Swap the timestamps where ``modified`` precedes ``created``. Rows where either is null are unchanged."""
    created_ts = F.col(created)
    modified_ts = F.col(modified)
    return update_where(
        df, modified_ts < created_ts, **{created: modified_ts, modified: created_ts}
    )


def repair_sentinel_dates(df: DataFrame, start: str, end: str) -> DataFrame:
    """Replace sentinel dates ("never" or "unknown") in an interval to fit the target's supported range.

    A far-future end is set to the start, if that is non-null; a far-future start becomes null; an end before
    ``MIN_YEAR`` is set to the repaired start.
    """
    start_ts = F.col(start)
    end_ts = F.col(end)
    max_ts = timestamp_ntz_literal(MAX_TIMESTAMP)
    end_ts = F.when((end_ts > max_ts) & start_ts.isNotNull(), start_ts).otherwise(
        end_ts
    )
    start_ts = F.when(start_ts <= max_ts, start_ts)
    return df.withColumns(
        {
            start: start_ts,
            end: F.when(F.year(end_ts) < MIN_YEAR, start_ts).otherwise(end_ts),
        }
    )


def fill_interval_start(
    df: DataFrame, start: str, end: str, fallback: str
) -> DataFrame:
    """Fill a null ``start`` from the ``fallback`` column where ``end`` is non-null."""
    return update_where(
        df, F.col(start).isNull() & F.col(end).isNotNull(), **{start: F.col(fallback)}
    )


def impute_required(
    df: DataFrame, column: str, fallbacks: Sequence[Column], notes: str, note: str
) -> DataFrame:
    """Fill a null ``column`` with the first non-null fallback, and append ``note`` to the ``notes`` column."""
    updated_notes = concat_non_blank(" ", notes, F.lit(note))
    return update_where(
        df,
        F.col(column).isNull(),
        **{column: F.coalesce(*fallbacks), notes: updated_notes},
    )


def seasonal_window(df: DataFrame, month_flags: Sequence[str]) -> DataFrame:
    """Add ``start_month``, ``start_day``, ``end_month`` and ``end_day`` from twelve Y/N flags, January first.

    Months wrap around the year. A season starts at the first N-to-Y transition and ends before the first Y-to-N
    transition, both searched from January. Other flag values count as neither Y nor N. February ends on the 28th.
    """
    flags = [
        f"if({quoted(name)} IN ('Y', 'N'), {quoted(name)}, '-')" for name in month_flags
    ]
    # Prepend December so that the position of a pair of flags equals the month of its second flag.
    mask = f"concat({', '.join([flags[-1], *flags])})"
    bounds = df.selectExpr(
        "*",
        f"nullif(instr({mask}, 'NY'), 0) AS _on",
        f"nullif(instr({mask}, 'YN'), 0) AS _off",
    )
    end_month = "(pmod(_off - 2, 12) + 1)"
    return bounds.selectExpr(
        "* EXCEPT (_on, _off)",
        "lpad(CAST(_on AS STRING), 2, '0') AS start_month",
        "if(_on IS NULL, NULL, '01') AS start_day",
        f"lpad(CAST({end_month} AS STRING), 2, '0') AS end_month",
        f"CAST(day(last_day(make_date(2001, {end_month}, 1))) AS STRING) AS end_day",
    )


def mask_emails(df: DataFrame, column: str, suffix: str, placeholder: str) -> DataFrame:
    """Split ``column`` into an undeliverable ``email_address`` and a ``web_address``.

    A value with an at sign and a later dot is treated as an email and lowercased. Any other value moves to
    ``web_address`` and ``placeholder`` is used as the email. In both cases ``suffix`` is appended to the email.
    """
    address = F.col(column)
    is_email = flag(address.like("%@%.%"))
    return df.withColumns(
        {
            "email_address": F.concat(
                F.when(is_email, F.lower(address)).otherwise(placeholder), F.lit(suffix)
            ),
            "web_address": F.when(is_email, "").otherwise(fill_null(address, "")),
        }
    )


def split_fixed_width(
    df: DataFrame, sources: Sequence[Column], **slices: tuple[int, int]
) -> DataFrame:
    """Extract ``name=(first, last)`` character ranges from the first non-null, non-blank value in ``sources``."""
    text = F.coalesce(*map(blank_to_null, sources))
    return df.withColumns(
        {
            name: text.substr(first, last - first + 1)
            for name, (first, last) in slices.items()
        }
    )
