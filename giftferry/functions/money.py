"""Exact decimal arithmetic for monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from giftferry.functions.columns import ColumnLike, as_column, fill_null, quoted

MONEY_TYPE = "decimal(19,4)"
GRAND_TOTAL_TYPE = "decimal(38,4)"
PERCENTAGE_TYPE = "decimal(25,2)"


def money_sum(amount: ColumnLike) -> Column:
    """Sum amounts as the target system's money type. Returns null if all amounts are null."""
    return F.sum(as_column(amount)).cast(MONEY_TYPE)


def grand_total(amount: ColumnLike) -> Column:
    """Sum amounts with enough precision for an entire ledger. Returns 0 if all amounts are null."""
    return fill_null(F.sum(as_column(amount)), 0).cast(GRAND_TOTAL_TYPE)


def percentage(numerator: str, denominator: str) -> Column:
    """Return ``100 * numerator / denominator``, rounded half away from zero to two decimal places.

    ``denominator`` must not be 0. Decimal division rounds implicitly, which could push a quotient just below the
    midpoint over it. To avoid double rounding, the quotient is first truncated to exactly three decimal places.
    """
    scaled = f"({quoted(numerator)} * 100000)"
    divisor = quoted(denominator)
    thousandths = (
        f"CAST(({scaled} - {scaled} % {divisor}) / {divisor} AS decimal(30,0))"
    )
    return F.expr(f"CAST({thousandths} * 0.001 AS {PERCENTAGE_TYPE})")
