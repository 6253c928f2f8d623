"""Operators for unpivoting columns into rows and unioning tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftferry.functions.columns import ColumnNames, quoted, sql_text
from giftferry.operators.lookups import drop_matching


def unpivot_slots(
    df: DataFrame, slots: Mapping[str, Sequence[str]], keep_empty: bool = False
) -> DataFrame:
    """Unpivot a repeating group in a single pass into one row per populated slot, with a 1-based ``slot`` number.

    ``slots`` maps each output column to its source columns, in slot order. A slot is populated if the first output
    column, which holds its text, is neither null nor empty. With ``keep_empty``, rows without any populated slot
    are retained with nulls in the output columns.
    """
    structs = []
    for slot_number, sources in enumerate(zip(*slots.values(), strict=True), start=1):
        fields = ", ".join(
            f"{quoted(source)} AS {quoted(name)}"
            for name, source in zip(slots, sources)
        )
        structs.append(f"struct({slot_number} AS slot, {fields})")
    slot_array = f"array({', '.join(structs)})"
    text_col = quoted(next(iter(slots)))
    if keep_empty:
        unpivoted = df.selectExpr(
            "*", f"inline_outer(filter({slot_array}, entry -> entry.{text_col} <> ''))"
        )
    else:
        unpivoted = df.selectExpr("*", f"inline({slot_array})").filter(
            f"{text_col} <> ''"
        )
    return unpivoted.drop(*(source for sources in slots.values() for source in sources))


def melt_text(
    df: DataFrame,
    columns: Sequence[str],
    name_col: str,
    value_col: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot ``columns`` into one row per non-null value: the ``keep`` columns, column name and value as a string."""
    structs = ", ".join(
        f"struct({sql_text(column)} AS {quoted(name_col)}, CAST({quoted(column)} AS STRING) AS {quoted(value_col)})"
        for column in columns
    )
    return df.selectExpr(*map(quoted, keep), f"inline(array({structs}))").filter(
        F.col(value_col).isNotNull()
    )


def union_by_key(left: DataFrame, right: DataFrame, on: ColumnNames) -> DataFrame:
    """Union ``left`` with the rows of ``right`` whose key is not in ``left``. Missing columns are filled with nulls."""
    return left.unionByName(drop_matching(right, left, on), allowMissingColumns=True)
