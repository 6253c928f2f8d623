"""SPDX licence expressions, such as ``(MIT OR GPL-2.0-only) AND Zlib``, in Spark's built-in functions.

An expression follows its tag on one line. ``WITH`` binds most tightly, then ``AND``, then ``OR``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

TAG = "SPDX-License-Identifier:"
_IDENTIFIER = r"\w(?:[.:-]*+\w)*+\+?+"
_OPERAND = rf"{_IDENTIFIER}(?:[ \t]++WITH[ \t]++{_IDENTIFIER})?+"
_TERM = rf"[ \t(]*+{_OPERAND}[ \t)]*+"
_OPERATOR = r"(?:AND|OR)(?=[ \t(]++\w)"
# Matches an operand and its trailing operator, starting at a tag or immediately after the previous match.
CHAINED_OPERAND = rf"(?i)(?:{TAG}|\G(?<=AND|OR)){_TERM}{_OPERATOR}"


def split_operands_into_tags(text: Column) -> Column:
    """Give each operand its own paragraph and tag, so that an unknown operand does not mask later ones."""
    return F.regexp_replace(text, CHAINED_OPERAND, f"$0\n\n{TAG}")


def extract_expressions(text: Column) -> Column:
    """Extract the distinct SPDX expressions from a text, in order of appearance."""
    matches = F.regexp_extract_all(
        text, F.lit(f"(?i){TAG}({_TERM}(?:{_OPERATOR}{_TERM})*+)"), 1
    )
    return F.array_distinct(
        F.transform(matches, lambda expression: F.btrim(expression, F.lit(" \t")))
    )


def min_strictness(
    expression: Column, strictness_fn: Callable[[Column], Column]
) -> Column:
    """Return the minimum strictness over an expression's alternatives. ``strictness_fn`` must be non-negative.

    Each open parenthesis has a stack frame holding the ``best`` completed alternative and the ``current`` one. An
    unclosed parenthesis extends to the end of the expression, and an unmatched closing parenthesis is ignored.
    """

    def make_frame(best: Column, current: Column) -> Column:
        return F.array(
            F.struct(
                best.cast("int").alias("best"), current.cast("int").alias("current")
            )
        )

    def eval_top(stack: Column) -> Column:
        return F.least(stack[0]["best"], stack[0]["current"])

    def pop(stack: Column) -> Column:
        return F.slice(stack, 2, F.size(stack))

    def apply_and(stack: Column, operand: Column) -> Column:
        return F.concat(
            make_frame(stack[0]["best"], F.greatest(stack[0]["current"], operand)),
            pop(stack),
        )

    def consume_token(stack: Column, token: Column) -> Column:
        return (
            F.when(token == "(", F.concat(initial, stack))
            .when(
                (token == ")") & (F.size(stack) > 1),
                apply_and(pop(stack), eval_top(stack)),
            )
            .when(
                F.upper(token) == "OR",
                F.concat(make_frame(eval_top(stack), F.lit(0)), pop(stack)),
            )
            .when(F.upper(token).isin(")", "AND"), stack)
            .otherwise(apply_and(stack, strictness_fn(token)))
        )

    def unwind(stack: Column) -> Column:
        return F.aggregate(
            stack,
            F.lit(0),
            lambda acc, x: F.least(x["best"], F.greatest(x["current"], acc)),
        )

    initial = make_frame(F.lit(None), F.lit(0))
    return F.aggregate(
        F.regexp_extract_all(expression, F.lit(f"(?i)[()]|{_OPERAND}"), 0),
        initial,
        consume_token,
        unwind,
    )
