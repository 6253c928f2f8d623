import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from giftferry.functions.columns import (
    case_when,
    is_in_codes,
    match_patterns,
    project,
    map_values,
    sql_text,
)
from giftferry.functions.dates import (
    date_from_parts,
    format_date,
    timestamp_ntz_literal,
)
from giftferry.functions.money import percentage
from giftferry.functions.text import (
    concat_non_blank,
    format_template,
    truncate_text,
    normalize_name,
    strip_control_chars,
)
from tests.support import configured, make_df


def evaluate(spark, schema, rows, expression):
    return [row[0] for row in make_df(spark, schema, rows).select(expression).collect()]


def test_concat_non_blank_skips_blank_values_and_their_separators(spark):
    rows = [("1 Elm", "", "Unit 2"), ("", None, ""), (None, None, "x")]
    actual = evaluate(
        spark,
        "a string, b string, c string",
        rows,
        concat_non_blank("\n", "a", "b", "c"),
    )
    assert actual == ["1 Elm\nUnit 2", None, "x"]


def test_format_template_returns_null_if_any_column_is_null(spark):
    rows = [(7, "x"), (None, "x"), (-1, "")]
    assert evaluate(
        spark, "n bigint, s string", rows, format_template("it's {n}-{s}")
    ) == ["it's 7-x", None, "it's -1-"]


def test_control_chars_are_replaced_with_spaces_except_tabs_and_line_breaks(spark):
    input_chars = "".join(map(chr, range(1, 33)))
    expected = "".join(c if c in "\t\n\r" else " " for c in input_chars)
    assert evaluate(spark, "s string", [(input_chars,)], strip_control_chars("s")) == [
        expected
    ]


def test_truncate_text_counts_code_points(spark):
    assert evaluate(spark, "s string", [("é🎓 xyz",)], truncate_text("s", 3)) == [
        "é🎓 "
    ]


def test_normalize_name(spark):
    assert evaluate(spark, "s string", [(" ÉLAN ,  Inc. .",)], normalize_name("s")) == [
        "élan inc"
    ]


def test_sql_text_escapes_quotes_and_backslashes(spark):
    text = "a'b\\'c\\n\"%"
    assert spark.sql(f"SELECT {sql_text(text)}").first()[0] == text


def test_rules_use_first_match_and_never_match_null(spark):
    df = make_df(spark, "s string", [("White, Non-Hispanic",), ("white",), (None,)])
    result_df = project(
        df,
        pattern=match_patterns("s", {"%Non%": "first", "White%": "second"}),
        code=map_values("s", {"white": "w"}, "other"),
        flag=is_in_codes("s", "white", "black"),
        no_rules=case_when([], default=F.col("s")),
    )
    assert [tuple(row) for row in result_df.collect()] == [
        ("first", "other", False, "White, Non-Hispanic"),
        (None, "w", True, "white"),
        (None, "other", False, None),
    ]


def test_date_from_parts(spark):
    cases = {
        ("1999", "6", ""): date(1999, 6, 1),
        ("2000", "02", "29"): date(2000, 2, 29),
        ("0001", "1", None): date(1, 1, 1),
        ("1999", "2", "29"): None,
        ("1999", "", ""): None,
        ("1999", "13", "1"): None,
        ("99", "6", "1"): None,
        ("0000", "6", "1"): None,
        ("1999", "6", "1\n"): None,
        ("1999-6", "1", ""): None,
        (None, "6", "1"): None,
    }
    assert evaluate(
        spark, "y string, m string, d string", cases, date_from_parts("y", "m", "d")
    ) == list(cases.values())


def test_timestamps_are_independent_of_session_time_zone(spark):
    dst_gap_time = datetime(2026, 3, 8, 2, 30)
    with configured(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        row = (
            spark.range(1)
            .select(
                timestamp_ntz_literal(dst_gap_time),
                format_date(timestamp_ntz_literal(dst_gap_time), "MM/dd/yy"),
            )
            .first()
        )
    assert tuple(row) == (dst_gap_time, "03/08/26")


def test_percentage_is_exact_and_rounds_half_away_from_zero(spark):
    rng = random.Random(3)
    pairs = [(1, 800), (-1, 800), (1, -3), (10**18, 1), (10**14, 2 * 10**18 + 1)]
    pairs += [(rng.randint(-(10**9), 10**9), rng.randint(1, 10**7)) for _ in range(200)]
    rows = [
        (Decimal(numerator).scaleb(-4), Decimal(denominator).scaleb(-4))
        for numerator, denominator in pairs
    ]

    def compute_exact_percentage(numerator, denominator):
        hundredths = Fraction(numerator * 10_000, denominator)
        return Decimal(
            int(abs(hundredths) + Fraction(1, 2)) * (1 if hundredths > 0 else -1)
        ).scaleb(-2)

    actual = evaluate(
        spark, "a decimal(19,4), b decimal(19,4)", rows, percentage("a", "b")
    )
    assert actual == [compute_exact_percentage(*pair) for pair in pairs]
