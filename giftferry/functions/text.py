"""String expressions. A value is *missing* if it is null or blank (the empty string), and *present* otherwise."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

from giftferry.functions.columns import ColumnLike, as_column, flag, quoted, sql_text

# Control characters rejected by the target system: all except tab, line feed and carriage return.
CONTROL_CHARACTERS = r"[\x01-\x08\x0B\x0C\x0E-\x1F]"
LOCAL_NUMBER_LENGTH = 7

_PHONE_NUMBER_PATTERN = r"[0-9][0-9a-z]*+(?:[.-][0-9a-z]++|[ ()./-]++[0-9][0-9a-z]*+)*+"
_DOMESTIC_NUMBER_PATTERN = r"(\d{3}[).-] ?\d{3}[.-]\d{4})[ /]+"
_DATE_PATTERN = r"\b(?:(?:19|20)\d\d[./-][01]?\d[./-][0-3]?\d|[0-3]?\d[./-][0-3]?\d[./-](?:19|20)\d\d)\b"


def is_not_blank(text: ColumnLike) -> Column:
    """Return whether the string is neither null nor empty."""
    return flag(as_column(text) != "")


def blank_to_null(text: ColumnLike) -> Column:
    return F.nullif(as_column(text), F.lit(""))


def replace_blank(text: ColumnLike, replacement: object) -> Column:
    """Replace empty strings with ``replacement`` (a column or a literal), preserving nulls."""
    text = as_column(text)
    return F.when(text == "", replacement).otherwise(text)


def concat_non_blank(separator: str, *columns: ColumnLike) -> Column:
    """Concatenate the non-null, non-empty values with ``separator``. Returns null if there are none."""
    return blank_to_null(F.concat_ws(separator, *map(blank_to_null, columns)))


def format_template(template: str) -> Column:
    """Interpolate column values into a template such as ``"rp_{ownerid}"``. Returns null if any value is null.

    Used to build external ids that are deterministic across runs.
    """
    exprs = []
    for literal, column, _, _ in Formatter().parse(template):
        if literal:
            exprs.append(sql_text(literal))
        if column:
            exprs.append(f"CAST({quoted(column)} AS STRING)")
    return F.expr(f"concat({', '.join(exprs)})")


def strip_control_chars(text: ColumnLike) -> Column:
    """Replace each disallowed control character with a space."""
    return F.regexp_replace(as_column(text), CONTROL_CHARACTERS, " ")


def truncate_text(text: ColumnLike, max_length: int) -> Column:
    """Truncate the string to the maximum length of a target field."""
    return as_column(text).substr(1, max_length)


def normalize_name(text: ColumnLike) -> Column:
    """Lowercase a name, remove commas and periods, collapse repeated spaces and trim."""
    return F.trim(
        F.regexp_replace(F.translate(F.lower(as_column(text)), ",.", ""), " +", " ")
    )


def extract_phone_numbers(phone: ColumnLike) -> Column:
    """Extract the distinct numbers in a phone field, normalized to digits and letters with any extension after ``x``.

    Removes punctuation, free-text notes, dates and the domestic country code, which most entries omit. If no complete
    number is found, the entire normalized value is treated as one number.
    """

    def normalize(text: Column) -> Column:
        return F.regexp_replace(
            F.regexp_replace(text, r"[^\p{L}\p{N}]", ""),
            "^1(?=[0-9a-z]{10}(x[0-9]+)?$)",
            "",
        )

    text = F.regexp_replace(
        F.lower(as_column(phone)),
        r"([0-9])[ ,(]*(?:x|ext|extension)[.: ]*([0-9])",
        "$1x$2",
    )
    delimited = F.regexp_replace(
        F.regexp_replace(text, _DATE_PATTERN, ";"), _DOMESTIC_NUMBER_PATTERN, "$1;"
    )
    candidates = F.transform(
        F.regexp_extract_all(delimited, F.lit(_PHONE_NUMBER_PATTERN), 0), normalize
    )
    numbers = F.array_distinct(
        F.filter(
            candidates, lambda candidate: F.length(candidate) >= LOCAL_NUMBER_LENGTH
        )
    )
    fallback = F.array(normalize(text))
    # Bind the array to a lambda variable so the extraction is not evaluated again for the size check.
    return F.transform(
        F.array(numbers),
        lambda matches: F.when(F.size(matches) > 0, matches).otherwise(fallback),
    )[0]
