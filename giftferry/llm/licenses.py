"""Sentence-based licence detection (German, Manabe and Inoue, 2010) using only built-in Spark functions.

Each sentence is normalised and replaced by the identifiers of the known licence sentences in it. Ordered rules are
then matched against the text's sequence of identifiers. The scan reads each text once and needs no shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftferry.functions.columns import case_when
from giftferry.llm import spdx
from giftferry.llm.license_rules import (
    KEYWORDS,
    NORMALISATION_RULES,
    RULES,
    SENTENCES,
    STATEMENTS,
    TERMS,
    Rule,
    any_of,
)
from giftferry.llm.tasks import text_or_empty

# A sentence ends at terminal punctuation followed by whitespace, or at a line with only comment markers. "v. 2.0",
# initials and list numbers are not boundaries. Neither is a single line break, since licence texts are hard-wrapped.
SENTENCE_END = r"[.!?](?<!\s[A-Za-z0-9]\.)(?<!\s(?:Inc|Ltd)\.)[\"')]?\s|\.(?<=[A-Za-z] \d\.)\s|\n[ \t\r*#/;-]*+\n"
# Placeholder for a sentence that mentions a licence but matches no known pattern.
UNKNOWN = "UNKNOWN"
# Placeholder for any other sentence. No rule matches across it.
_OTHER = "."


def _bind_once(value: Column, function: Callable[[Column], Column]) -> Column:
    """Return ``function(value)``, evaluating ``value`` once no matter how often the function references it."""
    return F.transform(F.array(value), function)[0]


def _has_keyword(text: Column, keywords: Sequence[str]) -> Column:
    return _bind_once(
        F.lower(text), lambda lowered: reduce(or_, map(lowered.contains, keywords))
    )


def _normalise_sentence(sentence: Column) -> Column:
    normalised = F.replace(F.lower(sentence), F.lit("licenc"), F.lit("licens"))
    normalised = F.replace(normalised, F.lit("©"), F.lit(" copyright "))
    normalised = F.regexp_replace(normalised, r"\+(?<=\d\+)", " or later ")
    normalised = F.regexp_replace(
        F.concat(F.lit(" "), normalised, F.lit(" ")), r"[^\p{L}\p{N}]+", " "
    )
    for pattern, replacement in NORMALISATION_RULES.items():
        normalised = F.regexp_replace(normalised, pattern, replacement)
    return normalised


def _extract_identifiers(
    sentence: Column, statements: Sequence[str], patterns: Mapping[str, str]
) -> Column:
    """Return the identifiers of all parts of all statements in a normalised sentence, in order of appearance."""
    statement_matches = F.regexp_extract_all(
        sentence, F.lit(f"(?<= ){any_of(statements)}"), 0
    )
    parts = F.regexp_extract_all(
        F.array_join(statement_matches, "; "),
        F.lit(f"(?<![^ ]){any_of(patterns.values())}(?= )"),
        0,
    )
    identifiers = F.transform(
        parts,
        lambda part: case_when(
            (part.rlike(f"^(?:{pattern})$"), name) for name, pattern in patterns.items()
        ),
    )
    fallback = F.array(F.when(sentence.rlike(" licensed? "), UNKNOWN).otherwise(_OTHER))
    return _bind_once(
        identifiers, lambda ids: F.when(F.size(ids) > 0, ids).otherwise(fallback)
    )


def _matching_rules(identifiers: Column, rules: Sequence[Rule]) -> Column:
    """Return each matching rule's ``license`` and ``strictness``. Rules apply in order and consume what they match."""
    rule_rows = [
        {
            **rule._asdict(),
            "strictness": TERMS.index(rule.terms),
            "run": f"<{'><'.join(rule.sentences)}>",
        }
        for rule in rules
    ]
    rules_schema = "array<struct<strictness: int, license: string, run: string, fallback: boolean>>"

    def make_state(remaining: Column, matched: Column) -> Column:
        return F.struct(remaining.alias("left"), matched.alias("matched"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        is_match = acc["left"].contains(rule["run"]) & (
            ~rule["fallback"] | (F.size(acc["matched"]) == 0)
        )
        updated = make_state(
            F.replace(acc["left"], rule["run"], F.lit(_OTHER)),
            F.array_append(acc["matched"], rule),
        )
        return F.when(is_match, updated).otherwise(acc)

    initial_state = make_state(
        F.concat(F.lit("<"), F.array_join(identifiers, "><"), F.lit(">")),
        F.array().cast(rules_schema),
    )
    return F.aggregate(
        F.from_json(F.lit(json.dumps(rule_rows)), rules_schema),
        initial_state,
        apply_rule,
    )["matched"]


def scan_licenses(
    docs: DataFrame,
    text_column: str = "text",
    into: str = "license",
    sentences: Mapping[str, str] = SENTENCES,
    rules: Sequence[Rule] = RULES,
    keywords: Sequence[str] = KEYWORDS,
    statements: Sequence[str] = STATEMENTS,
) -> DataFrame:
    """Add a struct column ``into`` with each text's sorted ``licenses``, their ``terms`` and the ``sentences`` found.

    ``terms`` is the most restrictive of ``TERMS`` among the detected licences. If none is detected, it is ``unknown``
    when the text has legal sentences that match no rule, and ``none`` otherwise, including for null or empty text.
    Licences are deduplicated. ``sentences`` match only within ``statements``, each of which must contain one of the
    lowercase ``keywords``. Rows are processed independently, so duplicate rows and empty input pass through. Long texts
    are scanned in full, using time and memory linear in their length.

    The ``spdx`` field lists each distinct SPDX ``expression`` with the most permissive ``terms`` among its
    alternatives. The terms are ``unknown`` if every alternative includes an unrecognised licence.
    """
    text = text_or_empty(text_column)
    empty_array = F.array().cast("array<string>")

    def classify_sentence(sentence: Column) -> Column:
        identifiers = _bind_once(
            _normalise_sentence(sentence),
            lambda normalised: _extract_identifiers(normalised, statements, sentences),
        )
        return F.when(_has_keyword(sentence, keywords), identifiers).otherwise(
            F.array(F.lit(_OTHER))
        )

    def build_result(licenses: Column, terms: Column, sentence_ids: Column) -> Column:
        return F.struct(
            licenses.alias("licenses"),
            terms.alias("terms"),
            sentence_ids.alias("sentences"),
            spdx_results.alias("spdx"),
        )

    def detect_licenses(identifiers: Column) -> Column:
        sentence_ids = F.array_remove(identifiers, _OTHER)

        def summarise_matches(matched: Column) -> Column:
            strictest = F.get(F.lit(list(TERMS)), F.array_max(matched["strictness"]))
            terms = F.coalesce(
                strictest, F.when(F.size(sentence_ids) > 0, "unknown").otherwise("none")
            )
            return build_result(
                F.sort_array(F.array_distinct(matched["license"])), terms, sentence_ids
            )

        return _bind_once(_matching_rules(identifiers, rules), summarise_matches)

    def get_strictness(operand: Column) -> Column:
        matched = _matching_rules(
            classify_sentence(F.concat(F.lit(spdx.TAG), operand)), rules
        )
        return F.coalesce(F.array_max(matched["strictness"]), F.lit(len(TERMS)))

    def evaluate_spdx(expression: Column) -> Column:
        terms = F.get(
            F.lit([*TERMS, "unknown"]), spdx.min_strictness(expression, get_strictness)
        )
        return F.struct(expression.alias("expression"), terms.alias("terms"))

    has_spdx_tag = _has_keyword(text, [spdx.TAG.lower()])
    expanded_text = F.when(has_spdx_tag, spdx.split_operands_into_tags(text)).otherwise(
        text
    )
    spdx_results = F.transform(
        F.when(has_spdx_tag, spdx.extract_expressions(text)).otherwise(empty_array),
        evaluate_spdx,
    )
    scan_result = _bind_once(
        F.flatten(F.transform(F.split(expanded_text, SENTENCE_END), classify_sentence)),
        detect_licenses,
    )
    empty_result = build_result(empty_array, F.lit("none"), empty_array)
    return docs.withColumn(
        into, F.when(_has_keyword(text, keywords), scan_result).otherwise(empty_result)
    )
