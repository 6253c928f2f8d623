"""Allow or block URLs using site rules and an arbitrarily large blocklist of canonical URLs.

Rules and blocklisted URLs are both stored as lookup *entries*. Each URL generates a few candidate lookup keys, and a
blocked Bloom filter rules out most URLs map-side. Only possible hits are shuffled for an exact hash join with the
entries, which removes the false positives.
"""

from __future__ import annotations

import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftferry.functions.columns import as_column
from giftferry.llm.bloom import BloomFilter
from giftferry.llm.ragged import as_lists, lengths_to_offsets
from giftferry.llm.tasks import broadcast_value, stage, unique_column_name
from giftferry.operators.lookups import lookup

ALLOW, BLOCK = "allow", "block"
# Query parameters that track the visitor and do not change the page.
TRACKING_PARAMETER = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid|mc_cid|mc_eid)(=|\z)"
_ESCAPE = "%[0-9A-Fa-f]{2}"
_RULE, _LISTED = "rule ", "url "


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_url_part(url: Column, pattern: str) -> Column:
    return F.regexp_extract(F.coalesce(url.cast("string"), F.lit("")), pattern, 1)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``; empty if missing."""
    return _lower_ascii(_extract_url_part(url, "://([^/?#]*)"))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, "://[^/?#]*([^?#]*)")


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode escaped letters, digits and ``-._~``, and uppercase all other escapes (RFC 3986, section 6.2.2)."""

    def normalize_escape(part: Column) -> Column:
        escape = F.upper(F.regexp_extract(part, f"^{_ESCAPE}", 0))
        decoded = F.unhex(F.substring(escape, 2, 2)).cast("string")
        normalized = F.when(decoded.rlike(r"[\w.~-]"), decoded).otherwise(escape)
        return F.concat(normalized, F.substr(part, F.length(escape) + 1))

    parts = F.transform(F.split(text, f"(?={_ESCAPE})"), normalize_escape)
    return F.when(text.contains("%"), F.array_join(parts, "")).otherwise(text)


def _normalize_path(path: Column) -> Column:
    """Remove empty and ``.`` segments from the path, and resolve ``..`` segments."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.regexp_replace(acc, r"/[^/]*\z", "")
        return F.when(segment == "..", parent).otherwise(
            F.concat(acc, F.lit("/"), segment)
        )

    resolved = F.aggregate(
        F.filter(F.split(path, "/"), lambda s: ~s.isin("", ".")),
        F.lit(""),
        apply_segment,
    )
    return F.when(path.contains("/.."), resolved).otherwise(
        F.regexp_replace(path, r"/\.?(?=/|\z)", "")
    )


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, user info, ``www.``, default port, repeated and trailing slashes, dot segments, unnecessary
    escapes, tracking parameters and fragment, and sorts the remaining parameters. A ``%`` that does not start a valid
    escape is left unchanged.
    """
    host = F.regexp_replace(
        url_host(url), r"(?s)^(.*@)?(www\.)?|\.?(:(80|443)?)?\z", ""
    )
    path = _normalize_path(_normalize_percent_encoding(url_path(url)))
    parameters = F.split(
        _normalize_percent_encoding(_extract_url_part(url, r"://[^?#]*\??([^#]*)")), "&"
    )
    query = F.array_join(
        F.array_sort(
            F.filter(parameters, lambda p: (p != "") & ~p.rlike(TRACKING_PARAMETER))
        ),
        "&",
    )
    return F.when(
        host != "", F.concat_ws("?", F.concat(host, path), F.nullif(query, F.lit("")))
    )


def _entries(rules: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Build one row per ``entry`` with its ``verdict``, plus ``labels`` (host label count) and ``path_length`` for rules."""
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    is_valid = (
        (F.col("host") != "") & ~F.col("host").contains("/") & path.rlike(r"^(/|\z)")
    )
    rule_entries = rules.filter(is_valid & F.col("verdict").isin(ALLOW, BLOCK)).select(
        F.concat(F.lit(_RULE), host, path).alias("entry"),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
        "verdict",
    )
    url_entries = blocklist.select(
        F.concat(F.lit(_LISTED), canonical_url(F.col("url"))).alias("entry")
    ).dropna()
    entries = rule_entries.unionByName(
        url_entries.withColumn("verdict", F.lit(BLOCK)), allowMissingColumns=True
    )
    return entries.groupBy("entry", "labels", "path_length").agg(
        F.max("verdict").alias("verdict")
    )


def _candidate_lookup_keys(url: Column, entries: DataFrame) -> Column:
    """Build the URL's candidate lookup keys: one for its canonical form and one per rule shape.

    A shape is a (host label count, path length) pair, so cardinality stays low regardless of the number of rules.
    """
    shapes = (
        entries.filter("labels IS NOT NULL")
        .select("labels", "path_length")
        .distinct()
        .collect()
    )
    literals = ", ".join(f"struct({labels}, {length})" for labels, length in shapes)
    shapes = F.expr(f"array({literals})").cast(
        "array<struct<labels: int, length: int>>"
    )

    def build_rule_key(shape: Column) -> Column:
        domain = F.call_function(
            "substring_index", F.col("host"), F.lit("."), -shape["labels"]
        )
        return F.concat(F.lit(_RULE), domain, F.left("path", shape["length"]))

    blocklist_key = F.concat(F.lit(_LISTED), canonical_url(url))
    return F.array_compact(
        F.array_distinct(
            F.array_append(F.transform(shapes, build_rule_key), blocklist_key)
        )
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame | None = None,
    blocklist: DataFrame | None = None,
    url_column: str = "url",
    bits_per_entry: int = 16,
    max_filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Add ``host``, ``path``, the applied ``rule`` (or null), a ``listed`` blocklist flag, and the ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict`` (allow or block). A rule matches its host and all
    subdomains by path prefix. The longest match takes precedence, and ties resolve to block. If no rule matches, a URL
    is blocked if its canonical form equals that of a ``url`` in ``blocklist``, and allowed otherwise.

    A URL that is null or has no ``://`` gets an empty host and path and is allowed. Such URLs in the blocklist are
    ignored, as are malformed rules; a null rule path is treated as empty. The Bloom filter size bounds the broadcast
    and never affects a verdict. Each URL is parsed and probed once, without truncation. The probed rows are staged to
    storage, so pass only the required columns. Duplicate rows each get a verdict, and empty input produces an empty
    result.
    """
    spark = pages.sparkSession
    url = as_column(url_column)
    rules = (
        spark.createDataFrame([], "host string, path string, verdict string")
        if rules is None
        else rules
    )
    entries = stage(
        _entries(
            rules,
            spark.createDataFrame([], "url string") if blocklist is None else blocklist,
        )
    )
    bloom_bc = broadcast_value(
        spark,
        BloomFilter.build(
            entries.select(F.xxhash64("entry")), bits_per_entry, max_filter_bytes
        ),
    )

    @F.arrow_udf("array<boolean>")
    def might_exist(hashes: pa.Array) -> pa.Array:
        return as_lists(
            bloom_bc.value.might_contain(hashes.flatten().to_numpy()),
            lengths_to_offsets(hashes.value_lengths()),
        )

    hits_col = unique_column_name(pages, "possible_hits")
    match_col = unique_column_name(pages, "found")
    parsed = pages.withColumns(
        {hits_col: url, "host": url_host(url), "path": url_path(url)}
    )
    keyed = parsed.withColumn(
        hits_col, _candidate_lookup_keys(F.col(hits_col), entries)
    )
    bloom_mask = might_exist(F.transform(hits_col, lambda entry: F.xxhash64(entry)))
    masked_keys = F.zip_with(
        hits_col, bloom_mask, lambda entry, is_hit: F.when(is_hit, entry)
    )
    probed = stage(keyed.withColumn(hits_col, F.array_compact(masked_keys)))
    bloom_misses = probed.filter(F.size(hits_col) == 0)
    bloom_hits = probed.filter(F.size(hits_col) > 0)

    # Deduplicate the possible hits to avoid skew, so a hot site contributes only one row to the exact join.
    candidates = (
        bloom_hits.select(hits_col).distinct().withColumn("entry", F.explode(hits_col))
    )
    exact_hits = lookup(candidates, entries.hint("shuffle_hash"), "entry", "inner")
    is_rule = F.col("labels").isNotNull()
    best_rule = F.max(F.when(is_rule, F.struct(F.length("entry"), "verdict", "entry")))
    match_summary = F.struct(
        best_rule.alias("rule"), F.bool_or(~is_rule).alias("listed")
    )
    matches = exact_hits.groupBy(hits_col).agg(match_summary.alias(match_col))

    annotated = lookup(bloom_hits, matches, hits_col).unionByName(
        bloom_misses, allowMissingColumns=True
    )
    rule = F.col(match_col)["rule"]
    is_listed = F.coalesce(F.col(match_col)["listed"], F.lit(False))
    verdict = F.coalesce(rule["verdict"], F.when(is_listed, BLOCK).otherwise(ALLOW))
    output_cols = {
        "rule": F.substr(rule["entry"], F.lit(len(_RULE) + 1)),
        "listed": is_listed,
        "verdict": verdict,
    }
    return annotated.withColumns(output_cols).drop(hits_col, match_col)
