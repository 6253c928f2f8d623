"""Many-to-one joins that tolerate skewed join keys."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from giftferry.functions.columns import (
    ColumnLike,
    ColumnNames,
    as_column,
    as_name_list,
    flag,
    project,
    quoted,
    sql_text,
)

JoinKeys = ColumnNames | Mapping[str, str]

# Maximum number of bits that ``possibly_matching`` broadcasts, packed into 64-bit words.
FILTER_SLOTS = 1 << 24


def _key_pairs(on: JoinKeys) -> dict[str, str]:
    return (
        dict(on)
        if isinstance(on, Mapping)
        else {name: name for name in as_name_list(on)}
    )


def _force_shuffle_expr(name: str) -> str:
    """Wrap a join key in an equivalent expression that no adjacent operator is partitioned by, forcing a shuffle.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle and nothing downstream
    relies on the join's partitioning. Joining on the bare key next to an aggregation on it would prevent that.
    """
    return f"coalesce({quoted(name)}, {quoted(name)})"


def lookup(
    df: DataFrame, other: DataFrame, on: JoinKeys, how: str = "left"
) -> DataFrame:
    """Join ``df``, which may be skewed, to ``other``, which must have few rows per key.

    ``on`` names the join keys, or maps those of ``df`` to those of ``other``; the latter are not returned.
    Spark broadcasts ``other`` if its measured size is small, and otherwise splits each hot key across many tasks.
    """
    pairs = _key_pairs(on)
    aliases = {
        right: f"_key{position}" for position, right in enumerate(pairs.values())
    }
    terms = [
        f"{_force_shuffle_expr(left)} = {_force_shuffle_expr(aliases[right])}"
        for left, right in pairs.items()
    ]
    if how in ("inner", "left_semi"):
        terms += [f"{quoted(left)} IS NOT NULL" for left in pairs]
    joined = df.join(
        other.withColumnsRenamed(aliases), F.expr(" AND ".join(terms)), how
    )
    return (
        joined if how in ("left_semi", "left_anti") else joined.drop(*aliases.values())
    )


def lookup_by_numeric_key(
    df: DataFrame, other: DataFrame, on: ColumnNames, numeric_key: Column
) -> DataFrame:
    """Run an inner ``lookup`` that shuffles and sorts by ``numeric_key``, which must derive only from the ``on`` keys.

    Spark radix-sorts a single numeric key several times faster than it sorts strings. Keys that collide on
    ``numeric_key`` still join correctly but are compared pairwise, so collisions should be rare.
    """
    aliases = {
        name: f"_other{position}"
        for position, name in enumerate(["_number", *as_name_list(on)])
    }
    # Use BETWEEN because an equality predicate would add the key back to the sort order.
    terms = [
        f"{quoted(name)} BETWEEN {aliases[name]} AND {aliases[name]}"
        for name in as_name_list(on)
    ]
    terms.append(
        f"{_force_shuffle_expr('_number')} = {_force_shuffle_expr(aliases['_number'])}"
    )
    left, right = (side.withColumn("_number", numeric_key) for side in (df, other))
    return left.join(
        right.withColumnsRenamed(aliases), F.expr(" AND ".join(terms))
    ).drop("_number", *aliases.values())


def repartition_to_buckets(
    df: DataFrame, key: str, num_buckets: int | None
) -> DataFrame:
    """Repartition ``df`` to match a bucketed table, so a join shuffles only ``df``. ``key`` must not be skewed."""
    return df.repartition(num_buckets, as_column(key)) if num_buckets else df


def bucketed_lookup(
    df: DataFrame,
    other: DataFrame,
    on: JoinKeys,
    num_buckets: int | None,
    how: str = "left",
) -> DataFrame:
    """Run ``lookup`` on a single join key, by which ``other`` may be bucketed.

    A bucketed join cannot split a hot key. Instead, ``other`` is first semi-joined to the distinct keys of ``df``, so
    only its matching rows are shuffled for the lookup.
    """
    if num_buckets:
        ((left_key, right_key),) = _key_pairs(on).items()
        distinct_keys = repartition_to_buckets(
            project(df, _wanted=left_key).distinct(), "_wanted", num_buckets
        )
        other = other.join(
            distinct_keys, F.expr(f"{quoted(right_key)} = _wanted"), "left_semi"
        )
    return lookup(df, other, on, how)


def keep_matching(df: DataFrame, other: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows of ``df`` whose key occurs in ``other`` (semi join). Either side may be skewed."""
    return lookup(
        df, project(other, *_key_pairs(on).values()).distinct(), on, "left_semi"
    )


def drop_matching(df: DataFrame, other: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows of ``df`` whose key is null or absent from ``other`` (anti join). Either side may be skewed."""
    return lookup(
        df, project(other, *_key_pairs(on).values()).distinct(), on, "left_anti"
    )


def split_possibly_matching(
    df: DataFrame, key: str, other: DataFrame, other_key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may occur in ``other`` and rows whose key cannot.

    The keys must have the same type. They are hashed into ``FILTER_SLOTS`` bits, like a single-hash Bloom filter. The
    broadcast size is bounded regardless of key count; more keys only increase the false positive rate.
    """
    probe_slot, build_slot = (
        f"pmod(xxhash64({quoted(name)}), {FILTER_SLOTS})" for name in (key, other_key)
    )
    bits = F.expr(f"bit_or(shiftleft(1L, int({build_slot} % 64))) AS _bits")
    bitmap = F.broadcast(
        other.groupBy(F.expr(f"{build_slot} div 64 AS _word")).agg(bits)
    )
    is_set = F.expr(
        f"{probe_slot} div 64 = _word AND getbit(_bits, int({probe_slot} % 64)) = 1"
    )
    return df.join(bitmap, is_set, "left_semi"), df.join(bitmap, is_set, "left_anti")


def possibly_matching(
    df: DataFrame, key: str, other: DataFrame, other_key: str
) -> DataFrame:
    """Prefilter ``df`` for an exact join, keeping rows whose key occurs in ``other`` plus some false positives."""
    return split_possibly_matching(df, key, other, other_key)[0]


def split_duplicate_candidates(
    df: DataFrame, key: ColumnNames
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible duplicates on ``key`` and rows known to be unique. Pass a materialized table.

    Only hashes are shuffled. All rows with equal keys, including null keys, are in the first DataFrame.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*map(as_column, as_name_list(key))))
    duplicate_hashes = hashed.groupBy("_hash").count().filter("count > 1")
    candidates, unique_rows = split_possibly_matching(
        hashed, "_hash", duplicate_hashes, "_hash"
    )
    return candidates.drop("_hash"), unique_rows.drop("_hash")


def _distinct_references(other: DataFrame, columns: Sequence[str]) -> DataFrame:
    return other.select(F.explode(F.array(*columns)).alias("_reference")).distinct()


def filter_referenced(
    df: DataFrame,
    key: str,
    other: DataFrame,
    columns: Sequence[str],
    keep_if: Column | None = None,
) -> DataFrame:
    """Return the rows whose ``key`` occurs in any of ``other``'s ``columns``, or for which ``keep_if`` is true."""
    references = _distinct_references(other, columns)
    if keep_if is None:
        return lookup(df, references, {key: "_reference"}, "left_semi")
    flagged = lookup(
        df, references.withColumn("_used", F.lit(True)), {key: "_reference"}
    )
    return flagged.filter(flag(F.col("_used") | keep_if)).drop("_used")


def filter_unreferenced(
    df: DataFrame, key: str, other: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows whose ``key`` occurs in none of ``other``'s ``columns``."""
    return lookup(
        df, _distinct_references(other, columns), {key: "_reference"}, "left_anti"
    )


def lookup_or_default(
    value: ColumnLike, allowed_values: DataFrame, default: str | None = None
) -> Column:
    """Return ``value`` if it is in ``allowed_values`` (a small single-column table), otherwise ``default``."""
    value = as_column(value)
    return F.when(value.isin(allowed_values), value).otherwise(default)


class CodeLists:
    """Code-to-label lookup lists, stored in one table with ``list_name``, ``table_code`` and ``table_val``.

    A code is *known* if it has a label in its list. Set ``broadcast`` if the table's measured size is small.
    """

    _SEPARATOR = "\x1f"

    def __init__(self, table: DataFrame, broadcast: bool = False):
        self.table = table
        self._broadcast = broadcast

    def rows(self, list_name: str) -> DataFrame:
        """Return the rows of one code list, with all columns."""
        return self.table.filter(f"list_name = {sql_text(list_name)}")

    def hint(self, df: DataFrame) -> DataFrame:
        """Add a broadcast hint to ``df``, which has at most one row per code, if the code lists are small."""
        return df.hint("broadcast") if self._broadcast else df

    @cached_property
    def _labels(self) -> DataFrame:
        join_key = f"concat(list_name, {sql_text(self._SEPARATOR)}, table_code)"
        return self.hint(
            self.table.filter("table_val IS NOT NULL").selectExpr(join_key, "table_val")
        )

    def decode(
        self, df: DataFrame, required: Collection[str] = (), **labels: tuple[str, str]
    ) -> DataFrame:
        """Add a column per ``label=(coded_column, list_name)``, dropping rows where a ``required`` label is missing.

        All lookups join the same relation, so a query broadcasts it once regardless of how many columns it decodes.
        """
        for label, (column, list_name) in labels.items():
            matches = F.expr(
                f"concat({sql_text(list_name + self._SEPARATOR)}, {quoted(column)}) = _code_{label}"
            )
            df = df.join(
                self._labels.toDF(f"_code_{label}", label),
                matches,
                "inner" if label in required else "left",
            )
        return df.drop(*(f"_code_{label}" for label in labels))
