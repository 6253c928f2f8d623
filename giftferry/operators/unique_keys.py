"""Candidate key discovery: find every minimal column set that could be a table's primary key.

The search traverses the lattice of column sets bottom-up, pruning sets whose cardinality is too low according to
per-column HyperLogLog sketches. The remaining candidates are validated against all rows, for all tables and parts in
one shuffle. A non-unique candidate yields pairs of colliding rows, and every key must include a column in which such
a pair differs. This prunes whole regions of the lattice at once, so a few passes suffice regardless of key width.

Only column indices and counts are collected to the driver. Values are compared by 128-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from giftferry.functions.columns import literal_table, quoted, sql_text, union_all
from giftferry.operators.profile import Tables
from giftferry.sources.storage import materialize

Columns = frozenset[int]

# Maximum candidates validated in one pass, per table or part and in total. The rest are deferred to the next pass.
TRIALS_PER_GROUP, TRIALS_PER_PASS = 64, 8192
# Maximum number of colliding row pairs sampled for a non-unique candidate.
COLLISIONS_PER_TRIAL = 32
# Multiplier that turns a cardinality estimate into an upper bound: a margin of fifteen standard errors of the sketch.
SKETCH_MARGIN = 1.25

KEYS_SCHEMA = "table_name string, scope string, part_name string, key_columns string, column_count int, row_count bigint"
_HASH_PARTS = ("high", "low")


@dataclass
class _KeySearch:
    """Search state for a table or one ``part`` of it. ``frontier`` holds the minimal candidates not yet ruled out."""

    table: str
    part: str | None
    filled: Columns
    rows: int = 0
    most_values: dict[int, float] = field(default_factory=dict)
    frontier: set[Columns] = field(default_factory=set)
    confirmed: set[Columns] = field(default_factory=set)

    def require_one_of(self, columns: Columns) -> None:
        retained = {candidate for candidate in self.frontier if candidate & columns}
        extended = {
            candidate | {column}
            for candidate in self.frontier - retained
            for column in columns & self.filled
        }
        self.frontier = retained | {
            candidate
            for candidate in extended
            if not any(other <= candidate for other in retained)
        }

    def _is_too_coarse(self, columns: Columns) -> bool:
        return math.prod(self.most_values[column] for column in columns) < self.rows

    def next_trials(self) -> list[Columns]:
        while non_key := next(filter(self._is_too_coarse, self.frontier), None):
            for column in sorted(self.filled, key=self.most_values.get):
                non_key = (
                    non_key | {column}
                    if self._is_too_coarse(non_key | {column})
                    else non_key
                )
            self.require_one_of(self.filled - non_key)
        pending = sorted(
            self.frontier - self.confirmed,
            key=lambda columns: (len(columns), sorted(columns)),
        )
        return pending[:TRIALS_PER_GROUP]


Trial = tuple[_KeySearch, Columns]


def _labels(name: str, split_by: Mapping[str, str]) -> list[str]:
    part = quoted(split_by[name]) if name in split_by else "NULL"
    return [f"{sql_text(name)} AS table_name", f"string({part}) AS part"]


def _find_non_null_columns(
    tables: Tables, split_by: Mapping[str, str]
) -> dict[tuple[str, str | None], set[str]]:
    """Return the columns without nulls for each non-empty ``(table, part)``. A part of None means the whole table."""
    null_masks = union_all(
        df.selectExpr(
            *_labels(name, split_by),
            f"array({', '.join(f'isnull({quoted(c)})' for c in df.columns)}) AS n",
        )
        for name, df in tables.items()
    )
    null_flags = null_masks.distinct().selectExpr(
        "table_name", "part", "posexplode(n) AS (place, has_null)"
    )
    with_nulls = null_flags.groupBy("table_name", "part").agg(
        F.expr("collect_set(place) FILTER (WHERE has_null)")
    )
    non_null = {}
    for name, part, null_indices in with_nulls.collect():
        for group in {(name, None), (name, part)}:
            group_columns = non_null.setdefault(group, set(tables[name].columns))
            group_columns.difference_update(
                tables[name].columns[index] for index in null_indices
            )
    return non_null


def _hashed_rows(
    tables: Tables, split_by: Mapping[str, str], candidate_cols: Mapping[str, list[str]]
) -> DataFrame:
    """Materialize the distinct rows, each with a ``row`` ID and two hashes per column in ``candidate_cols``."""
    hashed_tables = []
    for name, columns in candidate_cols.items():
        value_exprs = {
            c: f"to_json({quoted(c)})" if "<" in dtype else quoted(c)
            for c, dtype in tables[name].dtypes
        }
        hash_exprs = []
        for half in _HASH_PARTS:
            hashes = {
                column: f"xxhash64('{half}', isnull({expr}), {expr})"
                for column, expr in value_exprs.items()
            }
            hash_exprs.append(
                f"array({', '.join(hashes[column] for column in columns)}) AS {half}"
            )
            hash_exprs.append(f"xxhash64({', '.join(hashes.values())}) AS whole_{half}")
        hashed_tables.append(
            tables[name].selectExpr(*_labels(name, split_by), *hash_exprs)
        )
    distinct_rows = (
        union_all(hashed_tables).distinct().select("table_name", "part", *_HASH_PARTS)
    )
    return materialize(distinct_rows.withColumn("row", F.monotonically_increasing_id()))


def _fingerprints(rows: DataFrame, trials: list[Trial]) -> DataFrame:
    """Compute two hashes of the candidate columns for each ``trial`` and each ``row`` of its table or part."""
    entries = (
        (trial_id, search.table, search.part, sorted(columns))
        for trial_id, (search, columns) in enumerate(trials)
    )
    trials_df = literal_table(
        rows.sparkSession,
        "trial int, name string, only string, columns array<int>",
        entries,
    )
    relevant_rows = rows.filter(
        F.col("table_name").isin(*{search.table for search, _ in trials})
    )
    scoped = relevant_rows.selectExpr(
        "*", "explode(array_distinct(array(part, NULL))) AS scope"
    )
    hash_exprs = (
        f"xxhash64(transform(columns, place -> {half}[place])) AS {half}"
        for half in _HASH_PARTS
    )
    return scoped.join(
        F.broadcast(trials_df), F.expr("table_name = name AND scope <=> only")
    ).selectExpr("trial", "row", *hash_exprs)


def _sketch_columns(rows: DataFrame, searches: Iterable[_KeySearch]) -> None:
    single_column_trials = [
        (search, frozenset([column])) for search in searches for column in search.filled
    ]
    for start in range(0, len(single_column_trials), TRIALS_PER_PASS):
        trials = single_column_trials[start : start + TRIALS_PER_PASS]
        aggregates = F.count("*"), F.hll_sketch_estimate(F.hll_sketch_agg("high"))
        for trial_id, row_count, estimate in (
            _fingerprints(rows, trials).groupBy("trial").agg(*aggregates).collect()
        ):
            search, columns = trials[trial_id]
            search.rows, search.most_values[min(columns)] = row_count, int(
                estimate * SKETCH_MARGIN
            )
            search.frontier.add(columns)


def _try_on_all_rows(rows: DataFrame, trials: list[Trial]) -> None:
    """Confirm the unique candidates, and prune the frontier using a sample of colliding row pairs from the rest."""
    hash_groups = (
        _fingerprints(rows, trials)
        .groupBy("trial", *_HASH_PARTS)
        .agg(F.min("row").alias("a"), F.max("row").alias("b"))
    )
    collisions = (
        hash_groups.filter("a <> b")
        .groupBy("trial", F.pmod("low", F.lit(COLLISIONS_PER_TRIAL)).alias("slot"))
        .agg(F.expr("array(min(a), min_by(b, a)) AS pair"))
        .selectExpr("trial", "slot", "explode(pair) AS row")
    )
    pairs = (
        rows.join(F.broadcast(collisions), "row")
        .withColumn("cells", F.arrays_zip(*_HASH_PARTS))
        .groupBy("trial", "slot")
    )
    differences = (
        pairs.agg(F.expr("zip_with(min(cells), max(cells), (x, y) -> x <> y)"))
        .drop("slot")
        .distinct()
    )
    failed_ids = set()
    for trial_id, diff_mask in sorted(
        differences.collect(), key=lambda row: sum(row[1])
    ):
        trials[trial_id][0].require_one_of(
            frozenset(index for index, differs in enumerate(diff_mask) if differs)
        )
        failed_ids.add(trial_id)
    for trial_id, (search, columns) in enumerate(trials):
        if trial_id not in failed_ids:
            search.confirmed.add(columns)


def find_minimal_keys(
    tables: Tables, split_by: Mapping[str, str] | None = None
) -> DataFrame:
    """Find every minimal key of each table and of each part (the rows sharing a non-null ``split_by`` value).

    A key is a non-empty set of columns without nulls that uniquely identifies each row; exact duplicates count once.
    An empty table has no key, and in a single-row table every non-null column is one. The result has ``KEYS_SCHEMA``:
    ``scope`` is either ``table`` (with an empty ``part_name``) or ``part``, and ``key_columns`` is sorted.
    """
    spark, split_by = next(iter(tables.values())).sparkSession, split_by or {}
    non_null = {
        group: columns
        for group, columns in _find_non_null_columns(tables, split_by).items()
        if columns
    }
    candidate_cols = {}
    for (name, _), columns in non_null.items():
        candidate_cols[name] = sorted(columns.union(candidate_cols.get(name, ())))
    searches = [
        _KeySearch(*group, frozenset(map(candidate_cols[group[0]].index, columns)))
        for group, columns in non_null.items()
    ]
    if searches:
        rows = _hashed_rows(tables, split_by, candidate_cols)
        _sketch_columns(rows, searches)
        while trials := [
            (search, columns) for search in searches for columns in search.next_trials()
        ]:
            _try_on_all_rows(rows, trials[:TRIALS_PER_PASS])

    def build_row(search: _KeySearch, key: Columns) -> tuple:
        scope = ("table", "") if search.part is None else ("part", search.part)
        return (
            search.table,
            *scope,
            ",".join(candidate_cols[search.table][i] for i in sorted(key)),
            len(key),
            search.rows,
        )

    return literal_table(
        spark,
        KEYS_SCHEMA,
        sorted(
            build_row(search, key) for search in searches for key in search.frontier
        ),
    )
