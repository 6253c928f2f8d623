"""Merge duplicate person records and write a deduplicated snapshot for the migration to run on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from giftferry.functions.columns import project, union_all
from giftferry.functions.money import grand_total
from giftferry.operators.graph import connected_components
from giftferry.operators.lookups import drop_matching, keep_matching, lookup
from giftferry.operators.quality import DataQualityError, require_empty
from giftferry.operators.reshape import melt_text
from giftferry.operators.similarity import near_duplicate_pairs
from giftferry.plans.common.entities import PREFERRED_NAME
from giftferry.plans.common.target import resolve_ids
from giftferry.plans.delivery.staging import staged
from giftferry.plans.job import Job
from giftferry.plans.matching.near_duplicates import dated_persons
from giftferry.settings import DEFAULTS, RunOptions
from giftferry.sources.schemas import TABLES
from giftferry.sources.snapshot import Snapshot

# Foreign key columns that reference an entity, by table.
ENTITY_COLUMNS = {
    "entity_name": ("nameid",),
    "relation": ("relid", "relrelatid"),
    "address": ("addrid",),
    "contact_point": ("ownerid",),
    "school": ("schlid",),
    "jobs": ("jobsid", "jobscpnyid"),
    "gifts": ("giftid",),
    "research": ("ownerid",),
}
LEDGER_AMOUNTS = ("giftamount", "giftjntamt", "giftamtplg", "gifttotal")
# Name type assigned to a retired record's preferred names, so that the survivor keeps its own preferred name.
ALSO_KNOWN_AS = "k"


def build_survivor_map(db: Snapshot) -> DataFrame:
    """Map each ``retired_id`` to its cluster's ``survivor_id``: the lowest id with an account, else the lowest id.

    Exact duplicates are linked to a representative (their lowest id), and only representatives are fuzzy matched.
    This yields the same clusters as comparing all pairs, with roughly one edge per person.
    """
    people = dated_persons(db)
    match_keys = ["birth_date", "surname", "first_name"]
    representatives = people.groupBy(*match_keys).agg(
        F.min("entity_id").alias("first_id")
    )
    exact_edges = project(
        lookup(people, representatives, match_keys, "inner"),
        id_a="first_id",
        id_b="entity_id",
    )
    fuzzy_edges = near_duplicate_pairs(
        representatives, "first_id", "first_name", block=match_keys[:2]
    ).select("id_a", "id_b")
    clusters = connected_components(exact_edges.union(fuzzy_edges), "id_a", "id_b")

    members = resolve_ids(db, clusters, "node", "left", account_id="account_id")
    survivors = members.groupBy("component").agg(
        F.expr("min_by(node, struct(account_id IS NULL, node)) AS survivor_id")
    )
    retired = lookup(clusters, survivors, "component", "inner").filter(
        "node <> survivor_id"
    )
    return project(
        retired, retired_id="node", survivor_id="survivor_id", group_size="size"
    )


def remap_to_survivors(
    table_name: str, df: DataFrame, survivor_map: DataFrame
) -> DataFrame:
    """Drop retired entities from ``corebio``; in other tables, remap their foreign keys to the survivor ids."""
    if table_name == "corebio":
        return drop_matching(df, survivor_map, {"coreid": "retired_id"})
    for column in ENTITY_COLUMNS.get(table_name, ()):
        updates = {column: F.coalesce("survivor_id", column)}
        if table_name == "entity_name":
            should_demote = F.col("survivor_id").isNotNull() & (
                F.col("nametype") == PREFERRED_NAME
            )
            updates["nametype"] = F.when(should_demote, ALSO_KNOWN_AS).otherwise(
                F.col("nametype")
            )
        df = (
            lookup(df, survivor_map, {column: "retired_id"})
            .withColumns(updates)
            .select(*df.columns)
        )
    return df


def _count_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Count the ``rows`` that reference each ``entity_id``, by table and column."""
    references = union_all(
        melt_text(tables[name], columns, "column_name", "entity_id").withColumn(
            "table_name", F.lit(name)
        )
        for name, columns in ENTITY_COLUMNS.items()
    )
    return references.groupBy("entity_id", "table_name", "column_name").agg(
        F.count("*").alias("rows")
    )


def duplicate_person_merge(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Merge each cluster of ``duplicate_person_pairs`` into one record, and count the remapped rows per column.

    Writes the merged tables to ``snapshot`` and the retired records, each with its survivor, to ``merges``. The job
    fails if a retired id is still referenced or the ledger totals have changed.
    """
    with Job("duplicate_person_merge", spark, source_dir, options) as job:
        job.stage(dated_persons)
        retired = lookup(
            build_survivor_map(job.db),
            job.db.table("corebio"),
            {"retired_id": "coreid"},
        )
        survivor_map = (
            job.write("merges", retired)
            .result()
            .select("retired_id", "survivor_id", "group_size")
        )
        before = {
            name: staged(job.db, table)
            for name, table in TABLES.items()
            if job.db.has(name)
        }
        futures = {
            name: job.write(
                f"snapshot/{name}.parquet",
                remap_to_survivors(name, before[name], survivor_map),
            )
            for name in before
        }
        after = {name: future.result() for name, future in futures.items()}

        ref_counts = job.write("staging/references", _count_references(after)).result()
        require_empty(
            keep_matching(ref_counts, survivor_map, {"entity_id": "retired_id"}),
            "Retired ids remain",
        )
        old_totals, new_totals = (
            t["gifts"].agg(F.count("*"), *map(grand_total, LEDGER_AMOUNTS)).first()
            for t in (before, after)
        )
        if old_totals != new_totals:
            raise DataQualityError(
                f"The ledger's totals changed from {tuple(old_totals)} to {tuple(new_totals)}"
            )

        ref_keys = ["table_name", "column_name"]
        remapped = lookup(
            _count_references(before).toDF("retired_id", *ref_keys, "moved_rows"),
            survivor_map,
            "retired_id",
            "inner",
        )
        summary = lookup(
            remapped,
            ref_counts.toDF("survivor_id", *ref_keys, "survivor_rows"),
            ["survivor_id", *ref_keys],
        )
        return job.result(
            summary.select(
                "retired_id",
                *ref_keys,
                *survivor_map.columns[1:],
                "moved_rows",
                "survivor_rows",
            )
        )
