"""Groups of entities connected directly or transitively by relations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from giftferry.operators.graph import connected_components
from giftferry.plans.job import Job
from giftferry.plans.people.households import latest_spouse_edges
from giftferry.plans.people.relations import IS_FAMILY_EDGE
from giftferry.settings import DEFAULTS, RunOptions


def family_network_groups(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Group relatives into connected components, keyed by lowest entity id, so they can be processed together."""
    with Job("family_network_groups", spark, source_dir, options) as job:
        edges = job.db.table("relation").filter(
            f"{IS_FAMILY_EDGE} AND relid <> '' AND relrelatid <> ''"
        )
        families = connected_components(edges, "relid", "relrelatid")
        return job.result(
            families.toDF("entity_id", "family_id", "family_size", "relative_count")
        )


def spouse_chain_review(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """List chains of three or more entities linked by current spouse edges, which put people in multiple households."""
    with Job("spouse_chain_review", spark, source_dir, options) as job:
        chains = connected_components(
            latest_spouse_edges(job.db), "person_id", "partner_id"
        ).filter("size >= 3")
        return job.result(
            chains.toDF("entity_id", "chain_id", "chain_size", "partner_count")
        )
