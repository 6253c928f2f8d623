"""Orchestration of the full migration as a single resumable run."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from giftferry.functions.columns import literal_table
from giftferry.functions.money import GRAND_TOTAL_TYPE
from giftferry.operators.quality import DataQualityError
from giftferry.plans.career import education, employment
from giftferry.plans.common import entities, target
from giftferry.plans.contact import addresses, emails, phones
from giftferry.plans.delivery.staging import write_staged_copy
from giftferry.plans.giving import funds, gifts, lines, payments, pledges
from giftferry.plans.job import Job
from giftferry.plans.manifest import Manifest
from giftferry.plans.people import accounts, households, relations, roles, users
from giftferry.plans.research import dossier, profiles
from giftferry.settings import DEFAULTS, RunOptions
from giftferry.sources import storage
from giftferry.sources.snapshot import Plan, Snapshot

log = logging.getLogger(__name__)

SUMMARY_SCHEMA = (
    f"job string, row_count bigint, key_count bigint, amount_total {GRAND_TOTAL_TYPE}"
)


@dataclass(frozen=True)
class Load:
    """A step that runs a load job and validates that ``key`` is unique and non-null in its output."""

    job: Callable[[SparkSession, str, RunOptions], DataFrame]
    key: tuple[str, ...] = ("external_id",)
    provides: Plan | None = None

    @property
    def name(self) -> str:
        return self.job.__name__

    def run(self, spark: SparkSession, source_dir: str, options: RunOptions) -> dict:
        load_df = self.job(spark, source_dir, options)
        amount = F.sum("amount") if "amount" in load_df.columns else F.lit(None)
        row_count, key_count, total = load_df.agg(
            F.count("*"), F.count_distinct(*self.key), amount.cast("string")
        ).first()
        if row_count != key_count:
            raise DataQualityError(
                f"{self.name} wrote {row_count} rows but {key_count} distinct non-null values of {self.key}"
            )
        totals = {"row_count": row_count, "key_count": key_count, "amount_total": total}
        return {"totals": totals, "schema": load_df.schema.jsonValue()}


@dataclass(frozen=True)
class Prepare:
    """A step that materializes a shared plan once for all downstream loads."""

    provides: Plan

    @property
    def name(self) -> str:
        return f"shared_{self.provides.__name__}"

    def run(self, spark: SparkSession, source_dir: str, options: RunOptions) -> dict:
        with Job(self.name, spark, source_dir, options) as job:
            return {"schema": job.write_table(self.provides(job.db)).schema.jsonValue()}


class Stage:
    """The first step, which stages a trimmed and partitioned copy of the inputs for all downstream steps."""

    name = "shared_snapshot"

    def run(self, spark: SparkSession, source_dir: str, options: RunOptions) -> dict:
        with Job(self.name, spark, source_dir, options) as job:
            return {"folder": write_staged_copy(job).removeprefix(job.folder)}


_PAYMENT_KEY = ("first_giftkey",)

# A step must be in a later phase than every table it reads and every load its rows reference. Steps within a phase
# run concurrently. Downstream steps read a step's output table instead of recomputing the plan it ``provides``.
PHASES: tuple[tuple[Load | Prepare, ...], ...] = (
    (
        Prepare(target.account_records),
        Prepare(target.record_types),
        Prepare(entities.preferred_names),
        Prepare(gifts.screened_outright_lines),
        Prepare(pledges.screened_pledge_lines),
        Prepare(lines.cross_linked_lines),
        Prepare(households.latest_spouse_edges),
        Prepare(profiles.presence),
        Prepare(education.subject_areas),
    ),
    (
        Load(users.staff_user_upsert),
        Load(accounts.person_account_load),
        Load(accounts.organization_account_load),
        Prepare(target.accounts),
        Prepare(households.householders),
        Prepare(pledges.payment_lines),
        Prepare(pledges.installments),
        Load(funds.campaign_load),
        Load(funds.designation_load),
        Load(education.degree_catalog_load, provides=education.degree_catalog),
        Load(education.area_of_study_load),
        Load(households.stale_household_deletes, key=("account_id",)),
    ),
    (
        Load(addresses.address_load),
        Load(phones.phone_load),
        Load(emails.email_load),
        Load(pledges.commitment_load),
        Load(education.home_credential_load),
        Load(
            education.institution_account_match,
            key=("institution_code",),
            provides=education.institution_matches,
        ),
        Load(employment.linked_employment_load),
        Load(employment.unlinked_employment_load),
        Load(profiles.research_profile_load),
        Load(roles.other_name_load),
        Load(roles.constituent_role_load),
        Load(households.synthesized_spouse_load),
        Load(accounts.alumni_parent_links, key=("account_id",)),
        Load(funds.source_code_load),
        Load(funds.gift_batch_load, key=("first_code",)),
        Prepare(households.elected_heads),
        Prepare(relations.screened_role_pairs),
        Prepare(profiles.profile_owners),
        Prepare(gifts.screened_gifts),
        Prepare(pledges.loaded_pledges),
    ),
    (
        Load(gifts.gift_transaction_load),
        Load(households.household_account_load),
        Load(dossier.wealth_occurrence_load),
        Load(dossier.note_occurrence_load),
        Load(dossier.demographic_assessment_load),
        Load(dossier.rating_assessment_load),
        Load(education.external_education_load),
        Load(education.major_minor_load),
        Load(relations.family_role_pair_load, key=relations.ROLE_NAMES),
        Prepare(payments.routed_payments),
    ),
    (
        Load(pledges.commitment_schedule_load, provides=pledges.commitment_schedules),
        Load(gifts.gift_allocation_load),
        Load(gifts.gift_soft_credit_load),
        Load(
            households.household_member_load,
            key=("household_account_id", "member_role"),
        ),
        Load(relations.contact_relation_load),
    ),
    (
        Load(payments.scheduled_payment_load, key=_PAYMENT_KEY),
        Load(payments.open_writeoff_load, key=_PAYMENT_KEY),
        Load(payments.closed_payment_load, key=_PAYMENT_KEY),
        Load(relations.reciprocal_key_update, key=("relation_id",)),
    ),
    (
        Load(payments.payment_allocation_load),
        Load(payments.payment_soft_credit_load),
    ),
)


def input_fingerprint(db: Snapshot, strict: bool = False) -> str:
    """Hash the settings, strict flag and input file digest, so a resumed run never reuses stale or unvalidated output."""
    components = [db.settings.to_json(), strict, db.source.digest()]
    return hashlib.sha256(repr(components).encode()).hexdigest()


def _run_unless_finished(
    step: Stage | Load | Prepare, db: Snapshot, options: RunOptions, inputs: str
) -> dict:
    manifest = Manifest(db.spark, options.output_dir)
    summary = manifest.finished(step.name, inputs)
    if summary is None:
        summary = step.run(db.spark, db.folder, options)
        manifest.finish(step.name, inputs, summary)
        log.info("%s is finished", step.name)
    else:
        log.info("%s was already finished", step.name)
    return summary


def _run_summary(spark: SparkSession, summaries: dict[str, dict]) -> DataFrame:
    return literal_table(
        spark,
        SUMMARY_SCHEMA,
        ((name, *summary["totals"].values()) for name, summary in summaries.items()),
    )


def full_migration_run(
    spark: SparkSession, source_dir: str, options: RunOptions = DEFAULTS
) -> DataFrame:
    """Run every load job in dependency order, and return each one's row count and total amount.

    A rerun with the same output folder, inputs and settings skips the steps that the manifest marks as finished and
    restarts the others from the beginning.
    """
    options = replace(
        options, output_dir=options.output_dir or storage.new_scratch_path(spark)
    )
    with Job("full_migration_run", spark, source_dir, options) as job:
        db, fingerprint = job.db, input_fingerprint(job.db, options.strict)
        if not db.is_staged:
            staged_subdir = _run_unless_finished(Stage(), db, options, fingerprint)[
                "folder"
            ]
            db = Snapshot(
                spark,
                Manifest(spark, options.output_dir).current(Stage.name) + staged_subdir,
                options,
            )
        prepared, summaries = dict(options.prepared), {}
        for phase in PHASES:
            options = replace(options, prepared=dict(prepared))
            futures = {
                step: job.in_background(
                    _run_unless_finished, step, db, options, fingerprint
                )
                for step in phase
            }
            for step, future in futures.items():
                summary = future.result()
                if isinstance(step, Load):
                    summaries[step.name] = summary
                if step.provides:
                    table_path = storage.join_path(
                        Manifest(spark, options.output_dir).current(step.name), "table"
                    )
                    reader = spark.read.schema(StructType.fromJson(summary["schema"]))
                    prepared[step.provides.__name__] = reader.parquet(table_path)
        return job.write_table(_run_summary(spark, summaries))
