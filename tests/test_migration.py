"""End-to-end migration tests on the sample data, including resuming after a mid-run failure."""

import csv
from collections import Counter
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from giftferry import RunOptions, Settings
from giftferry.catalog import all_jobs
from giftferry.plans.delivery.migration import (
    PHASES,
    Load,
    full_migration_run,
    input_fingerprint,
)
from giftferry.plans.job import Job
from giftferry.plans.manifest import Manifest
from giftferry.sources.schemas import TABLES
from giftferry.sources.snapshot import Snapshot
from tests.support import assert_same_rows, read_rows, write_rows

LOADS = [step.name for phase in PHASES for step in phase if isinstance(step, Load)]


def get_current_run_dirs(spark, output_dir):
    manifest = Manifest(spark, str(output_dir))
    return {
        name: Path(run_dir) for name in LOADS if (run_dir := manifest.current(name))
    }


@pytest.fixture(scope="module")
def run(spark, sample, tmp_path_factory):
    """Fail a migration between a job's table write and its export, truncate a completed file, then resume."""
    output_dir = tmp_path_factory.mktemp("migration")
    options = RunOptions(output_dir=str(output_dir))

    def fail_gift_export(job, *args, original_export=Job.export):
        if job.name == "gift_transaction_load":
            raise RuntimeError("simulated crash")
        return original_export(job, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="simulated crash"
    ):
        patch.setattr(Job, "export", fail_gift_export)
        full_migration_run(spark, sample, options)
    dirs_at_crash = get_current_run_dirs(spark, output_dir)
    next(dirs_at_crash["email_load"].glob("table/*.parquet")).write_bytes(b"")
    summary = full_migration_run(spark, sample, options)
    return SimpleNamespace(
        at_the_crash=dirs_at_crash,
        at_the_end=get_current_run_dirs(spark, output_dir),
        summary=summary,
    )


def test_migration_includes_each_load_job_exactly_once():
    assert {name for name in all_jobs() if name.endswith("_load")} <= set(LOADS)
    assert len(LOADS) == len(set(LOADS))


# Maps each side output to the load jobs that must write it (job names omit the "_load" suffix).
SIDE_OUTPUTS = {
    "rejects": """closed_payment commitment demographic_assessment external_education family_role_pair gift_transaction
        note_occurrence open_writeoff organization_account phone rating_assessment research_profile scheduled_payment
        staff_user_upsert wealth_occurrence""",
    "reports/repeated_ids": """address closed_payment commitment commitment_schedule designation gift_allocation
        gift_batch gift_soft_credit gift_transaction open_writeoff other_name payment_allocation payment_soft_credit
        scheduled_payment""",
    "reports/picklists": "address constituent_role email home_credential linked_employment person_account phone",
    "reports/longest_texts": "gift_batch linked_employment person_account",
    "reports/record_types": "campaign household_account organization_account person_account",
    "reports/several_partners": "household_account",
    "reports/under_one_percent": "gift_allocation",
    "reports/control_totals": "gift_transaction",
    "reports/home_institution": "alumni_parent_links",
}


@pytest.mark.parametrize("part", SIDE_OUTPUTS)
def test_side_outputs_are_written_and_consistent_with_load_table(run, part):
    run_dirs = {
        name.removesuffix("_load"): path
        for name, path in run.at_the_end.items()
        if (path / part).exists()
    }
    assert sorted(run_dirs) == SIDE_OUTPUTS[part].split()
    for run_dir in run_dirs.values():
        load_rows, side_rows = read_rows(run_dir / "table"), read_rows(run_dir / part)
        if part == "rejects":
            assert all(row["reason"] for row in side_rows)
        elif part == "reports/repeated_ids":
            counts = Counter(row["external_id"] for row in load_rows)
            assert_same_rows(
                (row.values() for row in side_rows),
                (item for item in counts.items() if item[1] > 1),
            )
        elif part == "reports/picklists":
            fields = {row["field_name"] for row in side_rows}
            counts = Counter(
                (field, row[field])
                for row in load_rows
                for field in fields
                if row[field] is not None
            )
            assert fields and counts == {
                (row["field_name"], row["field_value"]): row["row_count"]
                for row in side_rows
            }
        elif part == "reports/longest_texts":
            for field, length in (row.values() for row in side_rows):
                assert (length or 0) == max(len(row[field] or "") for row in load_rows)


def test_fingerprint_changes_with_inputs_or_settings(spark, source):
    source_dir = source()
    baseline = input_fingerprint(Snapshot(spark, source_dir))
    assert input_fingerprint(Snapshot(spark, source_dir + "/")) == baseline
    changed_options = RunOptions(settings=Settings(as_of=datetime(2030, 1, 1)))
    assert input_fingerprint(Snapshot(spark, source_dir, changed_options)) != baseline
    assert input_fingerprint(Snapshot(spark, source_dir), strict=True) != baseline
    assert (
        input_fingerprint(Snapshot(spark, source(gifts=[{"giftkey": 1}]))) != baseline
    )


def test_fingerprint_changes_when_part_file_is_overwritten(spark, tmp_path):
    for name in TABLES:
        write_rows(tmp_path / f"{name}.parquet/part.parquet", name, [])

    def overwrite_and_fingerprint(amount):
        write_rows(
            tmp_path / "gifts.parquet/part.parquet",
            "gifts",
            [{"giftkey": 1, "giftamount": amount}],
        )
        return input_fingerprint(Snapshot(spark, str(tmp_path)))

    assert overwrite_and_fingerprint(5) != overwrite_and_fingerprint(6)


def test_manifest_requires_complete_entry_with_matching_inputs(spark, tmp_path):
    manifest = Manifest(spark, str(tmp_path))
    manifest.complete(manifest.start("job"))
    assert manifest.finished("job", "inputs") is None
    manifest.finish("job", "inputs", {"rows": 1})
    manifest.start("job")
    assert manifest.finished("job", "inputs") == {"rows": 1}
    assert manifest.finished("job", "other inputs") is None
    (tmp_path / "_manifest/job/run-000001.json").write_text('{"inputs": "inp')
    assert manifest.finished("job", "inputs") is None
