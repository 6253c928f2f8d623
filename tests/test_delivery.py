"""Tests for staging, load file I/O, job output directories and the CLI."""

import csv
import random
import re
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from giftferry import RunOptions, Settings, cli
from giftferry.catalog import all_jobs
from giftferry.plans.audit.profiling import approx_column_cardinality
from giftferry.plans.career.education import degree_catalog_load
from giftferry.plans.delivery.staging import legacy_snapshot_staging
from giftferry.plans.giving.funds import designation_load, gift_batch_load
from giftferry.plans.people.households import current_spouses, latest_spouse_edges
from giftferry.sources.load_files import export_load, read_extract
from giftferry.sources.schemas import TABLES, SchemaError
from giftferry.sources.snapshot import Snapshot
from giftferry.specs import build_spec_sql
from giftferry.streaming.monitors import stream_load_status
from tests.support import (
    assert_meets_spec,
    assert_same_rows,
    codes,
    make_df,
    read_rows,
    run_sql,
    sample_dir,
    values,
)


def test_load_file_round_trip_preserves_values(spark, tmp_path):
    # Synthetic strings that exercise CSV quoting, escaping and encoding edge cases.
    rng, tokens = random.Random(2), [
        *',"\\\r\n\t #',
        "\x00",
        "\ufeff",
        "\u2028",
        "é",
        "🎓",
        "0",
        "\\N",
        "NULL",
    ]
    texts = [
        None,
        "",
        *tokens,
        *("".join(rng.choices(tokens, k=rng.randrange(2, 7))) for _ in range(2_000)),
    ]
    timestamps = [
        None,
        datetime(1, 1, 1),
        datetime(1582, 10, 10),
        datetime(9999, 12, 31, 23, 59, 59, 999_999),
    ]
    amounts = [
        None,
        Decimal("0.0000"),
        Decimal("-0.0001"),
        Decimal("999999999999999.9999"),
    ]
    rows = [
        (text, timestamps[n % 4], amounts[n % 4], texts[-n])
        for n, text in enumerate(texts)
    ]
    load_df = make_df(
        spark,
        "first_text string, created_at timestamp_ntz, amount decimal(19,4), last_text string",
        rows,
    )
    export_load(load_df, str(tmp_path / "csv"), {})
    assert_same_rows(
        read_extract(spark, str(tmp_path / "csv"), load_df.schema, {}).collect(), rows
    )


def test_load_files_are_standard_csv_with_target_headers(spark, tmp_path):
    load_df = make_df(
        spark,
        "external_id string, street string, id string, error string",
        [("007", 'a\n"b"', "x", "y")],
    )
    export_load(load_df.coalesce(1), str(tmp_path / "csv"), {"street": "MailingStreet"})
    with next((tmp_path / "csv").glob("*.csv")).open(newline="") as file:
        assert list(csv.reader(file)) == [
            ["ExternalId", "MailingStreet"],
            ["007", 'a\n"b"'],
        ]


def test_read_extract_rejects_header_mismatch(spark, tmp_path):
    (tmp_path / "result.csv").write_bytes(b"Error,Id\r\nx,y\r\n")
    path = str(tmp_path / "result.csv")
    schema_df = make_df(spark, "error string, id string", [])
    assert values(read_extract(spark, path, schema_df.schema, {})) == [("x", "y")]
    with pytest.raises(Exception, match="header does not conform"):
        read_extract(spark, path, schema_df.select("id", "error").schema, {}).collect()


def test_snapshot_supports_mixed_file_formats(spark, sample, tmp_path):
    db = Snapshot(spark, sample)
    db.raw("code_table").write.orc(str(tmp_path / "code_table.orc"))
    identity_headers = {name: name for name in TABLES["target_extract"].schema.names}
    export_load(
        db.raw("target_extract"), str(tmp_path / "target_extract.csv"), identity_headers
    )
    for job in (gift_batch_load, stream_load_status):
        assert assert_meets_spec(job.__name__, sample, job(spark, str(tmp_path))) > 0
    with pytest.raises(SchemaError, match="gifts is not in"):
        Snapshot(spark, str(tmp_path)).table("gifts")


def test_load_files_include_required_target_fields(spark, source, out, written):
    fund = {
        "list_name": "chart_of_accounts",
        "table_code": "",
        "chart_goal": "g",
        "table_comm": "Keep",
    }
    settings = Settings(
        required_fields={"designation_load": {"short_name": "upper(fund_name)"}}
    )
    designation_load(
        spark,
        source(code_table=[fund, *codes(campaign_goals={"g": ""})]),
        RunOptions(str(out), settings),
    )
    exported_df = spark.read.csv(str(written("designation_load/csv")), header=True)
    assert values(exported_df, "ExternalId", "Comments", "ShortName") == [
        ("default", "Keep", "DEFAULT")
    ]


def test_staged_snapshot_is_trimmed_deduplicated_and_usable_as_source(
    spark, corrupted, options, written
):
    summary = legacy_snapshot_staging(spark, corrupted, options).collect()
    expected = []
    for name in TABLES:
        raw = [tuple(row.values()) for row in read_rows(f"{corrupted}/{name}.parquet")]
        trimmed = [
            tuple(cell.strip(" ") if isinstance(cell, str) else cell for cell in row)
            for row in raw
        ]
        staged_rows = read_rows(
            written(f"legacy_snapshot_staging/snapshot/{name}.parquet")
        )
        assert_same_rows(
            (map(row.get, TABLES[name].schema.names) for row in staged_rows),
            set(trimmed),
        )
        cells = [cell for row in set(trimmed) for cell in row]
        changed_count = sum(before != after for before, after in zip(raw, trimmed))
        expected.append(
            (
                name,
                len(raw),
                changed_count,
                len(set(trimmed)),
                cells.count(""),
                cells.count(None),
            )
        )
    assert_same_rows(summary, expected)

    staged_dir = str(written("legacy_snapshot_staging/snapshot"))
    expected_restaged = [
        (name, rows, 0, rows, blanks, nulls)
        for name, _, _, rows, blanks, nulls in expected
    ]
    assert_same_rows(
        legacy_snapshot_staging(spark, staged_dir, options).collect(), expected_restaged
    )
    for job in (gift_batch_load, stream_load_status, current_spouses):
        assert assert_meets_spec(job.__name__, corrupted, job(spark, staged_dir)) > 0

    pledges_df = Snapshot(spark, staged_dir).table("gifts", "p", "mp")
    plan = pledges_df._jdf.queryExecution().executedPlan().toString()
    assert (
        re.search(r"PartitionFilters: \[part#\d+ IN \(p,mp\)\]", plan)
        and "trim(" not in plan
    )
    plan = (
        latest_spouse_edges(Snapshot(spark, staged_dir))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert re.search(r"PartitionFilters: \[part#\d+ IN \(sp,lp,ssp,dsp\)\]", plan)


def test_all_readers_reject_missing_columns_and_type_mismatches(spark, source):
    source_dir = source()
    pq.write_table(pa.table({"paykey": ["1"]}), f"{source_dir}/payments.parquet")
    with pytest.raises(
        SchemaError, match="paykey is string, not bigint; paylinkkey is missing"
    ):
        legacy_snapshot_staging(spark, source_dir)
    for read in (Snapshot.table, Snapshot.stream):
        with pytest.raises(SchemaError):
            read(Snapshot(spark, source_dir), "payments")


def test_run_replaces_previous_output_only_on_success(
    spark, source, options, written, monkeypatch
):
    def run_load(**degrees):
        degree_catalog_load(spark, source(code_table=codes(degrees=degrees)), options)

    def read_current_ids():
        exported_df = spark.read.csv(
            str(written("degree_catalog_load/csv")), header=True
        )
        table_rows = read_rows(written("degree_catalog_load/table"))
        return values(exported_df, "ExternalId"), [
            row["external_id"] for row in table_rows
        ]

    def fail_export(*args):
        raise OSError("simulated full disk")

    run_load(BA="Bachelor")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="simulated"):
        patch.setattr("giftferry.plans.job.export_load", fail_export)
        run_load(MA="Master")
    assert read_current_ids() == (["BA"], ["BA"])
    run_load(JD="Law")
    assert read_current_ids() == (["JD"], ["JD"])


def test_approx_cardinality_is_within_tolerance(spark):
    source_dir = str(sample_dir("sf0.1"))
    _, exact = run_sql(source_dir, build_spec_sql("exact_column_cardinality"))
    estimates = values(approx_column_cardinality(spark, source_dir, RunOptions()))
    assert [row[:3] for row in estimates] == [row[:3] for row in sorted(exact)]
    assert [row[3] for row in estimates] == pytest.approx(
        [row[3] for row in sorted(exact)], rel=0.05, abs=2
    )


def test_settings_json_round_trip():
    settings = Settings(as_of=datetime(2030, 1, 2), service_logins=("a", "b"))
    assert Settings.from_json(settings.to_json()) == settings


@pytest.mark.parametrize(
    "text", ['{"no_such_field": 1}', '{"head_rules": ["tallest"]}', "{"]
)
def test_cli_rejects_invalid_settings(tmp_path, capsys, text):
    (tmp_path / "site.json").write_text(text)
    with pytest.raises(SystemExit):
        cli.main(
            [
                "run",
                "campaign_load",
                "--source",
                "s",
                "--output",
                "o",
                "--settings",
                str(tmp_path / "site.json"),
            ]
        )
    assert "argument --settings" in capsys.readouterr().err


def test_cli_lists_all_jobs(capsys):
    assert cli.main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_jobs()
    )


def test_cli_runs_job_with_site_settings(spark, source, tmp_path, out, written):
    source_dir = source(
        code_table=codes(campaigns={"X": "Spring"}), address=[{"addrkey": 1}] * 2
    )
    (tmp_path / "site.json").write_text('{"annual_fund_campaigns": ["X"]}')
    path_args = ["--source", source_dir, "--output", str(out)]
    assert (
        cli.main(
            [
                "run",
                "campaign_load",
                *path_args,
                "--settings",
                str(tmp_path / "site.json"),
            ]
        )
        == 0
    )
    assert [
        row["annual_fund"] for row in read_rows(written("campaign_load/table"))
    ] == [True]
    assert cli.main(["run", "duplicate_key_audit", *path_args, "--strict"]) == 1
