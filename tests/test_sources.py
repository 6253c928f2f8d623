"""Tests for catalog table sources and files with inconsistent schemas. All rows are synthetic or from the sample."""

import json
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from giftferry import cli
from giftferry.operators.quality import DataQualityError
from giftferry.plans.audit.deliveries import delivered_schema_audit
from giftferry.plans.audit.keys import column_catalog_report
from giftferry.plans.audit.profiling import database_profile_report, declared_columns
from giftferry.plans.contact.emails import email_load
from giftferry.plans.delivery.migration import input_fingerprint
from giftferry.plans.delivery.site_intake import site_table_intake
from giftferry.sources import footers, storage
from giftferry.sources.load_files import export_load
from giftferry.sources.schemas import (
    LEDGER_EXTRACTS,
    SOURCES,
    TABLES,
    SchemaError,
    source_table,
)
from giftferry.sources.snapshot import Snapshot
from tests.support import (
    assert_meets_spec,
    assert_same_rows,
    iter_plan_nodes,
    read_rows,
    values,
    write_rows,
)


@pytest.fixture(scope="module")
def site(spark, sample, tmp_path_factory):
    """Return a location map covering two databases (sources of two stacked tables), a CSV folder and sample files."""
    site_dir = tmp_path_factory.mktemp("site")
    db = Snapshot(spark, sample)
    locations = {name: f"{sample}/{name}.parquet" for name in TABLES}
    for name, database in (("contact_point", "alumni"), ("target_extract", "crm")):
        spark.sql(f"CREATE DATABASE {database} LOCATION '{site_dir / database}'")
        del locations[name]
        for source in SOURCES[name].keys() - LEDGER_EXTRACTS:
            columns = [
                f"{column} AS {column.upper()}"
                for column in reversed(source_table(name, source).schema.names)
            ]
            locations[source] = f"{database}.our_{source}"
            df = (
                db.raw(name)
                .filter(f"trim(source_table) = '{source}'")
                .selectExpr(*columns, "1 AS site_only")
            )
            df.write.saveAsTable(locations[source])
    names = sorted(TABLES["code_table"].schema.names)
    export_load(
        db.raw("code_table").select(*names),
        str(site_dir / "lists.csv"),
        dict(zip(names, names)),
    )
    return locations | {"code_table": str(site_dir / "lists.csv")}


def test_load_reads_renamed_catalog_tables_and_scans_only_required_sources(
    spark, sample, site
):
    assert assert_meets_spec("email_load", sample, email_load(spark, site)) > 0
    node_names = [
        node.nodeName()
        for node in iter_plan_nodes(
            Snapshot(spark, site).table("target_extract", "users")
        )
    ]
    assert [
        name.rpartition(".")[2] for name in node_names if name.startswith("Scan")
    ] == ["our_users"]


def test_intake_restores_all_tables_and_keeps_snapshot_on_failure(
    spark, sample, site, tmp_path, options, written
):
    (tmp_path / "site.json").write_text(json.dumps(site))
    path_args = [
        "--source",
        str(tmp_path / "site.json"),
        "--output",
        options.output_dir,
    ]
    assert cli.main(["run", "site_table_intake", *path_args]) == 0
    restored_dir = written("site_table_intake/snapshot")
    for name in TABLES:
        actual, expected = (
            read_rows(f"{folder}/{name}.parquet") for folder in (restored_dir, sample)
        )
        assert_same_rows(
            (row.items() for row in actual), (row.items() for row in expected)
        )
    users = [
        row
        for row in read_rows(f"{sample}/target_extract.parquet")
        if row["source_table"] == "users"
    ]
    non_null_count = sum(cell is not None for row in users for cell in row.values())
    summary = [
        tuple(row.values()) for row in read_rows(written("site_table_intake/table"))
    ]
    assert ("our_users", "target_extract", len(users), non_null_count) in summary

    spark.table(site["users"]).selectExpr(
        "* EXCEPT (email, rowno)", "'1' AS rowno"
    ).createTempView("odd_users")
    error_cases = {
        "map lacks phone": {
            name: location for name, location in site.items() if name != "phone"
        },
        "unknown tables: fone": site | {"fone": "alumni.our_phone"},
        "contact_point is mapped both": site | {"contact_point": "alumni.our_phone"},
        "jobs cannot be read from alumni.jobs": site | {"jobs": "alumni.jobs"},
        "jobs is not at /nowhere": site | {"jobs": "/nowhere"},
        "users in odd_users: rowno is string, not bigint; email is missing": site
        | {"users": "odd_users"},
    }
    for expected_error, locations in error_cases.items():
        with pytest.raises(SchemaError, match=expected_error):
            site_table_intake(spark, locations, options)
    assert written("site_table_intake/snapshot") == restored_dir


def test_fingerprint_detects_changed_view_data_and_declared_sizes_are_reported(
    spark, sample, tmp_path
):
    def compute_fingerprint(condition):
        spark.read.parquet(f"{sample}/jobs.parquet").filter(
            condition
        ).createOrReplaceTempView("current_jobs")
        locations = {name: f"{sample}/{name}.parquet" for name in TABLES} | {
            "jobs": "current_jobs"
        }
        return input_fingerprint(Snapshot(spark, locations))

    assert (
        compute_fingerprint("true")
        == compute_fingerprint("jobskey IS NOT NULL")
        != compute_fingerprint("jobskey % 50 > 0")
    )
    spark.sql(
        f"CREATE TABLE sized (a char(10), b varchar(40), c decimal(9, 2)) USING parquet LOCATION '{tmp_path}'"
    )
    declared_df = declared_columns(Snapshot(spark, {"jobs": "sized"}), ["jobs"])
    assert values(declared_df, "column_name", "declared_size") == [
        ("a", "10"),
        ("b", "40"),
        ("c", "9,2"),
    ]


@pytest.fixture
def uneven(sample, tmp_path):
    """Write a snapshot with two payments deliveries. The second has one valid file and two with schema drift."""
    snapshot_dir = tmp_path / "uneven files"
    for name in TABLES.keys() - {"payments"}:
        write_rows(snapshot_dir / f"{name}.parquet", name, [])
    rows = pq.read_table(f"{sample}/payments.parquet")[:4].replace_schema_metadata()
    rows = rows.cast(
        rows.schema.set(
            0, pa.field("paykey", pa.int64(), nullable=False, metadata={"width": "8"})
        )
    )
    rows = rows.set_column(1, "paylinkkey", pa.array([1, None, None, 2]))
    retyped = rows.set_column(3, "paydueamt", pa.array(list("1234"))).append_column(
        "note", pa.nulls(4, pa.string())
    )
    for name, table in {
        "1/a": rows,
        "2/a": rows,
        "2/b": rows.drop_columns("paydate"),
        "2/c": retyped,
    }.items():
        path = snapshot_dir / f"payments.parquet/day={name}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(table, path, write_statistics=name != "2/a", row_group_size=3)
    return snapshot_dir


@pytest.mark.parametrize("way", ["on the spot", "in tasks", "through Spark's reader"])
def test_load_fails_and_lists_files_with_schema_drift(spark, uneven, monkeypatch, way):
    if way == "in tasks":
        monkeypatch.setattr(footers, "FILES_PER_TASK", 2)
    if way == "through Spark's reader":
        monkeypatch.setattr(footers, "_can_open", lambda uri: False)
    with pytest.raises(
        SchemaError,
        match=r"2/b.parquet: paydate is missing\n.*2/c.parquet: paydueamt is string",
    ):
        Snapshot(spark, str(uneven)).table("payments")


@pytest.mark.parametrize("profile", [column_catalog_report, database_profile_report])
def test_profile_fails_and_lists_files_with_schema_drift(spark, uneven, profile):
    with pytest.raises(
        SchemaError,
        match=r"2/b.parquet: paydate is missing\n.*2/c.parquet: paydueamt is string",
    ):
        profile(spark, str(uneven))


def test_discover_merges_schemas_across_files_and_rejects_type_conflicts(
    spark, tmp_path
):
    def write_and_discover(name, **columns):
        (tmp_path / "jobs.parquet").mkdir(exist_ok=True)
        pq.write_table(pa.table(columns), tmp_path / f"jobs.parquet/{name}.parquet")
        return Snapshot(spark, str(tmp_path)).discover("jobs")

    assert write_and_discover("a", jobskey=[1]).columns == ["jobskey"]
    assert values(write_and_discover("b", jobskey=[2], grade=["x"])) == [
        (1, None),
        (2, "x"),
    ]
    with pytest.raises(SchemaError, match="c.parquet: grade is bigint, not string"):
        write_and_discover("c", jobskey=[3], grade=[7])


def test_schema_audit_reports_deviations_per_file(spark, uneven, options, written):
    (uneven / "jobs.parquet").write_text("deliberately not Parquet")
    audit_df = (
        delivered_schema_audit(spark, str(uneven), options)
        .filter("table_name = 'payments'")
        .drop("table_name")
    )
    rows = {row[:2]: row[2:] for row in values(audit_df)}
    assert rows["1", "paykey"] == ("ok", "bigint", "8", "NOT NULL", 4, 0)
    assert rows["1", "paydueamt"][:4] == ("ok", "decimal(19,4)", "19,4", None)
    assert rows["2", "paylinkkey"] == ("ok", "bigint", None, None, 12, 6)
    assert rows["2", "paydate"] == ("missing", None, None, None, 12, None)
    assert rows["2", "paydueamt"][:3] == ("retyped", "string", None)
    assert rows["2", "note"] == ("extra", "string", None, None, 4, 4)

    deviations = {
        row["file_name"]: row
        for row in read_rows(written("delivered_schema_audit/reports/deviations"))
    }
    assert deviations.keys() == {
        "jobs.parquet",
        "payments.parquet/day=2/b.parquet",
        "payments.parquet/day=2/c.parquet",
    }
    assert "Parquet" in deviations["jobs.parquet"]["error"]
    catalog = {
        row["column_name"]: row
        for row in read_rows(written("delivered_schema_audit/catalog"))
    }
    assert (catalog["paykey"]["nullability"], catalog["paykey"]["row_count"]) == (
        "NOT NULL",
        16,
    )
    with pytest.raises(DataQualityError, match="day=2/b.parquet"):
        delivered_schema_audit(spark, str(uneven), replace(options, strict=True))


def test_snapshot_accepts_orc_files_and_extra_columns_of_any_type(
    spark, sample, tmp_path
):
    jobs = pq.read_table(f"{sample}/jobs.parquet")
    pq.write_table(
        jobs.append_column("flags", pa.nulls(len(jobs), pa.uint64())),
        tmp_path / "jobs.parquet",
    )
    Snapshot(spark, sample).raw("payments").repartition(2).write.orc(
        str(tmp_path / "payments.orc")
    )
    for name in ("jobs", "payments"):
        assert_same_rows(
            *(
                Snapshot(spark, folder).raw(name).collect()
                for folder in (str(tmp_path), sample)
            )
        )


@pytest.mark.parametrize("kind", ["orc", "csv"])
def test_profile_files_supports_orc_and_csv(spark, tmp_path, kind):
    df = spark.sql(
        r"SELECT * FROM VALUES (1, 'a\nb'), (2, NULL), (3, '') AS t (Key, note)"
    ).coalesce(1)
    df.write.save(
        str(tmp_path / "t"),
        kind,
        header=True,
        **({"compression": "gzip"} if kind == "csv" else {}),
    )
    (file_profile,) = footers.profile_files(
        spark, storage.list_files(spark, str(tmp_path)), kind
    ).collect()
    assert [column.column_name for column in file_profile.columns] == ["key", "note"]
    assert (file_profile.row_count, file_profile.null_counts) == (3, [0, 1])
