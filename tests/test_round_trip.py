"""Tests for ingesting target system exports and repairing loads from their results. All records are synthetic."""

import csv
import gzip
from datetime import datetime

import pytest

from giftferry.plans.delivery import repair, results
from giftferry.plans.delivery.intake import target_file_intake
from giftferry.sources.schemas import SchemaError
from giftferry.sources.snapshot import Snapshot
from tests.support import codes, make_target_extract, read_rows, values

COMMON_HEADERS = "Id,External_ID__c,CreatedDate"


def write_target_files(base_dir, files):
    for name, content in files.items():
        (base_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (base_dir / name).write_bytes(content.encode())
    return str(base_dir)


def read_exported_rows(export_dir, *headers):
    rows = [
        row
        for path in export_dir.glob("*.csv")
        for row in csv.DictReader(path.read_text().splitlines(True))
    ]
    return sorted(tuple(row[header] for header in headers) for row in rows)


def test_intake_unions_files_in_deterministic_order_despite_header_differences(
    spark, tmp_path, options, written
):
    files = {
        "relations/b [1].csv": 'inverseid,EXTERNAL_ID_c,Note,createddate,ID\r\ni3,"a,""b""\nc",x,,r3\r\ni4,short\r\n',
        "relations/a.csv": f"\ufeff{COMMON_HEADERS},InverseId\nr2, 007 ,2026-01-02T03:04:05.000006,\nr1,,,\nr1,,,\nr9,,soon,\n",
        "relations/notes.txt": "not a file of the target",
        "record_types/z.csv": f"{COMMON_HEADERS},ObjectType,Name\nt1,,,Account,Household\n",
    }
    extract_df = target_file_intake(
        spark, write_target_files(tmp_path / "files", files), options
    )
    assert values(
        extract_df,
        "rowno",
        "source_table",
        "target_id",
        "external_id",
        "inverse_id",
        "loaded_at",
    ) == [
        (1, "record_types", "t1", None, None, None),
        (2, "relations", "r2", "007", None, datetime(2026, 1, 2, 3, 4, 5, 6)),
        (3, "relations", "r1", None, None, None),
        (4, "relations", "r1", None, None, None),
        (5, "relations", "r3", 'a,"b"\nc', "i3", None),
    ]
    assert sorted(
        row["record"][:2] for row in read_rows(written("target_file_intake/rejects"))
    ) == ["i4", "r9"]
    assert (
        Snapshot(spark, str(written("target_file_intake")))
        .table("target_extract", "relations")
        .count()
        == 4
    )


def test_intake_reports_skipped_files_and_preserves_previous_extract_on_failure(
    spark, tmp_path, options, written
):
    relation_template = f"{COMMON_HEADERS},InverseId\n%s,,,\n"
    files = {
        "relations/a.csv": relation_template % "r1" + 'r4,,,"cut off\nin the middle',
        "relations/notes.txt": "not a file of the target",
        "Record_Types/march/a+b.CSV": f"{COMMON_HEADERS},ObjectType,Name\nt1,,,Account,Household\n",
        "funds.csv": f"{COMMON_HEADERS}\nf1,LIB,\n",
    }
    input_dir = write_target_files(tmp_path / "the files", files)
    (tmp_path / "the files/relations/b.csv.gz").write_bytes(
        gzip.compress((relation_template % "r2").encode())
    )
    extract_df = target_file_intake(spark, input_dir, options)
    assert values(extract_df, "rowno", "target_id") == [
        (1, "t1"),
        (2, "r1"),
        (3, "r2"),
        (4, "f1"),
    ]
    assert read_rows(written("target_file_intake/reports/other_files")) == [
        {"file_name": "relations/notes.txt"}
    ]
    (rejected_row,) = read_rows(written("target_file_intake/rejects"))
    assert (rejected_row["file_name"], rejected_row["record"]) == (
        "relations/a.csv",
        'r4,,,"cut off\nin the middle',
    )

    last_successful_run = written("target_file_intake")
    error_cases = {
        "does not exist": {},
        "holds no CSV file": {"users/a.xlsx": "x"},
        "acounts/a.csv is none of": {"acounts/a.csv": COMMON_HEADERS},
        "funds/b.csv has no header": {"funds/a.csv": COMMON_HEADERS, "funds/b.csv": ""},
    }
    for index, (expected_error, invalid_files) in enumerate(error_cases.items()):
        with pytest.raises(SchemaError, match=expected_error):
            target_file_intake(
                spark,
                write_target_files(tmp_path / f"wrong{index}", invalid_files),
                options,
            )
    assert written("target_file_intake") == last_successful_run


def test_missing_column_raises_schema_error(spark, tmp_path):
    with pytest.raises(SchemaError, match="a.csv lacks InverseId"):
        target_file_intake(
            spark,
            write_target_files(
                tmp_path, {"relations/a.csv": f"{COMMON_HEADERS}\nr1,,\n"}
            ),
        )


@pytest.fixture
def trial(source):
    """Write a source snapshot containing the results of a trial address load.

    Address 1 was loaded twice, 2 was rejected, 3 was never sent, and 4 was loaded and then rejected.
    Address 9 no longer exists in the source.
    """

    def make_load_result(external_id, target_id, country):
        error = None if target_id else "BAD: state is not in the list"
        outcome = {
            "target_id": target_id,
            "error_text": error,
            "state_name": "North",
            "country_name": country,
        }
        return {
            "source_table": "load_results",
            "object_type": "Address",
            "external_id": external_id,
            **outcome,
        }

    attempts = [
        ("1", "x1", "Here"),
        ("1", "x2", "Here"),
        ("2", None, "There"),
        ("4", "x4", "Here"),
    ]
    attempts += [("4", None, "There"), ("9", "x9", "Away")]
    return source(
        address=[
            {"addrkey": key, "addrid": "A", "addrtype": "a", "addrcity": "Town"}
            for key in (1, 2, 3, 4)
        ],
        code_table=codes(address_types={"a": "Home"}),
        target_extract=make_target_extract(
            *(make_load_result(*row) for row in attempts), persons="A"
        ),
    )


def test_trial_load_repair_generates_retries_and_deletes(
    spark, trial, options, written
):
    actions_df = repair.trial_load_repair(spark, trial, options)
    assert values(
        actions_df, "external_id", "target_id", "action", "kept_id", "attempts"
    ) == [
        ("1", "x1", "delete_double", "x2", 2),
        ("2", "", "resend", None, 1),
        ("3", "", "send", None, 0),
        ("9", "x9", "delete_obsolete", None, 1),
    ]
    assert read_exported_rows(
        written("trial_load_repair/address_load/retry"), "ExternalId"
    ) == [("2",), ("3",)]
    assert read_exported_rows(
        written("trial_load_repair/deletes/Address"), "TargetId"
    ) == [("x1",), ("x9",)]
    unloaded_counts = [
        len(read_rows(written(f"trial_load_repair/{load}/unloaded")))
        for load in repair.REPAIRED_LOADS
    ]
    assert unloaded_counts == [2, 0, 0, 0, 0]
    assert values(
        results.address_retry_file(spark, trial), "external_id", "attempts"
    ) == [("2", 1), ("3", 0)]


def test_research_loads_sharing_an_object_type_are_repaired_independently(
    spark, source
):
    def make_load_result(object_type, key, target_id):
        return {
            "source_table": "load_results",
            "object_type": object_type,
            "external_id": key,
            "target_id": target_id,
        }

    base_row = {
        "rowkey": 1,
        "ownerid": "A",
        "srccode": "s",
        "fintype": "t",
        "cprscomm": "A note",
    }
    attempts = [
        ("Occurrence", "FINC_1", "o1"),
        ("Occurrence", "NOTE_C_1", None),
        ("Occurrence", "rtng_1", "o2"),
    ]
    attempts += [("Assessment", "dp_1", "a1"), ("Assessment", "dp_1", "a2")]
    source_dir = source(
        research=[
            {**base_row, "source_table": name}
            for name in ("finance", "customprospect", "demogrph", "rating")
        ],
        entity_name=[
            {"namekey": 1, "nameid": "A", "nametype": "a", "namelast": "Ames"}
        ],
        code_table=codes(source_types={"s": "Staff"}, financial_types={"t": "Land"}),
        target_extract=make_target_extract(
            *(make_load_result(*row) for row in attempts), persons="A"
        ),
    )
    assert values(
        repair.trial_load_repair(spark, source_dir),
        "external_id",
        "target_id",
        "action",
        "load_name",
    ) == [
        ("NOTE_C_1", "", "resend", "note_occurrence_load"),
        ("dp_1", "a1", "delete_double", "demographic_assessment_load"),
        ("rtng_1", "", "send", "rating_assessment_load"),
        ("rtng_1", "o2", "delete_obsolete", None),
    ]


def test_state_country_mismatch_is_reported(spark, trial, options, written):
    review_df = repair.refused_place_review(spark, trial, options)
    assert values(review_df) == [
        ("state is not in the list", "North", "There", 2, 2, 1, 0, "Here")
    ]
    assert len(read_rows(written("refused_place_review/reports/refused_attempts"))) == 2
