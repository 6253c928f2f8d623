"""Tests for incremental load table appends and change detection between runs. All test data is synthetic."""

from dataclasses import replace

import pytest

from giftferry import RunOptions
from giftferry.operators.changes import diff_rows
from giftferry.operators.quality import DataQualityError
from giftferry.plans.delivery import additions, cutover
from giftferry.plans.giving.funds import campaign_load
from giftferry.plans.job import Job
from giftferry.sources import storage
from giftferry.sources.load_files import read_extract
from giftferry.sources.load_tables import LoadTable
from giftferry.sources.schemas import SchemaError
from tests.support import codes, make_df, read_rows, values
from tests.test_round_trip import read_exported_rows

NOTES_SCHEMA = "external_id string, note string"


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


@pytest.fixture
def stored(spark, tmp_path):
    """Return a persisted load table with the target system's IDs and errors written back."""
    rows = [("F_1", 5, "id1", None), ("F_2", 7, None, "refused")]
    make_df(
        spark, "external_id string, amount long, id string, error string", rows
    ).write.parquet(str(tmp_path / "t"))
    return LoadTable(spark, str(tmp_path / "t"))


def test_append_is_idempotent_and_preserves_existing_files(spark, stored, tmp_path):
    mtimes_before = get_file_mtimes(tmp_path)
    assert (
        stored.append("N", make_df(spark, NOTES_SCHEMA, [("N_1", "a"), ("N_2", None)]))
        == 2
    )
    mtimes_after = get_file_mtimes(tmp_path)
    assert mtimes_before.items() < mtimes_after.items()

    assert (
        stored.append("N", make_df(spark, NOTES_SCHEMA, [("N_1", "edited since")])) == 0
    )
    assert (
        stored.append("empty", make_df(spark, "external_id string, unheard_of int", []))
        == 0
    )
    invalid_keys_by_error = {
        "1 null": [None],
        "1 repeated": ["M_1", "M_1"],
        "2 another source's": ["M_1", "F_1", "N_1"],
    }
    for expected_error, keys in invalid_keys_by_error.items():
        with pytest.raises(DataQualityError, match=expected_error):
            stored.append(
                "M", make_df(spark, NOTES_SCHEMA, [(key, "x") for key in keys])
            )
    with pytest.raises(SchemaError, match="amount is string, not bigint"):
        stored.append(
            "M", make_df(spark, "external_id string, amount string", [("M_1", "5")])
        )
    assert get_file_mtimes(tmp_path) == mtimes_after
    assert values(
        stored.read(), "external_id", "source_name", "amount", "note", "id", "error"
    ) == [
        ("F_1", None, 5, None, "id1", None),
        ("F_2", None, 7, None, None, "refused"),
        ("N_1", "N", None, "a", None, None),
        ("N_2", "N", None, None, None, None),
    ]


def test_interrupted_append_resumes_and_exports_all_rows(
    spark, stored, monkeypatch, options, written
):
    keys = [f"N_{n:02}" for n in range(30)]
    original_move = storage.move
    completed_moves = []

    def run_append():
        with Job("append", spark, "unused", options) as job:
            return additions.add_source(
                job,
                stored,
                "N",
                make_df(spark, NOTES_SCHEMA, zip(keys, keys)).repartition(3),
            )

    def fail_after_first_move(*args):
        if completed_moves:
            raise OSError("simulated stop")
        completed_moves.append(original_move(*args))

    with monkeypatch.context() as patch, pytest.raises(OSError, match="simulated"):
        patch.setattr(storage, "move", fail_after_first_move)
        run_append()
    assert 0 < run_append() < len(keys)
    assert values(stored.read(), "external_id") == ["F_1", "F_2", *keys]
    assert read_exported_rows(written("append/csv/N"), "ExternalId", "Note") == list(
        zip(keys, keys)
    )


def test_append_job_returns_no_rows_for_empty_input(spark, source):
    assert additions.load_table_append(spark, source(), sources=["NOTE_1"]).isEmpty()


def test_applying_change_files_reproduces_final_load(spark, options, written):
    schema = "external_id string, z string, a string"
    old_rows = [
        ("same", None, "x"),
        ("gone", "x", "x"),
        ("blank", None, "x"),
        ("both", "x", "x"),
        ("nulls", None, None),
    ]
    new_rows = [
        ("same", None, "x"),
        ("new", None, None),
        ("blank", "", "x"),
        ("both", "X", None),
        ("nulls", None, None),
    ]
    earlier_df = make_df(spark, schema, old_rows)
    final_df = make_df(spark, schema, new_rows)

    def export_diff(before_df, after_df):
        with Job("cutover", spark, "unused", options) as job:
            return values(
                cutover.export_changes(
                    job, {"load": before_df}, {"load": after_df}
                ).drop("load_name")
            )

    assert export_diff(earlier_df.select("a", "z", "external_id"), final_df) == [
        ("blank", "update", "z"),
        ("both", "update", "a,z"),
        ("gone", "delete", None),
        ("new", "insert", None),
    ]
    upserts = values(
        read_extract(
            spark, str(written("cutover/csv/load/upsert")), final_df.schema, {}
        )
    )
    merged_rows = {row[:1]: row for row in old_rows + upserts}
    for key in read_exported_rows(written("cutover/csv/load/delete"), "ExternalId"):
        del merged_rows[key]
    assert set(merged_rows.values()) == set(new_rows)
    assert [
        list(row.values()) for row in read_rows(written("cutover/reports/counts"))
    ] == [["load", 1, 2, 1, 2]]

    assert export_diff(final_df, final_df) == []
    for invalid_rows in (old_rows * 2, [(None, "x", "x")]):
        with pytest.raises(
            DataQualityError, match="load: external_id is null or repeated"
        ):
            export_diff(make_df(spark, schema, invalid_rows), final_df)
    with pytest.raises(SchemaError, match="differ in the columns z"):
        export_diff(earlier_df.drop("z"), final_df)


def test_cutover_diffs_two_output_dirs_without_modifying_them(
    spark, source, tmp_path, options
):
    for name, campaigns in {
        "march": {"A": "Spring", "B": "Fall"},
        "july": {"A": "Summer", "C": "Winter"},
    }.items():
        campaign_load(
            spark,
            source(code_table=codes(campaigns=campaigns)),
            RunOptions(str(tmp_path / "runs" / name)),
        )
    mtimes_before = get_file_mtimes(tmp_path / "runs")
    diff_options = replace(options, earlier_output=str(tmp_path / "runs/march"))
    assert values(
        cutover.cutover_change_files(
            spark, str(tmp_path / "runs/july"), diff_options
        ).drop("load_name")
    ) == [
        ("A", "update", "campaign_name"),
        ("B", "delete", None),
        ("C", "insert", None),
    ]
    assert get_file_mtimes(tmp_path / "runs") == mtimes_before


def test_column_diff_skips_unchanged_rows(spark, options, written, monkeypatch):
    schema = "external_id string, a string, b string, at timestamp_ntz"
    diff_input_counts = []
    unchanged = [(str(n), "x", None, None) for n in range(1000)]
    earlier_df = make_df(
        spark,
        schema,
        [*unchanged, ("moved", "x", None, None), ("later", "", "", "2020-01-01")],
    )
    final_df = make_df(
        spark,
        schema,
        [
            *unchanged,
            ("moved", None, "x", None),
            ("later", "", "", "2020-01-01 00:00:00.000001"),
        ],
    )

    def diff_rows_spy(before, after, key):
        diff_input_counts.append(before.count() + after.count())
        return diff_rows(before, after, key)

    monkeypatch.setattr(cutover, "diff_rows", diff_rows_spy)
    with Job("cutover", spark, "unused", options) as job:
        changes_df = cutover.export_changes(
            job, {"load": earlier_df}, {"load": final_df}
        )
    assert values(changes_df, "external_id", "changed_columns") == [
        ("later", "at"),
        ("moved", "a,b"),
    ]
    assert [
        list(row.values()) for row in read_rows(written("cutover/reports/counts"))
    ] == [["load", 0, 2, 0, 1000]]
    assert diff_input_counts == [4]
