import pytest

from giftferry.operators.quality import DataQualityError
from giftferry.plans.delivery import results
from giftferry.plans.research import dossier, profiles
from giftferry.sources.snapshot import Snapshot
from tests.support import codes, make_target_extract, make_df, read_rows, values


def make_research_tables(*rows, answers=()):
    """Build source tables where entity A has an account and a name, B has only an account, and others have neither."""
    return {
        "research": [
            {"rowkey": key, "ownerid": "A", "srccode": "s", **row}
            for key, row in enumerate(rows, start=1)
        ],
        "entity_name": [{"namekey": 1, "nameid": "A", "nametype": "a"}],
        "code_table": codes(
            source_types={"s": "Source"}, financial_types={"re": "Real Estate"}
        ),
        "target_extract": make_target_extract(*answers, persons="AB"),
    }


def answer(external_id, target_id=None, error=None, at=None):
    result = {
        "external_id": external_id,
        "target_id": target_id,
        "error_text": error,
        "loaded_at": at,
    }
    return {"source_table": "load_results", "object_type": "Assessment", **result}


def test_out_of_order_and_overlapping_merges_match_full_rebuild(spark, sample, options):
    sources = profiles.RESEARCH_SOURCES
    for batch in (sources[5:], sources[:3], sources[2:7]):
        merged_df = profiles.research_presence_merge(spark, sample, options, batch)
    assert values(merged_df) == values(profiles.presence(Snapshot(spark, sample)))


def test_every_researched_entity_has_profile_or_reject_reason(snapshot):
    db = snapshot(
        **make_research_tables(
            *({"source_table": "media", "ownerid": owner_id} for owner_id in "ABC")
        )
    )
    assert values(profiles.research_profiles(db), "external_id") == ["rp_A"]
    rejected_rows = values(profiles.unprofiled_entities(db), "entity_id", "reason")
    assert rejected_rows == [("B", "no_preferred_name"), ("C", "no_account")]


def test_creates_one_note_per_populated_field_or_falls_back_to_details_note(snapshot):
    note = {"source_table": "customprospect"}
    db = snapshot(
        **make_research_tables(
            {**note, "cprscomm": "x", "cprstext1": " ", "cprstext3": "x"}, note
        )
    )
    assert values(
        dossier.note_occurrences(db), "external_id", "other_source", "summary"
    ) == [
        ("NOTE_0_2", "Custom Prospect Details", None),
        ("NOTE_3_1", "Custom Prospect Text 3", "x"),
        ("NOTE_C_1", "Custom Prospect Comment", "x"),
    ]


def test_quarantine_routes_each_row_to_exactly_one_table(
    spark, source, options, written
):
    valid_row = {"source_table": "finance", "fintype": "re"}
    invalid_cases = [
        {"ownerid": None},
        {"ownerid": "B"},
        {"fintype": "?", "srccode": "?"},
        {"srccode": None},
    ]
    rows = [
        *({**valid_row, **case} for case in invalid_cases),
        valid_row,
        {"source_table": "rating", "srccode": "?"},
    ]
    quarantined_df = dossier.research_quarantine(
        spark, source(**make_research_tables(*rows)), options
    )
    reasons = ["no_account", "no_preferred_name", "unknown_type", "unknown_source"]
    assert values(quarantined_df, "rowkey", "reason") == list(
        enumerate(reasons, start=1)
    )
    assert sorted(
        row["rowkey"]
        for row in read_rows(written("research_quarantine/rows/outcome=kept"))
    ) == [5, 6]


def test_duplicate_key_fails_tracked_load_before_export(spark, source, options, out):
    duplicate_rows = [{"source_table": "rating", "rowkey": 1}] * 2
    with pytest.raises(DataQualityError, match="rtng_1"):
        dossier.rating_assessment_load(
            spark, source(**make_research_tables(*duplicate_rows)), options
        )
    assert not list(out.rglob("*.csv"))


def test_provisional_ids_appear_in_dry_run_output_but_not_in_export(
    spark, source, options, written
):
    ids_df = profiles.provisional_load_ids(
        spark, source(**make_research_tables({"source_table": "media"})), options
    )
    assert values(ids_df) == [("rp_A", 1, "MOCK-1")]
    run_dir = written("provisional_load_ids")
    assert [
        [row["id"] for row in read_rows(run_dir / subdir)]
        for subdir in ("rehearsal", "table")
    ] == [["MOCK-1"], [None]]
    assert not {"Id", "Error"} & set(
        spark.read.csv(str(run_dir / "csv"), header=True).columns
    )


def test_results_are_written_back_and_only_unloaded_rows_are_retried(
    spark, source, options, written
):
    load_results = [
        answer("rtng_1", "ID1", at="2026-07-01"),
        answer("rtng_1", error="later failure", at="2026-07-02"),
        answer("rtng_2", error="last", at="2026-07-02"),
        answer("rtng_2", error="undated"),
        answer("rtng_99", "ID99"),
    ]
    source_dir = source(
        **make_research_tables(*[{"source_table": "rating"}] * 3, answers=load_results)
    )
    assert values(
        results.load_result_writeback(spark, source_dir, options).drop("object_type")
    ) == [
        ("rtng_1", 2, "ID1", None, "loaded"),
        ("rtng_2", 2, None, "last", "failed"),
        ("rtng_3", 0, None, None, "not_sent"),
    ]
    retry_df = spark.read.csv(
        str(written("load_result_writeback/Assessment/retry")), header=True
    )
    assert values(retry_df, "ExternalId") == ["rtng_2", "rtng_3"]


def test_apply_outcomes_is_idempotent_and_preserves_ids_on_partial_results(
    spark, snapshot
):
    db = snapshot(
        target_extract=make_target_extract(
            answer("a", "ID"), answer("a", error="x"), answer("b", error="y")
        )
    )
    results_df = db.table("target_extract")
    load_df = make_df(spark, "external_id string", [("a",), ("b",)])
    updated_df = results.apply_outcomes(load_df, results.load_outcomes(results_df))
    assert values(
        results.apply_outcomes(updated_df, results.load_outcomes(results_df))
    ) == values(updated_df)
    failures_df = results.load_outcomes(results_df.filter("target_id IS NULL"))
    assert values(results.apply_outcomes(updated_df, failures_df), "id", "error") == [
        (None, "y"),
        ("ID", None),
    ]
