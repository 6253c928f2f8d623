"""Tests for reading a single quoted CSV file in parallel. All values are synthetic and deliberately hard to parse."""

import csv
import io
import random
from dataclasses import replace

import pytest
from pyspark.sql.types import StructType

from giftferry import Settings
from giftferry.plans.delivery.intake import target_file_intake
from giftferry.sources import csv_records, load_files
from giftferry.sources.csv_records import Dialect, split_records
from giftferry.sources.load_files import export_load, read_extract
from giftferry.sources.schemas import SchemaError
from tests.support import assert_same_rows, configured, make_df, read_rows, values
from tests.test_round_trip import COMMON_HEADERS, write_target_files


@pytest.fixture(autouse=True)
def small_splits(spark, monkeypatch):
    monkeypatch.setattr(load_files, "LARGE_FILE_BYTES", 100)
    with configured(spark, {"spark.sql.files.maxPartitionBytes": 2000}):
        yield


def test_records_match_sequential_reader_across_split_boundaries(spark, tmp_path):
    rng = random.Random(4)

    def make_field():
        content = "".join(
            rng.choices(
                ['""', ",", "\n", "\r\n", "\n\n", "é", '"",""', "x"], k=rng.randrange(6)
            )
        )
        return rng.choice([f'"{content}"', f'"{content}"', "plain", "", '5" disk'])

    records = [",".join(make_field() for _ in range(3)) for _ in range(900)]
    records[300] = 'a,"' + "looks,like,records\n" * 400 + '",b'
    records[600] = 'a,"' + '""' * 3000 + '",b'
    text = "A,B,C\r\n" + "".join(
        record + rng.choice(["\n", "\r\n", "\n\n"]) for record in records
    )
    assert len([row for row in csv.reader(io.StringIO(text, newline="")) if row]) == 901

    headers_df, records_df = split_records(
        spark, write_target_files(tmp_path, {"one.csv": text})
    )
    assert values(headers_df, "header") == ["A,B,C"]
    rows = sorted(records_df.collect())
    assert [(row.record, row.unclosed) for row in rows] == [
        (record, False) for record in records
    ]
    assert len({row.place.split for row in rows}) > 10


def test_values_round_trip_with_mixed_large_and_small_files(spark, tmp_path):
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
        *("".join(rng.choices(tokens, k=rng.randrange(2, 7))) for _ in range(800)),
    ]
    rows = [(text, n or None, texts[-n]) for n, text in enumerate(texts)]
    load_df = make_df(spark, "first_text string, number bigint, last_text string", rows)
    export_load(load_df.coalesce(1), str(tmp_path / "csv"), {})
    folder = write_target_files(
        tmp_path / "csv", {"small.csv": 'FirstText,Number,LastText\n"a\nb",7,\n'}
    )
    assert_same_rows(
        read_extract(spark, folder, load_df.schema, {}).collect(),
        [*rows, ("a\nb", 7, None)],
    )


def test_large_file_with_schema_mismatch_raises(spark, tmp_path):
    def write_and_read(name, text):
        folder = write_target_files(tmp_path / name, {"large.csv": text})
        return read_extract(
            spark, folder, StructType.fromDDL("id int, note string"), {}
        ).collect()

    with pytest.raises(SchemaError, match="large.csv is not Id,Note"):
        write_and_read("swapped", "Note,Id\n" + "a,1\n" * 50)
    with pytest.raises(Exception, match="large.csv ends inside a quoted value"):
        write_and_read("cut", "Id,Note\n" + "1,a\n" * 50 + '2,"half')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        write_and_read("mistyped", "Id,Note\n" + "1,a\n" * 50 + "two,b\n")


def test_intake_assigns_row_numbers_in_order_across_splits(spark, tmp_path):
    notes = [f"line {n}\n" * (n % 7) + "end" for n in range(400)]
    text = f"{COMMON_HEADERS},InverseId\n" + "".join(
        f'r{n},"{note}",,\n' for n, note in enumerate(notes)
    )
    intake_df = target_file_intake(
        spark, write_target_files(tmp_path, {"relations/all.csv": text})
    )
    assert values(intake_df, "rowno", "target_id", "external_id") == [
        (n + 1, f"r{n}", x) for n, x in enumerate(notes)
    ]


@pytest.mark.parametrize(
    "delimiter, encoding", [(";", "windows-1252"), ("|", "utf-8-sig")]
)
def test_intake_supports_custom_delimiter_and_encoding(
    spark, tmp_path, options, delimiter, encoding
):
    notes = [
        f'Zoë’s {n} €{delimiter}"a"\n,"b' if n % 2 else "Müller, Söhne"
        for n in range(200)
    ]
    with open(tmp_path / "funds.csv", "w", encoding=encoding, newline="") as file:
        rows = [
            COMMON_HEADERS.split(","),
            *([f"f{n}", note, ""] for n, note in enumerate(notes)),
        ]
        csv.writer(file, delimiter=delimiter).writerows(rows)
    settings = Settings(target_file_delimiter=delimiter, target_file_encoding=encoding)
    intake_df = target_file_intake(
        spark, str(tmp_path), replace(options, settings=settings)
    )
    assert values(intake_df, "rowno", "external_id") == list(enumerate(notes, 1))


def test_intake_rejects_records_with_wrong_encoding(spark, tmp_path, options, written):
    text = 'Id,CreatedDate,External_ID__c\r\nf1,,José\r\nf2,,plain\r\nf3\r\nf4,,"cut'
    (tmp_path / "funds.csv").write_bytes(text.encode("latin-1"))
    assert values(target_file_intake(spark, str(tmp_path), options), "external_id") == [
        "plain"
    ]
    rejects = {
        row["reason"]: row["record"]
        for row in read_rows(written("target_file_intake/rejects"))
    }
    assert rejects == {
        "wrong_encoding": "f1,,Jos\ufffd",
        "malformed": "f3",
        "unclosed_quote": 'f4,,"cut',
    }


@pytest.mark.parametrize(
    "delimiter, encoding",
    [('"', "utf-8"), (";;", "utf-8"), (",", "utf-16"), (",", "shift_jis")],
)
def test_non_splittable_dialects_are_rejected(delimiter, encoding):
    with pytest.raises(ValueError):
        Dialect(delimiter, encoding)


def test_unclosed_quote_raises_instead_of_reading_whole_file_in_one_task(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 1500)
    _, records_df = split_records(
        spark,
        write_target_files(
            tmp_path, {"open.csv": 'A,B\n1,"oops\n' + "2,fine\n" * 2000}
        ),
    )
    with pytest.raises(Exception, match="open.csv has a record of over 1500 bytes"):
        records_df.collect()
