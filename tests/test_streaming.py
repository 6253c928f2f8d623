"""The streams reach the batch result whatever the order of arrival, the batch boundaries and the restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from giftferry import RunOptions
from giftferry.streaming import monitors
from giftferry.streaming.assembly import NUM_SALT_BUCKETS, stream_gift_assembly
from giftferry.streaming.sink import KeyedTable, read_live_table
from tests.support import assert_meets_spec, make_df, read_rows, values, write_rows

STREAMS = {
    monitors.stream_load_status: "target_extract",
    monitors.stream_research_presence: "research",
    monitors.stream_ledger_control_totals: "gifts",
    stream_gift_assembly: "gifts",
}


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_shuffled_arrivals_with_a_crash_between_write_and_commit(
    spark, corrupted, tmp_path, out, monkeypatch, job
):
    table, folder = STREAMS[job], tmp_path / "source"
    rows = read_rows(f"{corrupted}/{table}.parquet")
    random.Random(9).shuffle(rows)
    options = RunOptions(output_dir=str(out), files_per_batch=1)

    def deliver(*parts):
        for part in parts:
            write_rows(
                folder / f"{table}.parquet" / f"{part}.parquet", table, rows[part::3]
            )

    def crash_after_writing(self, changed, batch_id, upsert=KeyedTable.upsert):
        upsert(self, changed, batch_id)
        if batch_id == 1:
            raise RuntimeError("simulated crash")

    deliver(0, 1)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        patch.setattr(KeyedTable, "upsert", crash_after_writing)
        job(spark, str(folder), options)
    deliver(2)
    assert assert_meets_spec(job.__name__, folder, job(spark, str(folder), options)) > 0


def test_a_joint_line_waits_for_its_primary_line(spark, tmp_path, options, written):
    def deliver_and_run(key, pointer, donor):
        line = {
            "giftkey": key,
            "giftallkey": key,
            "giftjntkey": pointer,
            "giftid": donor,
            "giftamount": 5,
        }
        write_rows(
            tmp_path / f"source/gifts.parquet/{key}.parquet",
            "gifts",
            [{**line, "gifttype": "g"}],
        )
        gifts = values(stream_gift_assembly(spark, str(tmp_path / "source"), options))
        return gifts, [
            row["giftkey"]
            for row in read_rows(written("stream_gift_assembly/reports/waiting_lines"))
        ]

    assert deliver_and_run(6002, 6001, "B") == ([], [6002])
    assert deliver_and_run(6001, 1, "A") == ([(6001, 2, 1, 10, "A", 2)], [])


def make_ledger_line(key, pointer):
    return dict(
        giftkey=key,
        giftallkey=key,
        giftjntkey=pointer,
        gifttype="g",
        giftid="A",
        giftamount=5,
    )


def test_a_batch_touches_only_its_own_keys_wherever_in_the_history_they_lie(
    spark, tmp_path, options, monkeypatch
):
    rng = random.Random(3)
    folder = tmp_path / "source"
    progress = []
    stop = StreamingQuery.stop
    monkeypatch.setattr(
        StreamingQuery,
        "stop",
        lambda query: stop(query) or progress.extend(query.recentProgress),
    )

    def rows_touched(name, lines):
        write_rows(folder / f"gifts.parquet/{name}.parquet", "gifts", lines)
        progress.clear()
        assert_meets_spec(
            "stream_gift_assembly",
            folder,
            stream_gift_assembly(spark, str(folder), options),
        )
        return sum(
            p.numInputRows
            + sum(s.customMetrics["rocksdbGetCount"] for s in p.stateOperators)
            for p in progress
        )

    assert (
        rows_touched(
            "history", [make_ledger_line(key, 0) for key in range(10_000, 60_000)]
        )
        > 100_000
    )
    assert (
        rows_touched(
            "late",
            [
                make_ledger_line(90_000 + n, rng.randrange(10_000, 60_000))
                for n in range(100)
            ],
        )
        < 4_000
    )


def test_the_lines_of_a_hot_parent_are_spread_and_one_that_never_resolves_is_stored_once(
    spark, tmp_path, out, written
):
    folder = tmp_path / "source"
    options = RunOptions(str(out))
    waiting = [
        make_ledger_line(6001, 9999),
        *(make_ledger_line(10_000 + n, 6002) for n in range(3 * NUM_SALT_BUCKETS)),
    ]
    for name, lines in {
        "joint": waiting,
        "parent": [make_ledger_line(6002, 0)],
    }.items():
        write_rows(folder / f"gifts.parquet/{name}.parquet", "gifts", lines)
        gifts = stream_gift_assembly(spark, str(folder), options)
    assert values(gifts) == [
        (
            6002,
            3 * NUM_SALT_BUCKETS + 1,
            3 * NUM_SALT_BUCKETS,
            15 * NUM_SALT_BUCKETS + 5,
            "A",
            1,
        )
    ]
    assert [
        row["giftkey"]
        for row in read_rows(written("stream_gift_assembly/reports/waiting_lines"))
    ] == [6001]

    events = spark.read.parquet(str(out / "stream_gift_assembly/stream/events"))
    assert events.filter("giftkey = 6001").count() == 1
    per_task = (
        events.filter("xid = 6002")
        .selectExpr("input_file_name() AS file")
        .groupBy("file")
        .count()
    )
    assert max(values(per_task, "count")) < NUM_SALT_BUCKETS


def test_a_running_stream_keeps_its_table_current(spark, tmp_path, out):
    job = monitors.stream_ledger_control_totals
    folder = tmp_path / "source"

    def deliver(key):
        # Spark skips hidden files, so the file is whole by the time that it gets its name.
        write_rows(
            folder / f"gifts.parquet/.{key}",
            "gifts",
            [{"giftkey": key, "giftamount": 10}],
        )
        (folder / f"gifts.parquet/.{key}").rename(
            folder / f"gifts.parquet/{key}.parquet"
        )

    def wait_for(amounts):
        deadline = time.monotonic() + 300
        while (
            table := read_live_table(spark, str(out), job.__name__)
        ) is None or values(table, "amount") != amounts:
            assert time.monotonic() < deadline and not running.done()
            time.sleep(0.2)

    deliver(1)
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            job,
            spark,
            str(folder),
            RunOptions(str(out), poll_interval="200 milliseconds"),
        )
        try:
            wait_for([10])
            deliver(2)
            wait_for([20])
        finally:
            for query in spark.streams.active:
                query.stop()


def test_keyed_table_merges_folders_and_ignores_replayed_and_unfinished_batches(
    spark, tmp_path
):
    def batch(*rows):
        return make_df(spark, "k string, v int", rows)

    table = KeyedTable(spark, str(tmp_path), batch().schema, "k", fan_in=2)
    assert values(table.current()) == []
    for batch_id, key in [*enumerate("abbc"), (3, "c"), (4, "c")]:
        table.upsert(batch((key, batch_id)), batch_id)
    batch(("a", 99)).write.parquet(str(tmp_path / "5-5-unfinished"))
    assert values(table.current()) == [("a", 0), ("b", 2), ("c", 4)]
    assert {Path(file).parent.name[:3] for file in table.current().inputFiles()} == {
        "0-3",
        "4-4",
    }
    assert values(table.read(1, 2)) == [("b", 2, 2)]
