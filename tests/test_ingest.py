"""Tests for the bronze and silver streaming writers across batches, restarts, resets and failures."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from shoptrail.functions.time import HOUR, MINUTE, SECOND
from shoptrail.lakehouse import Lakehouse
from shoptrail.operators.windows import Windowing, flatten_windows
from shoptrail.plans.medallion.gold import refresh_gold
from shoptrail.schemas import EVENT_SCHEMA, SILVER_SCHEMA
from shoptrail.sources.sinks import (
    PROCESSING_TIME_TRIGGER,
    AppendSink,
    CheckpointMismatchError,
)
from shoptrail.streaming.ingest import ingest, start_bronze, start_silver
from shoptrail.streaming.live import run_live
from shoptrail.streaming.quarantine import (
    REJECTED_RECORD_SCHEMA,
    ingest_with_quarantine,
)
from shoptrail.streaming.writers import WriterGroup
from tests.comparison import assert_rows
from tests.samples import EPOCH, at, make_event, file_contents, delete_last_commit


@pytest.fixture
def lakehouse(tmp_path):
    return Lakehouse.under(str(tmp_path / "lakehouse"))


def read_stored_windows(spark, lakehouse):
    return flatten_windows(lakehouse.silver.read(spark, SILVER_SCHEMA)).drop(
        "window_end"
    )


def test_late_events_are_dropped_only_after_window_closes(spark, inbox, lakehouse):
    inbox.send(
        make_event("00:01", price=10),
        make_event("00:05", price=20),
        make_event("00:04:59.999999", category=None, price=5),
        make_event("00:02", price=None),
        b"{made-up damage",
    )
    ingest(inbox.stream(), lakehouse)
    assert_rows(read_stored_windows(spark, lakehouse), [])

    inbox.send(make_event("00:15", price=1))
    ingest(inbox.stream(), lakehouse)
    first_window = [(at("00:00"), None, 1, 5.0), (at("00:00"), "home", 2, 10.0)]
    assert_rows(read_stored_windows(spark, lakehouse), first_window)

    inbox.send(make_event("00:19", price=3))
    ingest(inbox.stream(), lakehouse)
    late_in_open_window = make_event("00:06", price=40)
    too_late = make_event("00:04", price=99)
    inbox.send(late_in_open_window, too_late, make_event("00:30", category="books"))
    ingest(inbox.stream(), lakehouse)
    later_windows = [(at("00:05"), "home", 2, 30.0), (at("00:15"), "home", 2, 2.0)]
    assert_rows(read_stored_windows(spark, lakehouse), first_window + later_windows)

    assert lakehouse.bronze.read(spark, EVENT_SCHEMA).count() == 10
    gold = refresh_gold(spark, lakehouse.silver.path, lakehouse.gold)
    assert_rows(gold.report(), [("home", 6, False), (None, 1, False)])


def test_replaying_uncommitted_batch_writes_no_duplicates(spark, inbox, lakehouse):
    inbox.send(make_event("00:01"), make_event("00:20"))
    ingest(inbox.stream(), lakehouse)
    for sink in (lakehouse.bronze, lakehouse.silver):
        delete_last_commit(sink.checkpoint)
    ingest(inbox.stream(), lakehouse)
    assert lakehouse.bronze.read(spark, EVENT_SCHEMA).count() == 2
    assert_rows(read_stored_windows(spark, lakehouse), [(at("00:00"), "home", 1, 10.0)])


def test_window_duration_and_watermark_delay_are_configurable(spark, inbox, lakehouse):
    inbox.send(make_event("00:01"), make_event("00:59"), make_event("01:01"))
    ingest(inbox.stream(), lakehouse, windowing=Windowing(HOUR, MINUTE))
    assert_rows(read_stored_windows(spark, lakehouse), [(at("00:00"), "home", 2, 10.0)])


def test_pre_epoch_events_are_not_late_in_first_batch(spark, inbox, lakehouse):
    inbox.send(make_event(EPOCH - SECOND), make_event(EPOCH), make_event("00:00"))
    start_silver(inbox.stream(), lakehouse.silver).awaitTermination()
    expected = [(start, "home", 1, 10.0) for start in (EPOCH - 5 * MINUTE, EPOCH)]
    assert_rows(read_stored_windows(spark, lakehouse), expected)


@pytest.mark.parametrize("lost", ["checkpoint", "path"])
def test_rejects_resetting_only_checkpoint_or_table(
    spark, inbox, lakehouse, tmp_path, lost
):
    inbox.send(make_event("00:01"), make_event("00:20"))
    ingest(inbox.stream(), lakehouse)
    before = file_contents(lakehouse.silver.path)

    mismatched_sink = replace(lakehouse.silver, **{lost: str(tmp_path / "fresh")})
    with pytest.raises(
        CheckpointMismatchError, match="fresh table with a fresh checkpoint"
    ):
        ingest(
            inbox.stream(),
            replace(lakehouse, silver=mismatched_sink),
            PROCESSING_TIME_TRIGGER,
        )
    assert file_contents(lakehouse.silver.path) == before
    assert not spark.streams.active


def test_one_failing_writer_stops_the_others(spark, inbox, lakehouse):
    inbox.send(make_event("00:01"))
    failing = inbox.stream().select(
        F.raise_error("made-up failure").cast("string").alias("value")
    )
    with pytest.raises(
        StreamingQueryException, match="made-up failure"
    ), WriterGroup() as writers:
        writers.add(
            start_bronze(inbox.stream(), lakehouse.bronze, PROCESSING_TIME_TRIGGER)
        )
        writers.add(lakehouse.silver.start(failing, PROCESSING_TIME_TRIGGER))
        writers.wait(MINUTE)
    assert not spark.streams.active


def test_live_run_refreshes_gold_until_stopped(spark, inbox, lakehouse, caplog):
    def wait_for_log(text):
        deadline = time.monotonic() + 60
        while text not in caplog.text:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    blocking_file = Path(lakehouse.gold, "notes.txt")
    blocking_file.parent.mkdir(parents=True)
    blocking_file.touch()
    with ThreadPoolExecutor() as pool:
        future = pool.submit(run_live, inbox.stream(), lakehouse, gold_every=SECOND)
        try:
            wait_for_log("gold was not refreshed")
            blocking_file.unlink()
            wait_for_log("not_empty")
            inbox.send(make_event("00:01", category=None), make_event("00:20"))
            wait_for_log("category_not_null")
        finally:
            for query in spark.streams.active:
                query.stop()
        assert_rows(future.result(60).table, [(None, 1)])


def test_failed_refresh_is_retried_within_refresh_interval(
    inbox, lakehouse, monkeypatch
):
    timeouts, attempts = [], []

    def fake_wait(_writers, timeout):
        timeouts.append(timeout)
        return len(timeouts) > 3

    def failing_refresh(*args):
        attempts.append(args)
        raise OSError("made-up failure")

    monkeypatch.setattr(WriterGroup, "wait", fake_wait)
    monkeypatch.setattr("shoptrail.streaming.live.refresh_gold", failing_refresh)
    with pytest.raises(OSError, match="made-up failure"):
        run_live(inbox.stream(), lakehouse)
    assert timeouts[1:3] == [2 * MINUTE, 2 * MINUTE]
    assert len(attempts) == 4


def test_silver_limits_state_partitions_and_preserves_session_conf(
    spark, inbox, lakehouse
):
    inbox.send(make_event("00:01"))
    before = spark.conf.getAll
    query = start_silver(inbox.stream(), lakehouse.silver)
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 2
    assert spark.conf.getAll == before


def test_quarantine_preserves_raw_bytes_without_duplicates(
    spark, inbox, lakehouse, tmp_path
):
    quarantine = AppendSink.under(str(tmp_path / "quarantine"))
    # One synthetic message per rejection reason.
    rejected = {
        b"": "empty",
        b"\xff\x00": "malformed",
        b'{"event_time": "soon", "price": "1"}': "bad_time",
        b'{"price": "1"}': "bad_price",
    }
    for messages in (
        [make_event("00:01", event_id="good"), *rejected],
        [b'{"price": null}'],
    ):
        inbox.send(*messages)
        ingest_with_quarantine(inbox.stream(), lakehouse.bronze, quarantine)

    stored = quarantine.read(spark, REJECTED_RECORD_SCHEMA).select(
        "msg_value", "reason"
    )
    assert_rows(stored, rejected.items())
    assert_rows(
        lakehouse.bronze.read(spark, EVENT_SCHEMA).select("event_id"),
        [("good",), (None,)],
    )
