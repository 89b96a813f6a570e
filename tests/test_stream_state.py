"""Stateful streaming tests that restart the query between micro-batches."""

import io
import random
from contextlib import redirect_stdout
from functools import reduce
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shoptrail.functions.messages import decode_events
from shoptrail.functions.time import MINUTE, SECOND
from shoptrail.schemas import GOLD_SCHEMA, SILVER_SCHEMA, TOPIC_RECORD_SCHEMA
from shoptrail.sources.batch_sinks import SNAPSHOT_EVERY, BatchSink, UpsertSink
from shoptrail.sources.sinks import AppendSink, CheckpointMismatchError
from shoptrail.streaming import carts, totals, traffic, visits
from shoptrail.streaming.ingest import start_silver
from tests.comparison import assert_rows
from tests.samples import (
    at,
    make_event,
    delete_last_commit,
    make_df,
    record,
    write_file,
)


def feed(inbox, start_query, *batches):
    """Run the query once per input batch and return the final number of state rows."""
    for messages in batches:
        inbox.send(*messages)
        query = start_query()
        query.awaitTermination()
    return sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)


@pytest.fixture
def sink(tmp_path):
    return AppendSink.under(str(tmp_path / "sink"))


def test_deduplication_state_survives_restart_and_is_later_evicted(spark, inbox, sink):
    windows = traffic.aggregate_deduplicated_windows(decode_events(inbox.stream()))
    original = make_event("00:01", user_id=None)
    same_id_other_price = original | {"price": 20.0}
    num_state_rows = feed(
        inbox,
        lambda: sink.start(windows),
        [original, make_event("00:13", category="books")],
        [original, same_id_other_price],
        [make_event("01:00")],
    )
    expected = [(at("00:00"), "home", 2, 15.0), (at("00:10"), "books", 1, 10.0)]
    assert_rows(sink.read(spark, windows.schema).drop("window_end"), expected)
    assert num_state_rows == 1


def test_later_batch_can_merge_two_open_visits(inbox, tmp_path):
    visit_feed = visits.visit_feed(inbox.stream(), str(tmp_path / "visits"))
    num_state_rows = feed(
        inbox,
        visit_feed.start,
        [make_event("00:00"), make_event("00:35")],
        [make_event("00:30", "purchase"), make_event("01:05")],
        [make_event("01:45", user_id="bob")],
    )
    assert_rows(visit_feed.read(), [("ann", at("00:00"), at("01:05"), 4, 1)])
    assert num_state_rows == 1


def test_feed_settings_apply_only_to_its_own_query(spark, inbox, tmp_path):
    visit_feed = visits.visit_feed(inbox.stream(), str(tmp_path / "visits"))
    inbox.send(make_event("00:00"))
    query = visit_feed.start()
    query.awaitTermination()
    with redirect_stdout(io.StringIO()) as plan:
        query.explain()
    assert plan.getvalue().count("MergingSessions") == 2
    assert [spark.conf.get(name) for name in visit_feed.settings] == ["false"]


def test_carts_and_purchases_join_regardless_of_arrival_order(spark, inbox, sink):
    matches = carts.match_carts_to_purchases(inbox.stream())
    num_state_rows = feed(
        inbox,
        lambda: sink.start(matches),
        [
            make_event("00:31", "purchase"),
            make_event("00:00", "cart", product_id="P2000"),
        ],
        [make_event("00:01", "cart"), make_event("00:00:59.999999", "cart")],
        [make_event("00:10", "purchase", product_id="P2000")],
        [
            make_event("03:00", "cart", session_id="s2"),
            make_event("03:00", "purchase", session_id="s3"),
        ],
    )
    result_df = sink.read(spark, matches.schema).select(
        "product_id", "carted_at", "purchased_at"
    )
    expected = [
        ("P1000", at("00:01"), at("00:31")),
        ("P1000", at("00:00:59.999999"), None),
        ("P2000", at("00:00"), at("00:10")),
    ]
    assert_rows(result_df, expected)
    # State holds the last cart, plus the last purchase replicated across its two time buckets
    # and every salt value.
    assert num_state_rows == 1 + 2 * carts.CART_SALT_BUCKETS


def test_unmatched_cart_is_emitted_only_after_watermark_passes_join_window(
    spark, inbox, sink
):
    matches = carts.match_carts_to_purchases(inbox.stream())
    watermark_events = [
        make_event("01:40", event_type, session_id=event_type)
        for event_type in ("cart", "purchase")
    ]
    unmatched = [make_event("00:59:59.999999", "cart"), make_event("01:00", "cart")]
    feed(inbox, lambda: sink.start(matches), watermark_events + unmatched)
    assert_rows(
        sink.read(spark, matches.schema).select("carted_at"), [(at("00:59:59.999999"),)]
    )


def test_cart_contents_accept_unicode_escaped_event_type(inbox, tmp_path):
    escaped = record(make_event("00:00", "cart"))["msg_value"].replace(
        b"cart", b"\\u0063art"
    )
    inbox.send(escaped, make_event("00:01", category="cart"))
    contents = carts.cart_contents_feed(inbox.stream(), str(tmp_path / "carts")).run()
    assert_rows(contents, [("ann", "P1000", 1, at("00:00"))])


@pytest.mark.parametrize("snapshot_every", [2, SNAPSHOT_EVERY])
def test_cart_contents_use_event_time_not_arrival_order(
    inbox, tmp_path, monkeypatch, snapshot_every
):
    monkeypatch.setattr("shoptrail.sources.batch_sinks.SNAPSHOT_EVERY", snapshot_every)
    cart_feed = carts.cart_contents_feed(inbox.stream(), str(tmp_path / "carts"))

    def process_messages(*messages):
        inbox.send(*messages)
        return cart_feed.run().select("product_id", "quantity")

    cart_event = make_event("02:00", "cart")
    other_item = ("P2000", 1)
    assert_rows(
        process_messages(cart_event, cart_event | {"product_id": "P2000"}),
        [("P1000", 1), other_item],
    )
    removal_from_empty_cart = make_event("00:00", "remove_from_cart")
    assert_rows(
        process_messages(cart_event, removal_from_empty_cart),
        [("P1000", 1), other_item],
    )
    assert_rows(process_messages(make_event("02:00", "purchase")), [other_item])
    for stage in (*cart_feed.upstream, cart_feed):
        delete_last_commit(stage.sink.checkpoint)
    assert_rows(
        process_messages(make_event("01:00", "cart")), [("P1000", 1), other_item]
    )


def count_rows_per_state_store(spark, checkpoint):
    state_df = spark.read.format("statestore").load(checkpoint)
    return [count for _, count in state_df.groupBy("partition_id").count().collect()]


def test_cart_burst_avoids_state_skew_and_late_event_updates_one_row_per_stage(
    spark, inbox, tmp_path
):
    cart_feed = carts.cart_contents_feed(inbox.stream(), str(tmp_path / "carts"))
    event_types = random.Random(1).choices(["cart", "cart", "purchase"], k=1200)
    burst = [
        make_event(at("00:14:30") + i * SECOND / 20, event_type)
        for i, event_type in enumerate(event_types)
    ]
    other_events = [make_event("00:15", "cart", user_id=f"u{i}") for i in range(300)]
    late_event = burst[333]
    inbox.send(*other_events, *(event for event in burst if event is not late_event))
    cart_feed.run()
    rows_per_store = count_rows_per_state_store(
        spark, cart_feed.upstream[0].sink.checkpoint
    )
    assert (
        sum(rows_per_store) == 600 + len(other_events)
        and max(rows_per_store) < sum(rows_per_store) / 5
    )

    inbox.send(late_event)
    for stage in (*cart_feed.upstream, cart_feed):
        query = stage.start()
        query.awaitTermination()
        (progress,) = query.recentProgress
        assert (progress.numInputRows, progress.stateOperators[0].numRowsUpdated) == (
            1,
            1,
        )
    quantity = reduce(
        lambda acc, event_type: max(acc + (1 if event_type == "cart" else -1), 0),
        event_types,
        0,
    )
    assert_rows(
        cart_feed.read().groupBy("quantity").count(),
        [(1, len(other_events)), (quantity, 1)],
    )


def test_only_hot_keys_reach_pandas_state_operator(inbox, tmp_path):
    cart_feed = carts.cart_contents_feed(inbox.stream(), str(tmp_path / "carts"))
    shopper_events = [make_event("00:00", "cart", user_id=f"u{i}") for i in range(50)]
    inbox.send(
        *shopper_events,
        *(make_event("00:00", "cart", user_id="robot") for _ in range(30)),
    )
    for stage in (*cart_feed.upstream, cart_feed):
        query = stage.start()
        query.awaitTermination()
    rows_per_operator = {
        op.operatorName: op.numRowsTotal for op in query.lastProgress.stateOperators
    }
    assert rows_per_operator["applyInPandasWithState"] == 1
    # Each source archives the files it has read, so the two must not share input files.
    assert sorted(source.numInputRows for source in query.lastProgress.sources) == [
        1,
        50,
    ]
    assert_rows(cart_feed.read().groupBy("quantity").count(), [(1, 50), (30, 1)])


def test_hot_key_state_does_not_grow_across_batches(spark, inbox, tmp_path):
    cart_feed = carts.cart_contents_feed(inbox.stream(), str(tmp_path / "carts"))
    for quantity in (20, 40, 60):
        inbox.send(*(make_event("00:00", "cart") for _ in range(20)))
        assert_rows(cart_feed.run(), [("ann", "P1000", quantity, at("00:00"))])
    for operator_id in range(2):
        state_reader = spark.read.format("statestore").option("operatorId", operator_id)
        (state_json,) = (
            state_reader.load(cart_feed.sink.checkpoint)
            .select(F.to_json("value"))
            .first()
        )
        assert state_json.count('"dip"') == 1


def test_cart_contents_handle_skewed_out_of_order_duplicate_and_invalid_events(
    inbox, tmp_path
):
    cart_feed = carts.cart_contents_feed(inbox.stream(), str(tmp_path / "carts"))
    rng, events, expected = random.Random(2), [], []
    event_counts = {
        at("00:00").replace(year=1969): 2,
        at("00:00"): 14,
        at("01:00"): 3,
        at("02:00"): 60,
    }
    event_times = [
        start + i * MINUTE / 5
        for start, count in event_counts.items()
        for i in range(count)
    ]
    for user in ("", " ", "ann", "Ann", "bob", "eve"):
        event_types = rng.choices(
            ["cart", "remove_from_cart", "purchase"], [2, 1, 1], k=len(event_times)
        )
        events += [
            make_event(*args, user_id=user, event_id=None)
            for args in zip(event_times, event_types)
        ]
        quantity = reduce(
            lambda acc, event_type: max(acc + (1 if event_type == "cart" else -1), 0),
            event_types,
            0,
        )
        if quantity:
            expected.append((user, "P1000", quantity, event_times[-1]))
    invalid_events = [
        make_event("03:00", "cart") | {name: None}
        for name in ("event_time", *carts.CART_KEYS)
    ]
    messages = [*events, *events[::3], *invalid_events, None, b""]
    rng.shuffle(messages)
    for batch_index in range(3):
        inbox.send(*messages[batch_index::3])
        cart_feed.run()
    assert expected
    assert_rows(cart_feed.read(), expected)


def test_carts_with_skewed_join_key_are_spread_across_partitions_and_all_matched(
    spark, inbox, sink
):
    matches = carts.match_carts_to_purchases(inbox.stream())
    other_events = [
        make_event("00:01", "cart", session_id=f"other {i}") for i in range(400)
    ]
    feed(
        inbox,
        lambda: sink.start(matches),
        [make_event("00:01", "cart")] * 200 + other_events,
    )
    state_df = (
        spark.read.format("statestore").option("joinSide", "left").load(sink.checkpoint)
    )
    rows_per_store = (
        state_df.where(F.col("value.session_id") == "s1")
        .groupBy("partition_id")
        .count()
    )
    assert max(count for _, count in rows_per_store.collect()) < 100

    watermark_events = [
        make_event("03:00", event_type, session_id=event_type)
        for event_type in ("cart", "purchase")
    ]
    feed(
        inbox,
        lambda: sink.start(matches),
        [make_event("00:02", "purchase"), *watermark_events],
    )
    by_purchase_time = sink.read(spark, matches.schema).groupBy("purchased_at")
    counts_df = by_purchase_time.agg(F.count("*"), F.count_distinct("cart_offset"))
    assert_rows(counts_df, [(at("00:02"), 200, 200), (None, 400, 400)])


def test_known_users_are_joined_without_shuffle_or_sort(
    spark, inbox, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    history_df = make_df(
        spark, [make_event("00:00", "purchase"), make_event("00:00", user_id="bob")]
    )
    segment_feed = traffic.build_segment_feed(
        inbox.stream(), str(tmp_path / "segments"), history_df
    )
    inbox.send(
        *(make_event("00:01", user_id=user) for user in ("ann", "bob", "cy")),
        make_event("01:00"),
    )
    query = segment_feed.start()
    query.awaitTermination()
    assert_rows(segment_feed.read().select("segment"), zip(["buyer", "browser", "new"]))
    with redirect_stdout(io.StringIO()) as plan:
        query.explain()
    join_plan_lines = plan.getvalue().split("SortMergeJoin")[1].splitlines()[1:]
    static_side_plan = " ".join(
        line for line in join_plan_lines if not line.lstrip().startswith(":")
    )
    assert "Bucketed: true" in static_side_plan
    assert "Exchange" not in static_side_plan and "Sort " not in static_side_plan


def test_batch_sink_skips_empty_batches_and_compacts_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("shoptrail.sources.batch_sinks.MERGED_AT_ONCE", 3)
    table = BatchSink.under(
        str(tmp_path), finish=lambda df, batch_id: df.where("id % 4 > 0")
    )
    for batch_id in (*range(14), 13):
        table.add_batch(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
    stored_df = table.read(spark, spark.range(0).schema)
    assert_rows(stored_df, [(batch_id,) for batch_id in range(14) if batch_id % 4])
    assert {Path(file).parents[1].name for file in stored_df.inputFiles()} == {
        "batch=11",
        "batch=13",
    }
    assert not Path(table.path, "batch=4").exists()

    # Corrupt the latest commit file to simulate a crash while it was being written.
    Path(table.path, "_commit-1").write_text("[13, [[11")
    assert table.read(spark, stored_df.schema).count() == 9


def test_each_trending_window_is_ranked_once_across_batches(spark, inbox, tmp_path):
    sink = BatchSink.under(
        str(tmp_path / "trending"), finish=traffic.rank_closed_windows
    )
    views = traffic.count_sliding_product_views(decode_events(inbox.stream()))
    other_view = make_event("00:02", product_id="P2000")
    feed(
        inbox,
        lambda: sink.start(views),
        [make_event("00:01"), other_view],
        [other_view, make_event("00:25")],
    )
    delete_last_commit(sink.checkpoint)
    sink.start(views).awaitTermination()
    expected = [(at("00:15"), 1, "P2000", 2), (at("00:15"), 2, "P1000", 1)]
    assert_rows(
        sink.read(spark, traffic.TRENDING_SCHEMA).drop("window_start"), expected
    )


def test_replayed_batch_is_not_counted_twice(spark, inbox, tmp_path):
    table = UpsertSink.under(str(tmp_path / "profiles"), keys=["user_id"])
    profiles = totals.build_user_profiles(inbox.stream())
    feed(
        inbox,
        lambda: table.start(profiles),
        [
            make_event("09:00", "purchase", category="books"),
            make_event("09:00", user_id="bob"),
        ],
        [make_event("00:00", "purchase", price=2.5)],
    )
    delete_last_commit(table.checkpoint)
    feed(inbox, lambda: table.start(profiles), [make_event("10:00", category=None)])
    expected = [
        ("ann", at("00:00"), at("10:00"), 3, 2, 12.5, "books"),
        ("bob", at("09:00"), at("09:00"), 1, 0, 0.0, "home"),
    ]
    assert_rows(table.read(spark, profiles.schema), expected)

    with pytest.raises(CheckpointMismatchError):
        UpsertSink(table.path, str(tmp_path / "fresh"), keys=table.keys).start(profiles)


def test_uncommitted_batch_is_invisible_and_overwritten_on_retry(spark, tmp_path):
    table = UpsertSink.under(str(tmp_path), keys=["category"])
    table.add_batch(
        make_df(spark, [{"category": None, "total_events": 1}], GOLD_SCHEMA), 0
    )
    uncommitted_rows = [{"category": "half written", "total_events": 9}]
    write_file(
        Path(table.path, "batch=1", "part.parquet"), uncommitted_rows, GOLD_SCHEMA
    )
    assert_rows(table.read(spark, GOLD_SCHEMA), [(None, 1)])

    table.add_batch(
        make_df(spark, [{"category": None, "total_events": None}], GOLD_SCHEMA), 1
    )
    assert_rows(table.read(spark, GOLD_SCHEMA), [(None, None)])


def test_read_skips_batches_older_than_latest_snapshot(spark, tmp_path):
    table = UpsertSink.under(str(tmp_path), keys=["category"], keep="total_events > 0")
    changes = [("kept", 1), ("deleted", 1), ("deleted", 0)]
    changes += [("busy", total) for total in range(1, SNAPSHOT_EVERY)]
    for batch_id, change in enumerate(changes):
        change_df = spark.range(0, 1, 1, 1).select(*map(F.lit, change))
        table.add_batch(change_df.toDF(*GOLD_SCHEMA.names), batch_id)

    stored_df = table.read(spark, GOLD_SCHEMA)
    assert_rows(stored_df, [("kept", 1), ("busy", SNAPSHOT_EVERY - 1)])
    folders = {Path(file).parents[1].name for file in stored_df.inputFiles()}
    assert folders == {f"batch={SNAPSHOT_EVERY}", f"batch={SNAPSHOT_EVERY + 1}"}


def test_guarded_windows_drop_no_events_under_clock_skew(spark, inbox, sink, tmp_path):
    def make_record(event_time, sent_at, offset):
        return record(make_event(event_time), offset, 0, at(sent_at))

    guarded_feed = traffic.guarded_window_feed(
        inbox.stream(), str(tmp_path / "guarded")
    )
    batches = [
        [make_record("00:01", "00:01", 0), make_record("09:00", "00:02", 1)],
        [make_record("00:03", "00:03", 2), make_record("00:20", "00:20", 3)],
    ]
    for batch_index, records in enumerate(batches):
        write_file(
            tmp_path / "topic" / f"{batch_index}.parquet", records, TOPIC_RECORD_SCHEMA
        )
        guarded_feed.run()
        start_silver(inbox.stream(), sink).awaitTermination()

    columns = ("time_window.start_time", "event_count")
    assert_rows(guarded_feed.read().select(*columns), [(at("00:00"), 3)])
    assert_rows(sink.read(spark, SILVER_SCHEMA).select(*columns), [(at("00:00"), 1)])
