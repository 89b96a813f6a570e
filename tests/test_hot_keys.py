"""Tests that skew handling distributes hot keys across tasks without changing results."""

import math

import pytest
from pyspark.sql import functions as F

from shoptrail.catalog import JOBS, load_reference_sql
from shoptrail.operators import hot_keys
from shoptrail.operators.timeline import apply_over_timelines
from shoptrail.plans.analytics import journeys, sales, sessions
from shoptrail.plans.audits import lateness
from shoptrail.plans.models import anomalies, propensity, segments
from shoptrail.sources import dataset
from tests.comparison import assert_matches_sql, assert_rows, get_final_plan, to_tuples
from tests.samples import at, make_event, make_df

TIMELINE_JOBS = (
    "abandoned_carts",
    "bot_user_detection",
    "event_transition_matrix",
    "product_price_history",
    "purchase_attribution",
    "session_summary",
    "top_session_paths",
    "user_visits_by_gap",
)


@pytest.fixture(params=["sliced by time", "sliced by sorting"])
def lower_thresholds(request, monkeypatch):
    """Return a function that sets the sample fraction to 1 and the hot key threshold to 12 rows.

    Parametrized over time-based and sort-based slicing.
    """

    def force_sort_slicing(*args):
        return hot_keys.split_hot_keys(*args)._replace(crowded=True)

    def patch_thresholds():
        monkeypatch.setattr(hot_keys, "SAMPLED_SHARE", 1.0)
        monkeypatch.setattr(hot_keys, "HOT_KEY_ROWS", 12)
        if request.param == "sliced by sorting":
            monkeypatch.setattr(
                "shoptrail.operators.timeline.split_hot_keys", force_sort_slicing
            )
            monkeypatch.setattr("shoptrail.operators.timeline.BURST_SLICE_ROWS", 4)

    return patch_thresholds


def make_skewed_df(spark):
    """Build a DataFrame where a third of the rows have a null key and other keys have four rows."""
    key = F.when(F.col("id") % 3 > 0, F.floor(F.col("id") / 6))
    return spark.range(0, 300_000, 1, 8).select(
        key.alias("key"), F.timestamp_seconds("id").alias("time")
    )


def test_splits_off_only_hot_keys(spark):
    regular, hot, has_bursts = hot_keys.split_hot_keys(
        make_skewed_df(spark), ["key"], F.col("time")
    )
    assert not has_bursts
    assert_rows(hot.groupBy("key").count(), [(None, 100_000)])
    assert regular.count() == 200_000
    assert hot_keys.split_hot_keys(regular, ["key"], F.col("time")).hot is None


def test_all_rows_are_hot_when_oversized_keys_hit_list_limit(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "MOST_LISTED_KEYS", 1)
    monkeypatch.setattr(hot_keys, "TASK_ROWS", 50_000)
    regular, hot, _ = hot_keys.split_hot_keys(
        make_skewed_df(spark), ["key"], F.col("time")
    )
    assert (regular.count(), hot.count()) == (0, 300_000)


def test_hot_key_is_distributed_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    result = apply_over_timelines(
        make_skewed_df(spark),
        ["key"],
        ["time"],
        lambda df, timeline: timeline.with_neighbours(df, "time"),
    )
    counts = (
        result.filter(F.isnull("key"))
        .groupBy(F.spark_partition_id())
        .agg(F.count("previous"))
    )
    partition_sizes = [size for _, size in counts.collect()]
    assert sum(partition_sizes) == 99_999 and max(partition_sizes) < 20_000


def test_single_timestamp_burst_is_distributed_across_partitions(
    spark, configure, monkeypatch
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr("shoptrail.operators.timeline.BURST_SLICE_ROWS", 128)
    burst = make_skewed_df(spark).withColumn("time", F.timestamp_seconds(F.lit(0)))
    result = apply_over_timelines(
        burst,
        ["key"],
        ["time"],
        lambda df, timeline: timeline.with_neighbours(df, "time"),
    )
    counts = (
        result.filter(F.isnull("key"))
        .groupBy(F.spark_partition_id())
        .agg(F.count("previous"))
    )
    partition_sizes = [size for _, size in counts.collect()]
    assert sum(partition_sizes) == 99_999 and max(partition_sizes) < 20_000


def test_unskewed_users_are_shuffled_once(spark, awkward_dir):
    plan = get_final_plan(
        sessions.sessionize_visits(dataset.bronze(spark, awkward_dir))
    )
    assert plan.count("Exchange") == 1


def test_unskewed_sessions_are_shuffled_and_sorted_once(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(sessions, "replace_table", lambda df, path: df)
    plan = get_final_plan(sessions.session_summary(spark, awkward_dir))
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)
    assert "HashAggregate" not in plan


def test_hot_session_is_distributed_and_matches_unskewed_on_edge_cases(
    spark, lower_thresholds
):
    purchase = make_event("00:01", "purchase")
    edge_cases = [
        purchase,
        purchase,
        purchase | {"category": None},
        purchase | {"price": math.nan, "product_id": "", "user_id": "bob"},
        *(make_event("00:00", event_id=None, price=price) for price in (1.0, 2.0)),
        make_event("00:02", None, user_id=None, product_id=None),
        make_event(None),
    ]
    copies = {"robot": 10, "": 1, None: 1}
    events = [
        row | {"session_id": name}
        for name, n in copies.items()
        for row in edge_cases * n
    ]
    lower_thresholds()
    table = sessions.build_session_table(make_df(spark, events))
    summary = ("bob", at("00:00"), at("00:02"), 6, 2, 0, 0, 3, 2, 20.0)
    assert_rows(table, [("robot", *summary), ("", *summary)])
    exchanges = [
        line for line in get_final_plan(table).splitlines() if "Exchange" in line
    ]
    assert any("fingerprint" in exchange for exchange in exchanges)


@pytest.mark.parametrize(
    "summarise",
    [
        sessions.summarise_sessions,
        sessions.landing_outcomes,
        segments.user_activity,
        anomalies.measure_sessions,
    ],
)
def test_unordered_aggregations_use_single_scan(
    spark, awkward_dir, monkeypatch, summarise
):
    events = dataset.bronze(spark, awkward_dir)
    monkeypatch.setattr(type(events), "sample", None)
    plan = get_final_plan(summarise(events))
    assert (
        plan.count("FileScan") == 1
        and "Window" not in plan
        and "REPARTITION" not in plan
    )


def test_attribution_forward_passes_share_one_sort(spark, awkward_dir):
    plan = get_final_plan(sales.purchase_attribution(spark, awkward_dir))
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 3)


def test_only_late_records_are_fully_decoded(spark, awkward_dir):
    plan = get_final_plan(
        lateness.find_late_events(dataset.topic(awkward_dir).read(spark))
    )
    after_join, before_join = plan.split("BroadcastHashJoin")
    assert "StructField(price" in after_join and "StructField(price" not in before_join


@pytest.mark.parametrize("name", TIMELINE_JOBS)
def test_job_matches_reference_sql_with_hot_keys(
    spark, awkward_dir, lower_thresholds, name
):
    lower_thresholds()
    assert_matches_sql(
        JOBS[name](spark, awkward_dir), load_reference_sql(JOBS[name]), awkward_dir
    )


@pytest.mark.parametrize(
    "describe",
    [
        journeys.view_moves,
        journeys.adjacent_products,
        lambda events: propensity.predict_purchases(events).predictions,
    ],
)
def test_model_input_is_unchanged_with_hot_keys(
    spark, awkward_dir, lower_thresholds, describe
):
    events = dataset.bronze(spark, awkward_dir)
    expected = to_tuples(describe(events))
    lower_thresholds()
    assert_rows(describe(events), expected)
