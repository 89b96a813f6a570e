"""Tests that sketch-based estimates stay within their stated error bounds."""

import bisect
from collections import Counter
from itertools import combinations

import pytest

from shoptrail.functions.time import DAY
from shoptrail.plans.analytics import estimates
from shoptrail.schemas import CATEGORIES
from shoptrail.streaming.ingest import bronze_ingest_stream
from shoptrail.streaming.traffic import stream_approx_visitors
from tests.comparison import to_tuples, run_sql
from tests.samples import at, make_event, read_file, record, write_data_folder


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a dataset whose cardinality is too high for the sketches to be exact."""
    events = [
        make_event(
            at("00:00") + i % 2 * DAY,
            user_id=f"user {i // 3 if i % 150 else 0}",
            session_id=f"session {i}",
            category=CATEGORIES[i % 5 // 2],
            price=float(i * i % 99_991),
        )
        for i in range(150_000)
    ]
    records = [record(row, offset) for offset, row in enumerate(events)]
    return write_data_folder(tmp_path_factory.mktemp("crowded"), events, records)


@pytest.fixture(params=["shop", "awkward", "empty", "crowded"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def assert_distinct_counts_close(pairs):
    errors = [(abs(estimate - exact), exact) for estimate, exact in pairs]
    assert all(error <= max(0.15 * exact, 5) for error, exact in errors)
    assert sum(error <= max(0.05 * exact, 2) for error, exact in errors) >= 0.95 * len(
        errors
    )


def test_approx_distinct_users(spark, data_dir):
    sql = """
        SELECT grain, CASE grain WHEN 'day' THEN event_time::DATE
                WHEN 'week' THEN date_trunc('week', event_time)::DATE END,
            category, count(*), count(DISTINCT user_id)
        FROM bronze_events, unnest(['day', 'week', 'total']) AS grains(grain)
        WHERE user_id IS NOT NULL AND event_time IS NOT NULL
        GROUP BY ALL
    """
    exact = {row[:4]: row[4] for row in to_tuples(run_sql(sql, data_dir))}
    actual = to_tuples(estimates.approx_distinct_users(spark, data_dir))
    assert Counter(row[:4] for row in actual) == Counter(exact.keys())
    assert all(row[4] >= 1 for row in actual)
    assert_distinct_counts_close((row[4], exact[row[:4]]) for row in actual)


def test_stream_approx_visitors(spark, data_dir, tmp_path):
    events = bronze_ingest_stream(spark, data_dir).toArrow().to_pylist()
    decoded_dir = write_data_folder(tmp_path, events)
    sql = """
        SELECT time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start, category, count(*),
            count(DISTINCT user_id), count(DISTINCT session_id)
        FROM bronze_events
        WHERE window_start + INTERVAL 15 MINUTE <= (SELECT max(event_time) FROM bronze_events)
        GROUP BY ALL
    """
    exact = {row[:3]: row for row in to_tuples(run_sql(sql, decoded_dir))}
    actual = to_tuples(stream_approx_visitors(spark, data_dir))
    assert Counter(row[:3] for row in actual) == Counter(exact.keys())
    for column in (3, 4):
        assert_distinct_counts_close(
            (row[column], exact[row[:3]][column]) for row in actual
        )


def test_approx_price_quantiles(spark, data_dir):
    sql = """
        SELECT category, event_type, list(price ORDER BY price)
        FROM bronze_events WHERE isfinite(price) GROUP BY ALL
    """
    groups = {row[:2]: row[2] for row in to_tuples(run_sql(sql, data_dir))}
    for row in to_tuples(estimates.approx_price_quantiles(spark, data_dir)):
        prices = groups.pop(row[:2])
        assert row[2:5] == (len(prices), prices[0], prices[-1])
        for quantile, value in zip((0.5, 0.9, 0.99), row[5:], strict=True):
            first = bisect.bisect_left(prices, value) + 1
            last = bisect.bisect_right(prices, value)
            tolerance = 0.002 * len(prices) + 1
            assert (
                first <= last
                and first - tolerance <= quantile * len(prices) <= last + tolerance
            )
    assert not groups


def test_approx_heavy_hitters(spark, data_dir):
    actual = estimates.approx_heavy_hitters(spark, data_dir).collect()
    events = read_file(data_dir, "bronze_events")
    for field in estimates.ID_FIELDS:
        exact = Counter(row[field] for row in events if row[field] is not None)
        total = exact.total()
        reported = {row.field_value: row for row in actual if row.field_name == field}
        assert {
            value for value, count in exact.items() if count >= 0.005 * total
        } <= set(reported)
        for value, row in reported.items():
            assert row.field_rows == total and exact[value] >= 0.003 * total
            assert abs(row.events - exact[value]) <= max(0.001 * total, 1)


def test_approx_audience_overlap(spark, data_dir):
    events = read_file(data_dir, "bronze_events")
    audiences = {
        category: {row["user_id"] for row in events if row["category"] == category}
        - {None}
        for category in CATEGORIES
    }
    actual = to_tuples(estimates.approx_audience_overlap(spark, data_dir))
    assert sorted(row[:2] for row in actual) == list(
        combinations(sorted(CATEGORIES), 2)
    )
    for left, right, union_size, intersection_size in actual:
        exact_union = len(audiences[left] | audiences[right])
        tolerance = max(0.05 * exact_union, 3)
        assert (
            0 <= intersection_size <= union_size
            and abs(union_size - exact_union) <= tolerance
        )
        assert (
            abs(intersection_size - len(audiences[left] & audiences[right]))
            <= tolerance
        )
