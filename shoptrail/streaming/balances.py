"""Exact running balances, floored at zero, computed from changes that may arrive out of order.

A balance is the sum of its changes (``net``) minus the minimum prefix sum (``dip``, at most zero).
Both metrics can be merged from partial aggregates over shorter time ranges, so they are kept in a
tree of keyed state: per 100 ms bucket, per 15-minute bucket, and per key. A change, however late,
only updates its own path through the tree. The cost of a batch is therefore independent of history,
and a hot key is spread across many tasks until it is reduced to one row per 15 minutes.

Spark allows one update-mode aggregation per stream, so each level runs as a separate stream. The
``changes`` count of a partial aggregate (a ``part``) only increases, so it serves as a version
number that distinguishes the latest metrics from stale or duplicate ones.
"""

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from shoptrail.functions.time import MINUTE, SECOND, floor_div, to_micros
from shoptrail.operators.repeats import FINGERPRINT_COLUMN
from shoptrail.sources.batch_sinks import RelaySink, UpsertSink
from shoptrail.streaming.feed import Feed

BUCKET_DURATIONS = {"moments": SECOND / 10, "quarters": 15 * MINUTE}
# A 15-minute bucket with more than this many changes for one key is routed to the busy lane.
HOT_CHANGE_THRESHOLD = 8

_METRIC_FIELDS = ("changes", "net", "dip", "latest")
_PART_FIELDS = ("part", *_METRIC_FIELDS)
_ACTIVITY_TIER_SQL = f"if(changes > {HOT_CHANGE_THRESHOLD}, 'busy', 'quiet')"
# Spark's check guards against a watermark dropping rows between two stateful operators. These
# streams have no watermark, so it is safe to disable.
_CHAINED_STATE_SETTINGS = {
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false"
}


def build_balance_feed(changes: DataFrame, keys: Sequence[str], root: str) -> Feed:
    """Build a feed of the keys with a positive ``quantity`` and their ``updated_at`` time.

    ``changes`` is a stream from `select_with_fingerprint` with the keys, an ``event_time`` and an
    integer ``change``. Duplicates count once, and additions are applied first when timestamps tie.
    """
    change = F.col("change").cast("long")
    event_micros = F.unix_micros("event_time")
    parts = changes.select(
        *keys,
        F.struct(event_micros, -change, FINGERPRINT_COLUMN).alias("part"),
        *_alias_metrics(
            F.lit(1).cast("long"), change, F.least(change, F.lit(0)), event_micros
        ),
    )

    def build_level(name: str, parts: DataFrame, lane: str | None = None) -> Feed:
        relay = RelaySink.under(f"{root}/{name}", lane=lane)
        return Feed(
            _aggregate_by_bucket(parts, keys, to_micros(BUCKET_DURATIONS[name])), relay
        )

    def read_relay(feed: Feed, lane: str | None = None) -> DataFrame:
        return feed.sink.stream(changes.sparkSession, feed.rows.schema, lane)

    fine_feed = build_level("moments", parts)
    coarse_feed = build_level("quarters", read_relay(fine_feed), _ACTIVITY_TIER_SQL)
    balances = _aggregate_by_key(
        read_relay(coarse_feed, "quiet"), read_relay(coarse_feed, "busy"), keys
    )
    sink = UpsertSink.under(root, keys=keys, keep="quantity > 0")
    return Feed(
        balances,
        sink,
        settings=_CHAINED_STATE_SETTINGS,
        upstream=[fine_feed, coarse_feed],
    )


def _alias_metrics(*metrics: Column) -> list[Column]:
    return [metric.alias(name) for name, metric in zip(_METRIC_FIELDS, metrics)]


def _merge_partial_aggregates(grouped: GroupedData, parts: Column) -> DataFrame:
    """Merge the latest version of each part in a group's aggregated array into ``figures``."""

    def is_latest(part: Column, index: Column) -> Column:
        return ~F.get("parts", index + 1)["part"].eqNullSafe(part["part"])

    def merge_part(acc: Column, part: Column) -> Column:
        changes, net = (acc[name] + part[name] for name in ("changes", "net"))
        min_prefix_sum = F.least(acc["dip"], acc["net"] + part["dip"])
        return F.struct(*_alias_metrics(changes, net, min_prefix_sum, part["latest"]))

    initial_metrics = F.struct(
        *_alias_metrics(*[F.lit(0).cast("long")] * len(_METRIC_FIELDS))
    )
    metrics = F.aggregate(F.filter("parts", is_latest), initial_metrics, merge_part)
    return grouped.agg(F.sort_array(parts).alias("parts")).withColumn(
        "figures", metrics
    )


def _aggregate_by_bucket(
    parts: DataFrame, keys: Sequence[str], bucket_micros: int
) -> DataFrame:
    """Aggregate metrics per key and time bucket. Each bucket is a ``part`` of the next level."""
    grouped = parts.groupBy(*keys, floor_div("latest", bucket_micros).alias("span"))
    merged_df = _merge_partial_aggregates(
        grouped, F.collect_set(F.struct(*_PART_FIELDS))
    )
    return merged_df.select(*keys, F.col("span").alias("part"), "figures.*")


def _aggregate_by_key(
    quiet_df: DataFrame, busy_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute each key's balance from its quiet and busy parts.

    Unlike a time bucket, a key is unbounded, so it must not accumulate stale metrics every batch.
    A part has at most one version per change, so a quiet part's few versions are simply collected.
    Only busy parts need stale versions evicted, which costs a Python call because no built-in
    aggregate does it.
    """
    grouped = (
        quiet_df.select(*keys, F.struct(*_PART_FIELDS).alias("quiet_part"))
        .unionByName(_collect_busy_parts(busy_df, keys), allowMissingColumns=True)
        .groupBy(*keys)
    )
    latest_busy = F.coalesce(F.max_by("busy_parts", "changes"), F.array())
    return _merge_partial_aggregates(
        grouped, F.concat(F.collect_set("quiet_part"), latest_busy)
    ).select(
        *keys,
        (F.col("figures.net") - F.col("figures.dip")).alias("quantity"),
        F.timestamp_micros("figures.latest").alias("updated_at"),
    )


def _collect_busy_parts(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect each key's latest part versions as ``busy_parts``, with their total ``changes``."""

    def update_state(
        key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        stored_parts = state.get[0] if state.exists else []
        new_parts = (
            part for pdf in pdfs for part in zip(*(pdf[name] for name in _PART_FIELDS))
        )
        latest_parts = list(
            {
                part[0]: tuple(part) for part in sorted([*stored_parts, *new_parts])
            }.values()
        )
        state.update((latest_parts,))
        total_changes = sum(changes for _, changes, *_ in latest_parts)
        yield pd.DataFrame(
            [(*key, total_changes, latest_parts)], columns=output_schema.names
        )

    parts_col = F.array(F.struct(*_PART_FIELDS)).alias("busy_parts")
    output_schema = parts.select(*keys, "changes", parts_col).schema
    state_schema = parts.select(parts_col).schema
    return parts.groupBy(*keys).applyInPandasWithState(
        update_state, output_schema, state_schema, "append", "NoTimeout"
    )
