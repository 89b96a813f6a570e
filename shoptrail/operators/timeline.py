"""Ordered per-key window operations that handle data skew.

The cheapest plan shuffles and sorts the rows once, then deduplicates, computes lag/lead and
aggregates in the same pass. However, it sends all rows of a key to one task, which stalls the job
when a single bot or product accounts for a large share of the table. `Timeline` implements that
plan. `SlicedTimeline` produces the same results using many tasks per key, and `BurstTimeline` does
so even if all of a key's rows share one timestamp. `apply_over_timelines` routes each key to the
appropriate implementation.

The relative order of rows that tie on a timeline's sort columns is nondeterministic.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from datetime import timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shoptrail.functions.time import (
    MINUTE,
    floor_div,
    to_micros,
    period_index,
    shift_timestamp,
)
from shoptrail.operators.hot_keys import split_hot_keys
from shoptrail.operators.repeats import FINGERPRINT_COLUMN
from shoptrail.sources.workspace import ScratchSpace, stage

# Splits a month of data for one hot key into roughly 40,000 slices.
TIME_SLICE = MINUTE
# A power of two, so that no slice spans two sorted partitions.
BURST_SLICE_ROWS = 1 << 16


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate of ``value``, with a function to merge two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    from_the_end: bool = False
    include_current: bool = True

    def over(self, keys: Sequence[str], order: Sequence[str]) -> Column:
        window = _expanding_window(keys, order, self.from_the_end, self.include_current)
        return self.aggregate(self.value).over(window)


def running_sum(value: Column | str) -> RunningAggregate:
    """Sum over the current row and all preceding rows."""
    return RunningAggregate(value, F.sum, _null_safe_add)


def count_before() -> RunningAggregate:
    """Count the preceding rows. The result is null for the first row."""
    return RunningAggregate(F.lit(1), F.sum, _null_safe_add, include_current=False)


def max_before(value: Column | str) -> RunningAggregate:
    """Compute the maximum over all preceding rows."""
    return RunningAggregate(value, F.max, F.greatest, include_current=False)


def min_before(value: Column | str) -> RunningAggregate:
    """Compute the minimum over all preceding rows."""
    return RunningAggregate(value, F.min, F.least, include_current=False)


def min_after(value: Column | str) -> RunningAggregate:
    """Compute the minimum over all following rows."""
    return RunningAggregate(
        value, F.min, F.least, from_the_end=True, include_current=False
    )


@dataclass(frozen=True)
class Timeline:
    """Per-key window operations in ascending ``order``, nulls last, for keys that fit in a task."""

    keys: Sequence[str]
    order: Sequence[str]

    def then_by(self, *columns: str) -> Self:
        """Return a copy of this timeline with additional tie-breaker columns."""
        return replace(self, order=[*self.order, *columns])

    def distinct(self, rows: DataFrame) -> DataFrame:
        """Deduplicate rows from `select_with_fingerprint` and drop the fingerprint column."""
        is_first = (
            ~F.lag(FINGERPRINT_COLUMN)
            .over(self._copies_together())
            .eqNullSafe(F.col(FINGERPRINT_COLUMN))
        )
        return (
            rows.withColumn("_first", is_first)
            .filter("_first")
            .drop("_first", FINGERPRINT_COLUMN)
        )

    def skip_copies(self, rows: DataFrame) -> DataFrame:
        """Drop duplicates only where they could overload a task. Callers must tolerate them."""
        return rows

    def skip_keys_without(self, rows: DataFrame, condition: Column) -> DataFrame:
        """Prune keys with no matching row when it is cheap. Callers must ignore such keys anyway.

        The rows must come from `select_with_fingerprint`, so this can share a sort with `distinct`.
        """
        unbounded_frame = Window.unboundedPreceding, Window.unboundedFollowing
        has_match = F.bool_or(condition).over(
            self._copies_together().rowsBetween(*unbounded_frame)
        )
        return rows.withColumn("_wanted", has_match).filter("_wanted").drop("_wanted")

    def _copies_together(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(
            *ascending_nulls_last(self.order), FINGERPRINT_COLUMN
        )

    def count_distinct(self, column: Column | str) -> Column:
        """Return an aggregate counting distinct non-null values per key or subgroup of a key."""
        return F.size(F.collect_set(column)).cast("long")

    def with_neighbours(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Add ``previous`` (lag) and ``next`` (lead) structs of ``columns``, null at either end."""
        value = F.struct(*columns)
        window = Window.partitionBy(*self.keys).orderBy(
            *ascending_nulls_last(self.order)
        )
        return rows.withColumns(
            {"previous": F.lag(value).over(window), "next": F.lead(value).over(window)}
        )

    def with_running(self, rows: DataFrame, **columns: RunningAggregate) -> DataFrame:
        """Add one running aggregate per keyword. Rows with a null key must have null values."""
        return rows.withColumns(
            {name: agg.over(self.keys, self.order) for name, agg in columns.items()}
        )

    def with_recent_rows(
        self, rows: DataFrame, name: str, lookback: timedelta
    ) -> DataFrame:
        """Add a rolling row count over the ``lookback`` interval ending at each row.

        Among rows with the same timestamp, at least one counts them all. Subtracting two running
        counts takes linear time, whereas a sliding frame would recount the interval for every row.
        """
        running_window = Window.partitionBy(*self.keys).orderBy("_instant")
        expired_window = running_window.rangeBetween(
            Window.unboundedPreceding, -to_micros(lookback)
        )
        return (
            rows.withColumn("_instant", F.unix_micros(self.order[0]))
            .withColumn(
                name,
                F.count("*").over(running_window) - F.count("*").over(expired_window),
            )
            .drop("_instant")
        )


@dataclass(frozen=True)
class SlicedTimeline(Timeline):
    """A timeline that handles keys of any size by partitioning their rows into consecutive slices.

    Each window runs within the slices in parallel. A second window, over at most two rows per
    slice, propagates results across slice boundaries. ``slice_of`` must be non-null and
    non-decreasing in the sort order.
    """

    slice_of: Column

    @property
    def _within_slices(self) -> Timeline:
        return Timeline([*self.keys, "_slice"], self.order)

    def _sliced(self, rows: DataFrame, read_twice: bool) -> DataFrame:
        return (stage(rows) if read_twice else rows).withColumn("_slice", self.slice_of)

    def distinct(self, rows: DataFrame) -> DataFrame:
        return rows.distinct().drop(FINGERPRINT_COLUMN)

    def skip_copies(self, rows: DataFrame) -> DataFrame:
        return rows.distinct()

    def skip_keys_without(self, rows: DataFrame, condition: Column) -> DataFrame:
        return rows

    def count_distinct(self, column: Column | str) -> Column:
        return F.count_distinct(column)

    def with_neighbours(self, rows: DataFrame, *columns: str) -> DataFrame:
        # Break ties: the union's branches sort independently and must agree on the boundary rows.
        deterministic_timeline = self._within_slices.then_by(
            *rows.drop(*self.keys, *self.order).columns
        )
        neighbours = deterministic_timeline.with_neighbours(
            self._sliced(rows, read_twice=False), *columns
        )

        value = F.struct(*columns)
        is_boundary = F.isnull("previous") | F.isnull("next")
        cross_slice_window = Window.partitionBy(*self.keys).orderBy(
            "_slice", F.isnotnull("previous")
        )
        boundary_rows = neighbours.filter(is_boundary).withColumns(
            {
                "previous": F.coalesce(
                    "previous", F.lag(value).over(cross_slice_window)
                ),
                "next": F.coalesce("next", F.lead(value).over(cross_slice_window)),
            }
        )
        return neighbours.filter(~is_boundary).unionByName(boundary_rows).drop("_slice")

    def with_running(self, rows: DataFrame, **columns: RunningAggregate) -> DataFrame:
        slice_keys = self._within_slices.keys
        sliced = self._sliced(rows, read_twice=True)
        slice_totals = sliced.groupBy(*slice_keys).agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in columns.items())
        )

        seed_columns, result_columns = {}, {}
        for name, agg in columns.items():
            cross_slice_window = _expanding_window(
                self.keys, ["_slice"], agg.from_the_end, False
            )
            seed_columns[name] = agg.aggregate(name).over(cross_slice_window)
            result_columns[name] = agg.merge(
                F.col(name), agg.over(slice_keys, self.order)
            )
        seeds = slice_totals.withColumns(seed_columns).dropna(
            "all", subset=list(columns)
        )
        return (
            sliced.join(seeds, slice_keys, "left")
            .withColumns(result_columns)
            .drop("_slice")
        )

    def with_recent_rows(
        self, rows: DataFrame, name: str, lookback: timedelta
    ) -> DataFrame:
        """Count in slices of ``10 * lookback``, padded with the prior slice's last ``lookback``."""
        time_column = self.order[0]
        slice_width = 10 * lookback
        primary_slice = period_index(time_column, slice_width)
        slices = F.sequence(
            primary_slice,
            period_index(shift_timestamp(time_column, lookback), slice_width),
        )
        overlapping = rows.withColumn("_slice", F.explode(slices))
        rolling_counts = self._within_slices.with_recent_rows(
            overlapping, name, lookback
        )
        return rolling_counts.filter(F.col("_slice") == primary_slice).drop("_slice")


@dataclass(frozen=True)
class BurstTimeline(SlicedTimeline):
    """A timeline with size-bounded slices that may split ties. Each step costs an extra sort."""

    slice_of: Column = field(
        default_factory=lambda: floor_div("_position", BURST_SLICE_ROWS), init=False
    )

    def _sliced(self, rows: DataFrame, read_twice: bool) -> DataFrame:
        # Materialize both sets of row ids so that they are stable across task retries.
        with ScratchSpace() as scratch:
            indexed = scratch.stage(
                rows.withColumn("_position", F.monotonically_increasing_id())
            )
            ordered = indexed.orderBy(
                *self.keys, *ascending_nulls_last(self.order), "_position"
            )
            reindexed = stage(
                ordered.withColumn("_position", F.monotonically_increasing_id())
            )
        return reindexed.withColumn("_slice", self.slice_of).drop("_position")

    def with_recent_rows(
        self, rows: DataFrame, name: str, lookback: timedelta
    ) -> DataFrame:
        """Count with a running sum of deltas: +1 at each row's time and -1 ``lookback`` later."""
        time_column = self.order[0]
        expirations = rows.select(
            *self.keys,
            shift_timestamp(time_column, lookback).alias(time_column),
            F.lit(-1).alias("_step")
        )
        deltas = rows.withColumn("_step", F.lit(1)).unionByName(
            expirations, allowMissingColumns=True
        )
        rolling_counts = self.then_by("_step").with_running(
            deltas, **{name: running_sum("_step")}
        )
        return rolling_counts.filter(F.col("_step") > 0).drop("_step")


def apply_over_timelines(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    transform: Callable[[DataFrame, Timeline], DataFrame],
) -> DataFrame:
    """Apply ``transform`` separately to regular keys and hot keys, and union the results.

    ``order`` starts with a timestamp, which may be null only if no window is used. Regular rows
    are pre-partitioned by key, so per-key operations in ``transform`` need no further shuffle.
    """
    time_slice = period_index(order[0], TIME_SLICE)
    regular_rows, hot_rows, has_bursts = split_hot_keys(rows, keys, time_slice)
    result = transform(regular_rows.repartition(*keys), Timeline(keys, order))
    if hot_rows is None:
        return result
    hot_timeline = (
        BurstTimeline(keys, order)
        if has_bursts
        else SlicedTimeline(keys, order, time_slice)
    )
    return result.unionByName(transform(hot_rows, hot_timeline))


def ascending_nulls_last(order: Sequence[str]) -> list[Column]:
    """Return a timeline's sort expressions: ascending, with nulls last."""
    return [F.asc_nulls_last(name) for name in order]


def _null_safe_add(value: Column, other: Column) -> Column:
    return F.coalesce(value + other, value, other)


def _expanding_window(
    keys: Sequence[str], order: Sequence[str], reverse: bool, include_current: bool
) -> WindowSpec:
    """Build an expanding frame. Look-ahead reverses the sort, as shrinking frames are O(n^2)."""
    sort_columns = (
        [F.desc_nulls_first(name) for name in order]
        if reverse
        else ascending_nulls_last(order)
    )
    window = Window.partitionBy(*keys).orderBy(*sort_columns)
    return window.rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
