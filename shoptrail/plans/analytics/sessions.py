"""Session summaries, sessionization and path analysis. Exact duplicates are counted once."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.events import (
    count_event_type,
    has,
    is_event_type,
    latest_value,
    revenue,
)
from shoptrail.functions.time import (
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    period_index,
    period_start,
    utc_date,
)
from shoptrail.operators.joins import lookup_join
from shoptrail.operators.ranking import top_n_per_key
from shoptrail.operators.repeats import select_with_fingerprint, drop_exact_duplicates
from shoptrail.operators.timeline import (
    TIME_SLICE,
    SlicedTimeline,
    Timeline,
    apply_over_timelines,
    running_sum,
)
from shoptrail.schemas import CART, EVENT_TYPES, PURCHASE, REMOVAL, VIEW
from shoptrail.sources import dataset
from shoptrail.sources.tables import replace_table
from shoptrail.sources.workspace import new_workspace, stage

# Paths with more actions than this are materialized only if they could rank in the top N.
LONG_PATH_ACTIONS = 10_000

_STEP_ORDER = ("event_time", "event_id", "event_type")


def _deduplicate_actions(
    events: DataFrame, *extra_columns: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate session events for order-independent aggregations.

    Partial aggregation lets these handle sessions of any size in one scan.
    """
    valid_events = events.filter(has("session_id", "event_time"))
    return drop_exact_duplicates(
        valid_events,
        "session_id",
        "event_time",
        "event_type",
        *extra_columns,
        keys=keys,
    )


def summarise_sessions(events: DataFrame) -> DataFrame:
    """Aggregate events into one row per session.

    The latest non-null user id is used, because events before sign-in carry a device id.
    """
    session_product_keys = ("session_id", "product_id")
    return (
        _deduplicate_actions(
            events, "user_id", "product_id", "price", keys=session_product_keys
        )
        .groupBy("session_id")
        .agg(
            latest_value("user_id").alias("user_id"),
            F.min("event_time").alias("started_at"),
            F.max("event_time").alias("ended_at"),
            F.count("*").alias("events"),
            count_event_type(VIEW).alias("views"),
            count_event_type(CART).alias("carts"),
            count_event_type(REMOVAL).alias("removals"),
            count_event_type(PURCHASE).alias("purchases"),
            F.count_distinct("product_id").alias("products"),
            revenue().alias("revenue"),
        )
    )


def build_session_table(events: DataFrame) -> DataFrame:
    """Run `summarise_sessions` with one shuffle instead of three, after a scan for hot keys.

    Each regular session is shuffled to a single task, and later steps reuse that partitioning.
    Hot sessions use partial aggregation, which spreads them over many tasks.
    """
    valid_events = events.filter(has("session_id", "event_time"))
    columns = ("session_id", "event_time", "event_type", "user_id", "product_id")
    purchase_price = F.when(is_event_type(PURCHASE), F.col("price")).alias("price")
    actions = select_with_fingerprint(valid_events, *columns, purchase_price)
    return apply_over_timelines(
        actions, ["session_id"], ["event_time"], lambda df, _: summarise_sessions(df)
    )


def landing_outcomes(events: DataFrame) -> DataFrame:
    """Aggregate bounces, conversions and revenue by session start date and landing category."""
    landing = F.min(F.when(has("category"), F.struct("event_time", "category")))
    return (
        _deduplicate_actions(events, "category", "price")
        .groupBy("session_id")
        .agg(
            utc_date(F.min("event_time")).alias("landing_date"),
            landing["category"].alias("category"),
            F.count("*").alias("events"),
            count_event_type(PURCHASE).alias("purchases"),
            revenue().alias("revenue"),
        )
        .groupBy("landing_date", "category")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(F.col("events") == 1).alias("bounces"),
            F.count_if(F.col("purchases") > 0).alias("buying_sessions"),
            F.sum("revenue").alias("revenue"),
        )
    )


def sessionize_visits(events: DataFrame, gap: timedelta = 30 * MINUTE) -> DataFrame:
    """Split each user's events into numbered visits wherever inactivity exceeds ``gap``."""

    def sessionize(df: DataFrame, timeline: Timeline) -> DataFrame:
        actions = timeline.distinct(df)
        is_same_visit = micros_between(
            "previous.event_time", "event_time"
        ) <= to_micros(gap)
        flagged = timeline.with_neighbours(actions, "event_time").select(
            *actions.columns, F.coalesce(is_same_visit, F.lit(False)).alias("continues")
        )
        visit_number = running_sum((~F.col("continues")).cast("int"))
        return (
            timeline.then_by("continues")
            .with_running(flagged, visit_no=visit_number)
            .groupBy("user_id", "visit_no")
            .agg(
                F.min("event_time").alias("started_at"),
                F.max("event_time").alias("ended_at"),
                F.count("*").alias("events"),
                count_event_type(PURCHASE).alias("purchases"),
                timeline.count_distinct("session_id").alias("sessions"),
            )
        )

    valid_events = events.filter(has("user_id", "event_time"))
    actions = select_with_fingerprint(
        valid_events, "user_id", "event_time", "event_type", "session_id"
    )
    return apply_over_timelines(actions, ["user_id"], ["event_time"], sessionize)


def compute_peak_concurrency(visits: DataFrame) -> DataFrame:
    """Compute peak concurrency, and when it is first reached, for each hour with an active visit.

    A visit is active from its first event to its last, inclusive. Concurrency is a running sum of
    starts and ends (a sweep line), which avoids a self-join. It is also sampled at each hour
    boundary that a visit spans.
    """
    first_hour, last_hour = (
        period_index(column, HOUR) for column in ("started_at", "ended_at")
    )
    hour_boundaries = F.array_remove(F.sequence(first_hour, last_hour), first_hour)

    def sweep_point(time: Column, delta: int) -> Column:
        return F.struct(time.alias("time"), F.lit(delta).alias("step"))

    sweep_points = F.concat(
        F.array(
            sweep_point(F.col("started_at"), 1), sweep_point(F.col("ended_at"), -1)
        ),
        F.transform(
            hour_boundaries,
            lambda hour: sweep_point(F.timestamp_micros(hour * to_micros(HOUR)), 0),
        ),
    )
    delta = F.col("step")
    counts_by_time = (
        visits.select(F.inline(sweep_points))
        .groupBy("time")
        .agg(
            F.count_if(delta > 0).alias("starting"),
            F.count_if(delta < 0).alias("ending"),
        )
    )
    timeline = SlicedTimeline([], ["time"], period_index("time", TIME_SLICE))
    still_active = running_sum(F.col("starting") - F.col("ending"))
    concurrency = F.col("staying") + F.col("ending")
    return (
        timeline.with_running(counts_by_time, staying=still_active)
        .groupBy(period_start("time", HOUR).alias("hour_start"))
        .agg(
            F.sum("starting").alias("started_visits"),
            F.max(concurrency).alias("peak_visits"),
            F.min(F.struct((-concurrency).alias("rank"), "time"))["time"].alias(
                "peak_time"
            ),
        )
    )


def _filter_valid_steps(events: DataFrame) -> DataFrame:
    return events.filter(has("session_id", "event_time") & is_event_type(*EVENT_TYPES))


def transitions(events: DataFrame) -> DataFrame:
    """Count transitions between event types, with 'start' and 'exit' as session boundaries."""

    def add_adjacent_events(df: DataFrame, timeline: Timeline) -> DataFrame:
        return timeline.with_neighbours(timeline.distinct(df), "event_type")

    steps = select_with_fingerprint(
        _filter_valid_steps(events), "session_id", *_STEP_ORDER
    )
    event_type = F.col("event_type")
    incoming_pair = F.array(
        F.coalesce("previous.event_type", F.lit("start")), event_type
    )
    exit_pair = F.array(event_type, F.lit("exit"))
    pairs = F.when(F.isnull("next"), F.array(incoming_pair, exit_pair)).otherwise(
        F.array(incoming_pair)
    )
    from_type_total = F.sum("transitions").over(Window.partitionBy("from_type"))
    return (
        apply_over_timelines(steps, ["session_id"], _STEP_ORDER, add_adjacent_events)
        .select(F.explode(pairs).alias("move"))
        .groupBy(F.col("move")[0].alias("from_type"), F.col("move")[1].alias("to_type"))
        .agg(F.count("*").alias("transitions"))
        .withColumn("share", F.col("transitions") / from_type_total)
    )


def rank_common_paths(
    events: DataFrame, top_n: int = 50, long_path_threshold: int = LONG_PATH_ACTIONS
) -> DataFrame:
    """Rank the most common session paths, collapsing consecutive events of the same type.

    Short paths are ranked first, while long paths only have their length computed. A long path is
    materialized only if enough sessions share its length for it to reach the top N. This keeps
    the result exact without needlessly collecting very large bot sessions.
    """
    steps = _filter_valid_steps(events).select("session_id", *_STEP_ORDER)
    long_session_id = F.when(F.isnull("path"), F.col("session_id")).alias("session_id")
    path_counts = stage(
        _build_session_paths(steps, long_path_threshold)
        .groupBy("path", "length", long_session_id)
        .agg(F.count("*").alias("sessions"))
    )
    paths = path_counts.filter(has("path")).select("path", "sessions")

    long_sessions = path_counts.filter(has("session_id"))
    if not long_sessions.isEmpty():
        candidates = stage(_filter_long_path_candidates(long_sessions, paths, top_n))
        if not candidates.isEmpty():
            long_paths = _build_session_paths(
                lookup_join(steps, candidates, ["session_id"], "semi"), None
            )
            paths = paths.union(long_paths.groupBy("path").count())

    share = F.col("sessions") / path_counts.select(F.sum("sessions")).scalar()
    return top_n_per_key(paths, [], [F.desc("sessions"), "path"], top_n).select(
        "place", "path", "sessions", share.alias("share")
    )


def _build_session_paths(steps: DataFrame, max_length: int | None) -> DataFrame:
    """Build each session's ``path`` and ``length``; paths over ``max_length`` actions are null."""

    def build_paths(df: DataFrame, timeline: Timeline) -> DataFrame:
        is_type_change = ~F.col("event_type").eqNullSafe(F.col("previous.event_type"))
        with_adjacent = timeline.with_neighbours(timeline.skip_copies(df), "event_type")
        type_changes = with_adjacent.filter(is_type_change).select(*steps.columns)
        is_within_limit = (
            F.lit(True) if max_length is None else F.col("length") <= max_length
        )
        collected_steps = F.collect_list(
            F.when(is_within_limit, F.struct("length", "event_type"))
        )
        path = F.array_join(F.sort_array("turns")["event_type"], ">")
        return (
            timeline.with_running(type_changes, length=running_sum(F.lit(1)))
            .groupBy("session_id")
            .agg(F.max("length").alias("length"), collected_steps.alias("turns"))
            .select("session_id", "length", F.when(is_within_limit, path).alias("path"))
        )

    return apply_over_timelines(steps, ["session_id"], _STEP_ORDER, build_paths)


def _filter_long_path_candidates(
    long_sessions: DataFrame, short_paths: DataFrame, top_n: int
) -> DataFrame:
    """Return long sessions whose path length is at least as common as the Nth-ranked short path."""
    top_counts = (
        short_paths.select("sessions")
        .orderBy(F.desc("sessions"))
        .limit(top_n)
        .collect()
    )
    min_sessions = top_counts[-1].sessions if len(top_counts) == top_n else 0
    lengths = (
        long_sessions.groupBy("length").count().filter(F.col("count") >= min_sessions)
    )
    return lookup_join(long_sessions, lengths, ["length"], "semi").select("session_id")


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of bronze sessions with their user, time range, event counts and revenue."""
    sessions = build_session_table(dataset.bronze(spark, data_dir))
    return replace_table(sessions, new_workspace(spark, "sessions"))


def user_visits_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize bronze events by a 30-minute inactivity gap instead of client session ids."""
    return sessionize_visits(dataset.bronze(spark, data_dir))


def concurrent_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report peak concurrent visits per hour, for capacity planning."""
    return compute_peak_concurrency(sessionize_visits(dataset.bronze(spark, data_dir)))


def landing_category_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bounces, conversions and revenue of bronze sessions by landing category."""
    return landing_outcomes(dataset.bronze(spark, data_dir))


def event_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event type transitions in bronze sessions, including starts and exits."""
    return transitions(dataset.bronze(spark, data_dir))


def top_session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 50 most common session paths in bronze."""
    return rank_common_paths(dataset.bronze(spark, data_dir))
