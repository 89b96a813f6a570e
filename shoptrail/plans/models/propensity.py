"""Propensity models for in-session purchases, returning users and churn."""

import logging
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.events import has, has_positive_price, is_event_type
from shoptrail.functions.time import (
    DAY,
    HOUR,
    SECOND,
    WEEK,
    elapsed,
    floor_div,
    to_micros,
    micros_between,
    period_index,
    shift_timestamp,
)
from shoptrail.operators.quantiles import exact_quantiles
from shoptrail.operators.repeats import select_with_fingerprint, null_safe_hash
from shoptrail.operators.timeline import Timeline, apply_over_timelines, count_before
from shoptrail.plans.models.holdout import (
    EvaluationResult,
    fit_and_evaluate,
    compute_cutoff_time,
    fit_and_score,
)
from shoptrail.schemas import CART, PURCHASE, REMOVAL
from shoptrail.sources import dataset
from shoptrail.sources.workspace import stage

log = logging.getLogger(__name__)

INITIAL_EVENT_COUNT = 3
# Percentage of users assumed to have no future-dated events caused by clock skew.
LAST_SEEN_PERCENTILE = 99

_STEP_ORDER = ("event_time", "event_id", "event_type", "product_id", "price")


def predict_purchases(
    events: DataFrame, held_out: timedelta = WEEK
) -> EvaluationResult:
    """Score the sessions that start in the held-out period, using only their first three events.

    The model is trained on earlier sessions as of the cutoff, so later purchases do not leak into
    the training labels.
    """
    valid_events = events.filter(has("session_id", "event_time"))
    cutoff = compute_cutoff_time(valid_events, held_out)
    steps = select_with_fingerprint(valid_events, "session_id", *_STEP_ORDER)
    build_features = partial(_build_session_features, cutoff)
    sessions = stage(
        apply_over_timelines(steps, ["session_id"], _STEP_ORDER, build_features)
    )

    def add_label(df: DataFrame, purchase_time_col: str) -> DataFrame:
        purchased_later = F.col(purchase_time_col) > F.col("decided_at")
        return df.withColumn("purchased", F.coalesce(purchased_later, F.lit(False)))

    train_df = add_label(
        sessions.filter(F.col("decided_at") <= cutoff), "last_known_purchase"
    )
    test_df = add_label(sessions.filter(F.col("started_at") > cutoff), "last_purchase")
    log_seconds = F.log1p(elapsed("started_at", "decided_at", SECOND))
    features = [
        *map(F.col, _initial_event_aggregates()),
        log_seconds,
        log_seconds * log_seconds,
    ]
    result = fit_and_evaluate(train_df, test_df, features, "purchased")
    return EvaluationResult(
        result.predictions.select("session_id", "decided_at", "purchased", "score"),
        result.quality,
    )


def _build_session_features(
    cutoff: Column, steps: DataFrame, timeline: Timeline
) -> DataFrame:
    """Compute features and start, prediction and last purchase times for each session.

    Sessions with fewer than ``INITIAL_EVENT_COUNT`` distinct events are dropped.
    """
    event_time = F.col("event_time")
    return (
        timeline.with_running(timeline.distinct(steps), step=count_before())
        .fillna({"step": 0})
        .groupBy("session_id")
        .agg(
            F.min(event_time).alias("started_at"),
            _at_step(INITIAL_EVENT_COUNT - 1, event_time).alias("decided_at"),
            F.max(F.when(is_event_type(PURCHASE), event_time)).alias("last_purchase"),
            F.max(
                F.when(is_event_type(PURCHASE) & (event_time <= cutoff), event_time)
            ).alias("last_known_purchase"),
            *(
                agg_expr.alias(name)
                for name, agg_expr in _initial_event_aggregates().items()
            ),
        )
        .filter(has("decided_at"))
    )


def _initial_event_aggregates() -> dict[str, Column]:
    """Return event type, product and price aggregates over a session's initial events only."""
    steps = range(INITIAL_EVENT_COUNT)
    product_hashes = F.array(
        *(_at_step(step, null_safe_hash("product_id")) for step in steps)
    )
    is_priced = (F.col("step") < INITIAL_EVENT_COUNT) & has_positive_price()
    event_type_flags = {
        f"{event_type}_{step}": _at_step(step, is_event_type(event_type))
        for step in steps
        for event_type in (CART, REMOVAL, PURCHASE)
    }
    return event_type_flags | {
        "products": F.size(F.array_distinct(product_hashes)),
        "log_top_price": F.log1p(F.max(F.when(is_priced, F.col("price")))),
    }


def _at_step(step: int, value: Column) -> Column:
    return F.max(F.when(F.col("step") == step, value))


def predict_returns(events: DataFrame, horizon: timedelta = WEEK) -> EvaluationResult:
    """Predict the return probability of users seen at least one horizon before the last event."""
    valid_events = events.filter(has("user_id", "event_time"))
    result = fit_and_evaluate(
        *_build_return_datasets(
            valid_events, compute_cutoff_time(valid_events, horizon), horizon
        )
    )
    return EvaluationResult(
        result.predictions.select("user_id", "last_seen", "returned", "score"),
        result.quality,
    )


def predict_churn(
    events: DataFrame, horizon: timedelta = WEEK, as_of: datetime | None = None
) -> DataFrame:
    """Predict each user's ``risk`` of having no events in the horizon after ``as_of``.

    ``as_of`` defaults to the end of the hour containing the ``LAST_SEEN_PERCENTILE`` of last-seen
    times, which is robust to a few skewed clocks. Later event times are clamped to ``as_of``.
    """
    valid_events = events.filter(has("user_id", "event_time"))
    users = stage(
        valid_events.groupBy("user_id").agg(F.max("event_time").alias("last_seen"))
    )
    cutoff = _estimate_observation_end(users) if as_of is None else F.lit(as_of)
    clamped_events = valid_events.withColumn(
        "event_time", F.least("event_time", cutoff)
    )
    scored = fit_and_score(*_build_return_datasets(clamped_events, cutoff, horizon))
    return users.join(
        scored.select("user_id", (1 - F.col("score")).alias("risk")), "user_id"
    )


def _estimate_observation_end(users: DataFrame) -> Column:
    hourly_counts = users.groupBy(period_index("last_seen", HOUR).alias("hour")).count()
    last_hour = (
        exact_quantiles(hourly_counts, [], "hour", {"last": LAST_SEEN_PERCENTILE})
        .first()
        .last
    )
    return F.timestamp_micros((F.lit(last_hour).cast("long") + 1) * to_micros(HOUR))


def _build_return_datasets(
    events: DataFrame, cutoff: Column, horizon: timedelta
) -> tuple[DataFrame, DataFrame, list[Column], str]:
    """Build the training set, scoring set, features and label name for the user return model.

    The scoring set holds the users seen by the cutoff. The training set is the same snapshot one
    horizon earlier, so its labels are fully observed by the cutoff. Events are first aggregated per
    user and hour, counted back from the cutoff. This is insensitive to duplicates and keeps the row
    count low even for bots.
    """
    hours_ago = floor_div(micros_between("event_time", cutoff), to_micros(HOUR))
    hourly_activity = (
        events.groupBy("user_id", hours_ago.alias("hours_ago"))
        .agg(
            F.max("event_time").alias("time"),
            F.bool_or(is_event_type(PURCHASE)).alias("bought"),
        )
        .repartition("user_id")
    )

    time, as_of = F.col("time"), F.col("as_of")
    is_history = time <= as_of
    active_day = F.when(is_history, floor_div("hours_ago", DAY // HOUR))
    snapshots = stage(
        hourly_activity.withColumn(
            "as_of", F.explode(F.array(shift_timestamp(cutoff, -horizon), cutoff))
        )
        .filter(time <= shift_timestamp(as_of, horizon))
        .groupBy("user_id", "as_of")
        .agg(
            F.min(time).alias("first_seen"),
            F.max(F.when(is_history, time)).alias("last_seen"),
            F.count_distinct(active_day).alias("active_days"),
            F.count_if(is_history).alias("active_hours"),
            F.count_if(is_history & (time > shift_timestamp(as_of, -horizon))).alias(
                "recent_hours"
            ),
            F.count_if(is_history & F.col("bought")).alias("buying_hours"),
            F.bool_or(~is_history).alias("returned"),
        )
        .filter(has("last_seen"))
    )
    features = [
        F.log1p(elapsed("last_seen", as_of, DAY)),
        F.log1p(elapsed("first_seen", "last_seen", DAY)),
        *map(F.log1p, ("active_days", "active_hours", "recent_hours", "buying_hours")),
    ]
    return (
        snapshots.filter(as_of < cutoff),
        snapshots.filter(as_of == cutoff),
        features,
        "returned",
    )


def purchase_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the purchase probability after three events for sessions in bronze's last week."""
    result = predict_purchases(dataset.bronze(spark, data_dir))
    log.info("purchase propensity on the held-out sessions: %s", result.quality)
    return result.predictions


def user_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each previously seen user returns in bronze's last week."""
    result = predict_returns(dataset.bronze(spark, data_dir))
    log.info("user returns in the held-out week: %s", result.quality)
    return result.predictions


def user_absence_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's churn risk in the week after bronze ends, for win-back targeting."""
    return predict_churn(dataset.bronze(spark, data_dir))
