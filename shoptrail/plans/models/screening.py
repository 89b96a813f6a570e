"""Classify screened sessions as scraping, fraud or broken, using analyst verdicts as labels."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.events import has, has_positive_price, is_event_type
from shoptrail.functions.time import HOUR, SECOND, elapsed
from shoptrail.operators.repeats import select_with_fingerprint
from shoptrail.operators.timeline import Timeline, apply_over_timelines
from shoptrail.plans.medallion.quality import HIGHEST_PRICE
from shoptrail.plans.models.anomalies import (
    SIGNALS,
    SIGNALS_BY_ANOMALY_TYPE,
    measure_sessions,
)
from shoptrail.plans.models.holdout import EvaluationResult, fit_and_score
from shoptrail.schemas import PURCHASE, VIEW
from shoptrail.sources import dataset
from shoptrail.sources.workspace import stage

log = logging.getLogger(__name__)

NORMAL = "normal"
# Hold out one in N sessions, selected by a hash of the session id.
HOLDOUT_MODULUS = 4


def resolve_verdicts(reviews: DataFrame) -> DataFrame:
    """Return each session's most frequent ``verdict`` (latest on ties), ignoring unsure reviews."""
    return (
        reviews.filter(
            has("session_id") & F.col("verdict").isin(NORMAL, *SIGNALS_BY_ANOMALY_TYPE)
        )
        .groupBy("session_id", "verdict")
        .agg(F.count("*").alias("votes"), F.max("reviewed_at").alias("latest"))
        .groupBy("session_id")
        .agg(F.max(F.struct("votes", "latest", "verdict"))["verdict"].alias("verdict"))
    )


def predict_verdicts(events: DataFrame, reviews: DataFrame) -> EvaluationResult:
    """Return each session's probability per anomaly type, and its predicted and actual verdicts.

    Unreviewed sessions are scored too, so that analysts can prioritise the most suspicious. Reports
    the held-out accuracy of the model and of a baseline that labels every session as normal.
    """
    is_held_out = F.pmod(F.xxhash64("session_id"), F.lit(HOLDOUT_MODULUS)) == 0
    sessions = stage(
        measure_sessions(events)
        .join(_build_behaviour_features(events), "session_id", "left")
        .join(resolve_verdicts(reviews), "session_id", "left")
        .withColumn("held_out", is_held_out)
    )
    count_cols = (
        "products",
        "purchases",
        "uncarted_purchases",
        "repeated_events",
        "incomplete_events",
    )
    features = [
        *map(F.log1p, SIGNALS),
        *(F.col(name) / (F.col("events") + 1) for name in count_cols),
        *(F.col(name) ** power for name in _behaviour_aggregates() for power in (1, 2)),
    ]
    train_df = sessions.filter(has("verdict") & ~F.col("held_out"))
    for anomaly_type in SIGNALS_BY_ANOMALY_TYPE:
        label = {"suspected": F.col("verdict") == anomaly_type}
        labelled_dfs = train_df.withColumns(label), sessions.withColumns(label)
        sessions = fit_and_score(
            *labelled_dfs, features, "suspected"
        ).withColumnRenamed("score", anomaly_type)

    class_scores = (
        F.struct(F.col(name).alias("chance"), F.lit(name).alias("of"))
        for name in SIGNALS_BY_ANOMALY_TYPE
    )
    top_class = F.greatest(*class_scores)
    predictions = sessions.select(
        "session_id",
        "held_out",
        "verdict",
        F.when(top_class["chance"] >= 0.5, top_class["of"])
        .otherwise(NORMAL)
        .alias("predicted"),
        *(F.col(name).alias(f"{name}_chance") for name in SIGNALS_BY_ANOMALY_TYPE),
    )
    metrics = predictions.filter("held_out").agg(
        _share(F.col("verdict") == F.col("predicted")).alias("accuracy"),
        _share(F.col("verdict") == NORMAL).alias("accuracy_of_passing_all"),
    )
    return EvaluationResult(predictions, metrics.first().asDict())


def _build_behaviour_features(events: DataFrame) -> DataFrame:
    def aggregate_sessions(df: DataFrame, timeline: Timeline) -> DataFrame:
        with_neighbours = timeline.with_neighbours(timeline.distinct(df), "event_time")
        aggregates = (
            agg_expr.alias(name) for name, agg_expr in _behaviour_aggregates().items()
        )
        return with_neighbours.groupBy("session_id").agg(*aggregates)

    valid_events = events.filter(has("session_id", "event_time"))
    steps = select_with_fingerprint(
        valid_events, "session_id", "event_time", "event_type", "price"
    )
    return apply_over_timelines(
        steps, ["session_id"], ["event_time"], aggregate_sessions
    )


def _behaviour_aggregates() -> dict[str, Column]:
    """Return session aggregates for inter-event gaps, their regularity, view share and prices."""
    gap_seconds = elapsed("previous.event_time", "event_time", SECOND)
    log_gap = F.log1p(
        F.when((gap_seconds > 0) & (gap_seconds < HOUR / SECOND), gap_seconds)
    )
    log_purchase_price = F.when(
        is_event_type(PURCHASE) & has_positive_price(), F.log1p("price")
    )
    return {
        "pause": F.avg(log_gap),
        "evenness": F.log1p(F.count(log_gap)) / (1 + 10 * F.stddev(log_gap)),
        "ties": _share(gap_seconds == 0),
        "views": _share(is_event_type(VIEW)),
        "overpriced": _share(F.col("price") > HIGHEST_PRICE),
        "paid": F.avg(log_purchase_price),
    }


def _share(condition: Column) -> Column:
    return F.avg(condition.cast("int"))


def session_verdict_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a verdict for each screened session from the existing analyst reviews."""
    events = dataset.read_screened_events(spark, data_dir)
    reviews = dataset.read_reviews(spark, data_dir)
    result = predict_verdicts(events, reviews)
    log.info("verdicts of the held-out sessions: %s", result.quality)
    return result.predictions
