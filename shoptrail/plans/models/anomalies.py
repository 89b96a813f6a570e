"""Session anomaly scores, based on how rare each signal value is across all sessions."""

import math
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.functions.events import count_event_type, has, revenue
from shoptrail.functions.time import HOUR, MINUTE, elapsed
from shoptrail.operators.repeats import select_with_fingerprint
from shoptrail.schemas import CART, EVENT_FIELDS, PURCHASE
from shoptrail.sources import dataset
from shoptrail.sources.workspace import stage

# For each anomaly type, the signals that indicate it when they are unusually high.
SIGNALS_BY_ANOMALY_TYPE = {
    "scraping": ("events", "products", "events_per_minute"),
    "fraud": ("purchases", "uncarted_purchases", "revenue"),
    "broken_tracking": ("repeated_events", "incomplete_events", "hours"),
}
SIGNALS = tuple(chain.from_iterable(SIGNALS_BY_ANOMALY_TYPE.values()))

_BINS_PER_DOUBLING = 4
_BINS = 64 * _BINS_PER_DOUBLING


def measure_sessions(events: DataFrame) -> DataFrame:
    """Compute the `SIGNALS` for each session. Values are never null or negative."""
    duration_minutes = F.zeroifnull(
        elapsed(F.min("event_time"), F.max("event_time"), MINUTE)
    )
    uncarted_purchases = F.greatest(
        count_event_type(PURCHASE) - count_event_type(CART), F.lit(0)
    )
    columns = ("session_id", "event_time", "event_type", "product_id", "price")
    is_incomplete = (~has(*EVENT_FIELDS)).alias("is_incomplete")
    session_events = select_with_fingerprint(
        events.filter(has("session_id")), *columns, is_incomplete
    )
    return (
        session_events.groupBy(*session_events.columns)
        .agg(F.count("*").alias("copies"))
        .groupBy("session_id")
        .agg(
            F.count("*").alias("events"),
            F.count_distinct("product_id").alias("products"),
            (F.count("*") / (duration_minutes + 1)).alias("events_per_minute"),
            count_event_type(PURCHASE).alias("purchases"),
            uncarted_purchases.alias("uncarted_purchases"),
            revenue().alias("revenue"),
            (F.sum("copies") - F.count("*")).alias("repeated_events"),
            F.count_if("is_incomplete").alias("incomplete_events"),
            (duration_minutes / (HOUR / MINUTE)).alias("hours"),
        )
    )


def score_sessions(events: DataFrame) -> DataFrame:
    """Return each session with its signals, a score per anomaly type, and the highest score.

    A signal's surprisal is the negative log of its empirical upper-tail probability (based on
    Li et al., "ECOD", 2022). This needs no labels or assumed distribution and, unlike a mean, is
    robust to outliers. Surprisals are summed only within each anomaly type: in a single total,
    bots, which score high on nearly every signal, would mask all other anomalies.
    """
    sessions = stage(measure_sessions(events))
    surprisals = _fit_surprisal_by_bin(sessions)
    scores = {
        f"{anomaly_type}_score": sum(
            F.lit(surprisals[signal])[_bin_index(signal)] for signal in signals
        )
        for anomaly_type, signals in SIGNALS_BY_ANOMALY_TYPE.items()
    }
    top_anomaly = F.greatest(
        *(
            F.struct(
                F.col(f"{anomaly_type}_score").alias("score"),
                F.lit(anomaly_type).alias("name"),
            )
            for anomaly_type in SIGNALS_BY_ANOMALY_TYPE
        )
    )
    return sessions.withColumns(scores).withColumns(
        {
            "anomaly_score": top_anomaly["score"],
            "suspicion": F.when(top_anomaly["score"] > 0, top_anomaly["name"]),
        }
    )


def _bin_index(signal: str) -> Column:
    log2_value = F.log1p(signal) / math.log(2)
    return F.least(log2_value * _BINS_PER_DOUBLING, F.lit(_BINS - 1)).cast("int")


def _fit_surprisal_by_bin(sessions: DataFrame) -> dict[str, list[float]]:
    """Fit the surprisal of each bin: at most `_BINS` values per signal, regardless of data size."""
    bins = sessions.select(
        F.posexplode(F.array(*map(_bin_index, SIGNALS))).alias("signal", "bin")
    )
    counts = np.zeros((len(SIGNALS), _BINS))
    for signal, bin_index, count in bins.groupBy("signal", "bin").count().collect():
        counts[signal, bin_index] = count

    tail_counts = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1]
    return {
        signal: np.log(row[0] / row[row > 0]).tolist() or [0.0]
        for signal, row in zip(SIGNALS, tail_counts)
    }


def session_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score bronze sessions for signs of scraping, fraud or broken tracking."""
    return score_sessions(dataset.bronze(spark, data_dir))
