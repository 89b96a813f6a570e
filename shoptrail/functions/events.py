"""Predicates and aggregates over decoded events."""

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoptrail.schemas import PURCHASE


def has(*columns: str) -> Column:
    """True where all the given columns are non-null. Empty strings count as non-null."""
    return reduce(operator.and_, (F.col(name).isNotNull() for name in columns))


def is_event_type(*event_types: str) -> Column:
    """True where ``event_type`` exactly matches one of the given types."""
    return F.col("event_type").isin(*event_types)


def count_event_type(event_type: str) -> Column:
    """Count the events of the given type."""
    return F.count_if(is_event_type(event_type))


def has_finite_price() -> Column:
    """True for a finite price. Spark orders NaN above infinity, so it fails the upper bound."""
    return (F.col("price") > -math.inf) & (F.col("price") < math.inf)


def has_positive_price() -> Column:
    """True for a positive, finite price."""
    return (F.col("price") > 0) & (F.col("price") < math.inf)


def revenue() -> Column:
    """Sum the positive, finite purchase prices, returning 0 if no event qualifies."""
    return F.sum(
        F.when(
            is_event_type(PURCHASE) & has_positive_price(), F.col("price")
        ).otherwise(0.0)
    )


def latest_value(column: str) -> Column:
    """Aggregate to the latest non-null value by event time, breaking ties by greatest value."""
    return F.max(F.when(has(column), F.struct("event_time", column)))[column]
