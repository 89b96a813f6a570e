"""Distribution drift detection for bronze events.

A release that stops sending purchases, or sends prices in cents, can pass all row-level
validation. Comparing each day's value distribution with the preceding days reveals such changes.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.functions.events import has, has_positive_price
from shoptrail.functions.time import utc_date
from shoptrail.operators.joins import lookup_join
from shoptrail.sources import dataset
from shoptrail.sources.workspace import stage

PRICE_BAND_EDGES = (5, 20, 50, 100, 200, 500)


def compute_distribution_drift(events: DataFrame, baseline_days: int = 7) -> DataFrame:
    """Compute drift from a trailing baseline for each UTC date and monitored field.

    ``drift`` is the total variation distance: the share of the date's events that would have to
    change value to match the baseline distribution. ``rising_value`` is the value whose share grew
    most, with ties broken by the largest value. Null is treated as a value, and duplicates are
    counted. Dates with an empty baseline are excluded.
    """

    def baseline_sum(column: str, *keys: str) -> Column:
        date_window = Window.partitionBy(*keys).orderBy(F.unix_date("event_date"))
        return F.sum(column).over(date_window.rangeBetween(-baseline_days, -1))

    date_field_keys = ["event_date", "field_name"]
    value_counts = stage(
        events.filter(has("event_time"))
        .withColumns({"event_date": utc_date("event_time"), "price": _price_band()})
        .unpivot(
            "event_date", ["event_type", "category", "price"], "field_name", "value"
        )
        .groupBy(*date_field_keys, "value")
        .count()
    )
    daily_totals = (
        value_counts.groupBy(*date_field_keys)
        .agg(F.sum("count").alias("events"))
        .withColumn("baseline_events", baseline_sum("events", "field_name"))
        .filter(has("baseline_events"))
    )
    with_baseline = value_counts.withColumn(
        "baseline", F.zeroifnull(baseline_sum("count", "field_name", "value"))
    )
    share_change = F.col("count") / F.col("events") - F.col("baseline") / F.col(
        "baseline_events"
    )
    return (
        lookup_join(with_baseline, daily_totals, date_field_keys)
        .groupBy(*daily_totals.columns)
        .agg(
            F.sum(F.greatest(share_change, F.lit(0.0))).alias("drift"),
            F.max(F.struct(share_change, "value"))["value"].alias("rising_value"),
        )
    )


def _price_band() -> Column:
    band = F.when(~has_positive_price(), "not payable")
    for edge in PRICE_BAND_EDGES:
        band = band.when(F.col("price") <= edge, f"up to {edge}")
    return band.when(has("price"), f"above {PRICE_BAND_EDGES[-1]}")


def bronze_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily drift in event types, categories and prices against the previous week."""
    return compute_distribution_drift(dataset.bronze(spark, data_dir))
