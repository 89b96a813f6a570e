"""Data quality suites for each layer. A missing checked column raises an error that names it."""

from pyspark.sql import DataFrame, SparkSession

from shoptrail.operators.expectations import (
    Suite,
    ValidationResult,
    evaluate,
    not_null,
    row_count_between,
    unique,
    values_between,
    values_in,
    values_match,
)
from shoptrail.schemas import (
    CATEGORIES,
    EVENT_SCHEMA,
    EVENT_FIELDS,
    EVENT_TYPES,
    GOLD_SCHEMA,
)
from shoptrail.sources import dataset
from shoptrail.sources.tables import read_silver, read_table

# Expected product id format and price range for the shop's events.
PRODUCT_ID_PATTERN = "P[1-9][0-9]{3}"
LOWEST_PRICE, HIGHEST_PRICE = 5, 500
CHECKED_SILVER_COLUMNS = ("time_window", "category", "event_count")


def build_bronze_suite() -> Suite:
    """Expect non-null columns, accepted values, prices in range and unique event ids."""
    return [
        *(not_null(f"{column}_not_null", column) for column in EVENT_FIELDS),
        values_in("event_type_known", "event_type", EVENT_TYPES),
        values_in("category_known", "category", CATEGORIES),
        values_match("product_id_form", "product_id", PRODUCT_ID_PATTERN),
        values_between("price_between", "price", LOWEST_PRICE, HIGHEST_PRICE),
        unique("event_id_unique", "event_id"),
    ]


def build_silver_suite() -> Suite:
    """Expect a non-empty table with non-null categories and windows, and no negative counts."""
    return [
        row_count_between("row_count_min", minimum=1),
        not_null("category_not_null", "category"),
        not_null("window_not_null", "time_window"),
        values_between("event_count_min", "event_count", minimum=0),
    ]


def build_gold_suite() -> Suite:
    """Expect a non-empty table with non-null categories."""
    return [
        row_count_between("not_empty", minimum=1),
        not_null("category_not_null", "category"),
    ]


def check_bronze(spark: SparkSession, path: str) -> ValidationResult:
    """Validate the committed rows of a bronze table."""
    return ValidationResult.of("bronze", _validate_bronze(spark, path))


def check_silver(spark: SparkSession, path: str) -> ValidationResult:
    """Validate the committed rows of a silver table, the same rows that gold aggregates."""
    return ValidationResult.of("silver", _validate_silver(spark, path))


def check_gold(spark: SparkSession, path: str) -> ValidationResult:
    """Validate a stored gold table without reading any other table."""
    return ValidationResult.of(
        "gold",
        evaluate(
            read_table(spark, path, GOLD_SCHEMA, GOLD_SCHEMA.names), build_gold_suite()
        ),
    )


def _validate_bronze(spark: SparkSession, path: str) -> DataFrame:
    return evaluate(
        read_table(spark, path, EVENT_SCHEMA, EVENT_FIELDS), build_bronze_suite()
    )


def _validate_silver(spark: SparkSession, path: str) -> DataFrame:
    return evaluate(
        read_silver(spark, path, CHECKED_SILVER_COLUMNS), build_silver_suite()
    )


def bronze_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per bronze expectation, with the number of rows that violate it."""
    return _validate_bronze(spark, dataset.bronze_path(data_dir))


def silver_quality_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per silver expectation, with its observed value and whether the suite passed.

    This only reports. `check_silver`, used by the ``check`` command, returns an enforceable result.
    """
    return _validate_silver(spark, dataset.silver_path(data_dir)).drop("checked_rows")
