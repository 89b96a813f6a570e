"""The gold table: total events per category, summed from silver and checked by a quality gate."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.operators.expectations import ValidationResult, failed_rules, evaluate
from shoptrail.plans.medallion.quality import (
    CHECKED_SILVER_COLUMNS,
    build_gold_suite,
    build_silver_suite,
)
from shoptrail.schemas import GOLD_SCHEMA, SILVER_SCHEMA
from shoptrail.sources import dataset
from shoptrail.sources.files import require_disjoint_paths
from shoptrail.sources.tables import read_silver, read_table, replace_table
from shoptrail.sources.workspace import new_workspace, stage

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GoldResult:
    """A stored gold table and its quality gate result."""

    table: DataFrame
    gate: ValidationResult

    @property
    def rows_written(self) -> int:
        return self.gate.checked_rows

    def report(self) -> DataFrame:
        """Return the stored rows with the quality gate result in ``gate_passed``."""
        return self.table.withColumn("gate_passed", F.lit(self.gate.passed))


def aggregate_category_totals(silver: DataFrame) -> DataFrame:
    """Sum all silver rows by category. A null category is kept for the quality gate to report."""
    return silver.groupBy("category").agg(F.sum("event_count").alias("total_events"))


def write_gold(totals: DataFrame, gold_path: str) -> GoldResult:
    """Overwrite the gold table, then validate it. A failed check does not roll back the write."""
    gold = replace_table(totals, gold_path)
    result = GoldResult(
        gold, ValidationResult.of("gold", evaluate(gold, build_gold_suite()))
    )
    log.info("wrote %d gold rows to %s", result.rows_written, gold_path)
    return result


def refresh_gold(spark: SparkSession, silver_path: str, gold_path: str) -> GoldResult:
    """Rebuild gold from the committed silver rows and validate it. This is the hourly job.

    If silver is missing a grouping or aggregation column, gold is left unchanged.
    """
    require_disjoint_paths(spark, silver_path, gold_path)
    silver = read_table(
        spark, silver_path, SILVER_SCHEMA, needed=("category", "event_count")
    )
    return write_gold(aggregate_category_totals(silver), gold_path)


def refresh_gold_from_valid_rows(
    silver: DataFrame, gold_path: str, quarantine_path: str
) -> tuple[GoldResult, DataFrame]:
    """Quarantine invalid silver rows with all their failed rules, and sum valid rows into gold.

    Also returns the counts of valid rows, rejected rows and valid events per category.
    """
    validated = silver.withColumn("reasons", failed_rules(build_silver_suite()))
    is_valid = F.size("reasons") == 0
    replace_table(validated.filter(~is_valid), quarantine_path)
    category_stats = stage(
        validated.groupBy("category").agg(
            F.count_if(is_valid).alias("kept_rows"),
            F.count_if(~is_valid).alias("rejected_rows"),
            F.sum(F.when(is_valid, F.col("event_count"))).alias("total_events"),
        )
    )
    return (
        write_gold(
            category_stats.filter(F.col("kept_rows") > 0).select(*GOLD_SCHEMA.names),
            gold_path,
        ),
        category_stats,
    )


def gold_category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from silver, and return the stored rows with the quality gate result."""
    return refresh_gold(
        spark, dataset.silver_path(data_dir), new_workspace(spark, "gold")
    ).report()


def gold_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write gold, and return the observed values of both quality checks on the stored table.

    This only reports. `check_gold`, used by the ``check`` command, returns an enforceable result.
    """
    totals = aggregate_category_totals(dataset.silver(spark, data_dir))
    report = evaluate(
        replace_table(totals, new_workspace(spark, "gold")), build_gold_suite()
    )
    return report.drop("checked_rows").withColumnRenamed("suite_passed", "gate_passed")


def gold_from_valid_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold from valid silver rows only, and return valid and rejected counts per category."""
    root = new_workspace(spark, "valid-gold")
    silver = read_silver(spark, dataset.silver_path(data_dir), CHECKED_SILVER_COLUMNS)
    result, category_stats = refresh_gold_from_valid_rows(
        silver, f"{root}/gold", f"{root}/quarantine"
    )
    log.info("%s", result.gate)
    return category_stats
