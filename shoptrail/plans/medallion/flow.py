"""The end-to-end pipeline, from unpublished events to a validated gold table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.lakehouse import Lakehouse
from shoptrail.operators.expectations import ValidationResult
from shoptrail.operators.windows import DEFAULT_WINDOWING, Windowing
from shoptrail.plans.medallion.gold import GoldResult, refresh_gold
from shoptrail.plans.medallion.quality import check_silver
from shoptrail.schemas import EVENT_SCHEMA
from shoptrail.sources import dataset
from shoptrail.sources.topic import FolderTopic, Topic
from shoptrail.sources.workspace import new_workspace
from shoptrail.streaming.ingest import ingest
from shoptrail.streaming.publish import publish


@dataclass(frozen=True)
class FlowResult:
    """Per-layer results of an end-to-end pipeline run."""

    bronze_rows: int
    silver: ValidationResult
    gold: GoldResult

    def enforce(self) -> None:
        """Raise `DataQualityError` for the first layer that failed its checks."""
        self.silver.enforce()
        self.gold.gate.enforce()


def run_flow(
    events: DataFrame,
    topic: Topic,
    lakehouse: Lakehouse,
    windowing: Windowing = DEFAULT_WINDOWING,
) -> FlowResult:
    """Publish events, ingest the topic's backlog, validate silver, then build and validate gold."""
    spark = events.sparkSession
    publish(events, topic)
    ingest(topic.stream(spark), lakehouse, windowing=windowing)
    return FlowResult(
        bronze_rows=lakehouse.bronze.read(spark, EVENT_SCHEMA).count(),
        silver=check_silver(spark, lakehouse.silver.path),
        gold=refresh_gold(spark, lakehouse.silver.path, lakehouse.gold),
    )


def medallion_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the unpublished events through every layer, and return gold with the run's results."""
    root = new_workspace(spark, "flow")
    events = dataset.producer_events(spark, data_dir)
    result = run_flow(events, FolderTopic(f"{root}/topic"), Lakehouse.under(root))
    return result.gold.table.withColumns(
        {
            "bronze_rows": F.lit(result.bronze_rows).cast("long"),
            "silver_passed": F.lit(result.silver.passed),
            "gate_passed": F.lit(result.gold.gate.passed),
        }
    )
