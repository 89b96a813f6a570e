"""Long-running service that streams the topic into bronze and silver and refreshes gold."""

import logging
import time
from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shoptrail.functions.time import HOUR, MINUTE
from shoptrail.lakehouse import Lakehouse
from shoptrail.operators.windows import DEFAULT_WINDOWING, Windowing
from shoptrail.plans.medallion.gold import GoldResult, refresh_gold
from shoptrail.sources import dataset
from shoptrail.sources.sinks import (
    AVAILABLE_NOW_TRIGGER,
    PROCESSING_TIME_TRIGGER,
    Trigger,
)
from shoptrail.sources.workspace import new_workspace
from shoptrail.streaming.ingest import running_writers

log = logging.getLogger(__name__)


def run_live(
    records: DataFrame,
    lakehouse: Lakehouse,
    trigger: Trigger = PROCESSING_TIME_TRIGGER,
    windowing: Windowing = DEFAULT_WINDOWING,
    gold_every: timedelta = HOUR,
    retry_delays: Sequence[timedelta] = (2 * MINUTE, 2 * MINUTE),
) -> GoldResult:
    """Ingest until the writers terminate, refreshing gold at each interval boundary and at the end.

    A failed periodic refresh is retried after each of ``retry_delays``. Neither refresh errors nor
    quality gate failures stop ingestion: topic retention is limited, whereas gold can always be
    rebuilt. Missed intervals are skipped. Returns the result of the final refresh.
    """
    refresh = partial(
        refresh_gold, records.sparkSession, lakehouse.silver.path, lakehouse.gold
    )
    with running_writers(records, lakehouse, trigger, windowing) as writers:
        while not writers.wait(
            gold_every - timedelta(seconds=time.time()) % gold_every
        ):
            for delay in (*retry_delays, None):
                if (
                    _try_refresh(refresh)
                    or delay is None
                    or writers.wait(min(delay, gold_every))
                ):
                    break
    return refresh()


def _try_refresh(refresh: Callable[[], GoldResult]) -> bool:
    """Run a refresh and log the outcome. A gate failure returns True, as a retry would not help."""
    try:
        gate = refresh().gate
    except Exception:
        log.exception("gold was not refreshed")
        return False
    log.log(logging.INFO if gate.passed else logging.WARNING, "%s", gate)
    return True


def live_topic_continuous_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the service over the topic backlog and return gold with its quality gate result."""
    lakehouse = Lakehouse.under(new_workspace(spark, "live"))
    return run_live(
        dataset.topic(data_dir).stream(spark), lakehouse, AVAILABLE_NOW_TRIGGER
    ).report()
