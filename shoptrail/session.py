"""SparkSession setup for the CLI, and per-stream configuration overrides."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

Settings = Mapping[str, str]

# Applied only when not already set by spark-submit or the cluster.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike INT96, microsecond timestamps carry statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # State that grows with the number of users does not fit on the executors' heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Prevents a thread from saving another thread's override as the value to restore.
_OVERRIDE_LOCK = threading.RLock()


@contextmanager
def open_session(
    app_name: str, settings: Settings | None = None
) -> Iterator[SparkSession]:
    """Yield the active session, or create one that is stopped when the context exits.

    The master comes from spark-submit.
    """
    active_session = SparkSession.getActiveSession()
    if active_session is not None:
        yield active_session
        return
    builder = SparkSession.builder.appName(app_name).config(map=dict(settings or {}))
    with builder.getOrCreate() as spark:
        _apply_settings(spark, get_unset_defaults(spark, SQL_DEFAULTS))
        yield spark


def get_unset_defaults(spark: SparkSession, defaults: Settings) -> dict[str, str]:
    """Return the defaults whose keys are not set in the session."""
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }


@contextmanager
def overridden(spark: SparkSession, settings: Settings) -> Iterator[None]:
    """Temporarily override session settings. Streams started in the context keep the overrides."""
    with _OVERRIDE_LOCK:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            _apply_settings(spark, settings)
            yield
        finally:
            _apply_settings(spark, original_settings)


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for name, value in settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
