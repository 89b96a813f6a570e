"""Tests that per-stream config overrides do not leak into the Spark session."""

import time
from concurrent.futures import ThreadPoolExecutor

from shoptrail.session import overridden, get_unset_defaults

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def test_config_overrides_are_isolated_between_threads(spark):
    def read_with_override(value):
        with overridden(spark, {SHUFFLE_PARTITIONS_SETTING: value}):
            time.sleep(0.05)
            return spark.conf.get(SHUFFLE_PARTITIONS_SETTING)

    before = spark.conf.get(SHUFFLE_PARTITIONS_SETTING)
    values = ["1", "2", "3", "4"]
    with ThreadPoolExecutor(len(values)) as pool:
        assert list(pool.map(read_with_override, values)) == values
    assert spark.conf.get(SHUFFLE_PARTITIONS_SETTING) == before


def test_explicit_config_takes_precedence_over_default(spark):
    unset = {"spark.sql.files.maxRecordsPerFile": "1"}
    assert get_unset_defaults(spark, {SHUFFLE_PARTITIONS_SETTING: "1"} | unset) == unset
