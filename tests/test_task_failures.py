"""Tests that retrying partially completed tasks, as after executor loss, does not change results."""

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from shoptrail.functions.messages import decode_events
from shoptrail.lakehouse import Lakehouse
from shoptrail.operators.ranking import add_global_row_numbers
from shoptrail.operators.timeline import SlicedTimeline
from shoptrail.plans.maintenance.bronze import merge_new_events
from shoptrail.schemas import EVENT_SCHEMA, SILVER_SCHEMA
from shoptrail.sources import dataset
from shoptrail.sources.topic import FolderTopic
from shoptrail.streaming.ingest import ingest
from shoptrail.streaming.publish import publish
from tests.comparison import assert_rows, to_tuples


@pytest.fixture
def flaky(configure):
    """Return a transform that fails each task's first attempt after it has emitted some rows."""
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})

    def fail_once(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("made-up failure")
            yield batch

    return lambda df: df.mapInArrow(fail_once, df.schema)


def test_retried_publish_sends_each_event_exactly_once(
    spark, shop_dir, tmp_path, flaky
):
    events = dataset.producer_events(spark, shop_dir)
    topic = FolderTopic(str(tmp_path / "topic"))
    publish(flaky(events.repartition(3, "session_id")), topic)
    records = topic.read(spark)
    assert_rows(
        decode_events(records, ["event_id"]), to_tuples(events.select("event_id"))
    )
    assert (
        records.select("msg_partition", "msg_offset").distinct().count()
        == events.count()
    )


def test_ingest_output_is_unchanged_by_task_retries(
    spark, awkward_dir, tmp_path, flaky
):
    baseline, retried = (
        Lakehouse.under(str(tmp_path / name)) for name in ("calm", "troubled")
    )
    records = dataset.topic(awkward_dir).stream(spark)
    ingest(records, baseline)
    ingest(flaky(records), retried)
    assert_rows(
        retried.bronze.read(spark, EVENT_SCHEMA),
        to_tuples(baseline.bronze.read(spark, EVENT_SCHEMA)),
    )
    assert_rows(
        retried.silver.read(spark, SILVER_SCHEMA),
        to_tuples(baseline.silver.read(spark, SILVER_SCHEMA)),
    )


def test_retried_merge_inserts_each_event_exactly_once(
    spark, awkward_dir, tmp_path, flaky
):
    records = dataset.topic(awkward_dir).read(spark)
    merge_new_events(flaky(records), str(tmp_path))
    expected_ids = decode_events(records, ["event_id"]).dropna().distinct()
    assert_rows(
        spark.read.parquet(str(tmp_path)).select("event_id"), to_tuples(expected_ids)
    )


def test_global_row_numbers_are_stable_across_task_retries(spark, flaky):
    numbered_df = add_global_row_numbers(
        flaky(spark.range(0, 1000, 1, 4)), [F.desc("id")]
    )
    assert_rows(numbered_df, [(value, 1000 - value) for value in range(1000)])


def test_tied_rows_are_preserved_with_nondeterministic_input_order(spark, configure):
    configure({"spark.sql.exchange.reuse": "false"})

    def permute_rows(batches):
        for batch in batches:
            yield batch.take(np.random.default_rng().permutation(batch.num_rows))

    df = spark.range(0, 200, 1, 1).withColumn("tick", F.col("id") % 10)
    timeline = SlicedTimeline([], ["tick"], F.col("tick"))
    result_df = timeline.with_neighbours(df.mapInArrow(permute_rows, df.schema), "tick")
    assert_rows(result_df.select("id"), zip(range(200)))
