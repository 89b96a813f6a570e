"""Tests for the on-disk output of maintenance jobs, including reruns and failures."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shoptrail.plans.maintenance import bronze, silver
from shoptrail.schemas import EVENT_SCHEMA, SILVER_SCHEMA, TOPIC_RECORD_SCHEMA
from shoptrail.sources.sinks import AppendSink
from shoptrail.sources.tables import read_table, replace_table, stream_table
from shoptrail.streaming.ingest import start_bronze
from tests.comparison import assert_matches_sql, assert_rows, to_tuples
from tests.samples import make_event, file_contents, make_df, record, window, write_file


def test_deduplication_accounts_for_every_row(spark, tmp_path):
    first = make_event("00:00", event_id="")
    null_id = make_event("00:00", event_id=None)
    rows = [
        first | {"event_time": None},
        first | {"price": None},
        first,
        null_id,
        null_id,
    ]
    deduped = bronze.deduplicate(
        make_df(spark, rows), str(tmp_path / "kept"), str(tmp_path / "aside")
    )
    assert_rows(deduped, [(*first.values(), 3)])
    assert_rows(
        spark.read.parquet(str(tmp_path / "aside")), [tuple(null_id.values())] * 2
    )


def test_merge_is_idempotent(spark, tmp_path):
    old = make_event("00:00")
    new = make_event("00:01")
    write_file(tmp_path / "old.parquet", [old, old], EVENT_SCHEMA)
    messages = [old | {"price": 1.0}, new, new | {"price": 1.0}, None]
    records = make_df(
        spark, [record(body, n) for n, body in enumerate(messages)], TOPIC_RECORD_SCHEMA
    )

    for expected in ((1, 2, 1), (0, 3, 1)):
        result = bronze.merge_new_events(records, str(tmp_path))
        assert (result.inserted, result.already_known, result.without_id) == expected
        assert_rows(
            spark.read.parquet(str(tmp_path)),
            [tuple(e.values()) for e in (old, old, new)],
        )


def test_events_merged_into_compacted_table_are_readable_and_inserted_once(
    spark, tmp_path
):
    old = make_event("00:00")
    new = make_event("00:01")
    undated = make_event(None)
    source = write_file(tmp_path / "old.parquet", [old], EVENT_SCHEMA)
    table = str(tmp_path / "compact")
    bronze.compact_by_date(spark, source, table)
    records = make_df(
        spark, [record(old, 0), record(new, 1), record(undated, 2)], TOPIC_RECORD_SCHEMA
    )
    for inserted in (2, 0):
        assert bronze.merge_new_events(records, table).inserted == inserted
        stored = read_table(spark, table, EVENT_SCHEMA)
        assert_rows(stored, [tuple(row.values()) for row in (old, new, undated)])


def test_merge_rejects_unsupported_partitioning(spark, tmp_path):
    write_file(
        tmp_path / "region=north" / "rows.parquet", [make_event("00:00")], EVENT_SCHEMA
    )
    with pytest.raises(ValueError, match="other than event_date"):
        bronze.merge_new_events(make_df(spark, [], TOPIC_RECORD_SCHEMA), str(tmp_path))


def test_failed_write_preserves_existing_table(spark, tmp_path):
    table = str(tmp_path / "table")
    versions = tmp_path / "_table.versions"
    replace_table(spark.range(3), table)
    before = file_contents(table)
    failing = F.when(F.col("id") < 90, F.col("id")).otherwise(
        F.raise_error("made-up failure")
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        replace_table(spark.range(0, 100, 1, 4).select(failing.alias("id")), table)
    assert file_contents(table) == before

    assert_rows(
        replace_table(spark.read.parquet(table).filter("id > 0"), table), [(1,), (2,)]
    )
    (previous_version,) = versions.glob("replaced-*")
    assert spark.read.parquet(str(previous_version)).count() == 3


def test_merge_and_backfill_reject_streaming_sink_table(spark, inbox, tmp_path):
    sink = AppendSink.under(str(tmp_path / "streamed"))
    inbox.send(make_event("00:00"))
    start_bronze(inbox.stream(), sink).awaitTermination()
    before = file_contents(sink.path)
    with pytest.raises(ValueError, match="belongs to a stream"):
        bronze.merge_new_events(make_df(spark, [], TOPIC_RECORD_SCHEMA), sink.path)
    with pytest.raises(ValueError, match="belongs to a stream"):
        silver.backfill(make_df(spark, []), sink.path)
    assert file_contents(sink.path) == before


def test_compaction_reports_every_date_partition(spark, data_dir):
    report = bronze.bronze_compact_by_date(spark, data_dir)
    assert all(row.data_files >= 1 for row in report.collect())
    assert_matches_sql(report.drop("data_files"), bronze.ROWS_BY_DATE_SQL, data_dir)


def test_compaction_merges_small_files_and_overwrites_target(spark, tmp_path):
    source = tmp_path / "bronze"
    target = tmp_path / "copy"
    for hour in range(10):
        write_file(
            source / f"{hour}.parquet",
            [make_event(f"0{hour}:00"), make_event(None)],
            EVENT_SCHEMA,
        )
    before = file_contents(source)
    for _ in range(2):
        report = bronze.compact_by_date(spark, str(source), str(target))
        assert_rows(report.select("stored_rows", "data_files"), [(10, 1), (10, 1)])
    assert len(list(target.glob("event_date=2026-01-01/*.parquet"))) == 1
    assert file_contents(source) == before


def test_repair_changes_only_fixable_categories(spark, tmp_path):
    cases = [
        ("P1000", "home", "home"),
        ("P1000", "books", "books"),
        ("P1000", None, "books"),
        ("P1000", " SPORTS ", "sports"),
        ("P2000", "BOOKS", "books"),
        ("P2000", None, None),
        (None, "garden", "garden"),
    ]
    rows = [
        make_event("00:00", product_id=product, category=old)
        for product, old, _ in cases
    ]
    bronze.repair_categories(make_df(spark, rows), str(tmp_path))
    expected = [row | {"category": new} for row, (_, _, new) in zip(rows, cases)]
    assert_rows(
        spark.read.parquet(str(tmp_path)), [tuple(row.values()) for row in expected]
    )


def test_backfill_matches_streaming_silver_schema(spark, tmp_path):
    silver.backfill(make_df(spark, [make_event("00:01")]), str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).schema == SILVER_SCHEMA


def test_upsert_is_idempotent_and_preserves_table_on_failure(spark, tmp_path):
    stored = [
        window("00:00", None, 7),
        window("00:00", None, 8),
        window("09:00", "home", 1),
    ]
    events = make_df(spark, [make_event("00:01", category=None), make_event("00:05")])
    first_path = str(tmp_path / "once")
    second_path = str(tmp_path / "twice")
    silver.upsert_recount(make_df(spark, stored, SILVER_SCHEMA), events, first_path)

    failing = events.withColumn(
        "price", F.raise_error("made-up failure").cast("double")
    )
    with pytest.raises(PySparkException, match="made-up failure"):
        silver.upsert_recount(spark.read.parquet(first_path), failing, second_path)

    silver.upsert_recount(spark.read.parquet(first_path), events, second_path)
    assert spark.read.parquet(second_path).schema == SILVER_SCHEMA
    expected = [window("00:00", None, 1), window("00:05", "home", 1), stored[2]]
    for path in (first_path, second_path):
        assert_rows(spark.read.parquet(path), [tuple(row.values()) for row in expected])


def test_export_contains_only_committed_rows_and_is_relocatable(spark, tmp_path):
    committed = [window("00:00", "home", 2)] * 2
    sink = AppendSink.under(str(tmp_path / "streamed"))
    source = write_file(tmp_path / "input.parquet", committed, SILVER_SCHEMA)
    sink.start(stream_table(spark, source, SILVER_SCHEMA)).awaitTermination()
    write_file(
        Path(sink.path, "part-of-a-crashed-write.parquet"), committed, SILVER_SCHEMA
    )
    before = file_contents(sink.path)

    report = silver.export_committed(spark, sink.path, str(tmp_path / "export"))
    assert to_tuples(report) == [("home", 2, 4)]
    moved = (tmp_path / "export").rename(tmp_path / "elsewhere")
    assert spark.read.parquet(str(moved)).toArrow().to_pylist() == committed
    assert file_contents(sink.path) == before
