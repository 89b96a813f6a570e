"""CLI command handlers. Each handler's docstring is used as its help text."""

from argparse import Namespace
from dataclasses import replace

from pyspark.sql import SparkSession

from shoptrail.catalog import JOBS, TOPIC_FEED_BUILDERS
from shoptrail.functions.time import to_interval_string
from shoptrail.lakehouse import Lakehouse
from shoptrail.operators.expectations import ValidationResult
from shoptrail.operators.windows import Windowing
from shoptrail.plans.audits.silver import PREVIEW_ROWS
from shoptrail.plans.maintenance import bronze as bronze_upkeep
from shoptrail.plans.maintenance import silver as silver_upkeep
from shoptrail.plans.maintenance.erasure import erase_dormant_users
from shoptrail.plans.medallion.flow import run_flow
from shoptrail.plans.medallion.gold import refresh_gold, refresh_gold_from_valid_rows
from shoptrail.plans.medallion.quality import (
    CHECKED_SILVER_COLUMNS,
    check_bronze,
    check_gold,
    check_silver,
)
from shoptrail.plans.medallion.star import StarSchema
from shoptrail.plans.models.embeddings import find_similar_products
from shoptrail.schemas import EVENT_SCHEMA
from shoptrail.sources.files import require_disjoint_paths
from shoptrail.sources.sinks import AVAILABLE_NOW_TRIGGER, AppendSink, Trigger
from shoptrail.sources.tables import (
    create_table,
    read_silver,
    read_table,
    replace_table,
    stream_silver,
    versions_folder,
)
from shoptrail.sources.topic import FolderTopic, KafkaTopic, Topic
from shoptrail.streaming.checkpoints import read_pending_windows
from shoptrail.streaming.feed import Feed
from shoptrail.streaming.ingest import ingest, start_bronze
from shoptrail.streaming.live import run_live
from shoptrail.streaming.publish import publish as publish_to
from shoptrail.streaming.quarantine import ingest_with_quarantine
from shoptrail.streaming.rescue import build_silver_recovery_feed, is_state_readable
from shoptrail.streaming.totals import gold_feed
from shoptrail.streaming.traffic import build_segment_feed
from shoptrail.streaming.writers import WriterGroup

CHECKS = {"bronze": check_bronze, "silver": check_silver, "gold": check_gold}


def publish(spark: SparkSession, args: Namespace) -> None:
    """Publish a Parquet table of events to the topic."""
    publish_to(spark.read.parquet(args.events), _build_topic(args))


def stream(spark: SparkSession, args: Namespace) -> None:
    """Stream the topic into bronze and silver until stopped, optionally refreshing gold."""
    ingest_args = (
        _build_topic(args).stream(spark),
        _build_lakehouse(args),
        _build_trigger(args),
        _build_windowing(args),
    )
    if args.gold_every is None:
        ingest(*ingest_args)
    else:
        _enforce_check_results(run_live(*ingest_args, args.gold_every).gate)


def recover(spark: SparkSession, args: Namespace) -> None:
    """Resume after silver's state is lost: ingest bronze and stream a new silver table from it."""
    lakehouse = _build_lakehouse(args)
    if is_state_readable(spark, lakehouse.silver.checkpoint):
        raise SystemExit("silver's state is intact; go on with the stream command")
    silver_feed = build_silver_recovery_feed(
        spark, lakehouse, args.output, _build_windowing(args)
    )
    silver_feed.run()
    records = _build_topic(args).stream(spark)
    trigger = _build_trigger(args)
    with WriterGroup() as writers:
        writers.add(
            start_bronze(records, lakehouse.bronze, trigger, lakehouse.added_columns)
        )
        if args.drain:
            writers.wait()
        writers.add(silver_feed.start(trigger))
        writers.wait()


def gold(spark: SparkSession, args: Namespace) -> None:
    """Rebuild gold by aggregating silver, then enforce its data quality checks."""
    if args.quarantine is None:
        result = refresh_gold(spark, args.silver, args.gold)
    else:
        require_disjoint_paths(spark, args.silver, args.gold, args.quarantine)
        silver_df = read_silver(spark, args.silver, CHECKED_SILVER_COLUMNS)
        result, _ = refresh_gold_from_valid_rows(silver_df, args.gold, args.quarantine)
    _enforce_check_results(result.gate)


def check(spark: SparkSession, args: Namespace) -> None:
    """Validate a stored table against the expectations of its layer."""
    _enforce_check_results(CHECKS[args.layer](spark, args.table))


def inspect(spark: SparkSession, args: Namespace) -> None:
    """Print a silver table's row count and a preview of its rows."""
    silver_df = read_silver(spark, args.silver)
    print(f"{silver_df.count()} rows")
    silver_df.show(PREVIEW_ROWS, truncate=False)


def open_windows(spark: SparkSession, args: Namespace) -> None:
    """Print the oldest open windows in the silver query's checkpointed state."""
    pending_df = read_pending_windows(spark, args.checkpoint)
    print(f"{pending_df.count()} open windows")
    pending_df.orderBy("window_start", "category").show(PREVIEW_ROWS, truncate=False)


def flow(spark: SparkSession, args: Namespace) -> None:
    """Run a Parquet table of events through the topic, bronze, silver, gold and quality checks."""
    events_df = spark.read.parquet(args.events)
    result = run_flow(
        events_df, _build_topic(args), _build_lakehouse(args), _build_windowing(args)
    )
    _enforce_check_results(result.silver, result.gold.gate)


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Stream parseable events to one table and the rest, with raw bytes, to a dead-letter table."""
    accepted_sink = AppendSink.under(args.accepted)
    rejected_sink = AppendSink.under(args.rejected)
    ingest_with_quarantine(
        _build_topic(args).stream(spark),
        accepted_sink,
        rejected_sink,
        _build_trigger(args),
    )


def follow(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the selected feed's table from the topic."""
    _run_feed(
        TOPIC_FEED_BUILDERS[args.feed](_build_topic(args).stream(spark), args.output),
        args,
    )


def follow_segments(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update traffic by user segment (new users, browsers, buyers) from the topic."""
    history_df = read_table(spark, args.bronze, EVENT_SCHEMA)
    _run_feed(
        build_segment_feed(_build_topic(args).stream(spark), args.output, history_df),
        args,
    )


def follow_gold(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update category totals from rows appended to silver."""
    _run_feed(gold_feed(stream_silver(spark, args.silver), args.output), args)


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge new events from the topic into a batch copy of bronze (insert-only)."""
    bronze_upkeep.merge_new_events(_build_topic(args).read(spark), args.bronze)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a compacted copy of bronze, partitioned by event date."""
    bronze_upkeep.compact_by_date(spark, args.bronze, args.copy)


def deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a bronze copy deduplicated by event id, and a quarantine table for missing ids."""
    require_disjoint_paths(spark, args.bronze, args.copy, args.quarantine)
    bronze_upkeep.deduplicate(
        read_table(spark, args.bronze, EVENT_SCHEMA), args.copy, args.quarantine
    )


def repair_categories(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a copy of bronze, correcting missing and misspelled categories."""
    require_disjoint_paths(spark, args.bronze, args.copy)
    repairs_df = bronze_upkeep.repair_categories(
        read_table(spark, args.bronze, EVENT_SCHEMA), args.copy
    )
    repairs_df.groupBy("method").count().show()


def erase(spark: SparkSession, args: Namespace) -> None:
    """Erase the ids of users inactive since a cutoff from a batch copy of bronze."""
    result = erase_dormant_users(spark, args.bronze, args.cutoff)
    print(f"erased {result.users} users in {result.rows} rows")
    print(f"to make that final, expire {versions_folder(spark, args.bronze).uri}")


def load_star(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load new events into a star schema and validate its keys."""
    star_schema = StarSchema(spark, args.star)
    star_schema.load(read_table(spark, args.bronze, EVENT_SCHEMA))
    star_schema.check()


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a batch silver table with aggregates recomputed from bronze."""
    require_disjoint_paths(spark, args.bronze, args.silver)
    bronze_df = read_table(spark, args.bronze, EVENT_SCHEMA)
    silver_upkeep.backfill(bronze_df, args.silver, _build_windowing(args))


def patch_silver(spark: SparkSession, args: Namespace) -> None:
    """Write a new copy of silver, upserting the windows recomputed from bronze."""
    for source_path in (args.bronze, args.silver):
        require_disjoint_paths(spark, source_path, args.copy)
    silver_df = read_silver(spark, args.silver)
    bronze_df = read_table(spark, args.bronze, EVENT_SCHEMA)
    silver_upkeep.upsert_recount(
        silver_df, bronze_df, args.copy, _build_windowing(args)
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Export the committed rows of a streaming silver table to a relocatable directory."""
    silver_upkeep.export_committed(spark, args.silver, args.copy)


def similar(spark: SparkSession, args: Namespace) -> None:
    """Print a product's nearest neighbors, using the saved output of product_embeddings."""
    find_similar_products(spark.read.parquet(args.vectors), args.product).show(
        truncate=False
    )


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in job on a lakehouse or data directory, and print or save its result."""
    result_df = JOBS[args.job](spark, args.data_dir)
    if args.output is None:
        result_df.show(truncate=False)
    else:
        create_table(result_df, args.output)


def _run_feed(feed: Feed, args: Namespace) -> None:
    if args.copy is not None:
        require_disjoint_paths(feed.rows.sparkSession, args.output, args.copy)
    result_df = feed.run(_build_trigger(args))
    if args.copy is not None:
        replace_table(result_df, args.copy)


def _enforce_check_results(*results: ValidationResult) -> None:
    for result in results:
        result.enforce()
        print(result)


def _build_topic(args: Namespace) -> Topic:
    if args.broker is not None:
        if args.files_per_batch is not None:
            raise SystemExit(
                "pace a broker with --kafka-option maxOffsetsPerTrigger=NUMBER"
            )
        options = dict(args.kafka_option)
        return KafkaTopic(
            args.broker, args.topic, args.starting_offsets or "earliest", options
        )
    if args.starting_offsets or args.kafka_option:
        raise SystemExit("--starting-offsets and --kafka-option need a --broker")
    return FolderTopic(args.topic, files_per_batch=args.files_per_batch)


def _build_trigger(args: Namespace) -> Trigger:
    return (
        AVAILABLE_NOW_TRIGGER
        if args.drain
        else {"processingTime": to_interval_string(args.batch_every)}
    )


def _build_lakehouse(args: Namespace) -> Lakehouse:
    lakehouse = Lakehouse.under(args.lakehouse, args.checkpoints)
    return replace(lakehouse, added_columns=tuple(args.add_column))


def _build_windowing(args: Namespace) -> Windowing:
    return Windowing(args.window, args.delay)
