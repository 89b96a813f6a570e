"""Registry of built-in jobs and streaming feeds, with a loader for each job's reference SQL."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from shoptrail import functions
from shoptrail.plans.analytics import (
    audience,
    estimates,
    journeys,
    products,
    sales,
    sessions,
)
from shoptrail.plans.analytics import traffic as stored_traffic
from shoptrail.plans.audits import drift, lateness
from shoptrail.plans.audits import events as event_audits
from shoptrail.plans.audits import silver as silver_audits
from shoptrail.plans.audits import topic as topic_audits
from shoptrail.plans.maintenance import bronze as bronze_upkeep
from shoptrail.plans.maintenance import erasure
from shoptrail.plans.maintenance import silver as silver_upkeep
from shoptrail.plans.medallion import flow, gold, quality, rollups, star
from shoptrail.plans.models import (
    anomalies,
    embeddings,
    forecast,
    propensity,
    recommendations,
    screening,
    segments,
)
from shoptrail.streaming import (
    carts,
    checkpoints,
    ingest,
    live,
    publish,
    quarantine,
    recovery,
    totals,
    traffic,
    visits,
)
from shoptrail.streaming.feed import Feed

# A job reads a data directory, writes its tables to a new workspace, and returns its result.
Job = Callable[[SparkSession, str], DataFrame]

JOBS_BY_THEME: dict[str, tuple[Job, ...]] = {
    "the core flow": (
        publish.publish_events,
        ingest.bronze_ingest_stream,
        ingest.silver_window_stream,
        ingest.stream_bronze_and_silver,
        gold.gold_category_summary,
        gold.gold_quality_gate,
        quality.silver_quality_suite,
        silver_audits.silver_inspect,
        flow.medallion_end_to_end,
        live.live_topic_continuous_run,
    ),
    "recovery": (
        recovery.bronze_restart_exactly_once,
        recovery.silver_restart_late_drop,
        recovery.checkpoint_reset_replay,
        recovery.bronze_schema_evolution,
        checkpoints.silver_checkpoint_windows,
        quarantine.dead_letter_quarantine,
    ),
    "audits": (
        topic_audits.topic_partition_audit,
        topic_audits.ingest_lag_profile,
        topic_audits.payload_schema_drift,
        topic_audits.topic_redelivery_delays,
        lateness.silver_open_windows,
        lateness.late_event_audit,
        lateness.watermark_delay_tradeoff,
        lateness.fast_clock_losses,
        lateness.silver_write_delays,
        quality.bronze_quality_suite,
        drift.bronze_value_drift,
        event_audits.event_id_conflicts,
        event_audits.price_outlier_events,
        event_audits.bot_user_detection,
        event_audits.human_traffic_by_category,
        silver_audits.silver_replay_inflation,
        silver_audits.silver_outage_gaps,
        silver_audits.bronze_silver_reconciliation,
    ),
    "upkeep": (
        bronze_upkeep.bronze_dedup_events,
        bronze_upkeep.bronze_merge_new_events,
        bronze_upkeep.bronze_compact_by_date,
        bronze_upkeep.category_repair_from_product,
        erasure.bronze_user_erasure,
        silver_upkeep.silver_backfill_from_bronze,
        silver_upkeep.silver_upsert_repair,
        gold.gold_from_valid_silver,
    ),
    "reports": (
        rollups.gold_hourly_history,
        rollups.silver_time_rollup,
        star.gold_star_schema,
        stored_traffic.category_traffic_anomalies,
        sessions.session_summary,
        sessions.user_visits_by_gap,
        sessions.concurrent_visits,
        sessions.landing_category_outcomes,
        sessions.event_transition_matrix,
        sessions.top_session_paths,
        sales.conversion_funnel,
        sales.abandoned_carts,
        sales.purchase_attribution,
        sales.daily_category_revenue,
        products.product_price_history,
        products.top_products_by_category,
        products.co_viewed_products,
        products.frequent_baskets,
        journeys.product_pagerank,
        journeys.product_conversion_chance,
        audience.weekly_cohort_retention,
        audience.rolling_active_users,
        audience.user_rfm_scores,
        audience.time_to_first_purchase,
        audience.identity_components,
        estimates.approx_distinct_users,
        estimates.approx_price_quantiles,
        estimates.approx_heavy_hitters,
        estimates.approx_audience_overlap,
    ),
    "feeds, run over the backlog": (
        traffic.silver_guarded_stream,
        traffic.stream_dedup_windows,
        traffic.stream_approx_visitors,
        traffic.stream_new_vs_returning,
        traffic.stream_trending_products,
        visits.stream_user_visits,
        carts.stream_cart_to_purchase,
        carts.stream_cart_contents,
        totals.stream_user_profile_upsert,
        totals.stream_quality_monitor,
        totals.gold_incremental_stream,
    ),
    "models": (
        propensity.purchase_propensity_model,
        propensity.user_return_model,
        propensity.user_absence_risk,
        recommendations.product_recommendations,
        segments.user_segments,
        forecast.category_traffic_forecast,
        forecast.category_traffic_outlook,
        embeddings.product_embeddings,
        anomalies.session_anomaly_scores,
        screening.session_verdict_model,
    ),
}
JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_THEME.values() for job in jobs
}

# Feeds that require only the topic's records and their own output directory.
TOPIC_FEED_BUILDERS: dict[str, Callable[[DataFrame, str], Feed]] = {
    "guarded-windows": traffic.guarded_window_feed,
    "deduplicated-windows": traffic.deduplicated_window_feed,
    "visitors": traffic.visitor_feed,
    "trending": traffic.trending_feed,
    "visits": visits.visit_feed,
    "cart-matches": carts.cart_match_feed,
    "carts": carts.cart_contents_feed,
    "profiles": totals.profile_feed,
    "defects": totals.defect_feed,
}


def load_reference_sql(job: Job) -> str | None:
    """Load the DuckDB reference query stored next to the job's module.

    The query reads the data directory's tables as views of the same name. Return None for jobs
    with no SQL equivalent.
    """
    sql_file = (
        resources.files(inspect.getmodule(job).__package__) / f"{job.__name__}.sql"
    )
    if not sql_file.is_file():
        return None
    sql = sql_file.read_text(encoding="utf-8")
    return with_decoded_records_cte(sql) if "decoded_records" in sql else sql


def with_decoded_records_cte(sql: str) -> str:
    """Wrap a query with the ``decoded_records`` CTE, which decodes the topic's messages."""
    cte_sql = (resources.files(functions) / "decoded_records.sql").read_text(
        encoding="utf-8"
    )
    return f"WITH decoded_records AS (\n{cte_sql})\nSELECT * FROM (\n{sql})"
