"""Tests for model output rows, holdout accuracy, and data leakage."""

import math
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoptrail.functions.events import is_event_type
from shoptrail.functions.offers import best_unmet
from shoptrail.functions.time import DAY, HOUR, MINUTE, SECOND, WEEK
from shoptrail.plans.analytics.journeys import adjacent_products
from shoptrail.plans.models import (
    anomalies,
    embeddings,
    forecast,
    propensity,
    recommendations,
    screening,
    segments,
)
from shoptrail.plans.models.holdout import compute_cutoff_time
from shoptrail.plans.models.recommendations import product_recommendations, recommend
from shoptrail.schemas import CATEGORIES, REVIEW_SCHEMA, SILVER_SCHEMA
from shoptrail.sources import dataset
from shoptrail.sources.workspace import ScratchSpace
from tests.comparison import assert_rows, to_tuples, run_sql
from tests.samples import at, make_event, make_df, window


def assert_min_auc(predictions, label_col, min_auc):
    scores = np.array(predictions["score"].to_pylist())
    labels = np.array(predictions[label_col].to_pylist(), dtype=bool)
    assert np.all((scores >= 0) & (scores <= 1))
    if min(labels.sum(), (~labels).sum()) >= 50:
        pairwise_signs = np.sign(scores[labels][:, None] - scores[~labels])
        assert (pairwise_signs.mean() + 1) / 2 >= min_auc


def with_changed_last_week(events, **overrides):
    is_holdout = F.col("event_time") > compute_cutoff_time(events, WEEK)
    return events.withColumns(
        {
            name: F.when(is_holdout, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )


@pytest.fixture(scope="module")
def complete_events(spark, shop_dir):
    return dataset.bronze(spark, shop_dir).dropna()


def test_purchase_propensity(spark, data_dir):
    sql = """
        WITH used AS (
            SELECT DISTINCT * FROM bronze_events
            WHERE session_id IS NOT NULL AND event_time IS NOT NULL
        )
        SELECT session_id, list(event_time ORDER BY event_time)[3] AS decided_at,
            (max(event_time) FILTER (event_type = 'purchase') > decided_at) IS TRUE
        FROM used
        GROUP BY session_id
        HAVING count(*) >= 3
            AND min(event_time) > (SELECT max(event_time) - INTERVAL 7 DAY FROM used)
    """
    predictions = propensity.purchase_propensity_model(spark, data_dir).toArrow()
    assert_rows(predictions.drop(["score"]), to_tuples(run_sql(sql, data_dir)))
    assert_min_auc(predictions, "purchased", 0.6)


def test_future_purchases_change_labels_but_not_propensity_scores(complete_events):
    future_purchases = complete_events.withColumns(
        {
            "event_time": compute_cutoff_time(complete_events, 0 * WEEK),
            "event_type": F.lit("purchase"),
        }
    )
    before = propensity.predict_purchases(complete_events).predictions
    after = propensity.predict_purchases(
        complete_events.union(future_purchases)
    ).predictions
    joined_rows = before.join(after, ["session_id", "decided_at"]).collect()
    assert len(joined_rows) == before.count() > 100
    assert all(row[4] and row[3] == pytest.approx(row[5]) for row in joined_rows)


def test_user_return_model(spark, data_dir):
    sql = """
        SELECT user_id, max(event_time) FILTER (event_time <= cutoff) AS last_seen,
            bool_or(event_time > cutoff)
        FROM (
            SELECT *, max(event_time) OVER () - INTERVAL 7 DAY AS cutoff
            FROM bronze_events WHERE user_id IS NOT NULL
        )
        GROUP BY user_id
        HAVING last_seen IS NOT NULL
    """
    predictions = propensity.user_return_model(spark, data_dir).toArrow()
    assert_rows(predictions.drop(["score"]), to_tuples(run_sql(sql, data_dir)))
    assert_min_auc(predictions, "returned", 0.75)


def test_holdout_week_does_not_leak_into_return_scores(complete_events):
    before = propensity.predict_returns(complete_events)
    after = propensity.predict_returns(
        with_changed_last_week(complete_events, user_id="stranger")
    )
    assert before.quality["area_under_roc"] > 0.75 and after.quality["positives"] == 0
    assert_rows(
        after.predictions.drop("returned"),
        to_tuples(before.predictions.drop("returned")),
    )


def test_every_user_with_event_time_gets_churn_risk(spark, data_dir):
    sql = """
        SELECT user_id, max(event_time) FROM bronze_events
        WHERE user_id IS NOT NULL AND event_time IS NOT NULL
        GROUP BY user_id
    """
    risks = propensity.user_absence_risk(spark, data_dir).toArrow()
    assert_rows(risks.drop(["risk"]), to_tuples(run_sql(sql, data_dir)))
    assert all(0 <= risk <= 1 for risk in risks["risk"].to_pylist())


def test_churn_risk_predicts_inactivity_in_holdout_week(complete_events):
    is_train = F.col("event_time") <= compute_cutoff_time(complete_events, WEEK)
    labels = complete_events.groupBy("user_id").agg(
        F.bool_and(is_train).alias("stayed_away")
    )
    risks = propensity.predict_churn(complete_events.where(is_train))
    assert_min_auc(
        risks.withColumnRenamed("risk", "score").join(labels, "user_id").toArrow(),
        "stayed_away",
        0.75,
    )


def test_churn_risk_is_robust_to_future_timestamp_outlier(spark, complete_events):
    outlier_df = make_df(spark, [make_event(at("00:00") + 30 * WEEK, user_id="ahead")])
    before, after = (
        dict(to_tuples(propensity.predict_churn(events).select("user_id", "risk")))
        for events in (complete_events, complete_events.union(outlier_df))
    )
    assert 0 < after.pop("ahead") < 1 and np.std(list(after.values())) > 0.1
    assert after == pytest.approx(before, abs=0.05)


def test_logs_when_model_cannot_be_fitted(spark, caplog):
    propensity.predict_churn(
        make_df(spark, [make_event("00:00")]), as_of=at("00:00") + 9 * WEEK
    )
    assert "no model fitted: 0 of 1" in caplog.text


def get_interacted_products(data_dir):
    """Return the products each user interacted with before and during the holdout week."""
    sql = """
        SELECT user_id, product_id, event_time > max(event_time) OVER () - INTERVAL 7 DAY
        FROM bronze_events
        WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_time IS NOT NULL
    """
    history = defaultdict(set)
    holdout = defaultdict(set)
    for user, product, is_holdout in to_tuples(run_sql(sql, data_dir)):
        (holdout if is_holdout else history)[user].add(product)
    return history, holdout


def test_recommends_up_to_ten_unseen_products_per_user(spark, data_dir):
    history, _ = get_interacted_products(data_dir)
    catalog = set().union(*history.values())
    recs_by_user = defaultdict(list)
    for user, *rec in sorted(to_tuples(product_recommendations(spark, data_dir))):
        recs_by_user[user].append(rec)

    assert set(recs_by_user) == {
        user for user, seen in history.items() if seen != catalog
    }
    for user, rows in recs_by_user.items():
        ranks, products, scores = zip(*rows)
        unseen = catalog - history[user]
        assert ranks == tuple(range(1, min(10, len(unseen)) + 1))
        assert len(set(products) & unseen) == len(products)
        assert list(scores) == sorted(scores, reverse=True)


def test_recommendations_beat_popularity_baseline_and_report_hits(
    spark, shop_dir, tmp_path
):
    history, holdout = get_interacted_products(shop_dir)
    user_counts = Counter(product for seen in history.values() for product in seen)
    by_popularity = sorted(
        user_counts, key=lambda product: (-user_counts[product], product)
    )
    popularity_hits = sum(
        not holdout[user].isdisjoint(
            [item for item in by_popularity if item not in seen][:10]
        )
        for user, seen in history.items()
    )
    result = recommend(dataset.bronze(spark, shop_dir), str(tmp_path))
    hits = {
        user
        for user, _, product, _ in to_tuples(result.predictions)
        if product in holdout[user]
    }
    assert result.quality == {"hits": len(hits), "popularity_hits": popularity_hits}
    assert len(hits) > 1.2 * popularity_hits


@pytest.mark.parametrize("block_bytes", [recommendations.BLOCK_BYTES, 90_000])
def test_recommendation_scores_match_dense_reference(
    complete_events, tmp_path, monkeypatch, block_bytes
):
    monkeypatch.setattr(recommendations, "BLOCK_BYTES", block_bytes)
    interactions = to_tuples(complete_events.select("user_id", "product_id").distinct())
    users, products = (sorted(set(ids)) for ids in zip(*interactions))
    seen = np.zeros((len(users), len(products)))
    transitions = np.zeros((len(products),) * 2)
    for user, product in interactions:
        seen[users.index(user), products.index(product)] = 1
    for source, target, count in to_tuples(
        adjacent_products(complete_events.where(is_event_type("view")))
    ):
        transitions[products.index(source), products.index(target)] = count
    affinity = (transitions - 0.75).clip(0) / (
        transitions.sum(axis=1, keepdims=True) + 5
    )
    scores = np.where(seen, -1, seen.sum(axis=0) / seen.sum() + 0.1 * seen @ affinity)

    predictions = recommend(
        complete_events, str(tmp_path), held_out=0 * WEEK
    ).predictions
    actual = [score for *_, score in sorted(to_tuples(predictions))]
    assert actual == pytest.approx(np.sort(scores)[:, :-11:-1].ravel().tolist())


def test_recommend_collects_only_aggregates_to_driver(
    complete_events, tmp_path, monkeypatch
):
    row_counts = []

    def track_row_counts(collect):
        def wrapper(df):
            collected = collect(df)
            row_counts.append(len(collected))
            return collected

        return wrapper

    df_class = type(complete_events)
    for name in ("collect", "toArrow", "toPandas"):
        monkeypatch.setattr(df_class, name, track_row_counts(getattr(df_class, name)))
    assert recommend(complete_events, str(tmp_path)).predictions.count() > 0
    assert max(row_counts) == 1


def test_scoring_memory_does_not_grow_with_user_count():
    scalar_fields = {
        "user_id": "string",
        "product_id": "string",
        "popularity": "double",
    }
    list_fields = {"targets": pa.list_(pa.int32()), "weights": pa.list_(pa.float64())}
    schema = pa.schema(scalar_fields | list_fields)

    def generate_batches(num_users):
        catalog = [{"product_id": f"P{n:02}", "popularity": 0.05} for n in range(20)]
        edge = {"product_id": "P19", "targets": [18], "weights": [0.1]}
        yield pa.RecordBatch.from_pylist([*catalog, edge], schema)
        for start in range(0, num_users, 100):
            interactions = [
                {"user_id": f"u{start + n:05}", "product_id": "P19"} for n in range(100)
            ]
            yield pa.RecordBatch.from_pylist(interactions, schema)

    def measure_peak_bytes(num_users):
        baseline_bytes = pa.total_allocated_bytes()
        memory_samples = []
        row_count = 0
        tracemalloc.start()
        try:
            for batch in best_unmet(10, generate_batches(num_users)):
                memory_samples.append(
                    tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes()
                )
                row_count += batch.num_rows
        finally:
            tracemalloc.stop()
        assert row_count == 11 * num_users
        return max(memory_samples) - baseline_bytes

    assert 1.2 * measure_peak_bytes(2_000) > measure_peak_bytes(20_000)


def test_affinity_edges_are_sent_to_scoring_tasks_without_ids(spark, monkeypatch):
    bytes_received = spark.sparkContext.accumulator(0)

    def score_and_count_bytes(top_k, batch_iter):
        batches = list(batch_iter)
        bytes_received.add(sum(batch.nbytes for batch in batches))
        return best_unmet(top_k, iter(batches))

    monkeypatch.setattr("shoptrail.functions.offers.best_unmet", score_and_count_bytes)
    products = spark.range(200).select(
        F.format_string("P%035d", "id").alias("product_id")
    )
    interactions = products.withColumns(
        {"user_id": F.col("product_id"), "met": F.lit(True)}
    )
    edges = products.crossJoin(products.toDF("neighbour")).withColumn(
        "affinity", F.lit(0.005)
    )
    with ScratchSpace() as scratch:
        assert (
            recommendations.score_candidates(interactions, edges, 10, scratch).count()
            == 2_000
        )
    assert (
        0 < bytes_received.value / spark.sparkContext.defaultParallelism < 16 * 200**2
    )


def test_recommendations_are_independent_of_block_bucket_and_batch_size(
    spark, tmp_path, monkeypatch, configure
):
    products = [
        "",
        "P1",
        "p1",
        " P1",
        "P2",
        "\u00e9",
        "e\u0301",
        "\uff30",
        "\U0001f6d2",
    ]
    paths = {f"u{n}": products[n :: n + 1] for n in range(len(products))} | {
        "": products[:2]
    }
    views = [
        make_event(
            at("00:00") + step * MINUTE,
            user_id=user,
            session_id=f"s{user}",
            product_id=product,
        )
        for user, path in paths.items()
        for step, product in enumerate(path)
    ]

    def run_recommender(name):
        return recommend(
            make_df(spark, views), str(tmp_path / name), 3, 0 * WEEK
        ).predictions

    expected = sorted(to_tuples(run_recommender("whole")))
    assert len(expected) == 3 * (len(paths) - 1)
    monkeypatch.setattr(recommendations, "BLOCK_BYTES", 100)
    monkeypatch.setattr(recommendations, "BUCKET_ROWS", 5)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    assert sorted(to_tuples(run_recommender("pieces"))) == expected


def test_holdout_week_does_not_leak_into_recommendations(complete_events, tmp_path):
    modified_df = with_changed_last_week(complete_events, product_id="P0")
    before = recommend(complete_events, str(tmp_path / "before")).predictions
    assert_rows(
        recommend(modified_df, str(tmp_path / "after")).predictions, to_tuples(before)
    )


def test_user_segments(spark, data_dir):
    sql = """
        SELECT user_id, count(DISTINCT session_id), count(*) FILTER (event_type = 'view'),
            count(*) FILTER (event_type = 'cart'), count(*) FILTER (event_type = 'purchase')
        FROM (SELECT DISTINCT * FROM bronze_events WHERE user_id IS NOT NULL)
        GROUP BY user_id
    """
    users = segments.user_segments(spark, data_dir).toArrow()
    assert_rows(users.drop(["segment"]), to_tuples(run_sql(sql, data_dir)))
    if users.num_rows == 0:
        return

    features = np.log1p([row[1:5] for row in to_tuples(users)])
    labels = users["segment"].to_numpy()
    assert set(labels) == set(range(5))
    assert len({row[1:] for row in to_tuples(users)}) == len(
        np.unique(features, axis=0)
    )
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(5)]
    )
    nearest = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == labels).mean() >= 0.9
    total_sum_of_squares = ((features - features.mean(axis=0)) ** 2).sum()
    assert ((features - centroids[labels]) ** 2).sum() <= 0.35 * total_sum_of_squares


@pytest.mark.parametrize("points", [2, 5, 6])
def test_segment_count_is_capped_by_distinct_feature_vectors(spark, points):
    rows = [
        make_event("00:00", user_id=f"u{user}")
        for user in range(points)
        for _ in range(user + 1)
    ]
    segment_ids = {
        row.segment for row in segments.segment_users(make_df(spark, rows)).collect()
    }
    assert segment_ids == set(range(min(points, 5)))


def test_traffic_forecast(spark, data_dir):
    sql = f"""
        SELECT category, date_trunc('hour', time_window.start_time), sum(event_count)::BIGINT
        FROM silver_windows
        WHERE category IN {CATEGORIES} AND event_count >= 0 AND time_window.start_time IS NOT NULL
        GROUP BY ALL
    """
    totals = Counter({row[:2]: row[2] for row in to_tuples(run_sql(sql, data_dir))})
    backtest = forecast.category_traffic_forecast(spark, data_dir).toArrow()
    if not totals:
        assert backtest.num_rows == 0
        return

    last_hour = max(hour for _, hour in totals)
    keys = [
        (category, last_hour - lag * HOUR)
        for category in CATEGORIES
        for lag in range(168)
    ]
    assert_rows(backtest.drop(["predicted"]), [(*key, totals[key]) for key in keys])
    actual = backtest["actual"].to_numpy()
    predicted = backtest["predicted"].to_numpy()
    assert np.all(np.isfinite(predicted) & (predicted >= 0))
    if actual.sum() >= 1000:
        seasonal_naive = [
            totals[category, hour - WEEK] for category, hour, *_ in to_tuples(backtest)
        ]
        assert predicted.sum() == pytest.approx(actual.sum(), rel=0.3)
        assert (
            np.abs(predicted - actual).mean() < np.abs(seasonal_naive - actual).mean()
        )


def test_holdout_week_does_not_leak_into_forecast(spark, shop_dir):
    silver = dataset.silver(spark, shop_dir)
    before = forecast.backtest_last_week(silver).predictions
    is_holdout = (
        F.col("time_window.start_time") >= before.select(F.min("hour_start")).scalar()
    )
    factor = F.when(is_holdout, 9).otherwise(1)
    modified_df = silver.withColumn("event_count", F.col("event_count") * factor)
    after = forecast.backtest_last_week(modified_df).predictions
    assert_rows(after.drop("actual"), to_tuples(before.drop("actual")))


def test_forecast_falls_back_to_older_history_after_five_week_gap(spark):
    counts = {0: 1, 6: 100, 7: 100, 8: 900, 400: 100}
    rows = [
        window(at("23:00") - weeks * WEEK, "home", count)
        for weeks, count in counts.items()
    ]
    backtest = forecast.backtest_last_week(
        make_df(spark, rows, SILVER_SCHEMA)
    ).predictions
    # Weekdays with no traffic history fall back to the level of the only weekday that has any.
    expected = [
        ("home", at("23:00") - days * DAY, int(days == 0), 100.0) for days in range(7)
    ]
    assert_rows(backtest.where(F.col("predicted") > 0), expected)


def test_outlook_covers_week_after_latest_silver_window(spark, data_dir):
    sql = f"""
        SELECT name, last_hour + to_hours(ahead)
        FROM (
            SELECT date_trunc('hour', max(time_window.start_time)) AS last_hour
            FROM silver_windows WHERE category IN {CATEGORIES} AND event_count >= 0
        ), unnest({list(CATEGORIES)}) AS categories(name), range(1, 169) AS hours(ahead)
        WHERE last_hour IS NOT NULL
    """
    outlook = forecast.category_traffic_outlook(spark, data_dir)
    assert_rows(outlook.drop("predicted"), to_tuples(run_sql(sql, data_dir)))


def test_outlook_from_previous_week_matches_backtest(spark, shop_dir):
    silver = dataset.silver(spark, shop_dir)
    backtest = forecast.backtest_last_week(silver).predictions
    is_train = (
        F.col("time_window.start_time") < backtest.select(F.min("hour_start")).scalar()
    )
    assert_rows(
        forecast.forecast_next_week(silver.where(is_train)),
        to_tuples(backtest.drop("actual")),
    )


def test_every_product_has_unit_norm_embedding(spark, data_dir):
    sql = "SELECT DISTINCT product_id FROM bronze_events WHERE product_id IS NOT NULL"
    rows = embeddings.product_embeddings(spark, data_dir).collect()
    assert sorted((row.product_id,) for row in rows) == sorted(
        to_tuples(run_sql(sql, data_dir))
    )
    assert all(math.hypot(*row.vector) == pytest.approx(1, abs=1e-4) for row in rows)


def test_embeddings_are_independent_of_partitioning(complete_events, configure):
    def compute_embeddings(events):
        return np.array(
            [row.vector for row in sorted(embeddings.embed_products(events).collect())]
        )

    expected = compute_embeddings(complete_events)
    configure(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    assert np.allclose(
        compute_embeddings(complete_events.repartition(5)), expected, atol=1e-6
    )


def test_embeddings_predict_next_view_in_holdout_week(complete_events, shop_dir):
    history = complete_events.where(
        F.col("event_time") <= compute_cutoff_time(complete_events, WEEK)
    )
    vectors = {
        row.product_id: row.vector
        for row in embeddings.embed_products(history).collect()
    }
    sql = """
        SELECT product_id,
            lead(product_id) OVER (PARTITION BY session_id ORDER BY event_time) AS next
        FROM bronze_events
        WHERE event_type = 'view' AND session_id IS NOT NULL
            AND event_time > (SELECT max(event_time) - INTERVAL 7 DAY FROM bronze_events)
        QUALIFY next <> product_id
    """
    transitions = [
        pair for pair in to_tuples(run_sql(sql, shop_dir)) if set(pair) <= set(vectors)
    ]
    sources, targets = (
        np.array([vectors[product] for product in ids]) for ids in zip(*transitions)
    )
    # Use the targets of the other transitions as negatives to control for popularity.
    similarity = sources @ targets.T
    assert (np.sign(similarity.diagonal()[:, None] - similarity).mean() + 1) / 2 > 0.7


def test_every_session_gets_a_finite_anomaly_score(spark, data_dir):
    sql = "SELECT DISTINCT session_id FROM bronze_events WHERE session_id IS NOT NULL"
    scored = anomalies.session_anomaly_scores(spark, data_dir).toArrow()
    assert_rows(scored.select(["session_id"]), to_tuples(run_sql(sql, data_dir)))
    assert all(0 <= score < math.inf for score in scored["anomaly_score"].to_pylist())


def test_injected_anomalies_are_detected_with_correct_type(spark, shop_dir):
    # Each synthetic session uses its expected anomaly type as its session ID.
    start = at("00:00")
    synthetic_events = [
        *(
            make_event(start + n * SECOND, session_id="scraping", product_id=f"P{n}")
            for n in range(400)
        ),
        *(
            make_event(start + n * MINUTE, "purchase", session_id="fraud", price=480.0)
            for n in range(9)
        ),
        *[
            make_event(start + n * HOUR, session_id="broken_tracking", price=None)
            for n in range(6)
        ]
        * 5,
    ]
    events = dataset.bronze(spark, shop_dir).union(make_df(spark, synthetic_events))
    ranked = anomalies.score_sessions(events).orderBy(F.desc("anomaly_score")).collect()
    anomaly_types = {
        row.session_id: row.suspicion for row in ranked[: len(ranked) // 100]
    }
    for name in ("scraping", "fraud", "broken_tracking"):
        assert anomaly_types[name] == name


def test_anomaly_scores_rank_analyst_flagged_sessions_higher(spark, shop_dir):
    verdicts = screening.resolve_verdicts(dataset.read_reviews(spark, shop_dir))
    events = dataset.read_screened_events(spark, shop_dir)
    scored = anomalies.score_sessions(events).join(verdicts, "session_id")
    predictions = scored.selectExpr(
        "tanh(anomaly_score / 100) AS score", "verdict <> 'normal' AS odd"
    )
    assert_min_auc(predictions.toArrow(), "odd", 0.75)


def test_verdicts_resolve_by_frequency_then_recency(spark):
    verdicts_by_session = {
        "a": ["fraud", "fraud", "normal"],
        "b": ["normal", "fraud", "unsure"],
        "c": [None],
    }
    reviews = [
        {
            "session_id": session,
            "verdict": verdict,
            "reviewed_at": at("00:00") + i * HOUR,
        }
        for session, verdicts in verdicts_by_session.items()
        for i, verdict in enumerate(verdicts)
    ]
    events = make_df(spark, [make_event(None, session_id=session) for session in "abc"])
    predictions = screening.predict_verdicts(
        events, make_df(spark, reviews, REVIEW_SCHEMA)
    ).predictions
    assert_rows(
        predictions.select("session_id", "verdict"),
        zip("abc", ["fraud", "fraud", None]),
    )


def test_verdict_predictions_beat_all_normal_baseline(spark, shop_dir):
    events = dataset.read_screened_events(spark, shop_dir)
    result = screening.predict_verdicts(events, dataset.read_reviews(spark, shop_dir))
    sessions = events.select("session_id").dropna().distinct()
    assert_rows(result.predictions.select("session_id"), to_tuples(sessions))
    assert (
        1 - result.quality["accuracy"]
        < (1 - result.quality["accuracy_of_passing_all"]) * 0.6
    )
