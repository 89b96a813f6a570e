"""Shared model utilities: time-based train/test splits, classifier fitting and evaluation."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.functions.time import to_micros
from shoptrail.sources.workspace import stage

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationResult:
    """A model's predictions and its evaluation metrics on held-out data."""

    predictions: DataFrame
    quality: Mapping[str, float | None]


def compute_cutoff_time(
    df: DataFrame, held_out: timedelta, time_col: str = "event_time"
) -> Column:
    """Return the latest timestamp minus ``held_out`` as a literal, or null if ``df`` is empty."""
    cutoff = df.agg(F.unix_micros(F.max(time_col)) - to_micros(held_out)).first()[0]
    return F.timestamp_micros(F.lit(cutoff).cast("long"))


def fit_and_evaluate(
    train_df: DataFrame, test_df: DataFrame, features: list[Column], label_col: str
) -> EvaluationResult:
    """Score ``test_df`` with `fit_and_score` and compute ranking metrics."""
    predictions = fit_and_score(train_df, test_df, features, label_col)
    return EvaluationResult(
        predictions, compute_ranking_metrics(predictions, label_col)
    )


def fit_and_score(
    train_df: DataFrame, test_df: DataFrame, features: list[Column], label_col: str
) -> DataFrame:
    """Fit a logistic regression and add the predicted probability to ``test_df`` as ``score``.

    Iteratively reweighted least squares needs only a few passes over the training data. If that
    data lacks either class, no model is fitted and every row gets the smoothed positive rate.
    """
    vector = array_to_vector(
        F.array(*(F.zeroifnull(feature.cast("double")) for feature in features))
    )
    input_cols = {"_features": vector, "_label": F.col(label_col).cast("double")}

    num_rows, num_positives = train_df.agg(F.count("*"), F.count_if(label_col)).first()
    if 0 < num_positives < num_rows:
        regression = GeneralizedLinearRegression(
            family="binomial",
            featuresCol="_features",
            labelCol="_label",
            predictionCol="score",
            regParam=5 / num_rows,
            tol=1e-3,
        )
        model = regression.fit(train_df.withColumns(input_cols))
        scored = model.transform(test_df.withColumns(input_cols))
    else:
        log.warning(
            "no model fitted: %d of %d training rows are %s",
            num_positives,
            num_rows,
            label_col,
        )
        scored = test_df.withColumn(
            "score", F.lit((num_positives + 1) / (num_rows + 2))
        )
    return stage(scored.drop(*input_cols))


def compute_ranking_metrics(
    predictions: DataFrame, label_col: str
) -> dict[str, float | None]:
    """Return the row count, positive count and ROC AUC (None unless both classes are present)."""
    num_rows, num_positives = predictions.agg(
        F.count("*"), F.count_if(label_col)
    ).first()
    auc = None
    if 0 < num_positives < num_rows:
        scores_and_labels = predictions.select(
            "score", F.col(label_col).cast("double").alias("label")
        )
        auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
            scores_and_labels
        )
    return {"rows": num_rows, "positives": num_positives, "area_under_roc": auc}
