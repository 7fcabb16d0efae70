"""Predict flight cancellations from schedule data alone.

The model is a logistic regression on airline, origin and calendar month. It is trained on flight counts per feature
combination, so its iterations never scan the individual flights.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from skymart.learning.models import publish_metrics, save_model
from skymart.operators.relational import lookup_join, summarise
from skymart.session import run_concurrently
from skymart.sources.scratch import checkpoint
from skymart.sources.store import TableStore

FEATURES = ["aerolinea_sk", "origen_sk", "calendar_month"]
NUM_HASHED_FEATURES = 8192
# The inverse variance of the normal prior on each coefficient, in log-odds.
PRIOR_PRECISION = 4
# Convergence tolerance on the relative change in loss. There is effectively no iteration limit.
TOLERANCE = 1e-6
# Clipping bound that keeps predicted probabilities away from 0 and 1.
MIN_PROBABILITY = 1e-6


def _clip_probability(probability: str) -> str:
    return f"least(greatest({probability}, {MIN_PROBABILITY}), 1 - {MIN_PROBABILITY})"


def _with_features(flights: DataFrame) -> DataFrame:
    return flights.selectExpr("*", "month(flight_date) AS calendar_month")


def _aggregate_by_features(flights: DataFrame) -> DataFrame:
    label = "IF(cancelled = 1, 1D, 0D) AS label"
    return summarise(
        _with_features(flights), [*FEATURES, label], "double(count(*)) AS flights"
    )


def _with_probability(model: PipelineModel, df: DataFrame) -> DataFrame:
    scored = model.transform(df).withColumn("chances", vector_to_array("probability"))
    return scored.selectExpr(
        *df.columns, f"{_clip_probability('chances[1]')} AS cancel_probability"
    )


def score(model: PipelineModel, flights: DataFrame) -> DataFrame:
    """Add ``cancel_probability``, using only schedule features."""
    return _with_probability(model, _with_features(flights)).drop("calendar_month")


def _evaluate_predictions(predictions: DataFrame, base_rate: float) -> DataFrame:
    """Compute ROC AUC, log loss, and the baseline log loss of always predicting the training set's ``base_rate``."""

    def total_log_loss(probability: str) -> str:
        return f"-sum(flights * ln(IF(label = 1, {probability}, 1 - {probability})))"

    score_totals = summarise(
        predictions,
        ["cancel_probability", "floor(100 * ln(cancel_probability)) AS band"],
        "sum(flights * label) AS cancelled",
        "sum(flights * (1 - label)) AS flown",
        f"{total_log_loss('cancel_probability')} AS loss",
        f"{total_log_loss(_clip_probability(f'double({base_rate})'))} AS baseline_loss",
    )
    # Sort the exact probabilities within each band, so only the band totals (under 1,400) go to a single partition.
    score_totals = checkpoint(score_totals)
    band_totals = summarise(score_totals, ["band"], "sum(flown) AS flown")
    band_offsets = band_totals.selectExpr(
        "band", "sum(flown) OVER (ORDER BY band) - flown AS in_lower_bands"
    )
    negatives_below = "in_lower_bands + sum(flown) OVER (PARTITION BY band ORDER BY cancel_probability) - flown / 2"
    return summarise(
        lookup_join(score_totals, band_offsets, ["band"]).selectExpr(
            "*", f"{negatives_below} AS outranked"
        ),
        [],
        "try_divide(sum(cancelled * outranked), sum(cancelled) * sum(flown)) AS roc_auc",
        "sum(loss) / sum(cancelled + flown) AS log_loss",
        "sum(baseline_loss) / sum(cancelled + flown) AS baseline_log_loss",
    )


def learn(facts: DataFrame, split_date: date, store: TableStore) -> DataFrame:
    """Train on flights before ``split_date`` and score the rest; return no rows without training data.

    The model is saved to ``store`` with its evaluation metrics on the scored flights.
    """
    test_df = facts.filter(f"flight_date >= DATE '{split_date}'")
    train_df = checkpoint(
        _aggregate_by_features(facts.filter(f"flight_date < DATE '{split_date}'"))
    )
    num_flights, num_cancelled = summarise(
        train_df, [], "sum(flights)", "sum(flights * label)"
    ).first()
    if not num_flights:
        return test_df.limit(0).selectExpr("*", "0D AS cancel_probability")

    hasher = FeatureHasher(
        inputCols=FEATURES,
        categoricalCols=FEATURES,
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        weightCol="flights",
        regParam=PRIOR_PRECISION / num_flights,
        standardization=False,
        tol=TOLERANCE,
        maxIter=2**31 - 1,
    )
    model = Pipeline(stages=[hasher, regression]).fit(train_df)
    metrics_df = _evaluate_predictions(
        _with_probability(model, _aggregate_by_features(test_df)),
        num_cancelled / num_flights,
    )
    metrics, _ = run_concurrently(
        store.spark, metrics_df.first, lambda: save_model(store, model)
    )
    publish_metrics(store, metrics.asDict())
    return score(model, test_df)
