"""Predict a flight's arrival delay at take-off.

The model is a ridge regression of the delay added after gate departure on taxi time, destination and airline.
Flights with identical features are first aggregated into one weighted row, which gives the same fit from a training
set that doesn't grow with the number of flights.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from skymart.analytics.star import IS_COMPLETED
from skymart.learning.models import publish_metrics, save_model
from skymart.operators.relational import summarise
from skymart.session import run_concurrently
from skymart.sources.scratch import checkpoint
from skymart.sources.store import TableStore

CATEGORICAL_FEATURES = ["destino_sk", "aerolinea_sk"]
NUMERIC_FEATURES = {
    "taxi_minutes": "coalesce(double(taxi_out), 0D)",
    "taxi_unknown": "IF(taxi_out > 0, 0D, 1D)",
}
# Least squares is sensitive to outliers, so a flight's weight decays smoothly with its taxi time:
# to 99.8% at one hour and 50% at five hours.
SAMPLE_WEIGHT = "flights / (1 + pow(taxi_minutes / 300, 4)) AS say"
NUM_HASHED_FEATURES = 1024
# Regularisation strength: the effect of a destination or airline with this many flights is shrunk by about half.
PRIOR_FLIGHTS = 6


def _with_features(flights: DataFrame) -> DataFrame:
    return flights.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in NUMERIC_FEATURES.items())
    )


def _aggregate_by_features(flights: DataFrame) -> DataFrame:
    return summarise(
        _with_features(flights).selectExpr(
            "*", "double(arr_delay - dep_delay) AS minutes_lost"
        ),
        [*CATEGORICAL_FEATURES, *NUMERIC_FEATURES],
        "double(count(*)) AS flights",
        "avg(minutes_lost) AS lost",
        "var_pop(minutes_lost) AS spread",
    )


def score(model: PipelineModel, flights: DataFrame) -> DataFrame:
    """Add ``predicted_arr_delay``, using only features available at take-off."""
    scored = model.transform(_with_features(flights))
    return scored.selectExpr(
        *flights.columns, "double(dep_delay) + prediction AS predicted_arr_delay"
    )


def train_and_score(facts: DataFrame, split_date: date, store: TableStore) -> DataFrame:
    """Train on completed flights before ``split_date`` and score the rest; return no rows without training data.

    The model is saved to ``store`` with its RMSE and that of a baseline: departure delay plus the mean added delay.
    """
    completed = facts.filter(f"{IS_COMPLETED} AND dep_delay IS NOT NULL")
    test_df = completed.filter(f"flight_date >= DATE '{split_date}'")
    train_df = checkpoint(
        _aggregate_by_features(completed.filter(f"flight_date < DATE '{split_date}'"))
    )
    num_flights, label_mean, label_mean_square = summarise(
        train_df,
        [],
        "sum(flights)",
        "sum(flights * lost) / sum(flights)",
        "sum(flights * lost * lost) / sum(flights)",
    ).first()
    if not num_flights:
        return test_df.limit(0).selectExpr("*", "0D AS predicted_arr_delay")

    # MLlib divides the penalty by the label's standard deviation and averages the loss over the flights.
    penalty = (
        PRIOR_FLIGHTS * max(label_mean_square - label_mean**2, 1) ** 0.5 / num_flights
    )
    hasher = FeatureHasher(
        inputCols=[*CATEGORICAL_FEATURES, *NUMERIC_FEATURES],
        categoricalCols=CATEGORICAL_FEATURES,
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    regression = LinearRegression(
        labelCol="lost", weightCol="say", regParam=penalty, standardization=False
    )
    model = Pipeline(stages=[hasher, regression]).fit(
        train_df.selectExpr("*", SAMPLE_WEIGHT)
    )

    def rmse(prediction: str) -> str:
        return f"sqrt(sum(flights * (spread + pow(lost - {prediction}, 2))) / sum(flights))"

    metrics_df = summarise(
        model.transform(_aggregate_by_features(test_df)),
        [],
        f"{rmse('prediction')} AS rmse",
        f"{rmse(f'double({label_mean})')} AS baseline_rmse",
    )
    metrics, _ = run_concurrently(
        store.spark, metrics_df.first, lambda: save_model(store, model)
    )
    publish_metrics(store, metrics.asDict())
    return score(model, test_df)
