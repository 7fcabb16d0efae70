"""Tests that models outperform their baselines on held-out flights without target leakage."""

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from skymart import model
from skymart.learning import arrival_delay, cancellation_risk
from skymart.learning.airport_clusters import FEATURES, cluster_airports
from skymart.learning.delay_forecast import forecast_monthly_delay
from skymart.learning.models import METRICS_KEY, load_model
from skymart.queries import estimates
from skymart.sources.store import TableStore
from skymart.sources.tables import read_table
from tests.builders import make_fact_row, make_dataframe, read_rows
from tests.compare import assert_same_rows, run_sql

MIDYEAR = date(2024, 7, 1)


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def test_arrival_delay_beats_baseline_and_saved_model_reproduces_predictions(
    spark, sample_dir, tmp_path
):
    flights_pdf = run_sql(
        """
        SELECT flight_sk, flight_date >= DATE '2024-07-01' AS later, dep_delay::DOUBLE AS dep, arr_delay::DOUBLE AS arr
        FROM fact_vuelo WHERE cancelled = 0 AND diverted = 0 AND dep IS NOT NULL AND arr IS NOT NULL ORDER BY flight_sk
        """,
        sample_dir,
    ).to_pandas()
    train_pdf = flights_pdf[~flights_pdf.later]
    test_pdf = flights_pdf[flights_pdf.later]
    predictions = sorted(
        estimates.learn_arrival_delay(
            spark, sample_dir, output_dir=str(tmp_path)
        ).collect()
    )
    assert [row.flight_sk for row in predictions] == list(test_pdf.flight_sk)

    rmse = np.sqrt(
        np.mean((test_pdf.arr - [row.predicted_arr_delay for row in predictions]) ** 2)
    )
    baseline_rmse = np.sqrt(
        np.mean(
            (test_pdf.arr - test_pdf.dep - (train_pdf.arr - train_pdf.dep).mean()) ** 2
        )
    )
    assert rmse <= 0.9 * baseline_rmse
    store = TableStore(spark, str(tmp_path))
    assert store.notes[METRICS_KEY] == pytest.approx(
        {"rmse": rmse, "baseline_rmse": baseline_rmse}
    )

    takeoff_features_df = read_table(spark, sample_dir, model.FACTS).drop(
        "arr_delay", "air_time", "taxi_in", *model.DELAY_CAUSE_COLUMNS
    )
    rescored_df = arrival_delay.score(load_model(store), takeoff_features_df)
    rescored_by_flight = dict(
        rescored_df.select("flight_sk", "predicted_arr_delay").collect()
    )
    assert all(
        rescored_by_flight[row.flight_sk] == row.predicted_arr_delay
        for row in predictions
    )


def test_cancellation_risk_meets_auc_threshold_and_beats_baseline_log_loss(
    spark, large_dir, tmp_path
):
    scored_pdf = (
        estimates.learn_cancellation_risk(spark, large_dir, output_dir=str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    base_rate, test_count = (
        run_sql(
            "SELECT avg(cancelled) FILTER (year(flight_date) < 2024), count(*) FILTER (year(flight_date) >= 2024)"
            " FROM fact_vuelo",
            large_dir,
        )
        .to_pylist()[0]
        .values()
    )
    probabilities = scored_pdf.cancel_probability
    is_cancelled = scored_pdf.cancelled == 1
    assert (
        len(scored_pdf) == test_count
        and probabilities.between(0, 1, inclusive="neither").all()
    )

    def log_loss(probability):
        return -np.log(np.where(is_cancelled, probability, 1 - probability)).mean()

    roc_auc = (
        probabilities.rank()[is_cancelled].mean() - (is_cancelled.sum() + 1) / 2
    ) / (~is_cancelled).sum()
    assert roc_auc >= 0.6 and log_loss(probabilities) < log_loss(base_rate)
    store = TableStore(spark, str(tmp_path))
    expected_metrics = {
        "roc_auc": roc_auc,
        "log_loss": log_loss(probabilities),
        "baseline_log_loss": log_loss(base_rate),
    }
    assert store.notes[METRICS_KEY] == pytest.approx(expected_metrics, rel=1e-9)

    schedule_df = read_table(spark, large_dir, model.FACTS).select(
        "flight_sk", "flight_date", *model.KEY_COLUMNS
    )
    rescored_pdf = (
        cancellation_risk.score(load_model(store), schedule_df)
        .toArrow()
        .to_pandas()
        .set_index("flight_sk")
    )
    assert list(rescored_pdf.cancel_probability[scored_pdf.flight_sk]) == list(
        probabilities
    )


def test_models_handle_unseen_keys_null_features_and_constant_labels(spark, tmp_path):
    unseen_keys_row = make_fact_row(
        3, MIDYEAR, dep_delay=4, aerolinea_sk=-9, origen_sk=2**40, destino_sk=77
    )
    facts_df = make_dataframe(
        spark,
        model.FACTS,
        [
            make_fact_row(1, dep_delay=0),
            make_fact_row(2, dep_delay=0, taxi_out=9),
            unseen_keys_row,
        ],
    )
    (delay_row,) = arrival_delay.train_and_score(
        facts_df, MIDYEAR, TableStore(spark, str(tmp_path / "delay"))
    ).collect()
    assert delay_row.predicted_arr_delay == pytest.approx(5)
    (risk_row,) = cancellation_risk.learn(
        facts_df, MIDYEAR, TableStore(spark, str(tmp_path / "risk"))
    ).collect()
    assert 0 < risk_row.cancel_probability < 0.01


def test_arrival_delay_extrapolates_to_long_taxi_times_and_is_robust_to_outliers(
    spark, tmp_path
):
    inliers = [
        make_fact_row(key, dep_delay=0, taxi_out=1 + key % 50, arr_delay=1 + key % 50)
        for key in range(500)
    ]
    outlier = make_fact_row(500, dep_delay=0, taxi_out=99_999, arr_delay=0)
    facts_df = make_dataframe(
        spark,
        model.FACTS,
        [*inliers, outlier, make_fact_row(501, MIDYEAR, dep_delay=0, taxi_out=400.5)],
    )
    (prediction,) = arrival_delay.train_and_score(
        facts_df, MIDYEAR, TableStore(spark, str(tmp_path))
    ).collect()
    assert prediction.predicted_arr_delay == pytest.approx(400.5, abs=0.2)


def test_airport_clusters_converge_with_low_inertia(spark, sample_dir):
    clustered_df = estimates.learn_airport_clusters(spark, sample_dir)
    expected = run_sql(
        """
        SELECT origen_sk, count(*), avg(dep_delay), avg(taxi_out), 100 * avg(cancelled) FROM fact_vuelo
        GROUP BY ALL HAVING count(*) >= 20 AND count(dep_delay) > 0 AND count(taxi_out) > 0
        """,
        sample_dir,
    )
    assert_same_rows(
        clustered_df.drop("cluster_id").collect(),
        (row.values() for row in expected.to_pylist()),
    )

    airports_pdf = pd.DataFrame(clustered_df.collect(), columns=clustered_df.columns)
    features = airports_pdf[list(FEATURES)]
    scaled_features = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled_features.groupby(airports_pdf.cluster_id).mean()
    assert list(centroids.index) == [1, 2, 3, 4]
    distances = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(distances.argmin(axis=1) + 1) == list(airports_pdf.cluster_id)
    assert (distances.min(axis=1) ** 2).sum() <= 0.6 * (
        scaled_features.to_numpy() ** 2
    ).sum()


@pytest.mark.parametrize(
    "delays", [[5], [5, 5, 5], [0, 9, 9], [0] * 30 + [0.01, 0.02, 900]]
)
def test_cluster_count_is_capped_by_distinct_feature_vectors(spark, delays):
    facts = [
        make_fact_row(key, origen_sk=key, dep_delay=delay, taxi_out=7)
        for key, delay in enumerate(delays)
    ]
    clustered_rows = cluster_airports(
        make_dataframe(spark, model.FACTS, facts), clusters=4, min_flights=1
    ).collect()
    assert len(clustered_rows) == len(delays)
    assert len({row.cluster_id for row in clustered_rows}) == len(set(delays))


def test_forecast_beats_per_airline_mean_baseline(spark, large_dir):
    means_sql = "SELECT aerolinea_sk, avg(arr_delay) FROM fact_vuelo WHERE flight_date < DATE '2024-10-01' GROUP BY ALL"
    mean_by_airline = dict(
        tuple(row.values()) for row in run_sql(means_sql, large_dir).to_pylist()
    )
    forecast = [
        row
        for row in estimates.learn_monthly_delay_forecast(spark, large_dir).collect()
        if row.flights
    ]
    forecast_error = sum(
        row.flights * abs(row.forecast_avg_arr_delay - row.actual_avg_arr_delay)
        for row in forecast
    )
    baseline_error = sum(
        row.flights * abs(mean_by_airline[row.aerolinea_sk] - row.actual_avg_arr_delay)
        for row in forecast
    )
    assert forecast_error <= 0.8 * baseline_error


def test_forecast_is_robust_to_many_duplicates_of_one_flight(spark):
    baseline_rows = [
        make_fact_row(key, date(2023, 1, 1) + timedelta(key), arr_delay=5)
        for key in range(600)
    ]
    duplicate_rows = [
        make_fact_row(1000 + key, date(2023, 11, 10), arr_delay=105)
        for key in range(300)
    ]
    forecast_df = forecast_monthly_delay(
        make_dataframe(spark, model.FACTS, baseline_rows + duplicate_rows),
        estimates.LAST_QUARTER_2024,
    )
    assert all(5 <= row.forecast_avg_arr_delay < 10 for row in forecast_df.collect())


def test_forecast_reports_actuals_without_target_leakage(spark, awkward_dir):
    horizon = estimates.LAST_QUARTER_2024
    delays = defaultdict(list)
    for row in read_rows(awkward_dir, model.FACTS):
        if row["arr_delay"] is not None:
            delays[row["aerolinea_sk"], row["flight_date"].replace(day=1)].append(
                float(row["arr_delay"])
            )
    forecast_keys = {
        (airline, month)
        for airline, observed_month in delays
        if observed_month < horizon.first
        for month in horizon.months()
    }
    actuals = [
        (*key, len(delays[key]), float(np.mean(delays[key])) if delays[key] else None)
        for key in forecast_keys
    ]

    facts_df = read_table(spark, awkward_dir, model.FACTS)
    forecast = forecast_monthly_delay(facts_df, horizon).collect()
    assert_same_rows([row[:4] for row in forecast], actuals)
    history_only_forecast = forecast_monthly_delay(
        facts_df.where(col("flight_date") < horizon.first), horizon
    ).collect()
    assert_same_rows(
        [(*row[:2], row[4]) for row in history_only_forecast],
        [(*row[:2], row[4]) for row in forecast],
    )
