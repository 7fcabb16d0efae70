"""K-means clustering of origin airports by departure performance."""

from __future__ import annotations

import logging

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr

from skymart.functions.aggregates import FLIGHTS, PCT_CANCELLED, mean
from skymart.operators.relational import summarise
from skymart.sources.scratch import checkpoint

FEATURES = ("avg_dep_delay", "avg_taxi_out", "pct_cancelled")
# K-means can converge to a poor local optimum. Restart if the fraction of unexplained variance exceeds this.
CLUSTER_QUALITY_THRESHOLD = 0.6
MAX_STARTS = 8

log = logging.getLogger(__name__)


def cluster_airports(facts: DataFrame, clusters: int, min_flights: int) -> DataFrame:
    """Return the origins with at least ``min_flights`` flights, with their features and a 1-based ``cluster_id``.

    Features are standardised, airports are weighted equally, and k-means runs until the assignments stop changing.
    """
    profiles = summarise(
        facts,
        ["origen_sk"],
        FLIGHTS,
        f"{mean('dep_delay')} AS avg_dep_delay",
        f"{mean('taxi_out')} AS avg_taxi_out",
        PCT_CANCELLED,
    )
    profiles = checkpoint(
        profiles.filter(f"flights >= {min_flights}")
        .dropna()
        .sortWithinPartitions("origen_sk")
    )
    scaling_exprs = [
        f"array(avg({feature}), IF(min({feature}) < max({feature}), 1 / stddev_pop({feature}), 0))"
        for feature in FEATURES
    ]
    num_airports, *scaling_params = summarise(
        profiles, [], "count(*)", *scaling_exprs
    ).first()
    total_variance = num_airports * sum(scale > 0 for _, scale in scaling_params)
    if not total_variance:
        return profiles.selectExpr("*", "1 AS cluster_id")

    standardised = [
        f"({feature} - {centre}D) * {scale}D"
        for feature, (centre, scale) in zip(FEATURES, scaling_params)
    ]
    features_df = profiles.withColumn(
        "features", array_to_vector(array(*map(expr, standardised)))
    )
    best_model = None
    for seed in range(MAX_STARTS):
        model = KMeans(
            k=clusters, seed=seed, initSteps=2 + seed, tol=0, maxIter=1000
        ).fit(features_df)
        cost = model.summary.trainingCost
        if best_model is None or cost < best_model.summary.trainingCost:
            best_model = model
        if cost == 0 or (
            cost <= CLUSTER_QUALITY_THRESHOLD * total_variance
            and all(model.summary.clusterSizes)
        ):
            break
    else:
        unexplained_ratio = best_model.summary.trainingCost / total_variance
        log.warning(
            "The best of %d starts leaves %.0f%% of the variance unexplained",
            MAX_STARTS,
            100 * unexplained_ratio,
        )
    return best_model.transform(features_df).selectExpr(
        *profiles.columns, "prediction + 1 AS cluster_id"
    )
