"""Cluster airports by their late departure rates across the day."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, avg, coalesce, col, count, lit, when

from legwork.operators.columns import filter_nonblank_keys
from legwork.session import run_concurrently
from legwork.sources.frames import materialize

# Inclusive range of scheduled departure hours for each band.
HOUR_BANDS = {
    "rate_night": (0, 5),
    "rate_morning": (6, 11),
    "rate_afternoon": (12, 17),
    "rate_evening": (18, 23),
}

_KMEANS_RUNS = 3


def build_delay_profiles(legs: DataFrame, min_departures: int = 30) -> DataFrame:
    """Compute the late departure rate in each hour band for each origin airport.

    Origins need at least `min_departures` departures with known punctuality. A band with no
    departures falls back to the airport's overall rate.
    """
    is_late = (~col("partida_pontual")).cast("int")
    hour = col("hora_partida_prevista")
    rates = [
        coalesce(avg(when(hour.between(*hours), is_late)), avg(is_late)).alias(name)
        for name, hours in HOUR_BANDS.items()
    ]
    return (
        filter_nonblank_keys(legs.filter("voo_realizado"), "icao_origem")
        .groupBy("icao_origem")
        .agg(count(is_late).alias("rated"), *rates)
        .filter(col("rated") >= max(min_departures, 1))
    )


def cluster_profiles(profiles: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add a k-means `cluster_id`, numbered from the most to the least punctual cluster.

    K-means can converge to a poor local optimum, so the best of several seeded runs is used.
    """
    materialized = materialize(profiles.sortWithinPartitions(*HOUR_BANDS))
    if materialized.count == 0:
        return materialized.rows.withColumn("cluster_id", lit(0))
    features_df = VectorAssembler(
        inputCols=list(HOUR_BANDS), outputCol="features"
    ).transform(materialized.rows)
    # The default solver fails when there are fewer distinct profiles than clusters.
    estimators = [
        KMeans(k=num_clusters, seed=seed, solver="row") for seed in range(_KMEANS_RUNS)
    ]
    fit_jobs = [partial(estimator.fit, features_df) for estimator in estimators]
    best_model = min(
        run_concurrently(features_df.sparkSession, fit_jobs),
        key=lambda m: m.summary.trainingCost,
    )
    delay_scores = [centroid.sum() for centroid in best_model.clusterCenters()]
    cluster_order = sorted(range(len(delay_scores)), key=delay_scores.__getitem__)
    cluster_id = array_position(lit(cluster_order), col("prediction")).cast("int") - 1
    return best_model.transform(features_df).select(
        *profiles.columns, cluster_id.alias("cluster_id")
    )
