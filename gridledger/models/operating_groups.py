"""Cluster plants by operating profile, such as base load, peaking or daytime only."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.operators.generation import KWH_PER_MW_DAY
from gridledger.operators.history import PLANT_KEY
from gridledger.session import run_concurrently

FEATURES = ("running_share", "load_factor", "evening_share")
MIN_DAYS = 14


def build_operating_features(plants: DataFrame) -> DataFrame:
    """Compute running share, load factor and evening share for each plant with at least ``MIN_DAYS`` valid rows."""
    peak = F.greatest("day_peak", "evening_peak")
    load_factor = F.least(F.col("energy_kwh") / (peak * KWH_PER_MW_DAY), F.lit(1.0))
    evening_share = F.col("evening_peak") / (F.col("day_peak") + F.col("evening_peak"))
    features = (
        plants.filter("energy_kwh >= 0 AND day_peak >= 0 AND evening_peak >= 0")
        .groupBy(*PLANT_KEY)
        .agg(
            F.count("*").alias("days"),
            F.avg((F.col("energy_kwh") > 0).cast("int")).alias("running_share"),
            F.avg(F.when(peak > 0, load_factor)).alias("load_factor"),
            F.avg(F.when(peak > 0, evening_share)).alias("evening_share"),
        )
    )
    return features.filter(
        (F.col("days") >= MIN_DAYS) & F.col("load_factor").isNotNull()
    ).drop("days")


def fit(
    features: DataFrame, n_clusters: int = 4, n_restarts: int = 4
) -> list[list[float]]:
    """Run k-means with several seeds and return the sorted centroids of the lowest-cost model.

    May return fewer than ``n_clusters`` centroids if there are too few distinct feature vectors.
    """
    if features.isEmpty():
        return []
    vectors = features.select(array_to_vector(F.array(*FEATURES)).alias("features"))
    fit_jobs = [
        partial(KMeans(k=n_clusters, seed=seed, tol=0.0).fit, vectors)
        for seed in range(n_restarts)
    ]
    best_model = min(
        run_concurrently(features.sparkSession, *fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def assign_clusters(features: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Add the index of the nearest centroid as ``cluster``."""
    distances = F.array(
        [
            sum((F.col(name) - value) ** 2 for name, value in zip(FEATURES, centroid))
            for centroid in centroids
        ]
    )
    distances = distances.cast("array<double>")
    return features.withColumn(
        "cluster", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def cluster_means(clustered: DataFrame) -> DataFrame:
    """Return the plant count and feature means of each cluster."""
    return clustered.groupBy("cluster").agg(
        F.count("*").alias("plants"), *[F.avg(name).alias(name) for name in FEATURES]
    )
