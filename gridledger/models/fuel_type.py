"""Classify a plant's fuel type from its operating and cost features.

Uses naive Bayes with heavy-tailed (Cauchy) likelihoods. Each fuel is described by the median and scale of
every feature, which makes predictions robust to a mislabelled plant or a single outlying feature. Names and
ids are not used as features, and training uses every value of every training plant.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.functions.text import UNKNOWN_FUEL
from gridledger.operators.generation import KWH_PER_MW_DAY
from gridledger.operators.history import PLANT_KEY
from gridledger.operators.registry import with_registry_entry
from gridledger.sources.storage import materialize

MIN_DAYS = 14
# Approximate number of fuels sent to the tasks per pass. Larger registries are scored in multiple passes.
FUELS_PER_PASS = 1000
# Hold out one in every N labelled plants for testing.
HOLDOUT_MODULUS = 5

FEATURES = (
    "log_unit_cost",
    "load_factor",
    "evening_share",
    "forecast_evening_share",
    "capacity_use",
)

_MIN_SPREAD = 0.02


def build_plant_features(plants: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the ``fuel``, data split (``role``) and features of each plant with at least ``MIN_DAYS`` current rows."""
    energy = F.when(F.col("energy_kwh") > 0, F.col("energy_kwh"))
    mean_power = energy / KWH_PER_MW_DAY

    def median_evening_share(prefix: str) -> Column:
        day_peak = F.col(f"{prefix}day_peak")
        evening_peak = F.col(f"{prefix}evening_peak")
        return F.median(F.try_divide(evening_peak, day_peak + evening_peak)).alias(
            f"{prefix}evening_share"
        )

    plant_stats = plants.groupBy(*PLANT_KEY).agg(
        F.count("*").alias("days"),
        F.log1p(F.median(F.col("fuel_cost") / energy)).alias("log_unit_cost"),
        F.median(
            F.try_divide(mean_power, F.greatest("day_peak", "evening_peak"))
        ).alias("load_factor"),
        median_evening_share(""),
        median_evening_share("forecast_"),
        F.median(mean_power).alias("mean_power"),
    )
    split = (
        F.when(F.col("fuel") == UNKNOWN_FUEL, "unlabelled")
        .when(F.col("entry_id") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    features = with_registry_entry(
        plant_stats.filter(F.col("days") >= MIN_DAYS), registry
    )
    features = features.withColumn(
        "capacity_use", F.try_divide("mean_power", "installed_capacity")
    )
    return features.select(*PLANT_KEY, "fuel", split.alias("role"), *FEATURES)


def fit(features: DataFrame) -> DataFrame:
    """Compute the number of training ``plants`` and the ``quartiles`` of each feature, per fuel."""
    # The quantile sketch uses little memory regardless of plant count, with a rank error of at most 1 in 10,000.
    quartiles = [
        F.percentile_approx(name, [0.25, 0.5, 0.75], 10_000) for name in FEATURES
    ]
    train_by_fuel = features.filter("role = 'train'").groupBy("fuel")
    return train_by_fuel.agg(
        F.count("*").alias("plants"), F.array(quartiles).alias("quartiles")
    )


def predict(
    features: DataFrame, model: DataFrame, fuels_per_pass: int = FUELS_PER_PASS
) -> DataFrame:
    """Add the most likely fuel as ``predicted_fuel``, which is null only if the model is empty."""

    def neg_log_likelihood(feature: Column, quartiles: Column) -> Column:
        """Return the Cauchy negative log likelihood, or 0 for a null feature. Null quartiles use a wide scale."""
        scale = F.greatest(
            F.coalesce((quartiles[2] - quartiles[0]) / 2, F.lit(1.0)),
            F.lit(_MIN_SPREAD),
        )
        distance = (feature - F.zeroifnull(quartiles[1])) / scale
        return F.zeroifnull(F.ln(scale) + F.log1p(distance * distance))

    def score_fuel(fuel: Column) -> Column:
        feature_nlls = F.zip_with(
            F.array(*FEATURES), fuel["quartiles"], neg_log_likelihood
        )
        score = F.aggregate(feature_nlls, -F.ln(fuel["plants"]), lambda acc, x: acc + x)
        return F.struct(score.alias("surprise"), fuel["fuel"].alias("fuel"))

    n_passes = model.count() // fuels_per_pass + 1
    scored = features.withColumn("best", F.lit(None))
    for pass_index in range(n_passes):
        model_shard = model.filter(
            F.pmod(F.xxhash64("fuel"), F.lit(n_passes)) == pass_index
        )
        fuels = model_shard.agg(
            F.collect_list(F.struct("fuel", "plants", "quartiles"))
        ).scalar()
        best = F.least("best", F.array_min(F.transform("fuels", score_fuel)))
        scored = materialize(scored) if pass_index else scored
        scored = (
            scored.withColumn("fuels", fuels).withColumn("best", best).drop("fuels")
        )
    return scored.select(*features.columns, F.col("best.fuel").alias("predicted_fuel"))
