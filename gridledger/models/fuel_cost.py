"""Predict a plant's fuel cost from its billing history.

Cost per kWh is modelled as a power law of daily energy, since running at part load burns more fuel per
kWh. Bills far from the plant's median cost per kWh are treated as data entry errors and excluded from the fit.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions.dates import day_literal
from gridledger.operators.history import PLANT_KEY

# Outlier threshold: the maximum log distance of a bill from the median cost per kWh.
_MAX_LOG_DISTANCE = 0.3
# Ridge penalty that shrinks the elasticity towards 0 when a plant's output varies too little to estimate it.
_ELASTICITY_PENALTY = 0.4


def fit(plants: DataFrame, cutoff: date) -> DataFrame:
    """Fit cost parameters for each plant from its records with positive energy and cost before ``cutoff``."""
    bills = plants.filter("energy_kwh > 0 AND fuel_cost > 0").filter(
        F.col("report_date") < day_literal(cutoff)
    )
    unit_cost = F.col("fuel_cost") / F.col("energy_kwh")
    bills = bills.withColumn(
        "median_unit_cost", F.median(unit_cost).over(Window.partitionBy(*PLANT_KEY))
    )
    markup = F.ln(F.try_divide(unit_cost, "median_unit_cost"))
    markup = F.when(F.abs(markup) <= _MAX_LOG_DISTANCE, markup)
    log_energy = F.ln("energy_kwh")
    return bills.groupBy(*PLANT_KEY).agg(
        F.count("*").alias("bills"),
        F.first("median_unit_cost").alias("median_unit_cost"),
        F.avg(markup).alias("mean_markup"),
        F.regr_avgx(markup, log_energy).alias("mean_log_energy"),
        (
            F.regr_sxy(markup, log_energy)
            / (F.regr_sxx(markup, log_energy) + _ELASTICITY_PENALTY)
        ).alias("elasticity"),
    )


def predict_cost(records: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_cost`` and a ``baseline`` at the median cost per kWh. Plants not in the model are dropped."""
    baseline = F.col("energy_kwh") * F.col("median_unit_cost")
    markup = F.col("mean_markup") + F.col("elasticity") * (
        F.ln("energy_kwh") - F.col("mean_log_energy")
    )
    predicted_cost = baseline * F.exp(F.zeroifnull(markup))
    joined = records.join(model, list(PLANT_KEY))
    return joined.select(
        *records.columns,
        baseline.alias("baseline"),
        predicted_cost.alias("predicted_cost")
    )
