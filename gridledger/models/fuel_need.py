"""Forecast each grid's consumption of each fuel.

Usage reverts from its latest level to its typical level as outages end, and follows the grid's weekly
demand pattern according to its historical sensitivity. Training values are capped at twice the long-run
median, so a 10x data entry error cannot inflate a forecast.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions.dates import day_literal, date_spine_from
from gridledger.operators.generation import daily_fuel_use
from gridledger.operators.history import AREA

FUEL_KEY = ("grid_id", "fuel")
MIN_USAGE_DAYS = 28

# Lookback windows, in observations, for the typical level and the long-run median.
_USUAL_USES, _LONG_RUN_USES = 28, 84
# Fraction of the latest deviation treated as signal, and its daily decay factor.
_SIGNAL, _PERSISTENCE = 0.45, 0.8
# Ridge penalty that shrinks the demand sensitivity towards 0 when the weekly pattern is too weak to estimate it.
_SENSITIVITY_PENALTY = 0.5


def get_fuel_consumption(
    plants: DataFrame, registry: DataFrame, rates: DataFrame
) -> DataFrame:
    """Return ``fuel_used`` per grid, fuel and day, for fuels with a positive consumption rate."""
    return (
        daily_fuel_use(plants, registry, rates)
        .filter("units_per_kwh > 0")
        .select(*FUEL_KEY, "report_date", "fuel_used")
    )


def weekly_demand_pattern(areas: DataFrame, cutoff: date) -> DataFrame:
    """Return each grid's ``swings``: the mean log ratio of demand to its area's median per weekday, Monday first."""
    readings = areas.filter(
        (F.col("demand") > 0) & (F.col("report_date") < day_literal(cutoff))
    )
    log_ratio = F.ln(
        F.col("demand") / F.median("demand").over(Window.partitionBy(*AREA))
    )
    inliers = readings.withColumn("swing", log_ratio).filter("abs(swing) < ln(2)")
    weekday_effects = [
        F.avg(F.when(F.weekday("report_date") == weekday, F.col("swing")))
        for weekday in range(7)
    ]
    return inliers.groupBy("grid_id").agg(F.array(weekday_effects).alias("swings"))


def fit(usage: DataFrame, demand_pattern: DataFrame, cutoff: date) -> DataFrame:
    """Fit levels and demand sensitivity per grid and fuel with at least ``MIN_USAGE_DAYS`` days before ``cutoff``."""

    def last_n_values(n: int, column: str) -> Column:
        return F.when(F.col("age") <= n, F.col(column))

    fuel_window = Window.partitionBy(*FUEL_KEY)
    history = (
        usage.filter(F.col("report_date") < day_literal(cutoff))
        .join(demand_pattern, "grid_id", "left")
        .withColumn(
            "age", F.row_number().over(fuel_window.orderBy(F.desc("report_date")))
        )
        .withColumn(
            "long_run",
            F.median(last_n_values(_LONG_RUN_USES, "fuel_used")).over(fuel_window),
        )
        .withColumn("believed", F.least("fuel_used", F.col("long_run") * 2))
    )
    deviation = F.try_divide("believed", "long_run") - 1
    weekday_effect = F.get("swings", F.weekday("report_date"))
    recent_usage = last_n_values(_USUAL_USES, "believed")
    model = history.groupBy(*FUEL_KEY).agg(
        F.count("*").alias("uses"),
        F.max("report_date").alias("last_date"),
        F.avg(last_n_values(_USUAL_USES, "fuel_used")).alias("baseline"),
        # Average the median, which reflects a normal day, and the mean, which includes outages.
        ((F.median(recent_usage) + F.avg(recent_usage)) / 2).alias("usual"),
        F.max(last_n_values(1, "believed")).alias("last_use"),
        (
            F.regr_sxy(deviation, weekday_effect)
            / (F.regr_sxx(deviation, weekday_effect) + _SENSITIVITY_PENALTY)
        ).alias("sensitivity"),
        F.first("swings").alias("swings"),
    )
    return model.filter(F.col("uses") >= MIN_USAGE_DAYS)


def forecast(model: DataFrame, start: date, days: int) -> DataFrame:
    """Return the ``forecast`` and trailing-mean ``baseline`` per grid and fuel for ``days`` days from ``start``."""
    decay = _SIGNAL * F.pow(
        F.lit(_PERSISTENCE), F.datediff("forecast_date", "last_date")
    )
    level = F.col("usual") + (F.col("last_use") - F.col("usual")) * decay
    weekday_factor = 1 + F.zeroifnull(
        F.col("sensitivity") * F.get("swings", F.weekday("forecast_date"))
    )
    horizon = model.withColumn("forecast_date", date_spine_from(start, days))
    return horizon.select(
        *FUEL_KEY,
        "forecast_date",
        "baseline",
        F.greatest(level * weekday_factor, F.lit(0.0)).alias("forecast")
    )
