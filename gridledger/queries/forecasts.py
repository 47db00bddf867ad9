"""Queries that train models on the history tables. Use the jobs in ``plans.forecasts`` for other start dates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridledger.plans import forecasts
from gridledger.sources.storage import create_scratch_folder
from gridledger.sources.tables import read_table, read_tables

# Start dates of the forecast horizon and of the two-week holdout period that precedes it.
FORECAST_START = date(2018, 12, 29)
HOLD_OUT_START = date(2018, 12, 15)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each area's demand for the next seven days."""
    area_history = read_table(spark, data_dir, "area_history")
    return forecasts.forecast_demand(
        area_history, create_scratch_folder(spark, "demand"), FORECAST_START
    ).drop("low", "high")


def demand_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest demand forecasts on a two-week holdout, with 80% prediction intervals and a same-weekday baseline."""
    area_history = read_table(spark, data_dir, "area_history")
    return forecasts.backtest_demand(
        area_history, create_scratch_folder(spark, "backtest"), HOLD_OUT_START
    )


def fuel_need_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast fuel requirements per grid and fuel type over two weeks."""
    tables = read_tables(
        spark, data_dir, "plant_history", "area_history", "known_stations", "fuel_rates"
    )
    return forecasts.forecast_fuel_need(
        *tables, create_scratch_folder(spark, "fuel-need"), HOLD_OUT_START
    )


def fuel_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict fuel costs to impute missing values and validate recent ones."""
    plant_history = read_table(spark, data_dir, "plant_history")
    return forecasts.estimate_fuel_costs(
        plant_history, create_scratch_folder(spark, "fuel-cost"), HOLD_OUT_START
    )


def fuel_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each plant's fuel type from its operating profile and costs."""
    plant_history, known_stations = read_tables(
        spark, data_dir, "plant_history", "known_stations"
    )
    return forecasts.infer_fuel_types(
        plant_history, known_stations, create_scratch_folder(spark, "fuel-type")
    )


def plant_operating_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all plants into four clusters by operating profile."""
    return forecasts.cluster_plants(
        read_table(spark, data_dir, "plant_history"),
        create_scratch_folder(spark, "groups"),
    )
