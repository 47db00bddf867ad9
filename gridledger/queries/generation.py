"""Queries on the history of output, cost and fuel per plant."""

from pyspark.sql import DataFrame, SparkSession

from gridledger.operators import generation
from gridledger.operators.history import current_areas, current_plants
from gridledger.plans.history import (
    count_running_plants,
    reload_plant_history,
    validate_plant_history,
)
from gridledger.sources.storage import create_scratch_folder
from gridledger.sources.tables import read_table, read_tables


def plant_history_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload whole days of the stored generation table from the decoded reports and return the result."""
    tables = read_tables(
        spark, data_dir, "plant_history", "sheet_cells", "report_files"
    )
    return reload_plant_history(*tables, create_scratch_folder(spark, "reload"))


def plant_history_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each grid's loaded records by validation outcome: clean or the quarantine reason."""
    return validate_plant_history(
        read_table(spark, data_dir, "plant_history"),
        create_scratch_folder(spark, "validation"),
    )


def area_self_sufficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each area's demand with the evening peak output of its own plants."""
    area_history, known_stations = read_tables(
        spark, data_dir, "area_history", "known_stations"
    )
    return generation.self_sufficiency(
        current_areas(area_history),
        _read_current_plants(spark, data_dir),
        known_stations,
    )


def daily_fuel_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each grid's daily fuel consumption and the fuel required to meet all demand."""
    area_history, known_stations, rates = read_tables(
        spark, data_dir, "area_history", "known_stations", "fuel_rates"
    )
    return generation.daily_fuel_need(
        _read_current_plants(spark, data_dir),
        current_areas(area_history),
        known_stations,
        rates,
    )


def fuel_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate energy and fuel cost by grid, month and fuel type."""
    return generation.monthly_fuel_mix(
        _read_current_plants(spark, data_dir),
        read_table(spark, data_dir, "known_stations"),
    )


def plant_capacity_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plant's monthly capacity factor from its installed capacity."""
    return generation.capacity_factors(
        _read_current_plants(spark, data_dir),
        read_table(spark, data_dir, "known_stations"),
    )


def merit_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank plants by fuel cost per kWh within each grid and month."""
    return generation.merit_order(_read_current_plants(spark, data_dir))


def peak_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the next-day peak forecasts published in the reports."""
    return generation.peak_forecast_errors(_read_current_plants(spark, data_dir))


def plant_outage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each plant's periods of zero output."""
    return generation.find_outage_periods(_read_current_plants(spark, data_dir))


def approx_unit_cost_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the typical range of cost per kWh for each fuel type and month."""
    return generation.unit_cost_benchmarks(
        _read_current_plants(spark, data_dir),
        read_table(spark, data_dir, "known_stations"),
    )


def approx_running_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of running plants per grid and month, and over longer periods."""
    return count_running_plants(
        read_table(spark, data_dir, "plant_history"),
        create_scratch_folder(spark, "sketches"),
    )


def _read_current_plants(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_plants(read_table(spark, data_dir, "plant_history"))
