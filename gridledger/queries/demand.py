"""Queries on the history of demand and supply per area."""

from pyspark.sql import DataFrame, SparkSession

from gridledger.operators import demand
from gridledger.operators.history import current_areas
from gridledger.plans.history import append_area_extracts, upsert_area_history
from gridledger.sources.storage import create_scratch_folder
from gridledger.sources.tables import read_table, read_tables


def area_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the decoded reports into the stored demand table and return the result."""
    tables = read_tables(spark, data_dir, "area_history", "sheet_cells", "report_files")
    return upsert_area_history(*tables, create_scratch_folder(spark, "upsert"))


def append_area_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the dated and undated extracts to the history, merging their different schemas."""
    area_history, cells = read_tables(spark, data_dir, "area_history", "sheet_cells")
    return append_area_extracts(
        area_history, cells, create_scratch_folder(spark, "batches")
    )


def grid_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum demand, supply and shortfall per grid and day, and find the area with the largest shortfall."""
    return demand.daily_balance(_read_current_areas(spark, data_dir))


def area_demand_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand and the share served by area and month, with rollup subtotals."""
    return demand.monthly_rollup(_read_current_areas(spark, data_dir))


def demand_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing days in each area's demand series by linear interpolation."""
    return demand.fill_gaps(_read_current_areas(spark, data_dir))


def demand_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lag features and trailing window statistics to each reading."""
    return demand.add_lag_features(_read_current_areas(spark, data_dir))


def shortage_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive days on which an area's demand exceeded its supply."""
    return demand.find_shortage_periods(_read_current_areas(spark, data_dir))


def peak_demand_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three days by demand per area and year."""
    return demand.find_peak_days(_read_current_areas(spark, data_dir))


def demand_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each area's monthly median demand with the same month a year earlier."""
    return demand.year_over_year(_read_current_areas(spark, data_dir))


def demand_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose demand into trend, weekly seasonality and remainder."""
    return demand.decompose(_read_current_areas(spark, data_dir))


def demand_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers relative to the median of the surrounding days, such as factor-of-ten errors."""
    return demand.detect_outliers(_read_current_areas(spark, data_dir))


def demand_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply exponential smoothing to each area's demand, with a one-step-ahead forecast per reading."""
    return demand.smooth(_read_current_areas(spark, data_dir))


def approx_load_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each grid's load-duration curve."""
    return demand.load_duration(_read_current_areas(spark, data_dir))


def _read_current_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_areas(read_table(spark, data_dir, "area_history"))
