"""Schemas and readers for the input tables. Each table is a Parquet file or folder named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

_WORKBOOK_SCHEMA = """
    file_id bigint, folder_id bigint, grid_id bigint, file_name string, modified_at timestamp_ntz, content binary"""
SCHEMAS = {
    "report_folders": "folder_id bigint, grid_id bigint, folder_path string, daily_url string, monthly_url string",
    "report_files": """
        file_id bigint, folder_id bigint, grid_id bigint, file_name string, size_bytes bigint,
        modified_at timestamp_ntz""",
    "workbooks": _WORKBOOK_SCHEMA,
    "sheet_cells": "file_id bigint, grid_id bigint, sheet string, row_idx int, col_idx int, kind string, value string",
    "listing_pages": """
        page_id bigint, folder_id bigint, feed string, page_no int, url string, fetched_at timestamp_ntz,
        html string""",
    "name_overrides": "override_id bigint, folder_id bigint, file_name string, target string",
    "known_stations": """
        entry_id bigint, grid_id bigint, power_station string, area string, fuel_type string,
        installed_capacity double, present_capacity double, producer string""",
    "area_history": """
        file_id bigint, row_idx int, grid_id bigint, report_date date, area string, demand double, supply double,
        loaded_at timestamp_ntz""",
    "plant_history": """
        file_id bigint, col_idx int, grid_id bigint, report_date date, power_plant_name string, energy_kwh double,
        fuel_cost double, day_peak double, evening_peak double, forecast_day_peak double,
        forecast_evening_peak double, loaded_at timestamp_ntz""",
    "fuel_rates": "fuel_type string, unit string, units_per_kwh double",
    "station_days": """
        file_id bigint, row_idx int, grid_id bigint, report_date date, power_station string, area string,
        installed_capacity double, energy_kwh double, loaded_at timestamp_ntz""",
    "monthly_workbooks": _WORKBOOK_SCHEMA,
}
# Backlogs are processed in micro-batches of this size, so an interruption loses at most one batch of work.
BYTES_PER_BATCH = 64 << 30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream of incoming Parquet files."""
    # The file source requires a plain path to be a folder, while a glob can also match a single file.
    return file_stream(spark, SCHEMAS[name], files_per_batch).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )


def file_stream(
    spark: SparkSession, schema: str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that picks up new files regardless of their modification time."""
    # By default Spark ignores a new file whose timestamp is a week older than the newest it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch is None:
        return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    return reader.option("maxFilesPerTrigger", files_per_batch)
