"""Queries that run an incremental job over all available input and return its persisted output."""

from pyspark.sql import DataFrame, SparkSession

from gridledger.sources.storage import create_scratch_folder
from gridledger.sources.tables import read_table, stream_table
from gridledger.streaming import archive, history, workbooks


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each workbook exactly once and report its status and stored cells."""
    return workbooks.ingest_cells(
        stream_table(spark, data_dir, "workbooks"), *_folders(spark)
    )


def stream_area_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert demand and supply by area and day, keeping the values from the latest report."""
    return workbooks.maintain_area_demand(
        stream_table(spark, data_dir, "workbooks"), *_folders(spark)
    )


def stream_station_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the first-seen station registry, updating it when an older report arrives late."""
    return workbooks.maintain_station_registry(
        stream_table(spark, data_dir, "workbooks"), *_folders(spark)
    )


def stream_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days with and without a report in each folder."""
    return archive.maintain_coverage(
        stream_table(spark, data_dir, "report_files"), *_folders(spark)
    )


def stream_download_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a deduplicated queue of daily reports that have not been downloaded."""
    pages = stream_table(spark, data_dir, "listing_pages")
    files = read_table(spark, data_dir, "report_files")
    return archive.maintain_download_queue(pages, files, *_folders(spark))


def stream_weekly_fuel_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly energy and fuel cost by fuel, without double-counting replays or corrections."""
    records = stream_table(spark, data_dir, "plant_history")
    known_stations = read_table(spark, data_dir, "known_stations")
    return history.maintain_weekly_fuel_cost(records, known_stations, *_folders(spark))


def stream_shortage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect severe shortage episodes for each area."""
    return history.maintain_shortage_episodes(
        stream_table(spark, data_dir, "area_history"), *_folders(spark)
    )


def stream_supply_vs_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each report's area and plant extracts to compare supply with output."""
    areas, plants = (
        stream_table(spark, data_dir, table_name)
        for table_name in ("area_history", "plant_history")
    )
    return history.maintain_report_matches(areas, plants, *_folders(spark))


def _folders(spark: SparkSession) -> tuple[str, str]:
    """Return checkpoint and output paths under a new scratch folder."""
    folder = create_scratch_folder(spark, "stream")
    return f"{folder}/checkpoint", f"{folder}/output"
