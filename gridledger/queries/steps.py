"""Queries that run individual pipeline steps in isolation against the input tables.

Use them to find which step caused an incorrect report.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.functions import dates, names
from gridledger.layout import AREA_FIELDS, STANDARD, STATION_FIELDS
from gridledger.operators import (
    catalog,
    coverage,
    extraction,
    listings,
    registry,
    sheets,
    validation,
)
from gridledger.operators.keys import union_by_name
from gridledger.plans.datasets import AREAS
from gridledger.sources.csv_files import read_csv
from gridledger.sources.storage import create_scratch_folder
from gridledger.sources.tables import read_table, read_tables
from gridledger.sources.workbooks import decode_workbooks, rejects_of

_STATION_ROW_COLUMNS = ("file_id", "row_idx", "power_station")


def extract_download_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the resolved download URLs from every fetched page."""
    return _read_download_links(spark, data_dir).select("page_id", "pos", "url")


def extract_next_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the next-page URL from every fetched page."""
    return listings.extract_page_links(
        read_table(spark, data_dir, "listing_pages")
    ).select("page_id", "next_url")


def url_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the destination file name for each distinct download URL."""
    return _read_download_links(spark, data_dir).select("url", "file_name").distinct()


def limit_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily listing pages that a download run visits."""
    pages = read_table(spark, data_dir, "listing_pages")
    visited = listings.visited_pages(pages, listings.DAILY, listings.LAST_DAILY_PAGE)
    return visited.select("folder_id", "page_no", "page_id")


def pending_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first link, across all fetched pages, to each file missing from its folder."""
    pending = listings.find_pending_downloads(
        _read_download_links(spark, data_dir), _files(spark, data_dir)
    )
    return pending.select("folder_id", "file_name", "page_id", "url")


def download_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the daily and monthly download manifests, tagging each row with its feed."""
    pages, files = read_tables(spark, data_dir, "listing_pages", "report_files")
    manifests = {
        listings.DAILY: listings.daily_manifest(pages, files),
        listings.MONTHLY: listings.monthly_manifest(pages),
    }
    return union_by_name(
        *[
            manifest.withColumn("feed", F.lit(feed))
            for feed, manifest in manifests.items()
        ]
    )


def is_canonical_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag files that already have a canonical, date-based name."""
    return _read_files_with_columns(
        spark, data_dir, is_canonical=names.is_canonical_name("file_name")
    )


def is_copy_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag files whose name indicates a duplicate download."""
    return _read_files_with_columns(
        spark, data_dir, is_copy=names.is_copy_name("file_name")
    )


def normalize_report_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the spelling of the report title in each file name."""
    return _read_files_with_columns(
        spark, data_dir, normalized_name=names.normalize_report_name("file_name")
    )


def date_from_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the date at the start of each file name."""
    return _read_files_with_columns(
        spark, data_dir, prefix_date=dates.date_from_prefix("file_name")
    )


def date_from_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse a year-month-day date from anywhere in each file name."""
    return _read_files_with_columns(
        spark, data_dir, name_date=dates.date_from_name("file_name")
    )


def date_from_messy_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the manually entered, day-first date in each file name."""
    return _read_files_with_columns(
        spark, data_dir, day_first_date=dates.date_from_messy_name("file_name")
    )


def canonical_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each file's canonical name from its day-first date."""
    target = names.canonical_file_name(
        dates.date_from_messy_name("file_name"), "file_name"
    )
    return _read_files_with_columns(spark, data_dir, target=target)


def apply_name_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file with its active manual name override, if any."""
    files, overrides = read_tables(spark, data_dir, "report_files", "name_overrides")
    return catalog.with_override(files, overrides).select(
        "file_id", "file_name", "override"
    )


def resolve_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that cannot be renamed because of a target name collision."""
    name_catalog = catalog.name_catalog(
        *read_tables(spark, data_dir, "report_files", "name_overrides")
    )
    return name_catalog.filter("status = 'collision'").select(
        "file_id", "file_name", "target"
    )


def date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest report date for each folder."""
    return coverage.date_bounds(_files(spark, data_dir))


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one row per folder and expected report date."""
    return date_bounds(spark, data_dir).select(
        "folder_id", dates.date_spine("start_date", "end_date").alias("day")
    )


def missing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates with no report in each folder."""
    return coverage.missing_days(_files(spark, data_dir))


def sort_report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dated files in ascending date order."""
    sort_columns = ["file_date", "file_name", "file_id"]
    return (
        coverage.dated_files(_files(spark, data_dir))
        .select(sort_columns)
        .orderBy(sort_columns)
    )


def filter_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files with a workbook extension."""
    return (
        _files(spark, data_dir)
        .filter(names.has_extension("file_name"))
        .select("file_id", "file_name")
    )


def filter_start_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the workbooks dated on or after the generation extract's start date."""
    return (
        _files(spark, data_dir)
        .filter(validation.generation_input_spec().opens())
        .select("file_id", "file_name")
    )


def scan_workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full decoder output: cells, plus a status row per file and sheet."""
    return decode_workbooks(
        read_table(spark, data_dir, "workbooks").select("file_id", "content")
    )


def reject_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sheets that could not be decoded, with the rejection reason."""
    return rejects_of(scan_workbook_cells(spark, data_dir))


def coerce_cell_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct cell value that parses as a date, with its count and parsed date."""
    value_counts = (
        _read_cells(spark, data_dir).groupBy("value").agg(F.count("*").alias("cells"))
    )
    return value_counts.withColumn("day", dates.cell_date("value")).filter(
        "day IS NOT NULL"
    )


def find_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the row indexes of each report's area caption and date caption."""
    return (
        _read_area_table(spark, data_dir)
        .select("file_id", "anchor_row", "date_row")
        .distinct()
        .dropna(thresh=2)
    )


def attach_report_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date next to each report's date caption, or null if that cell has no valid date."""
    date_rows = _read_area_table(spark, data_dir).filter("row_idx = date_row")
    return date_rows.select("file_id", "date_row", "report_date")


def slice_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-blank rows of each area block as strings, including sheets the extract would skip."""
    area_layout = STANDARD.areas
    block = sheets.slice_block(
        _read_area_table(spark, data_dir),
        "anchor_row",
        area_layout.offset,
        area_layout.height,
    )
    return sheets.drop_blank_rows(block, AREA_FIELDS).select(
        "file_id", "row_idx", *AREA_FIELDS
    )


def drop_blank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area rows that have an area, demand or supply value, without numeric casts."""
    return extraction.area_rows(_read_cells(spark, data_dir), typed=False).select(
        "file_id", "row_idx", *AREAS.headers
    )


def union_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the area history with the newly extracted area rows by column name."""
    return union_by_name(
        read_table(spark, data_dir, "area_history"),
        extraction.area_rows(_read_cells(spark, data_dir)),
    )


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the area history to CSV and read it back."""
    path = f"{create_scratch_folder(spark, 'csv')}/area_history.csv"
    AREAS.write(read_table(spark, data_dir, "area_history"), path)
    return read_csv(spark, path, "Area string, Demand double, Supply double, Date date")


def scan_sheet_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-blank rows below the header of each station list, as strings."""
    rows = extraction.station_table(_read_cells(spark, data_dir)).filter(
        F.col("row_idx") >= STANDARD.stations.first_row
    )
    return sheets.drop_blank_rows(rows, STATION_FIELDS).select(
        "file_id", "row_idx", *STATION_FIELDS
    )


def select_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both tables with columns named by position: five for stations, and all except load shed for areas."""
    stations = scan_sheet_table(spark, data_dir)
    areas = slice_block(spark, data_dir).drop("load_shed")
    return union_by_name(
        stations.selectExpr("'station' AS dataset", "*"),
        areas.selectExpr("'area' AS dataset", "*"),
    )


def drop_null_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station list rows with a non-null station name."""
    return _read_station_list(spark, data_dir).select(*_STATION_ROW_COLUMNS)


def drop_total_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station list rows with a non-null station name, excluding totals."""
    return sheets.drop_total_rows(drop_null_key(spark, data_dir), "power_station")


def clean_area_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subtotal row with its cleaned area label."""
    return (
        _read_station_list(spark, data_dir)
        .filter("label IS NOT NULL")
        .select(*_STATION_ROW_COLUMNS, "label")
    )


def carry_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each station row's area from the preceding subtotal row."""
    return extraction.station_rows(_read_cells(spark, data_dir)).select(
        *_STATION_ROW_COLUMNS, F.col("area_above").alias("area")
    )


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct station names in each grid's reports."""
    return (
        extraction.station_rows(_read_cells(spark, data_dir))
        .select(*registry.STATION_KEY)
        .distinct()
    )


def new_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station names that appear in the reports but not in the registry."""
    return registry.filter_unknown_stations(
        distinct_keys(spark, data_dir), read_table(spark, data_dir, "known_stations")
    )


def first_seen_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's rows from the first decoded report that lists it."""
    rows = extraction.station_rows(_read_cells(spark, data_dir))
    rows_with_file_name = rows.join(
        _files(spark, data_dir).select("file_id", "file_name"), "file_id"
    )
    return registry.first_seen(rows_with_file_name).select(
        "grid_id", *_STATION_ROW_COLUMNS, "file_name"
    )


def transpose_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transpose each generation sheet into one typed record per column."""
    return extraction.plant_records(_read_cells(spark, data_dir)).select(
        "file_id", "col_idx", *STANDARD.plants.rows
    )


def broadcast_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate each sheet's report date to its plant records."""
    return extraction.plant_records(_read_cells(spark, data_dir)).select(
        "file_id", "col_idx", "report_date"
    )


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_files")


def _read_files_with_columns(
    spark: SparkSession, data_dir: str, **columns: Column
) -> DataFrame:
    return _files(spark, data_dir).select("file_id", "file_name").withColumns(columns)


def _read_download_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.explode_download_links(
        listings.extract_page_links(read_table(spark, data_dir, "listing_pages"))
    )


def _read_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_cells")


def _read_area_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return extraction.area_table(_read_cells(spark, data_dir))


def _read_station_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return extraction.extract_station_list(
        extraction.station_table(_read_cells(spark, data_dir))
    )
