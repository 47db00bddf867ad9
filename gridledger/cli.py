"""Command-line interface with one subcommand per job, plus ``query`` to run a predefined query."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridledger.layout import REPORT_SHEETS
from gridledger.operators.listings import LAST_DAILY_PAGE, LAST_MONTHLY_PAGE
from gridledger.operators.validation import DEFAULT_START_DATE
from gridledger.plans import archive, extraction, forecasts, history, monthly, registry
from gridledger.plans.refresh import catch_up_archive, refresh_archive
from gridledger.queries import find_queries
from gridledger.session import build_session
from gridledger.sources.archive import stream_archive
from gridledger.sources.csv_files import read_csv
from gridledger.sources.storage import write_table
from gridledger.sources.tables import SCHEMAS, read_tables, stream_table
from gridledger.streaming.archive import maintain_coverage, maintain_download_queue
from gridledger.streaming.history import (
    maintain_report_matches,
    maintain_shortage_episodes,
    maintain_weekly_fuel_cost,
)
from gridledger.streaming.workbooks import (
    ingest_cells,
    maintain_area_demand,
    maintain_station_registry,
)

# Jobs for the ``update`` subcommand: name -> (function, input tables).
UPDATES = {
    "area-history": (
        history.upsert_area_history,
        ["area_history", "sheet_cells", "report_files"],
    ),
    "monthly-totals": (
        monthly.reconcile_monthly_reports,
        ["monthly_workbooks", "area_history", "plant_history", "report_files"],
    ),
    "plant-history": (
        history.reload_plant_history,
        ["plant_history", "sheet_cells", "report_files"],
    ),
    "plant-validation": (history.validate_plant_history, ["plant_history"]),
    "registry": (
        registry.extend_registry,
        ["known_stations", "sheet_cells", "report_files"],
    ),
    "registry-export": (registry.export_registry, ["known_stations"]),
    "station-versions": (
        registry.update_station_versions,
        ["sheet_cells", "report_files"],
    ),
}
# Jobs for the ``stream`` subcommand: name -> (function, streaming input tables, static input tables).
STREAMS = {
    "area-demand": (maintain_area_demand, ["workbooks"], []),
    "registry": (maintain_station_registry, ["workbooks"], []),
    "coverage": (maintain_coverage, ["report_files"], []),
    "download-queue": (maintain_download_queue, ["listing_pages"], ["report_files"]),
    "weekly-fuel-cost": (
        maintain_weekly_fuel_cost,
        ["plant_history"],
        ["known_stations"],
    ),
    "shortage-episodes": (maintain_shortage_episodes, ["area_history"], []),
    "report-matches": (maintain_report_matches, ["area_history", "plant_history"], []),
}

_OVERRIDES_CSV_SCHEMA = "override_id bigint, file_name string, target string"

_Option = Callable[[argparse.ArgumentParser], object]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show the first rows of its result."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    settings = dict(setting.split("=", 1) for setting in options.pop("conf"))
    job(build_session(settings=settings), **options).show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gridledger", description="Turn power-grid reports into tables with Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def make_option(flag: str, **kwargs) -> _Option:
        return lambda subparser: subparser.add_argument(flag, **kwargs)

    def add_command(
        name: str, job: Callable[..., DataFrame], *options: _Option
    ) -> None:
        summary = inspect.getdoc(job).splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        for add_option in options:
            add_option(subparser)
        subparser.add_argument(
            "--output", required=True, help="folder in which the datasets are written"
        )

    source = make_option(
        "--archive",
        required=True,
        help="a folder of reports, a pattern of folders, a file or a table",
    )
    path = make_option(
        "--path", required=True, help="a folder of reports, or a pattern of folders"
    )
    folders = make_option(
        "--folders",
        required=True,
        help="Parquet table that gives the id of each folder path",
    )
    changes = make_option(
        "--changes", action="store_true", help="show what changed since the last run"
    )
    data_dir = make_option(
        "--data-dir", required=True, help="folder of the input tables"
    )
    pages = make_option(
        "--pages", required=True, help="Parquet table of fetched listing pages"
    )
    start_date = make_option(
        "--start-date",
        type=date.fromisoformat,
        default=DEFAULT_START_DATE,
        help="first generation file",
    )
    overrides = make_option(
        "--overrides", help="Parquet table, or CSV headed override_id,file_name,target"
    )
    raw = make_option(
        "--raw",
        dest="typed",
        action="store_false",
        help="keep figures as found instead of as numbers",
    )
    area_from_below = make_option(
        "--area-from-below",
        action="store_true",
        help="label stations by the subtotal below them",
    )
    checkpoint = make_option(
        "--checkpoint",
        required=True,
        help="folder that keeps the job's progress between runs",
    )
    batch_size = make_option(
        "--files-per-batch",
        type=int,
        help="work through a backlog this many files at a time",
    )
    buckets = make_option(
        "--buckets",
        type=int,
        default=argparse.SUPPRESS,
        help="parts of a new table that is kept by hash",
    )
    forecast_start = make_option(
        "--start", type=date.fromisoformat, required=True, help="first day to forecast"
    )
    forecast_days = make_option(
        "--days", type=int, default=7, help="number of days to forecast"
    )

    add_command(
        "refresh", _run_refresh, source, start_date, overrides, area_from_below, changes
    )
    add_command("list-files", archive.catalog_files, path, start_date)
    add_command("audit-downloads", _audit_downloads, path, pages, folders)
    add_command(
        "names",
        _build_name_catalog,
        source,
        overrides,
        make_option("--strict", action="store_true", help="refuse doubtful dates"),
    )
    add_command("coverage", archive.report_coverage, source)
    add_command(
        "cells",
        extraction.extract_cells,
        source,
        make_option("--sheets", nargs="+", default=REPORT_SHEETS),
    )
    add_command("areas", extraction.extract_area_demand, source, raw)
    add_command(
        "generation", extraction.extract_plant_generation, source, start_date, raw
    )
    add_command("latest-generation", extraction.extract_latest_generation, source, raw)
    add_command("registry", _build_registry, source, raw, area_from_below)
    add_command("validate", extraction.quarantine_workbooks, source, start_date)
    add_command(
        "daily-downloads",
        _list_missing_daily_reports,
        pages,
        source,
        make_option("--last-page", type=int, default=LAST_DAILY_PAGE),
    )
    add_command(
        "monthly-downloads",
        _list_monthly_reports,
        pages,
        make_option("--last-page", type=int, default=LAST_MONTHLY_PAGE),
    )
    add_command("ingest", _ingest, source, checkpoint, batch_size)
    add_command("update", _update_table, make_option("name", choices=UPDATES), data_dir)
    add_command(
        "stream",
        _stream,
        make_option("name", choices=STREAMS),
        data_dir,
        checkpoint,
        batch_size,
        buckets,
    )
    add_command(
        "forecast-demand", _forecast_demand, data_dir, forecast_start, forecast_days
    )
    add_command(
        "forecast-fuel", _forecast_fuel, data_dir, forecast_start, forecast_days
    )
    add_command(
        "query",
        _run_query,
        make_option("name", choices=sorted(find_queries()), metavar="name"),
        data_dir,
    )
    return parser


def _run_refresh(
    spark: SparkSession, overrides: str | None, changes: bool, **options
) -> DataFrame:
    """Normalize file names, check coverage and extract all datasets; rerun to resume or catch up."""
    job = catch_up_archive if changes else refresh_archive
    return job(spark, overrides=_read_overrides(spark, overrides), **options)


def _audit_downloads(
    spark: SparkSession, path: str, pages: str, folders: str, output: str
) -> DataFrame:
    """Find empty and corrupt files, the resulting coverage gaps and the URLs to download again."""
    return archive.audit_downloads(
        spark, path, spark.read.parquet(pages), output, spark.read.parquet(folders)
    )


def _build_name_catalog(
    spark: SparkSession, overrides: str | None, **options
) -> DataFrame:
    """Derive a canonical date-based name for each report without moving any files."""
    return archive.catalog_names(
        spark, overrides=_read_overrides(spark, overrides), **options
    )


def _build_registry(spark: SparkSession, **options) -> DataFrame:
    """Build the station registry from first-seen records, along with a log of their source files."""
    return extraction.build_station_registry(spark, **options).stations


def _list_missing_daily_reports(
    spark: SparkSession, pages: str, **options
) -> DataFrame:
    """List the daily reports that are linked but missing from the archive."""
    return archive.plan_daily_downloads(spark, spark.read.parquet(pages), **options)


def _list_monthly_reports(spark: SparkSession, pages: str, **options) -> DataFrame:
    """List every linked monthly report."""
    return archive.plan_monthly_downloads(spark.read.parquet(pages), **options)


def _ingest(
    spark: SparkSession, archive: str, files_per_batch: int | None, **options
) -> DataFrame:
    """Decode the workbooks that have arrived since the last run."""
    return ingest_cells(stream_archive(spark, archive, files_per_batch), **options)


def _update_table(
    spark: SparkSession, name: str, data_dir: str, output: str
) -> DataFrame:
    """Update a stored table from the input tables."""
    job, tables = UPDATES[name]
    return job(*read_tables(spark, data_dir, *tables), output)


def _stream(
    spark: SparkSession,
    name: str,
    data_dir: str,
    files_per_batch: int | None,
    **options,
) -> DataFrame:
    """Incrementally update a stored table from data added to the input tables since the last run."""
    job, streaming_tables, static_tables = STREAMS[name]
    if "buckets" in options and "buckets" not in inspect.signature(job).parameters:
        raise SystemExit(f"the tables of {name} are not kept in buckets")
    streams = [
        stream_table(spark, data_dir, table, files_per_batch)
        for table in streaming_tables
    ]
    return job(*streams, *read_tables(spark, data_dir, *static_tables), **options)


def _forecast_demand(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Forecast each area's demand."""
    return forecasts.forecast_demand(
        *read_tables(spark, data_dir, "area_history"), **options
    )


def _forecast_fuel(spark: SparkSession, data_dir: str, **options) -> DataFrame:
    """Forecast fuel requirements by grid and fuel type."""
    tables = read_tables(
        spark, data_dir, "plant_history", "area_history", "known_stations", "fuel_rates"
    )
    return forecasts.forecast_fuel_need(*tables, **options)


def _run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> DataFrame:
    """Run a predefined query and write its result as a table."""
    return write_table(find_queries()[name](spark, data_dir), f"{output}/{name}")


def _read_overrides(spark: SparkSession, path: str | None) -> DataFrame | None:
    if path is None:
        return None
    if path.endswith(".csv"):
        return read_csv(spark, path, _OVERRIDES_CSV_SCHEMA)
    return spark.read.schema(SCHEMAS["name_overrides"]).parquet(path)
