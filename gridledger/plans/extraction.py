"""Jobs that extract datasets from raw workbooks.

``archive`` is a table of workbooks or a path (see ``sources.archive``). Each workbook is decoded once
per job. In addition to its CSV, a job writes the same rows as a table and logs unusable files to
``<dataset>_skipped``. An invalid file never fails the job.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from gridledger.functions.dates import date_from_prefix
from gridledger.layout import REPORT_SHEETS, STANDARD, STATION_FIELDS, ReportLayout
from gridledger.operators import extraction, validation
from gridledger.operators.keys import latest_per_key
from gridledger.operators.outlines import build_sheet_outlines
from gridledger.operators.registry import first_seen
from gridledger.plans import datasets
from gridledger.session import run_concurrently
from gridledger.sources.archive import Archive, list_archive, open_archive, open_files
from gridledger.sources.storage import scratch_tables, write_table
from gridledger.sources.workbooks import select_cells, decode_workbooks, rejects_of


class Registry(NamedTuple):
    """The first-seen record of each station, and a log of the file it came from."""

    stations: DataFrame
    log: DataFrame


def extract_cells(
    spark: SparkSession,
    archive: Archive,
    output: str,
    sheets: Sequence[str] = REPORT_SHEETS,
) -> DataFrame:
    """Decode the given sheets of every workbook into ``cells``, and write failures to ``rejects``.

    The stored table includes status rows so that downstream jobs can tell why a file produced no cells.
    """
    workbooks = open_archive(spark, archive).select(
        "file_id", "grid_id", "file_name", "content"
    )
    decoded = write_table(decode_workbooks(workbooks, sheets), f"{output}/cells")
    write_table(rejects_of(decoded), f"{output}/rejects")
    return select_cells(decoded)


def extract_area_demand(
    spark: SparkSession,
    archive: Archive,
    output: str,
    typed: bool = True,
    layout: ReportLayout = STANDARD,
) -> DataFrame:
    """Extract demand and supply per area from the ``.xlsm`` files into ``area_demand_supply.csv``."""

    def extract(sheet_table: DataFrame) -> DataFrame:
        rows = extraction.extract_area_rows(sheet_table, layout.areas, typed)
        return rows.select("file_id", "row_idx", "grid_id", *datasets.AREAS.headers)

    workbooks = open_archive(spark, archive)
    spec = validation.area_input_spec(layout)
    return _run_extraction(
        workbooks, spec, ["grid_id"], extract, output, [datasets.AREAS]
    )


def extract_plant_generation(
    spark: SparkSession,
    archive: Archive,
    output: str,
    start_date: date = validation.DEFAULT_START_DATE,
    typed: bool = True,
    layout: ReportLayout = STANDARD,
) -> DataFrame:
    """Extract energy, cost and peaks per plant, from ``start_date`` on, into ``plant_generation.csv``."""

    def extract(sheet_table: DataFrame) -> DataFrame:
        file_date = date_from_prefix("file_name").alias("file_date")
        records = extraction.extract_plant_records(sheet_table, layout.plants, typed)
        return records.select(
            "file_id", "col_idx", "grid_id", file_date, *datasets.GENERATION.headers
        )

    workbooks = open_archive(spark, archive)
    spec = validation.generation_input_spec(start_date, layout)
    return _run_extraction(
        workbooks, spec, ["grid_id"], extract, output, [datasets.GENERATION]
    )


def extract_latest_generation(
    spark: SparkSession,
    archive: Archive,
    output: str,
    typed: bool = True,
    layout: ReportLayout = STANDARD,
) -> DataFrame:
    """Extract the plants of one workbook, or of each folder's newest, into ``latest_generation.csv``.

    The file is taken whatever its name, and no older file stands in for one that cannot be used.
    """

    def extract(sheet_table: DataFrame) -> DataFrame:
        records = extraction.extract_plant_records(sheet_table, layout.plants, typed)
        return records.select(
            "folder_id", "col_idx", "file_id", *datasets.GENERATION.headers
        )

    files = list_archive(spark, archive)
    latest_files = open_files(
        files,
        latest_per_key(files.drop("content"), ["folder_id"], "modified_at", "file_id"),
    )
    spec = replace(validation.generation_input_spec(None, layout), extensions=None)
    return _run_extraction(
        latest_files, spec, ["folder_id"], extract, output, [datasets.LATEST_GENERATION]
    )


def build_station_registry(
    spark: SparkSession,
    archive: Archive,
    output: str,
    area_from_below: bool = False,
    typed: bool = True,
    layout: ReportLayout = STANDARD,
) -> Registry:
    """Write each station as first seen to ``station_registry.csv``, and its file to ``new_stations.csv``."""

    def extract(sheet_table: DataFrame) -> DataFrame:
        return first_seen(
            extraction.extract_station_rows(sheet_table, layout.stations, typed),
            area_from_below,
        )

    workbooks = open_archive(spark, archive)
    spec = validation.registry_input_spec(layout)
    rows = _run_extraction(
        workbooks,
        spec,
        ["grid_id"],
        extract,
        output,
        [datasets.REGISTRY, datasets.NEW_STATIONS],
    )
    return Registry(
        stations=rows.select("file_id", "row_idx", "grid_id", *STATION_FIELDS, "area"),
        log=rows.select("grid_id", "file_id", "file_name", "power_station"),
    )


def quarantine_workbooks(
    spark: SparkSession,
    archive: Archive,
    output: str,
    start_date: date = validation.DEFAULT_START_DATE,
    layout: ReportLayout = STANDARD,
) -> DataFrame:
    """Validate the workbooks for all three extractions in one pass, and log those to skip to ``skipped_files``."""
    specs = validation.all_input_specs(start_date, layout)
    outlines = build_sheet_outlines(
        validation.decode_for_jobs(open_archive(spark, archive), specs), layout
    )
    return write_table(
        validation.build_skip_log(outlines, specs), f"{output}/skipped_files"
    )


def _run_extraction(
    workbooks: DataFrame,
    spec: validation.InputSpec,
    passthrough_cols: Sequence[str],
    extract: Callable[[DataFrame], DataFrame],
    output: str,
    csvs: Sequence[datasets.CsvDataset],
) -> DataFrame:
    """Decode once, write the output table (named after the first dataset) and the skip log, then write the CSVs."""
    path = f"{output}/{csvs[0].name}"
    with scratch_tables(workbooks.sparkSession) as scratch:
        sheet_table = scratch.store(
            validation.decode_to_sheet_table(workbooks, spec, passthrough_cols)
        )
        rows, _ = run_concurrently(
            workbooks.sparkSession,
            lambda: write_table(extract(sheet_table), path),
            lambda: write_table(
                validation.build_skip_log_from_table(sheet_table, spec),
                f"{path}_skipped",
            ),
        )
    run_concurrently(
        workbooks.sparkSession,
        *[partial(csv.write, rows, f"{output}/{csv.name}.csv") for csv in csvs],
    )
    return rows
