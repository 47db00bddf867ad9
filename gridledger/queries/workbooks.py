"""Queries that decode raw workbooks."""

from pyspark.sql import DataFrame, SparkSession

from gridledger.plans import extraction
from gridledger.plans.monthly import reconcile_monthly_reports
from gridledger.plans.refresh import refresh_archive
from gridledger.sources.storage import create_scratch_folder
from gridledger.sources.tables import read_table, read_tables


def workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every non-blank cell from the two report sheets."""
    workbooks = read_table(spark, data_dir, "workbooks")
    return extraction.extract_cells(
        spark, workbooks, create_scratch_folder(spark, "cells")
    ).drop("grid_id", "file_name")


def area_demand_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract daily demand and supply per area."""
    workbooks = read_table(spark, data_dir, "workbooks")
    return extraction.extract_area_demand(
        spark, workbooks, create_scratch_folder(spark, "areas")
    )


def plant_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract energy, fuel cost and peak output per plant from the default start date onward."""
    workbooks = read_table(spark, data_dir, "workbooks")
    return extraction.extract_plant_generation(
        spark, workbooks, create_scratch_folder(spark, "generation")
    )


def plant_generation_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract plant generation records from each folder's latest workbook."""
    workbooks = read_table(spark, data_dir, "workbooks")
    return extraction.extract_latest_generation(
        spark, workbooks, create_scratch_folder(spark, "latest")
    )


def plant_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's attributes and area from its first occurrence."""
    workbooks = read_table(spark, data_dir, "workbooks")
    return extraction.build_station_registry(
        spark, workbooks, create_scratch_folder(spark, "registry")
    ).stations


def new_station_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file in which each station first appears."""
    workbooks = read_table(spark, data_dir, "workbooks")
    return extraction.build_station_registry(
        spark, workbooks, create_scratch_folder(spark, "registry")
    ).log


def skipped_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the workbooks that each extraction must skip, with the reason."""
    workbooks = read_table(spark, data_dir, "workbooks")
    return extraction.quarantine_workbooks(
        spark, workbooks, create_scratch_folder(spark, "quarantine")
    )


def archive_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize file names, check coverage, extract all datasets and return a summary per folder."""
    tables = read_tables(
        spark, data_dir, "workbooks", "name_overrides", "report_files", "report_folders"
    )
    workbooks, overrides, files, folders = tables
    output_dir = create_scratch_folder(spark, "refresh")
    return refresh_archive(
        spark, workbooks, output_dir, overrides=overrides, files=files, folders=folders
    )


def monthly_report_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each folder's monthly report totals against their line items and the daily figures."""
    tables = read_tables(
        spark,
        data_dir,
        "monthly_workbooks",
        "area_history",
        "plant_history",
        "report_files",
    )
    return reconcile_monthly_reports(
        *tables, create_scratch_folder(spark, "monthly-totals")
    )
