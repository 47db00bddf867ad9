"""Queries that validate and repair decoded reports."""

from pyspark.sql import DataFrame, SparkSession

from gridledger.operators import (
    audits,
    capacity,
    catalog,
    duplicates,
    profiling,
    recovery,
    revisions,
)
from gridledger.operators.extraction import (
    extract_area_and_station_rows,
    area_rows,
    plant_records,
    station_rows,
)
from gridledger.sources.tables import read_table, read_tables


def raw_plant_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plant records with their raw cell text to show which values type casting would lose."""
    return audits.untyped_plant_records(
        read_table(spark, data_dir, "sheet_cells").drop("grid_id")
    )


def report_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the date in each report's file name against its sheet dates, suggesting a new name on mismatch."""
    cells, files, overrides = read_tables(
        spark, data_dir, "sheet_cells", "report_files", "name_overrides"
    )
    return audits.check_report_dates(
        cells, catalog.apply_name_catalog(catalog.name_catalog(files, overrides))
    )


def layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports whose sheet layout differs from the previous report in the folder."""
    return revisions.detect_layout_changes(
        *read_tables(spark, data_dir, "sheet_cells", "report_files")
    )


def shifted_layout_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover area and plant records from reports whose sheets, captions or rows have moved."""
    return recovery.recover_records(
        *read_tables(spark, data_dir, "sheet_cells", "report_files")
    )


def report_revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells that changed between consecutive revisions of a daily report."""
    return revisions.diff_revisions(
        *read_tables(spark, data_dir, "sheet_cells", "report_files")
    )


def near_duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of reports within a grid that have nearly identical values, regardless of name or date."""
    return duplicates.find_similar_reports(read_table(spark, data_dir, "sheet_cells"))


def subtotal_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each reported area subtotal with the sum of the stations in its section."""
    return audits.reconcile_subtotals(
        read_table(spark, data_dir, "sheet_cells").drop("grid_id")
    )


def load_shed_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find area rows with inconsistent demand, supply and load shed values."""
    return audits.check_load_shed(
        area_rows(read_table(spark, data_dir, "sheet_cells").drop("grid_id"))
    )


def reserve_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare available station capacity with area demand per grid and day."""
    cells, files = read_tables(spark, data_dir, "sheet_cells", "report_files")
    return capacity.compute_reserve_margins(
        *extract_area_and_station_rows(cells), files
    )


def peak_over_declared_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plant peaks that exceed the station's declared capacity as of the report date."""
    cells, files = read_tables(spark, data_dir, "sheet_cells", "report_files")
    return capacity.find_peaks_over_capacity(
        plant_records(cells), station_rows(cells), files
    )


def cell_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile cell values by grid, sheet and cell type."""
    return profiling.profile_cells(read_table(spark, data_dir, "sheet_cells"))


def frequent_cell_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent labels and placeholders as candidates for captions and null tokens."""
    return profiling.find_frequent_texts(read_table(spark, data_dir, "sheet_cells"))
