"""Detect changes between consecutive reports. The number of reports per folder, even for one day, is unbounded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.columns import evaluate_once
from gridledger.functions.dates import cell_date
from gridledger.layout import STANDARD, ReportLayout
from gridledger.operators import extraction
from gridledger.operators.ordering import assign_range_partitions, with_previous_value
from gridledger.operators.outlines import build_report_outlines
from gridledger.sources.storage import materialize

_ARRIVAL_ORDER = ("modified_at", "file_id")


def detect_layout_changes(
    cells: DataFrame, files: DataFrame, layout: ReportLayout = STANDARD
) -> DataFrame:
    """Return each folder's first report and every report whose layout differs from the previous one in arrival order."""
    shape = F.struct(
        "forecast_width", "anchor_row", "date_row", "generation_height"
    ).alias("shape")
    reports = build_report_outlines(cells, layout).join(files, "file_id")
    reports = reports.select(
        "folder_id", *_ARRIVAL_ORDER, F.struct("file_id", shape).alias("report")
    )
    partitioned = assign_range_partitions(reports, "folder_id", *_ARRIVAL_ORDER)
    return (
        with_previous_value(
            partitioned, ["folder_id"], _ARRIVAL_ORDER, "report", "previous"
        )
        .filter("report.shape IS DISTINCT FROM previous.shape")
        .select(
            "file_id",
            "folder_id",
            F.col("previous.file_id").alias("previous_file_id"),
            "report.shape.*",
        )
    )


def diff_revisions(
    cells: DataFrame, files: DataFrame, layout: ReportLayout = STANDARD
) -> DataFrame:
    """Return the cells that changed between consecutive reports for the same folder and report date."""
    folder_date_key = ["folder_id", "report_date"]
    dates = cells.filter(extraction.is_plant_date_cell(layout.plants))
    dates = dates.select(
        "file_id", evaluate_once(cell_date("value")).alias("report_date")
    ).dropna()
    reports = assign_range_partitions(
        dates.join(files, "file_id").select(*folder_date_key, *_ARRIVAL_ORDER),
        *folder_date_key,
        *_ARRIVAL_ORDER
    )
    pairs = with_previous_value(
        reports, folder_date_key, _ARRIVAL_ORDER, "file_id", "previous_file_id"
    ).dropna()
    revision_key = ["file_id", "previous_file_id", "report_date"]
    # Materialize the few revised files so Spark knows their size and can avoid shuffling all other cells.
    revision_files = materialize(
        pairs.select(
            *revision_key,
            F.explode(F.array("file_id", "previous_file_id")).alias("side")
        )
    )
    is_new = F.col("side") == F.col("file_id")
    return (
        cells.withColumnRenamed("file_id", "side")
        .filter("value IS NOT NULL")
        .join(revision_files, "side")
        .groupBy(
            "file_id", "sheet", "row_idx", "col_idx", "previous_file_id", "report_date"
        )
        .agg(
            F.max(F.when(~is_new, F.col("value"))).alias("old_value"),
            F.max(F.when(is_new, F.col("value"))).alias("new_value"),
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )
