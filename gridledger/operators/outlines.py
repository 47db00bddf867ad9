"""Summarize each sheet's dimensions, captions and dates in a single scan that shuffles only a few rows per file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.functions.dates import cell_date
from gridledger.functions.text import contains_ignore_case
from gridledger.layout import STANDARD, ReportLayout
from gridledger.operators import extraction
from gridledger.operators.sheets import get_file_columns


def build_sheet_outlines(
    cells: DataFrame, layout: ReportLayout = STANDARD
) -> DataFrame:
    """Return one row per file and sheet with its dimensions, caption rows, dates and any decoder ``status`` and ``detail``.

    The area date is in the cell next to a caption, so the first aggregation groups rows containing either
    separately. All other cells of a sheet are pre-aggregated into one row before the shuffle.
    """
    areas, row = layout.areas, F.col("row_idx")
    on_area_sheet = F.col("sheet") == areas.sheet
    is_anchor = on_area_sheet & contains_ignore_case("value", areas.anchor)
    is_date_marker = on_area_sheet & contains_ignore_case("value", areas.date_marker)
    is_date_candidate = on_area_sheet & extraction.may_be_area_date(areas)
    sheet_key = [*get_file_columns(cells), "sheet"]
    partial_aggregates = cells.groupBy(
        *sheet_key,
        F.when(is_date_marker | is_date_candidate, row).alias("notable_row"),
        F.when(row.isNull(), F.col("kind")).alias("status"),
        F.when(row.isNull(), F.col("value")).alias("detail"),
    ).agg(
        F.max("row_idx").alias("last_row"),
        F.max("col_idx").alias("last_column"),
        F.min(F.when(is_anchor, row)).alias("anchor_row"),
        F.min(F.when(is_date_marker, row)).alias("date_row"),
        F.min(F.when(is_date_candidate, cell_date("value"))).alias("area_date"),
        F.min(
            F.when(extraction.is_plant_date_cell(layout.plants), cell_date("value"))
        ).alias("plant_date"),
    )
    return partial_aggregates.groupBy(*sheet_key).agg(
        F.max("status").alias("status"),
        F.max("detail").alias("detail"),
        F.coalesce(F.max("last_row") + 1, F.lit(0)).alias("height"),
        F.coalesce(F.max("last_column") + 1, F.lit(0)).alias("width"),
        F.min("anchor_row").alias("anchor_row"),
        F.min("date_row").alias("date_row"),
        F.min_by("area_date", "date_row").alias("report_date"),
        F.min("plant_date").alias("plant_date"),
    )


def build_report_outlines(
    cells: DataFrame, layout: ReportLayout = STANDARD
) -> DataFrame:
    """Return one row per file with the layout and date of its area and plant sheets. Missing values are null."""

    def get_sheet_value(sheet: str, name: str) -> Column:
        return F.max(F.when(F.col("sheet") == sheet, F.col(name)))

    area_sheet = layout.areas.sheet
    plant_sheet = layout.plants.sheet
    return (
        build_sheet_outlines(cells, layout)
        .groupBy("file_id")
        .agg(
            get_sheet_value(area_sheet, "width").alias("forecast_width"),
            get_sheet_value(area_sheet, "anchor_row").alias("anchor_row"),
            get_sheet_value(area_sheet, "date_row").alias("date_row"),
            get_sheet_value(plant_sheet, "height").alias("generation_height"),
            get_sheet_value(area_sheet, "report_date").alias("area_date"),
            get_sheet_value(plant_sheet, "plant_date").alias("plant_date"),
        )
    )
