"""Extract the three datasets of a daily report: area rows, station rows and plant records.

Each takes two steps. ``*_table`` scans and filters the cells once, then shuffles once by file to produce one row
per sheet row or column. ``extract_*`` transforms that table into the dataset. A sheet that fails its ``*_fault``
check yields no rows; its status row lets a job log the failure without decoding the sheet again.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.functions.dates import cell_date
from gridledger.functions.text import contains_ignore_case
from gridledger.layout import (
    AREA_MEASURES,
    CAPACITIES,
    PLANT_MEASURES,
    STANDARD,
    AreaLayout,
    PlantLayout,
    ReportLayout,
    StationLayout,
)
from gridledger.operators import sheets


def area_rows(
    cells: DataFrame, layout: AreaLayout = STANDARD.areas, typed: bool = True
) -> DataFrame:
    """Return demand, supply and load shed per area and file. If ``typed`` is false, measures stay raw strings."""
    return extract_area_rows(area_table(cells, layout), layout, typed)


def area_table(cells: DataFrame, layout: AreaLayout = STANDARD.areas) -> DataFrame:
    """Pivot area cells into rows, with the sheet's ``width``, ``anchor_row``, ``date_row`` and ``report_date``."""
    is_marker = contains_ignore_case("value", layout.anchor, layout.date_marker)
    is_needed = (
        (F.col("col_idx") >= layout.first_column)
        | may_be_area_date(layout)
        | is_marker
        | F.isnull("col_idx")
    )
    return _anchored_table(
        cells.filter((F.col("sheet") == layout.sheet) & is_needed),
        layout,
        layout.columns,
    )


def may_be_area_date(layout: AreaLayout = STANDARD.areas) -> Column:
    """Check whether a cell is in the date column and long enough to be a date, which excludes most numeric cells."""
    return (F.col("col_idx") == layout.date_column) & (
        F.octet_length("value") >= len("1/1/2000")
    )


def area_fault(layout: AreaLayout = STANDARD.areas) -> Column:
    """Return the area sheet's validation error, or null. A missing date row is valid; an unparseable date is not."""
    return (
        F.when(F.isnull("anchor_row"), "anchor_missing")
        .when(F.col("width") < layout.min_width, "sheet_too_small")
        .when(F.isnotnull("date_row") & F.isnull("report_date"), "bad_report_date")
    )


def extract_area_rows(
    table: DataFrame, layout: AreaLayout = STANDARD.areas, typed: bool = True
) -> DataFrame:
    """Extract the area rows from an ``area_table``."""
    block = sheets.slice_block(
        _filter_valid_rows(table, area_fault(layout)),
        "anchor_row",
        layout.offset,
        layout.height,
    )
    block = sheets.drop_blank_rows(block, ["area", "demand", "supply"]).drop(
        "anchor_row", "date_row"
    )
    return sheets.cast_numeric_fields(block, AREA_MEASURES) if typed else block


def station_rows(
    cells: DataFrame, layout: StationLayout = STANDARD.stations, typed: bool = True
) -> DataFrame:
    """Return each file's stations, with the nearest subtotal labels as ``area_above`` and ``area_below``."""
    return extract_station_rows(station_table(cells, layout), layout, typed)


def station_table(
    cells: DataFrame, layout: StationLayout = STANDARD.stations
) -> DataFrame:
    """Pivot station cells into one row per sheet row, with the sheet's ``width``."""
    is_needed = F.col("col_idx").between(layout.first_column, layout.min_width - 1)
    return sheets.build_sheet_table(
        _sheet_cells(cells, layout.sheet, is_needed), layout.columns
    )


def station_fault(layout: StationLayout = STANDARD.stations) -> Column:
    """Return the station sheet's validation error, or null."""
    return F.when(F.col("width") < layout.min_width, "sheet_too_small")


def extract_station_list(
    table: DataFrame, layout: StationLayout = STANDARD.stations
) -> DataFrame:
    """Extract named rows below a ``station_table`` header, including totals. Subtotals get their area as ``label``."""
    rows = _filter_valid_rows(table, station_fault(layout)).filter(
        F.col("row_idx") >= layout.first_row
    )
    named_rows = sheets.drop_blank_rows(rows, ["power_station"])
    return named_rows.withColumn(
        "label", sheets.subtotal_label("power_station", layout.subtotal_marker)
    )


def extract_station_rows(
    table: DataFrame, layout: StationLayout = STANDARD.stations, typed: bool = True
) -> DataFrame:
    """Extract the station rows from a ``station_table``."""
    rows = extract_station_list(table, layout).withColumns(
        {
            "area_above": sheets.fill_label("label"),
            "area_below": sheets.fill_label("label", from_below=True),
        }
    )
    stations = sheets.drop_total_rows(
        rows.filter("label IS NULL"), "power_station"
    ).drop("label")
    return sheets.cast_numeric_fields(stations, CAPACITIES) if typed else stations


def extract_area_and_station_rows(
    cells: DataFrame, layout: ReportLayout = STANDARD
) -> tuple[DataFrame, DataFrame]:
    """Return ``area_rows`` and ``station_rows``. If they share a sheet, a query of both scans and shuffles it once."""
    areas, stations = layout.areas, layout.stations
    if areas.sheet != stations.sheet:
        return area_rows(cells, areas), station_rows(cells, stations)
    table = _anchored_table(
        cells.filter(F.col("sheet") == areas.sheet),
        areas,
        {**areas.columns, **stations.columns},
    )
    station_df = table.drop(*areas.columns, "anchor_row", "date_row", "report_date")
    return extract_area_rows(
        table.drop(*stations.columns), areas
    ), extract_station_rows(station_df, stations)


def plant_records(
    cells: DataFrame, layout: PlantLayout = STANDARD.plants, typed: bool = True
) -> DataFrame:
    """Return one record per plant column of each file, including blank and total columns.

    If ``typed`` is false, the measures and ``report_date`` stay raw strings.
    """
    return extract_plant_records(plant_table(cells, layout), layout, typed)


def plant_table(cells: DataFrame, layout: PlantLayout = STANDARD.plants) -> DataFrame:
    """Transpose each non-blank sheet column into a row of date, name and measures, with the sheet's ``height``."""
    rows = {"report_date": layout.date_row, **layout.rows}
    return sheets.build_transposed_table(
        _sheet_cells(cells, layout.sheet, F.col("row_idx").isin(*rows.values())), rows
    )


def plant_fault(layout: PlantLayout = STANDARD.plants) -> Column:
    """Return the generation sheet's validation error, or null."""
    return F.when(F.col("height") < layout.min_height, "sheet_too_small")


def is_plant_date_cell(layout: PlantLayout = STANDARD.plants) -> Column:
    """Check whether a cell is the generation sheet's date cell."""
    at_position = (F.col("row_idx") == layout.date_row) & (
        F.col("col_idx") == layout.date_column
    )
    return at_position & (F.col("sheet") == layout.sheet)


def extract_plant_records(
    table: DataFrame, layout: PlantLayout = STANDARD.plants, typed: bool = True
) -> DataFrame:
    """Extract the plant records from a ``plant_table``."""
    date = cell_date("report_date") if typed else F.col("report_date")
    dated = table.withColumn(
        "report_date",
        sheets.propagate_cell_value(date, F.col("col_idx") == layout.date_column),
    )
    records = sheets.fill_blank_columns(
        _filter_valid_rows(dated, plant_fault(layout)),
        list(layout.rows),
        layout.first_column,
    )
    return sheets.cast_numeric_fields(records, PLANT_MEASURES) if typed else records


def _anchored_table(
    cells: DataFrame, layout: AreaLayout, columns: Mapping[str, int]
) -> DataFrame:
    """Pivot cells into the given columns, adding the area block's anchor and date row indices and the report date."""
    rows = sheets.build_sheet_table(
        cells,
        columns={**columns, "date_text": layout.date_column},
        phrases={"is_anchor": layout.anchor, "is_date_row": layout.date_marker},
    )
    return (
        rows.withColumns(
            {
                "anchor_row": sheets.find_anchor("is_anchor"),
                "date_row": sheets.find_anchor("is_date_row"),
            }
        )
        .withColumn(
            "report_date",
            sheets.propagate_cell_value(
                cell_date("date_text"), F.expr("row_idx = date_row")
            ),
        )
        .drop("is_anchor", "is_date_row", "date_text")
    )


def _sheet_cells(cells: DataFrame, sheet: str, is_needed: Column) -> DataFrame:
    """Return one sheet's cells. Unneeded cells only determine its size, so their values are nulled to cut shuffle."""
    return cells.filter(F.col("sheet") == sheet).withColumn(
        "value", F.when(~is_needed, None).otherwise(F.col("value"))
    )


def _filter_valid_rows(table: DataFrame, validation_error: Column) -> DataFrame:
    return table.filter(validation_error.isNull()).drop(
        "width", "height", "status", "detail"
    )
