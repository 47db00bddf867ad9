"""Pivot the long-format cell table into rows and records.

Each function expects one sheet per ``file_id``. Non-cell columns are file metadata and are passed
through. Every window partition covers a single sheet, so its size is bounded by the spreadsheet format.

The decoder's status row is kept as a row with a null index, a ``status`` and a ``detail``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions.text import (
    clean_area_label,
    contains_ignore_case,
    is_total,
    number,
)
from gridledger.sources.workbooks import CELL_COLUMNS


def get_file_columns(cells: DataFrame) -> list[str]:
    """Return the file metadata columns, which are constant across all cells of a file."""
    return [name for name in cells.columns if name not in CELL_COLUMNS]


def build_sheet_table(
    cells: DataFrame,
    columns: Mapping[str, int],
    phrases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per sheet row, with the values of the named ``columns`` and the sheet's ``width``.

    Each entry in ``phrases`` adds a boolean column indicating whether any cell in the row contains the phrase.
    """
    flags = [
        F.bool_or(contains_ignore_case("value", phrase)).alias(name)
        for name, phrase in (phrases or {}).items()
    ]
    return _pivot(cells, "row_idx", "col_idx", columns, "width", flags)


def build_transposed_table(cells: DataFrame, rows: Mapping[str, int]) -> DataFrame:
    """Return one record per non-blank sheet column, with the values of the named ``rows`` and the sheet's ``height``."""
    return _pivot(cells, "col_idx", "row_idx", rows, "height", [])


def fill_blank_columns(
    records: DataFrame, fields: Sequence[str], first_column: int
) -> DataFrame:
    """Return one record per sheet column from ``first_column`` onward, with null ``fields`` for blank columns."""
    previous_index = F.lag("col_idx", default=first_column - 1).over(
        Window.partitionBy("file_id").orderBy("col_idx")
    )
    return (
        records.filter(F.col("col_idx") >= first_column)
        .withColumns({"_filled": F.col("col_idx"), "_first_blank": previous_index + 1})
        .withColumn("col_idx", F.explode(F.sequence("_first_blank", "_filled")))
        .withColumns(
            {
                name: F.when(F.col("col_idx") == F.col("_filled"), F.col(name))
                for name in fields
            }
        )
        .drop("_filled", "_first_blank")
    )


def find_anchor(flag_col: str) -> Column:
    """Return the index of the sheet's first row where ``flag_col`` is true."""
    return F.min(F.when(F.col(flag_col), F.col("row_idx"))).over(
        Window.partitionBy("file_id")
    )


def propagate_cell_value(value: Column, condition: Column) -> Column:
    """Propagate ``value`` from the single record matching ``condition`` to all records of the sheet."""
    return F.max(F.when(condition, value)).over(Window.partitionBy("file_id"))


def slice_block(
    rows: DataFrame, anchor_row: str, offset: int, height: int
) -> DataFrame:
    """Return the ``height`` rows starting ``offset`` rows below the anchor."""
    return rows.filter(
        (F.col("row_idx") - F.col(anchor_row)).between(offset, offset + height - 1)
    )


def subtotal_label(name_col: str, marker: str) -> Column:
    """Return the area label of a subtotal row, or null for any other row."""
    return F.when(
        contains_ignore_case(name_col, marker), clean_area_label(name_col, marker)
    )


def fill_label(label_col: str, from_below: bool = False) -> Column:
    """Forward-fill the label within each sheet, or backward-fill it if ``from_below`` is set."""
    order_by = F.desc("row_idx") if from_below else F.asc("row_idx")
    fill_window = (
        Window.partitionBy("file_id")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.last(label_col, ignorenulls=True).over(fill_window)


def drop_blank_rows(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Drop the rows in which all of the fields are null."""
    return rows.dropna(how="all", subset=list(fields))


def drop_total_rows(rows: DataFrame, name_col: str) -> DataFrame:
    """Drop the rows whose name is null or contains "total" (case-insensitive)."""
    return rows.filter(~is_total(name_col))


def cast_numeric_fields(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Cast fields to numbers. Non-numeric values become null."""
    return rows.withColumns({name: number(name) for name in fields})


def _pivot(
    cells: DataFrame,
    index_col: str,
    pivot_col: str,
    fields: Mapping[str, int],
    size_col: str,
    flags: Sequence[Column],
) -> DataFrame:
    """Pivot cells to one row per file and ``index_col``. Downstream windows reuse the single shuffle by file."""
    field_exprs = [
        f"max(if({pivot_col} = {index}, value, NULL)) AS {name}"
        for name, index in fields.items()
    ]
    status_exprs = [
        f"max(if({pivot_col} IS NULL, kind, NULL)) AS status",
        f"max(if({pivot_col} IS NULL, value, NULL)) AS detail",
    ]
    aggregates = map(
        F.expr, [f"max({pivot_col}) + 1 AS {size_col}", *field_exprs, *status_exprs]
    )
    keys = dict.fromkeys(["file_id", index_col, *get_file_columns(cells)])
    pivoted = cells.repartition("file_id").groupBy(*keys).agg(*aggregates, *flags)
    return pivoted.withColumn(
        size_col, F.zeroifnull(F.max(size_col).over(Window.partitionBy("file_id")))
    )
