"""Recover records from reports that fixed-layout extraction skips or misreads.

A *vocabulary* is learned from valid reports. It maps each label to a field and the offset of that field's
first value. Any report can then be parsed by label, even if its sheets were renamed or its rows shifted.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions.columns import map_lookup, evaluate_once
from gridledger.functions.dates import cell_date, date_from_messy_name, date_from_name
from gridledger.functions.text import ascii_lower, contains_ignore_case
from gridledger.layout import AREA_MEASURES, PLANT_MEASURES, STANDARD, ReportLayout
from gridledger.operators.extraction import area_fault, plant_fault
from gridledger.operators.keys import first_per_key, salted_join
from gridledger.operators.outlines import build_sheet_outlines
from gridledger.operators.sheets import cast_numeric_fields
from gridledger.sources.storage import materialize

AREAS, PLANTS = "area", "plant"

_DATE = "report_date"
_NAME_FIELDS = ("area", "power_plant_name")
_MEASURES = (*AREA_MEASURES, *PLANT_MEASURES)
_FILE_DATASET_KEY = ("file_id", "dataset")


def recover_records(
    cells: DataFrame, files: DataFrame, layout: ReportLayout = STANDARD
) -> DataFrame:
    """Extract area and plant records from each report in ``files`` whose labels do not match the fixed layout.

    ``dataset`` is the record type, ``position`` is the sheet row or column, and ``cause`` is the failure
    reason. If a sheet has no parseable date, the day before the date in the file name is used.
    """
    outlines = materialize(
        build_sheet_outlines(cells, layout).drop("grid_id", "status", "detail")
    )
    vocabulary = materialize(learn_vocabulary(cells, outlines, layout))
    fields_to_recover = materialize(
        _with_failure_cause(locate_fields(cells, vocabulary), outlines, layout).dropna(
            subset="cause"
        )
    )
    file_date = F.coalesce(
        date_from_name("file_name"), date_from_messy_name("file_name", strict=True)
    )
    records = _read_fields(cells, fields_to_recover, layout.areas.height)
    return records.join(
        files.select("file_id", "folder_id", "file_name"), "file_id"
    ).select(
        "dataset",
        "file_id",
        "position",
        "grid_id",
        "folder_id",
        "sheet",
        "cause",
        F.coalesce(_DATE, F.date_sub(file_date, 1)).alias(_DATE),
        F.col(_DATE).isNotNull().alias("dated_by_sheet"),
        "name",
        *_MEASURES,
    )


def learn_vocabulary(
    cells: DataFrame, outlines: DataFrame, layout: ReportLayout = STANDARD
) -> DataFrame:
    """Map each ``label`` to a ``dataset``, a ``field`` and the ``down`` and ``right`` offsets of its first value.

    The most frequent mapping across valid sheets is used, so a few that pass with shifted rows have no effect.
    """
    areas, plants = layout.areas, layout.plants
    row, column = F.col("row_idx"), F.col("col_idx")
    on_valid_area_sheet = (F.col("sheet") == areas.sheet) & area_fault(areas).isNull()
    is_valid_plant_label = (
        (F.col("sheet") == plants.sheet)
        & plant_fault(plants).isNull()
        & (column < plants.first_column)
    )

    def build_mapping(
        condition: Column,
        dataset: str,
        field: Column,
        row_offset: int,
        column_offset: Column,
    ) -> Column:
        mapping = (
            F.lit(dataset).alias("dataset"),
            field.alias("field"),
            F.lit(row_offset).alias("down"),
            column_offset.alias("right"),
        )
        return F.when(condition, F.struct(*mapping))

    is_header = (
        on_valid_area_sheet
        & (row == F.col("anchor_row") + areas.offset - 1)
        & (column >= areas.first_column)
    )
    is_caption = (
        on_valid_area_sheet
        & (row == F.col("date_row"))
        & contains_ignore_case("value", areas.date_marker)
    )
    is_name_label = is_valid_plant_label & (row == plants.name_row)
    mappings = F.array(
        build_mapping(is_header, AREAS, _field_at(column, areas.columns), 1, F.lit(0)),
        build_mapping(is_caption, AREAS, F.lit(_DATE), 0, areas.date_column - column),
        build_mapping(
            is_valid_plant_label,
            PLANTS,
            _field_at(row, plants.rows),
            0,
            plants.first_column - column,
        ),
        build_mapping(
            is_name_label,
            PLANTS,
            F.lit(_DATE),
            plants.date_row - plants.name_row,
            plants.date_column - column,
        ),
    )
    is_label_candidate = F.when(
        F.col("sheet") == plants.sheet, column < plants.first_column
    ).otherwise(
        (column >= areas.first_column)
        | contains_ignore_case("value", areas.date_marker)
    )
    candidates = _extract_labels(cells.filter(is_label_candidate)).join(
        outlines, ["file_id", "sheet"]
    )
    candidates = candidates.select("label", F.inline(F.array_compact(mappings)))
    counts = (
        candidates.groupBy(*candidates.columns)
        .count()
        .withColumn("is_date", F.col("field").eqNullSafe(_DATE))
    )
    most_frequent = first_per_key(
        counts,
        ["label", "dataset", "is_date"],
        F.desc("count"),
        "field",
        "down",
        "right",
    )
    return most_frequent.filter("field IS NOT NULL").drop("count", "is_date")


def locate_fields(cells: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the ``sheet``, ``start_row`` and ``start_column`` of each field's first value in each file.

    Area labels share a row and plant labels share a column. The row or column with the most labels is selected,
    provided it has a name field and at least one measure, so isolated matches elsewhere are ignored.
    """
    is_date = F.col("field") == _DATE
    line_index = (
        F.when(is_date, None)
        .when(F.col("dataset") == AREAS, F.col("row_idx"))
        .otherwise(F.col("col_idx"))
    )
    # Salt the join because the key is skewed: the same few labels appear in every report.
    matches = salted_join(
        _extract_labels(cells), vocabulary, ["label"], "file_id", store=materialize
    )
    matches = matches.withColumn("line", line_index).drop("label", "value")
    fields = F.collect_set("field").over(
        Window.partitionBy(*_FILE_DATASET_KEY, "sheet", "line")
    )
    has_required_fields = F.arrays_overlap("fields", F.lit(list(_NAME_FIELDS))) & (
        F.size("fields") > 1
    )
    best_line = F.min(
        F.when(has_required_fields, F.struct(-F.size("fields"), "sheet", "line"))
    ).over(Window.partitionBy(*_FILE_DATASET_KEY))
    matches = (
        matches.repartition("file_id")
        .withColumn("fields", fields)
        .withColumn("best", best_line)
    )
    best_matches = matches.filter(
        "sheet = best.sheet AND (line IS NULL OR line = best.line)"
    )
    return first_per_key(
        best_matches, [*_FILE_DATASET_KEY, "field"], "row_idx", "col_idx"
    ).select(
        *_FILE_DATASET_KEY,
        "field",
        "sheet",
        (F.col("row_idx") + F.col("down")).alias("start_row"),
        (F.col("col_idx") + F.col("right")).alias("start_column"),
    )


def _with_failure_cause(
    field_locations: DataFrame, outlines: DataFrame, layout: ReportLayout
) -> DataFrame:
    """Add ``cause``, the reason the fixed layout fails for each file and dataset, or null if it reads the same cells."""
    areas, plants = layout.areas, layout.plants
    is_area = F.col("dataset") == AREAS
    is_date = F.col("field") == _DATE
    expected_start = (
        F.when(is_area & is_date, F.array("date_row", F.lit(areas.date_column)))
        .when(
            is_area,
            F.array(
                F.col("anchor_row") + areas.offset, map_lookup("field", areas.columns)
            ),
        )
        .when(is_date, F.lit([plants.date_row, plants.date_column]))
        .otherwise(
            F.array(map_lookup("field", plants.rows), F.lit(plants.first_column))
        )
    )
    has_moved = F.array("start_row", "start_column") != expected_start
    dataset_window = Window.partitionBy(*_FILE_DATASET_KEY)
    cause = F.coalesce(
        F.when(
            F.col("sheet") != F.when(is_area, areas.sheet).otherwise(plants.sheet),
            "sheet_renamed",
        ),
        F.when(is_area, area_fault(areas)).otherwise(plant_fault(plants)),
        F.when(F.bool_or(has_moved & ~is_date).over(dataset_window), "figures_moved"),
        F.when(F.bool_or(has_moved).over(dataset_window), "date_moved"),
    )
    return field_locations.join(outlines, ["file_id", "sheet"]).select(
        *field_locations.columns, cause.alias("cause")
    )


def _read_fields(
    cells: DataFrame, field_locations: DataFrame, block_height: int
) -> DataFrame:
    """Read the located fields into one record per area block row or generation sheet column."""
    row_offset = F.col("row_idx") - F.col("start_row")
    column_offset = F.col("col_idx") - F.col("start_column")
    is_area = F.col("dataset") == AREAS
    is_date = F.col("field") == _DATE
    in_field_range = (
        F.when(is_date, (row_offset == 0) & (column_offset == 0))
        .when(is_area, row_offset.between(0, block_height - 1) & (column_offset == 0))
        .otherwise((row_offset == 0) & (column_offset >= 0))
    )

    def get_field_value(*fields: str) -> Column:
        return F.max(F.when(F.col("field").isin(*fields), F.col("value")))

    values = (
        cells.filter("value IS NOT NULL")
        .join(field_locations, ["file_id", "sheet"])
        .filter(in_field_range)
    )
    report_date = F.max(F.when(is_date, cell_date("value"))).over(
        Window.partitionBy(*_FILE_DATASET_KEY)
    )
    position = (
        F.when(is_area, F.col("row_idx")).otherwise(F.col("col_idx")).alias("position")
    )
    records = (
        values.withColumn(_DATE, report_date)
        .filter(~is_date)
        .groupBy(*_FILE_DATASET_KEY, position, "grid_id", "sheet", "cause", _DATE)
        .agg(
            get_field_value(*_NAME_FIELDS).alias("name"),
            *[get_field_value(name).alias(name) for name in _MEASURES],
        )
    )
    return cast_numeric_fields(records, _MEASURES)


def _extract_labels(cells: DataFrame) -> DataFrame:
    """Return text cells with a normalized alphanumeric ``label``, so matching ignores punctuation and case."""
    label = ascii_lower(F.regexp_replace("value", r"[^\p{L}\p{M}\p{N}]+", ""))
    return (
        cells.filter("kind = 'text'")
        .withColumn("label", evaluate_once(label))
        .drop("kind")
    )


def _field_at(index: Column, fields: Mapping[str, int]) -> Column:
    return map_lookup(index, {position: name for name, position in fields.items()})
