"""Select and validate the input files of each extraction job, and record why files are skipped."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.functions.columns import map_lookup
from gridledger.functions.dates import date_from_prefix, day_literal
from gridledger.functions.names import WORKBOOK_EXTENSIONS, has_extension
from gridledger.layout import STANDARD, ReportLayout
from gridledger.operators import extraction
from gridledger.sources.workbooks import OK, decode_workbooks

DEFAULT_START_DATE = date(2019, 1, 1)

_SKIP_REASON_DETAILS = {
    "bad_name_date": "the name does not start with a valid yyyy-MM-dd date",
    "anchor_missing": "no cell holds the caption of the area block",
    "sheet_too_small": "the sheet ends before the last row or column that is needed",
    "bad_report_date": "the cell beside the date caption holds no date",
}


@dataclass(frozen=True)
class InputSpec:
    """File name and sheet requirements for one extraction job."""

    job: str
    sheet: str
    tabulate: Callable[[DataFrame], DataFrame]
    sheet_fault: Callable[[], Column]
    extensions: Sequence[str] | None = WORKBOOK_EXTENSIONS
    start_date: date | None = None

    def considers(self) -> Column:
        """Return whether the file is in scope and must be extracted or logged. Other files are silently ignored."""
        matches_extension = (
            has_extension("file_name", self.extensions)
            if self.extensions
            else F.lit(True)
        )
        if self.start_date is None:
            return matches_extension
        return matches_extension & F.coalesce(
            date_from_prefix("file_name") >= day_literal(self.start_date), F.lit(True)
        )

    def badly_named(self) -> Column:
        """Return whether the job requires a date prefix and the file name lacks one."""
        return (
            F.lit(False)
            if self.start_date is None
            else date_from_prefix("file_name").isNull()
        )

    def opens(self) -> Column:
        """Return whether the job reads the file's content."""
        return self.considers() & ~self.badly_named()


def area_input_spec(layout: ReportLayout = STANDARD) -> InputSpec:
    """Return the input spec for area rows, which are read from ``.xlsm`` files."""
    sheet_layout = layout.areas
    tabulate = partial(extraction.area_table, layout=sheet_layout)
    sheet_fault = partial(extraction.area_fault, sheet_layout)
    return InputSpec(
        "area", sheet_layout.sheet, tabulate, sheet_fault, extensions=(".xlsm",)
    )


def generation_input_spec(
    start_date: date | None = DEFAULT_START_DATE, layout: ReportLayout = STANDARD
) -> InputSpec:
    """Return the input spec for plant records, read from workbooks with a date prefix on or after ``start_date``."""
    sheet_layout = layout.plants
    tabulate = partial(extraction.plant_table, layout=sheet_layout)
    sheet_fault = partial(extraction.plant_fault, sheet_layout)
    return InputSpec(
        "generation", sheet_layout.sheet, tabulate, sheet_fault, start_date=start_date
    )


def registry_input_spec(layout: ReportLayout = STANDARD) -> InputSpec:
    """Return the input spec for stations, which are read from all workbooks."""
    sheet_layout = layout.stations
    tabulate = partial(extraction.station_table, layout=sheet_layout)
    sheet_fault = partial(extraction.station_fault, sheet_layout)
    return InputSpec("registry", sheet_layout.sheet, tabulate, sheet_fault)


def all_input_specs(
    start_date: date = DEFAULT_START_DATE, layout: ReportLayout = STANDARD
) -> list[InputSpec]:
    """Return the input specs of the area, generation and registry jobs, in that order."""
    return [
        area_input_spec(layout),
        generation_input_spec(start_date, layout),
        registry_input_spec(layout),
    ]


def build_job_flags(specs: Sequence[InputSpec]) -> dict[str, Column]:
    """Build a boolean ``for_<job>`` column per job, indicating whether the job reads the file."""
    return {f"for_{spec.job}": spec.opens() for spec in specs}


def decode_for_jobs(
    workbooks: DataFrame,
    specs: Sequence[InputSpec],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Decode only the files and sheets the jobs need, keeping ``file_id``, ``file_name`` and ``passthrough_cols``.

    Files that only need to be logged for an invalid name are passed through with null content.
    """
    is_in_scope = reduce(or_, [spec.considers() for spec in specs])
    should_read = reduce(or_, [spec.opens() for spec in specs])
    content = F.when(should_read, F.col("content")).alias("content")
    files = workbooks.filter(is_in_scope).select(
        "file_id", "file_name", *passthrough_cols, content
    )
    return decode_workbooks(files, [spec.sheet for spec in specs])


def build_skip_log(outlines: DataFrame, specs: Sequence[InputSpec]) -> DataFrame:
    """Build one row per job and skipped file from sheet outlines, with the first failure ``reason`` and a ``detail``."""

    def build_skip_decision(spec: InputSpec) -> Column:
        reason = (
            F.when(spec.badly_named(), "bad_name_date")
            .when(F.col("status") != OK, F.col("status"))
            .otherwise(spec.sheet_fault())
        )
        is_in_scope = (F.col("sheet") == spec.sheet) & spec.considers()
        return F.struct(
            F.lit(spec.job).alias("job"), F.when(is_in_scope, reason).alias("reason")
        )

    detail = F.coalesce(map_lookup("reason", _SKIP_REASON_DETAILS), "detail").alias(
        "detail"
    )
    decisions = outlines.select(
        "*", F.inline(F.array(*map(build_skip_decision, specs)))
    )
    return decisions.filter("reason IS NOT NULL").select(
        "job", "file_id", "file_name", "reason", detail
    )


def decode_to_sheet_table(
    workbooks: DataFrame, spec: InputSpec, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Decode workbooks into one job's sheet table, the source of both its output rows and its skip log."""
    return spec.tabulate(decode_for_jobs(workbooks, [spec], passthrough_cols))


def build_skip_log_from_table(table: DataFrame, spec: InputSpec) -> DataFrame:
    """Build one job's skip log, using the status rows of its sheet table as outlines."""
    return build_skip_log(
        table.filter("status IS NOT NULL").withColumn("sheet", F.lit(spec.sheet)),
        [spec],
    )
