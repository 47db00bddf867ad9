"""Parse monthly reports and reconcile their totals against their line items and the daily data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.functions.dates import cell_date, month_from_name, truncate_to_month
from gridledger.functions.text import ascii_lower, number, stripped
from gridledger.layout import MONTHLY, MonthlyLayout
from gridledger.operators import sheets
from gridledger.operators.keys import latest_per_key, union_by_name

# Relative tolerances for comparing a monthly total with the daily sum. The looser one applies when days are
# missing and have to be imputed with the daily mean.
TOLERANCE, TOLERANCE_WITH_GAPS = 0.02, 0.1
# Minimum fraction of the month's days that must have data for the comparison to be conclusive.
MIN_COVERAGE = 0.5

_MONTHLY_MEASURE_KEY = ["grid_id", "folder_id", "month", "measure"]


def monthly_lines(cells: DataFrame, layout: MonthlyLayout = MONTHLY) -> DataFrame:
    """Return one row per report, named line item and ``measure``. A missing month is parsed from the file name."""

    def extract_sheet_lines(sheet: str, measures: tuple[str, ...]) -> DataFrame:
        columns = {name: index for index, name in enumerate(("name", *measures))} | {
            "month": layout.month_column
        }
        rows = sheets.build_sheet_table(cells.filter(F.col("sheet") == sheet), columns)
        sheet_month = sheets.propagate_cell_value(
            truncate_to_month(cell_date("month")), F.col("row_idx") == layout.month_row
        )
        rows = rows.withColumn(
            "month", F.coalesce(sheet_month, month_from_name("file_name"))
        )
        measure_values = F.array(
            [
                F.struct(F.lit(name).alias("measure"), number(name).alias("value"))
                for name in measures
            ]
        )
        is_total = (ascii_lower(stripped("name")) == "total").alias("is_total")
        named_rows = rows.filter(
            (F.col("row_idx") >= layout.first_row) & F.col("name").isNotNull()
        )
        return named_rows.select(
            *sheets.get_file_columns(cells),
            "month",
            "row_idx",
            "name",
            is_total,
            F.inline(measure_values)
        )

    return union_by_name(
        *[extract_sheet_lines(sheet, measures) for sheet, measures in layout.measures]
    )


def reconcile_months(
    lines: DataFrame, areas: DataFrame, plants: DataFrame, files: DataFrame
) -> DataFrame:
    """Compare the latest report's total with its line item sum and the current daily sum, per folder, month and measure.

    ``total_check`` indicates whether the reported total ``adds_up``, is ``wrong`` or is ``absent``. If there are several
    totals, the first is used. ``finding`` compares that total, falling back to the line item sum, with ``daily_estimate``:
    the daily sum extrapolated to the full month. Negative daily values are excluded as data entry errors.
    """
    stated_total = F.col("stated_total")
    listed_sum = F.col("listed_sum")
    estimate = F.col("daily_estimate")
    coverage = F.col("days") / F.dayofmonth(F.last_day("month"))
    tolerance = F.when(coverage == 1, TOLERANCE).otherwise(TOLERANCE_WITH_GAPS)
    total_check = (
        F.when(F.col("file_id").isNull(), None)
        .when(stated_total.isNull(), "absent")
        .when(F.abs(stated_total - listed_sum) < 0.5, "adds_up")
        .otherwise("wrong")
    )
    finding = (
        F.when(F.coalesce(stated_total, listed_sum).isNull(), "no_monthly_figure")
        .when(F.col("days") == 0, "no_daily_figures")
        .when(coverage < MIN_COVERAGE, "too_few_days")
        .when(
            F.abs(F.coalesce(stated_total, listed_sum) - estimate)
            <= tolerance * estimate,
            "agrees",
        )
        .otherwise("differs")
    )
    joined = (
        _get_latest_reported_totals(lines)
        .join(_sum_daily_measures(areas, plants, files), _MONTHLY_MEASURE_KEY, "full")
        .fillna(0, ["days"])
    )
    joined = joined.withColumn("daily_estimate", F.try_divide("daily_sum", coverage))
    return joined.withColumns({"total_check": total_check, "finding": finding})


def _get_latest_reported_totals(lines: DataFrame) -> DataFrame:
    has_total = F.col("is_total") & F.col("value").isNotNull()
    reports = (
        lines.filter("month IS NOT NULL")
        .groupBy(*_MONTHLY_MEASURE_KEY, "file_id", "modified_at")
        .agg(
            F.min_by("value", F.when(has_total, F.col("row_idx"))).alias(
                "stated_total"
            ),
            F.sum(F.when(~F.col("is_total"), F.col("value"))).alias("listed_sum"),
        )
    )
    return latest_per_key(reports, _MONTHLY_MEASURE_KEY, "modified_at", "file_id").drop(
        "modified_at"
    )


def _sum_daily_measures(
    areas: DataFrame, plants: DataFrame, files: DataFrame
) -> DataFrame:
    def sum_non_negative(name: str) -> Column:
        return F.sum(F.when(F.col(name) >= 0, F.col(name))).alias(name)

    def sum_per_report(rows: DataFrame, *measures: str) -> DataFrame:
        report_key = ["grid_id", "file_id", "report_date"]
        return (
            rows.groupBy(report_key)
            .agg(*map(sum_non_negative, measures))
            .unpivot(report_key, None, "measure", "value")
            .dropna()
        )

    reports = sum_per_report(areas, "demand", "supply").union(
        sum_per_report(plants, "energy_kwh", "fuel_cost")
    )
    reports_with_folder = reports.join(
        files.select("file_id", "folder_id"), "file_id"
    ).withColumn("month", truncate_to_month("report_date"))
    distinct_day_count = F.bit_count(
        F.bit_or(F.expr("shiftleft(1L, day(report_date))"))
    )
    return reports_with_folder.groupBy(_MONTHLY_MEASURE_KEY).agg(
        distinct_day_count.alias("days"), F.sum("value").alias("daily_sum")
    )
