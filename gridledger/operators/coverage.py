"""Date coverage and gap detection for an archive, based on the dates in its file names.

Files are deduplicated by folder and date before any window, so large folders do not cause skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions.columns import evaluate_once
from gridledger.functions.dates import (
    NAME_DATE_PATTERN,
    date_from_name,
    date_spine,
    truncate_to_month,
)
from gridledger.operators.ordering import with_running_totals, assign_range_partitions
from gridledger.operators.runs import as_spans, span_days, with_gap_after

_FOLDER_KEY = ["folder_id"]


def dated_files(files: DataFrame) -> DataFrame:
    """Parse ``file_date`` from each file name and drop files without a valid date."""
    return files.withColumn(
        "file_date", evaluate_once(date_from_name("file_name"))
    ).filter("file_date IS NOT NULL")


def impossible_names(files: DataFrame) -> DataFrame:
    """Return files whose names match the date pattern but contain an invalid calendar date."""
    return files.filter(
        F.col("file_name").rlike(NAME_DATE_PATTERN)
        & date_from_name("file_name").isNull()
    )


def held_days(files: DataFrame) -> DataFrame:
    """Return each folder's distinct file dates as one-day spans."""
    return as_spans(
        dated_files(files).select("folder_id", "file_date").distinct(), "file_date"
    )


def date_bounds(files: DataFrame) -> DataFrame:
    """Return the first and last date of each folder that has a dated file."""
    bounds = F.min("file_date").alias("start_date"), F.max("file_date").alias(
        "end_date"
    )
    return dated_files(files).groupBy("folder_id").agg(*bounds)


def find_missing_ranges(files: DataFrame) -> DataFrame:
    """Return each maximal range of consecutive missing dates between a folder's first and last date."""
    gaps = with_gap_after(held_days(files), _FOLDER_KEY).filter("gap_days > 0")
    return gaps.select(
        "folder_id",
        F.date_add("end_date", 1).alias("gap_start"),
        F.date_add("end_date", "gap_days").alias("gap_end"),
        F.col("gap_days").alias("days"),
    )


def missing_days(files: DataFrame) -> DataFrame:
    """Return one row per missing date between each folder's first and last date."""
    return find_missing_ranges(files).select(
        "folder_id", date_spine("gap_start", "gap_end").alias("missing_date")
    )


def coverage(files: DataFrame) -> DataFrame:
    """Return each folder's date bounds with one row per missing date, or a null ``missing_date`` if it has no gaps."""
    folder_window = Window.partitionBy("folder_id")
    gap_dates = F.sequence(F.date_add("day", 1), F.date_add("day", "gap_days"))
    days = with_gap_after(held_days(files), _FOLDER_KEY).select(
        "folder_id",
        "gap_days",
        F.col("end_date").alias("day"),
        F.min("start_date").over(folder_window).alias("start_date"),
        F.max("end_date").over(folder_window).alias("end_date"),
        F.count_if(F.col("gap_days") > 0).over(folder_window).alias("gaps"),
    )
    return days.filter("gap_days > 0 OR gaps = 0 AND day = end_date").select(
        "folder_id",
        "start_date",
        "end_date",
        F.explode_outer(F.when(F.col("gaps") > 0, gap_dates)).alias("missing_date"),
    )


def coverage_summary(held_spans: DataFrame) -> DataFrame:
    """Aggregate disjoint spans into one row per folder: date bounds, covered and missing days, and longest gap."""
    return (
        with_gap_after(held_spans, _FOLDER_KEY)
        .fillna(0, ["gap_days"])
        .groupBy("folder_id")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.sum(span_days()).alias("held_days"),
            F.sum("gap_days").alias("missing_days"),
            F.max("gap_days").alias("longest_gap"),
        )
    )


def compute_monthly_scores(files: DataFrame) -> DataFrame:
    """Compute report completeness and timeliness per grid and month.

    Expected day counts are calculated from each folder's date bounds, so no rows are generated for missing days.
    """
    folder_keys = ["grid_id", "folder_id"]
    delay = F.datediff(F.min("modified_at").cast("date"), "file_date")
    days = (
        dated_files(files).groupBy(*folder_keys, "file_date").agg(delay.alias("delay"))
    )
    actual = days.groupBy("grid_id", truncate_to_month("file_date").alias("month")).agg(
        F.count("*").alias("held_days"),
        F.count_if(F.col("delay") > 0).alias("late_days"),
        F.max("delay").alias("max_delay"),
    )
    bounds = days.groupBy(*folder_keys).agg(
        F.min("file_date").alias("first"), F.max("file_date").alias("last")
    )
    month_count = F.months_between(
        truncate_to_month("last"), truncate_to_month("first")
    ).cast("int")
    months = bounds.withColumn("month", F.explode(F.sequence(F.lit(0), month_count)))
    months = months.withColumn(
        "month", F.add_months(truncate_to_month("first"), "month")
    )
    overlap_days = (
        F.datediff(F.least("last", F.last_day("month")), F.greatest("first", "month"))
        + 1
    )
    expected = months.groupBy("grid_id", "month").agg(
        F.sum(overlap_days).alias("expected_days")
    )
    coverage_ratio = (F.col("held_days") / F.col("expected_days")).alias("coverage")
    scores = expected.join(actual, ["grid_id", "month"], "left").fillna(
        0, ["held_days", "late_days"]
    )
    return scores.select(
        "grid_id",
        "month",
        "expected_days",
        "held_days",
        coverage_ratio,
        "late_days",
        "max_delay",
    )


def rank_by_date(files: DataFrame) -> DataFrame:
    """Assign 1-based row numbers to dated files by date, name and id, both globally and within each folder."""
    sort_keys = ["file_date", "file_name", "file_id"]
    columns = ["file_id", "folder_id", "file_name", "file_date"]
    partitioned = assign_range_partitions(
        dated_files(files).select(columns), *sort_keys
    )
    ranked = with_running_totals(partitioned, [], sort_keys, {"position": F.lit(1)})
    ranked = with_running_totals(
        ranked, _FOLDER_KEY, sort_keys, {"folder_position": F.lit(1)}
    )
    return ranked.select(*columns, "position", "folder_position")
