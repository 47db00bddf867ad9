"""Gaps-and-islands operators for date spans.

Callers pass at most one or two rows per key and day, so every window partition is bounded by the date range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_spans(df: DataFrame, date_col: str) -> DataFrame:
    """Convert each date to a single-day span with ``start_date`` and ``end_date``."""
    return df.withColumns(
        {"start_date": F.col(date_col), "end_date": F.col(date_col)}
    ).drop(date_col)


def span_days() -> Column:
    """Return the number of days from ``start_date`` to ``end_date``, inclusive."""
    return F.datediff("end_date", "start_date") + 1


def merge_spans(
    spans: DataFrame, keys: Sequence[str], *aggregates: Column, max_step: int = 1
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``max_step`` days apart, aggregating over each merged span."""
    key_window = Window.partitionBy(*keys).orderBy("start_date", "end_date")
    max_previous_end = F.max("end_date").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "_starts_chain", F.datediff("start_date", max_previous_end) > max_step
    )
    island_id = F.count_if("_starts_chain").over(
        key_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        flagged.withColumn("_chain", island_id)
        .groupBy(*keys, "_chain")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            *aggregates
        )
        .drop("_chain")
    )


def with_gap_after(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``gap_days``, the days between each span and the key's next span (null for the last). Spans must be disjoint."""
    next_start = F.lead("start_date").over(
        Window.partitionBy(*keys).orderBy("start_date")
    )
    return spans.withColumn("gap_days", F.datediff(next_start, "end_date") - 1)
