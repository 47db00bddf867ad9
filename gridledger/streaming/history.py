"""Streaming jobs over area and plant history records, which may be replayed, corrected or arrive late."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.functions.dates import truncate_to_week
from gridledger.operators import generation, history
from gridledger.operators.keys import union_by_name
from gridledger.operators.runs import as_spans, merge_spans, span_days
from gridledger.sources.versioned import (
    DEFAULT_BUCKETS,
    VersionedTable,
    by_bucket,
    by_month,
)
from gridledger.streaming.runner import process_available_batches

# Alert days at most this many days apart belong to the same episode.
EPISODE_STEP_DAYS = 2


def maintain_weekly_fuel_cost(
    plant_history: DataFrame, known_stations: DataFrame, checkpoint: str, output: str
) -> DataFrame:
    """Incrementally aggregate ``weekly_fuel_cost`` from ``current_plant_days``, where corrections replace originals."""
    spark = plant_history.sparkSession
    daily_table = VersionedTable(
        spark, f"{output}/current_plant_days", by_month(truncate_to_week("report_date"))
    )
    weekly_table = VersionedTable(
        spark, f"{output}/weekly_fuel_cost", by_month("week_start")
    )

    def process_batch(batch_df: DataFrame, batch_tag: str | None) -> None:
        daily_table.merge(batch_df, history.current_plants, batch_tag)
        weekly_table.follow(
            daily_table,
            lambda plants_df: generation.weekly_fuel_cost(plants_df, known_stations),
        )

    records_df = history.filter_valid_keys(plant_history, "power_plant_name")
    records_df = records_df.select(
        *history.PLANT_DAY_KEY,
        "loaded_at",
        "file_id",
        "col_idx",
        "energy_kwh",
        "fuel_cost",
    )
    return process_available_batches(
        records_df, checkpoint, process_batch, weekly_table
    )


def maintain_shortage_episodes(
    area_history: DataFrame,
    checkpoint: str,
    output: str,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Incrementally update ``shortage_episodes``, which groups days when an area's supply was below 90% of demand.

    Corrections do not retract alerts. The ``alert_spans`` state table has one row per run of consecutive alert days.
    """
    spark = area_history.sparkSession
    spans_table = VersionedTable(
        spark, f"{output}/alert_spans", by_bucket("grid_id", buckets)
    )
    episodes_table = VersionedTable(
        spark, f"{output}/shortage_episodes", by_bucket("grid_id", buckets)
    )
    max_shortfall = F.max("worst_shortfall").alias("worst_shortfall")
    alert_days = F.sum(span_days()).alias("alert_days")

    def process_batch(batch_df: DataFrame, batch_tag: str | None) -> None:
        alerts_df = as_spans(
            batch_df.groupBy(*history.AREA_DAY_KEY).agg(max_shortfall), "report_date"
        )
        spans_table.merge(
            alerts_df,
            lambda df: merge_spans(df, history.AREA, max_shortfall),
            batch_tag,
        )
        episodes_table.follow(
            spans_table,
            lambda df: merge_spans(
                df, history.AREA, alert_days, max_shortfall, max_step=EPISODE_STEP_DAYS
            ),
        )

    shortages_df = history.filter_valid_keys(area_history, "area").filter(
        "supply >= 0 AND 10 * supply < 9 * demand"
    )
    shortages_df = shortages_df.select(
        *history.AREA_DAY_KEY,
        (F.col("demand") - F.col("supply")).alias("worst_shortfall"),
    )
    return process_available_batches(
        shortages_df, checkpoint, process_batch, episodes_table
    )


def maintain_report_matches(
    area_history: DataFrame, plant_history: DataFrame, checkpoint: str, output: str
) -> DataFrame:
    """Update ``report_matches`` with each report's supply and evening output, however late either stream arrives."""
    spark = area_history.sparkSession
    state_table = VersionedTable(
        spark, f"{output}/report_rows", by_month("report_date")
    )
    matches_table = VersionedTable(
        spark, f"{output}/report_matches", by_month("report_date")
    )
    report_key = ["grid_id", "file_id", "report_date"]

    def sum_non_negative(measure: str) -> Column:
        return F.sum(F.when(F.col(measure) >= 0, F.col(measure)))

    def aggregate_by_report(df: DataFrame) -> DataFrame:
        area_count = F.count("row_idx")
        plant_count = F.count("col_idx")
        return df.groupBy(report_key).agg(
            area_count.alias("areas"),
            plant_count.alias("plants"),
            sum_non_negative("supply").alias("supply"),
            sum_non_negative("evening_peak").alias("evening_output"),
            F.when(plant_count == 0, "area_only")
            .when(area_count == 0, "plant_only")
            .otherwise("both")
            .alias("sides"),
        )

    def process_batch(batch_df: DataFrame, batch_tag: str | None) -> None:
        state_table.merge(batch_df, lambda df: df.distinct(), batch_tag)
        matches_table.follow(state_table, aggregate_by_report)

    combined_df = union_by_name(
        history.filter_valid_keys(area_history, "area").select(
            *report_key, "row_idx", "supply"
        ),
        history.filter_valid_keys(plant_history, "power_plant_name").select(
            *report_key, "col_idx", "evening_peak"
        ),
    )
    return process_available_batches(
        combined_df, checkpoint, process_batch, matches_table
    )
