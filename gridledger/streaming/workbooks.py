"""Streaming jobs over incoming workbooks. Each ``file_id`` arrives once; a reissued report is a new file."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.layout import STANDARD, STATION_ATTRIBUTES, ReportLayout
from gridledger.operators import extraction, history, validation
from gridledger.operators.keys import union_by_name
from gridledger.operators.registry import STATION_KEY
from gridledger.sources.storage import scratch_tables
from gridledger.sources.tables import file_stream
from gridledger.sources.versioned import (
    DEFAULT_BUCKETS,
    VersionedTable,
    by_bucket,
    by_month,
)
from gridledger.sources.workbooks import OK, decode_workbooks, rejects_of
from gridledger.streaming.runner import append_available_rows, process_available_batches


def ingest_cells(
    workbooks: DataFrame, checkpoint: str, output: str, layout: ReportLayout = STANDARD
) -> DataFrame:
    """Append new workbooks to the ``cells`` and ``rejects`` tables, and return each file's status and cell counts."""
    sheets = {
        "forecast_cells": layout.areas.sheet,
        "generation_cells": layout.plants.sheet,
    }
    input_df = workbooks.select("file_id", "grid_id", "file_name", "content")
    decoded_df = decode_workbooks(input_df, [*sheets.values(), layout.stations.sheet])
    cells_df = append_available_rows(
        decoded_df, f"{checkpoint}/cells", f"{output}/cells"
    )
    # Derive rejects from the stored cells to avoid decoding each workbook twice.
    new_cells_df = file_stream(workbooks.sparkSession, cells_df.schema.toDDL()).parquet(
        f"{output}/cells"
    )
    rejects_df = append_available_rows(
        rejects_of(new_cells_df), f"{checkpoint}/rejects", f"{output}/rejects"
    )
    # Status rows have a null row_idx, so an empty sheet gets a count of 0 instead of being dropped.
    sheet_counts_df = cells_df.groupBy("file_id", "sheet").agg(
        F.count("row_idx").alias("cells")
    )
    count_cols = [
        F.sum(F.when(F.col("sheet") == sheet, F.col("cells"))).alias(name)
        for name, sheet in sheets.items()
    ]
    status = F.coalesce(F.max("reason"), F.lit(OK)).alias("status")
    return (
        union_by_name(sheet_counts_df, rejects_df)
        .groupBy("file_id")
        .agg(status, *count_cols)
    )


def maintain_area_demand(
    workbooks: DataFrame, checkpoint: str, output: str, layout: ReportLayout = STANDARD
) -> DataFrame:
    """Upsert the latest reported demand and supply for each area and day into ``area_demand``."""
    table = VersionedTable(
        workbooks.sparkSession, f"{output}/area_demand", by_month("report_date")
    )

    def merge_batch(sheet_df: DataFrame, batch_tag: str | None) -> None:
        areas_df = history.filter_valid_keys(
            extraction.extract_area_rows(sheet_df, layout.areas), "area"
        ).drop("file_name")
        table.merge(areas_df, history.latest_area_issues, batch_tag)

    handler = _make_batch_handler(
        validation.area_input_spec(layout), merge_batch, f"{output}/area_demand_skipped"
    )
    return process_available_batches(workbooks, checkpoint, handler, table).select(
        *history.AREA_DAY_KEY, "demand", "supply", "file_id"
    )


def maintain_station_registry(
    workbooks: DataFrame,
    checkpoint: str,
    output: str,
    buckets: int = DEFAULT_BUCKETS,
    layout: ReportLayout = STANDARD,
) -> DataFrame:
    """Update ``station_registry`` with each station's row from the first file by name and its source file count."""
    table = VersionedTable(
        workbooks.sparkSession,
        f"{output}/station_registry",
        by_bucket("grid_id", buckets),
    )
    earliest = F.min(
        F.struct("file_name", "file_id", "row_idx", *STATION_ATTRIBUTES)
    ).alias("earliest")

    def aggregate_stations(df: DataFrame) -> DataFrame:
        stations_df = df.groupBy(*STATION_KEY).agg(
            earliest, F.sum("files").alias("files")
        )
        return stations_df.select(*STATION_KEY, "earliest.*", "files")

    def merge_batch(sheet_df: DataFrame, batch_tag: str | None) -> None:
        per_file_df = (
            extraction.extract_station_rows(sheet_df, layout.stations)
            .groupBy("file_id", *STATION_KEY)
            .agg(earliest)
        )
        table.merge(
            per_file_df.select(
                *STATION_KEY, "earliest.*", F.lit(1).cast("bigint").alias("files")
            ),
            aggregate_stations,
            batch_tag,
        )

    handler = _make_batch_handler(
        validation.registry_input_spec(layout),
        merge_batch,
        f"{output}/station_registry_skipped",
    )
    stations_df = process_available_batches(workbooks, checkpoint, handler, table)
    return stations_df.select(
        *STATION_KEY, *STATION_ATTRIBUTES, "file_id", "file_name", "files"
    )


def _make_batch_handler(
    input_spec: validation.InputSpec,
    merge_batch: Callable[[DataFrame, str | None], None],
    log_path: str,
) -> Callable[[DataFrame, str | None], None]:
    """Return a batch handler that decodes once, passes the sheet table to ``merge_batch`` and logs skipped files."""

    def process_batch(batch_df: DataFrame, batch_tag: str | None) -> None:
        with scratch_tables(batch_df.sparkSession) as scratch:
            sheet_df = scratch.store(
                validation.decode_to_sheet_table(
                    batch_df, input_spec, ["grid_id", "modified_at"]
                )
            )
            merge_batch(sheet_df, batch_tag)
            VersionedTable(batch_df.sparkSession, log_path).append(
                validation.build_skip_log_from_table(sheet_df, input_spec), batch_tag
            )

    return process_batch
