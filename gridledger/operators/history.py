"""Deduplication, validation and load reconciliation for the area and plant history tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions.names import has_extension
from gridledger.functions.text import is_total
from gridledger.layout import PLANT_MEASURES
from gridledger.operators.keys import latest_per_key, union_by_name
from gridledger.operators.sheets import drop_total_rows

AREA = ("grid_id", "area")
PLANT_KEY = ("grid_id", "power_plant_name")
AREA_DAY_KEY = (*AREA, "report_date")
PLANT_DAY_KEY = (*PLANT_KEY, "report_date")


def filter_valid_keys(df: DataFrame, name_col: str) -> DataFrame:
    """Keep rows that have a report date and an area or plant name, excluding total rows."""
    return drop_total_rows(df.filter("report_date IS NOT NULL"), name_col)


def filter_invalid_keys(df: DataFrame, name_col: str) -> DataFrame:
    """Return the rows that ``filter_valid_keys`` drops."""
    return df.filter(
        F.col("report_date").isNull() | F.col(name_col).isNull() | is_total(name_col)
    )


def current_areas(area_history: DataFrame) -> DataFrame:
    """Return the latest loaded row per area and day. Rows are not merged, so corrections to null are preserved."""
    return latest_per_key(
        filter_valid_keys(area_history, "area"),
        AREA_DAY_KEY,
        "loaded_at",
        "file_id",
        "row_idx",
    )


def current_plants(plant_history: DataFrame) -> DataFrame:
    """Return the latest loaded record per plant and day, without merging in earlier values."""
    return latest_per_key(
        filter_valid_keys(plant_history, "power_plant_name"),
        PLANT_DAY_KEY,
        "loaded_at",
        "file_id",
        "col_idx",
    )


def latest_area_issues(area_rows: DataFrame) -> DataFrame:
    """Return the extracted row from the most recently modified report for each area and day."""
    return latest_per_key(area_rows, AREA_DAY_KEY, "modified_at", "file_id", "row_idx")


def with_outcome(
    plant_history: DataFrame, in_hot_file: Column | None = None
) -> DataFrame:
    """Add an ``outcome`` to every loaded plant record: ``clean``, or the first matching quarantine reason.

    ``in_hot_file`` is a predicate on ``file_id`` for files that may be too large for one task (default: all files).
    Their duplicates are counted map-side, which requires a second shuffle. The predicate does not affect outcomes.
    """
    is_hot = F.lit(True) if in_hot_file is None else in_hot_file
    columns = ["file_id", "col_idx", *plant_history.drop("file_id", "col_idx").columns]
    current = current_plants(plant_history)
    outcome = (
        F.when(F.col("copy") > 1, "replayed")
        .when(F.col("report_date").isNull(), "no_date")
        .when(F.col("power_plant_name").isNull(), "no_name")
        .when(is_total("power_plant_name"), "total")
        .when(F.col("current_file").isNull(), "superseded")
        .when(F.coalesce(*PLANT_MEASURES).isNull(), "no_measures")
        .when(F.least(*PLANT_MEASURES) < 0, "negative")
        .otherwise("clean")
    )

    def classify(df: DataFrame, file_filter: Column) -> DataFrame:
        current_ids = current.filter(file_filter).selectExpr(
            "file_id AS current_file", "col_idx AS current_column"
        )
        is_current = F.expr(
            "file_id = current_file AND col_idx = current_column AND copy = 1"
        )
        return df.join(current_ids, is_current, "left").withColumn("outcome", outcome)

    # The duplicate numbering and the join share one shuffle and one sort.
    copy_number = F.row_number().over(Window.partitionBy(*columns).orderBy(F.lit(0)))
    numbered = (
        plant_history.filter(~is_hot)
        .repartition("file_id")
        .withColumn("copy", copy_number)
    )

    record_counts = (
        plant_history.filter(is_hot).groupBy(*columns).agg(F.count("*").alias("copies"))
    )
    # This no-op filter keeps the count in this branch's plan, so both branches reuse one scan and one shuffle.
    originals = record_counts.filter("copies > 0").withColumn("copy", F.lit(1))
    duplicates = _replicate_rows(
        record_counts.withColumn("copies", F.col("copies") - 1).filter("copies > 0"),
        "copies",
    )
    classified = union_by_name(
        classify(numbered, ~is_hot),
        classify(originals, is_hot),
        duplicates.withColumn("outcome", F.lit("replayed")),
    )
    return classified.select(*plant_history.columns, "outcome")


def reconcile_loads(
    files: DataFrame,
    workbooks: DataFrame,
    cells: DataFrame,
    area_history: DataFrame,
    plant_history: DataFrame,
) -> DataFrame:
    """Find files that were loaded but not listed, listed but not loaded, or loaded more than once."""

    def count_rows(history: DataFrame, position_col: str, count_col: str) -> DataFrame:
        """Count rows and flag duplicate positions with 64-bit masks, which unlike a distinct count reduce map-side."""
        distinct_count = F.expr(
            f"bit_count(bit_or(shiftleft(1L, {position_col} & 63)))"
        )
        blocks = history.groupBy(
            "file_id", F.shiftright(position_col, 6).alias("block")
        )
        return blocks.agg(
            F.count("*").alias(count_col),
            (F.count("*") > distinct_count).alias("repeats"),
        )

    # Union the per-file summaries of each table and aggregate once to avoid four outer joins.
    summaries = union_by_name(
        files.select("file_id", F.struct("folder_id", "file_name").alias("listing")),
        workbooks.select("file_id"),
        cells.select("file_id").distinct(),
        count_rows(area_history, "row_idx", "area_rows"),
        count_rows(plant_history, "col_idx", "plant_rows"),
    )
    per_file = summaries.groupBy("file_id").agg(
        F.max("listing").alias("listing"),
        F.bool_or(F.col("listing").isNull()).alias("loaded"),
        F.bool_or("repeats").alias("repeats"),
        F.coalesce(F.sum("area_rows"), F.lit(0)).alias("area_rows"),
        F.coalesce(F.sum("plant_rows"), F.lit(0)).alias("plant_rows"),
    )
    finding = (
        F.when(F.col("listing").isNull(), "unlisted")
        .when(~F.col("loaded") & has_extension("listing.file_name"), "never_loaded")
        .when(F.col("repeats"), "loaded_twice")
    )
    findings = per_file.select(
        "file_id", "listing.*", finding.alias("finding"), "area_rows", "plant_rows"
    )
    return findings.filter("finding IS NOT NULL")


def _replicate_rows(
    df: DataFrame, count_col: str, chunk_size: int = 10_000
) -> DataFrame:
    """Repeat each row ``count_col`` times. Chunks are repartitioned first, so one row can expand to billions."""
    offsets = F.sequence(
        F.lit(0).cast("bigint"), F.col(count_col) - 1, F.lit(chunk_size).cast("bigint")
    )
    chunks = df.withColumn("_start", F.explode(offsets))
    chunks = chunks.repartition(df.sparkSession.sparkContext.defaultParallelism)
    length = F.least(F.col(count_col) - F.col("_start"), F.lit(chunk_size)).cast("int")
    return chunks.withColumn(
        "_start", F.explode(F.array_repeat(F.lit(0), length))
    ).drop("_start")
