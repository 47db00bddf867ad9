"""Jobs that maintain the stored area and plant tables.

Each table is seeded from the loaded history. Later runs with the same output folder merge in new reports and
new history rows, rewriting only the affected monthly partitions. Rejected rows accumulate across runs.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.layout import PLANT_MEASURES, STANDARD, ReportLayout
from gridledger.operators import extraction, generation, history
from gridledger.operators.keys import (
    has_hot_key,
    latest_per_key,
    salted_join,
    union_by_name,
)
from gridledger.session import configured, run_concurrently
from gridledger.sources.storage import append_new_rows, scratch_tables, write_table
from gridledger.sources.versioned import VersionedTable, by_month

# Avoid reshuffling rows that are already partitioned by file when joining on file and column.
_COPARTITION_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def upsert_area_history(
    area_history: DataFrame,
    cells: DataFrame,
    files: DataFrame,
    output: str,
    layout: ReportLayout = STANDARD,
) -> DataFrame:
    """Upsert area rows from decoded reports into ``area_demand``; rows with invalid keys go to ``unkeyed_area_rows``.

    Report rows take precedence over seed rows, and later reports over earlier ones. ``change`` is the row's
    status relative to the seed: ``kept``, ``updated`` or ``inserted``.
    """
    spark = area_history.sparkSession
    table = VersionedTable(spark, f"{output}/area_demand", by_month("report_date"))
    order_cols = ["modified_at", "loaded_at", "file_id", "row_idx"]
    columns = [*history.AREA_DAY_KEY, *order_cols, "demand", "supply", "change"]
    seed = history.current_areas(area_history).withColumns(
        {"modified_at": _null_timestamp(), "change": F.lit("kept")}
    )
    if table.version:
        seed = seed.join(
            table.read().filter("change = 'updated'"),
            list(history.AREA_DAY_KEY),
            "left_anti",
        )
        seed = seed.join(
            table.read().filter("change = 'kept'"),
            ["file_id", "row_idx", "loaded_at"],
            "left_anti",
        )
    seed = seed.select(columns)
    extracted = extraction.area_rows(cells, layout.areas).join(
        files.select("file_id", "modified_at"), "file_id"
    )

    def merge_rows(df: DataFrame) -> DataFrame:
        # Aggregate seed rows separately so the initial load reuses the shuffle and sort from ``current_areas``.
        # Null join keys never match, so seed rows with a null ``grid_id`` are grouped with the other rows.
        is_seed = (F.col("change") == "kept") & F.isnotnull("grid_id")
        latest = F.max(F.struct(*order_cols, "demand", "supply"))
        seed_rows = (
            df.filter(is_seed).groupBy(*history.AREA_DAY_KEY).agg(latest.alias("seed"))
        )
        other_rows = (
            df.filter(~is_seed)
            .groupBy(*history.AREA_DAY_KEY)
            .agg(
                latest.alias("other"),
                F.bool_or(F.col("change") != "inserted").alias("was_seeded"),
                F.bool_or(F.col("change") != "kept").alias("was_reported"),
            )
        )
        was_seeded = F.isnotnull("seed") | F.col("was_seeded")
        was_reported = F.col("was_reported")
        change = (
            F.when(was_seeded & was_reported, "updated")
            .when(was_seeded, "kept")
            .otherwise("inserted")
        )
        merged = seed_rows.join(other_rows, list(history.AREA_DAY_KEY), "full")
        merged = merged.withColumns(
            {"winner": F.greatest("seed", "other"), "change": change}
        )
        return merged.select(*history.AREA_DAY_KEY, "winner.*", "change")

    with scratch_tables(spark) as scratch:
        # Only an incremental merge reads the seed twice. Materializing the initial seed would lose its partitioning.
        if table.partitions():
            seed, incoming = scratch.store_all(seed, extracted)
        else:
            (incoming,) = scratch.store_all(extracted)
        updates = history.filter_valid_keys(incoming, "area").withColumns(
            {"loaded_at": _null_timestamp(), "change": F.lit("inserted")}
        )
        invalid_rows = history.filter_invalid_keys(incoming, "area")
        run_concurrently(
            spark,
            lambda: table.merge(seed.union(updates.select(columns)), merge_rows),
            lambda: append_new_rows(
                invalid_rows, f"{output}/unkeyed_area_rows", ["file_id", "row_idx"]
            ),
        )
    return table.read().select(
        *history.AREA_DAY_KEY, "demand", "supply", "file_id", "change"
    )


def reload_plant_history(
    plant_history: DataFrame,
    cells: DataFrame,
    files: DataFrame,
    output: str,
    layout: ReportLayout = STANDARD,
) -> DataFrame:
    """Overwrite all ``plant_records`` rows for each reported folder and date with the latest decoded report.

    Records without a date go to ``undated_plant_records``.
    """
    spark = plant_history.sparkSession
    table = VersionedTable(spark, f"{output}/plant_records", by_month("report_date"))
    row_key = ["file_id", "col_idx"]
    day_key = ["folder_id", "report_date"]
    columns = [*row_key, *day_key, "power_plant_name", *PLANT_MEASURES, "modified_at"]
    file_metadata = files.select("file_id", "folder_id", "modified_at")
    seed = (
        plant_history.filter("report_date IS NOT NULL")
        .distinct()
        .join(file_metadata, "file_id")
    )
    seed = seed.withColumn("modified_at", _null_timestamp()).select(columns)
    if table.version:
        reloaded_days = table.read().filter("modified_at IS NOT NULL")
        seed = (
            seed.join(table.read(), row_key, "left_anti")
            .join(reloaded_days, day_key, "left_anti")
            .select(columns)
        )
    extracted = (
        extraction.plant_records(cells, layout.plants)
        .join(file_metadata, "file_id")
        .select(columns)
    )

    def merge_rows(df: DataFrame) -> DataFrame:
        seed_rows = df.filter("modified_at IS NULL")
        report_rows = df.filter("modified_at IS NOT NULL")
        latest = latest_per_key(
            report_rows, day_key, "modified_at", "file_id", keep_ties=True
        )
        unchanged = salted_join(
            seed_rows,
            report_rows.select(day_key).distinct(),
            day_key,
            "file_id",
            "left_anti",
        )
        return latest.distinct().unionByName(unchanged)

    with scratch_tables(spark) as scratch:
        seed, incoming = scratch.store_all(seed, extracted)
        run_concurrently(
            spark,
            lambda: table.merge(
                seed.union(incoming.filter("report_date IS NOT NULL")), merge_rows
            ),
            lambda: append_new_rows(
                incoming.filter("report_date IS NULL"),
                f"{output}/undated_plant_records",
                row_key,
            ),
        )
    return table.read().drop("modified_at")


def append_batches(batches: Mapping[str, DataFrame], output: str) -> DataFrame:
    """Write each batch with its own schema to a ``batch=<name>`` partition, and read back with the merged schema."""
    spark = next(iter(batches.values())).sparkSession
    writes = [
        partial(write_table, df, f"{output}/batch={name}")
        for name, df in batches.items()
    ]
    schema = (
        union_by_name(*run_concurrently(spark, *writes))
        .withColumn("batch", F.lit(""))
        .schema
    )
    return spark.read.schema(schema).parquet(output)


def append_area_extracts(
    area_history: DataFrame,
    cells: DataFrame,
    output: str,
    layout: ReportLayout = STANDARD,
) -> DataFrame:
    """Append the loaded history and the dated and undated rows of decoded reports to ``area_batches``."""
    columns = [
        "batch",
        "file_id",
        "row_idx",
        "grid_id",
        "area",
        "demand",
        "supply",
        "load_shed",
    ]
    with scratch_tables(cells.sparkSession) as scratch:
        extracted = scratch.store(extraction.area_rows(cells, layout.areas))
        batches = {
            "dated": extracted.filter("report_date IS NOT NULL"),
            "undated": extracted.filter("report_date IS NULL").drop("report_date"),
            "history": area_history,
        }
        return append_batches(batches, f"{output}/area_batches").select(
            *columns, "report_date", "loaded_at"
        )


def validate_plant_history(plant_history: DataFrame, output: str) -> DataFrame:
    """Validate every loaded record, and return record and file counts per grid and outcome.

    A single write overwrites both partitions: ``validated_plant_records/decision=clean`` and ``decision=quarantined``.
    """
    decision = F.when(F.col("outcome") == "clean", "clean").otherwise("quarantined")
    validated = history.with_outcome(
        plant_history, has_hot_key(plant_history, "file_id")
    )
    validated = validated.withColumn("decision", decision)
    with configured(plant_history.sparkSession, _COPARTITION_JOIN_CONF):
        published = write_table(
            validated, f"{output}/validated_plant_records", partition_by=["decision"]
        )
    return published.groupBy("grid_id", "outcome").agg(
        F.count("*").alias("records"), F.count_distinct("file_id").alias("files")
    )


def count_running_plants(plant_history: DataFrame, output: str) -> DataFrame:
    """Write a sketch per grid and month to ``running_plant_sketches``, and estimate counts at every rollup level."""
    sketches = write_table(
        generation.running_plant_sketches(plant_history),
        f"{output}/running_plant_sketches",
    )
    return generation.estimate_running_plant_counts(sketches)


def _null_timestamp() -> Column:
    """Return a null timestamp for ``modified_at`` on seed rows and ``loaded_at`` on report rows.

    A null ``modified_at`` ranks seed rows below every report.
    """
    return F.lit(None).cast("timestamp_ntz")
