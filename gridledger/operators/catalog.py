"""Assign each report a canonical date-based name and audit file names. No file is moved or deleted."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions import names
from gridledger.functions.columns import evaluate_once
from gridledger.functions.dates import (
    date_from_messy_name,
    date_from_name,
    date_from_prefix,
)
from gridledger.operators.keys import latest_per_key

_FILE_NAME_KEY = ["folder_id", "file_name"]


def with_override(files: DataFrame, overrides: DataFrame | None) -> DataFrame:
    """Add each file's latest manual name as ``override``. Without a ``folder_id`` column, overrides apply globally."""
    if overrides is None:
        return files.withColumn("override", F.lit(None).cast("string"))
    join_keys = [name for name in _FILE_NAME_KEY if name in overrides.columns]
    latest = latest_per_key(overrides, join_keys, "override_id").select(
        *join_keys, F.col("target").alias("override")
    )
    return files.join(latest, join_keys, "left")


def propose_names(
    files: DataFrame, overrides: DataFrame | None = None, strict: bool = False
) -> DataFrame:
    """Add each file's proposed name as ``target`` and the naming rule that applied as ``status``."""
    rule = (
        F.when(names.is_canonical_name("file_name"), "canonical")
        .when(F.col("override").isNotNull(), "override")
        .when(names.is_copy_name("file_name"), "copy")
    )
    parsed_name = names.canonical_file_name(
        date_from_messy_name("file_name", strict), "file_name"
    )
    target = (
        F.when(F.col("status") == "canonical", F.col("file_name"))
        .when(F.col("status") == "override", F.col("override"))
        .when(F.col("status").isNull(), parsed_name)
    )
    return (
        with_override(files, overrides)
        .withColumn("status", evaluate_once(rule))
        .withColumn("target", evaluate_once(target))
        .withColumn(
            "status",
            F.coalesce("status", F.nvl2("target", F.lit("renamed"), F.lit("unparsed"))),
        )
        .drop("override")
    )


def name_catalog(
    files: DataFrame, overrides: DataFrame | None = None, strict: bool = False
) -> DataFrame:
    """Run ``propose_names`` and mark each file whose target is already taken in its folder as a ``collision``.

    A file that already has the name keeps it. Otherwise it goes to the candidate whose current name sorts first.
    """
    needs_rename = F.col("status").isin("override", "renamed")
    # Emit one row for each file's current name, plus one for its target name if it needs renaming.
    current, target = (
        F.struct(F.col(name).alias("slot"), F.lit(name == "target").alias("claims"))
        for name in ("file_name", "target")
    )
    name_entries = F.inline(
        F.when(needs_rename, F.array(current, target)).otherwise(F.array(current))
    )
    rank = F.row_number().over(
        Window.partitionBy("folder_id", "slot").orderBy("claims", "file_name")
    )
    status = F.when(F.col("claims") & (F.col("place") > 1), "collision").otherwise(
        F.col("status")
    )
    ranked = (
        propose_names(files, overrides, strict)
        .select("*", name_entries)
        .withColumn("place", rank)
    )
    return (
        ranked.filter(F.col("claims") == needs_rename)
        .withColumn("status", status)
        .drop("slot", "claims", "place")
    )


def apply_name_catalog(catalog: DataFrame) -> DataFrame:
    """Return the file listing with copies filtered out and non-colliding renames applied to ``file_name``."""
    resolved_name = F.when(
        F.col("status").isin("override", "renamed"), F.col("target")
    ).otherwise(F.col("file_name"))
    non_copies = catalog.filter(F.col("status") != "copy").withColumn(
        "original_name", F.col("file_name")
    )
    return non_copies.withColumn("file_name", resolved_name).drop("target", "status")


def parse_name_date_candidates(files: DataFrame) -> DataFrame:
    """Run every date parser on each name. A name is ``suspect`` if strict parsing disagrees with its lenient date."""
    candidates = files.select(
        "file_id",
        names.normalize_report_name("file_name").alias("normalized_name"),
        date_from_prefix("file_name").alias("prefix_date"),
        date_from_name("file_name").alias("name_date"),
        date_from_messy_name("file_name").alias("day_first_date"),
        date_from_messy_name("file_name", strict=True).alias("strict_date"),
    )
    lenient_date = F.col("day_first_date")
    return candidates.withColumn(
        "suspect",
        lenient_date.isNotNull() & ~lenient_date.eqNullSafe(F.col("strict_date")),
    )


def audit_overrides(overrides: DataFrame, files: DataFrame) -> DataFrame:
    """Classify each manual override by its effect, so that stale and incorrect ones can be cleaned up."""

    def build_name_lookup(col_name: str) -> DataFrame:
        return files.select(
            "folder_id",
            F.col("file_name").alias(col_name),
            F.lit(True).alias(f"{col_name}_held"),
        )

    latest = latest_per_key(overrides, _FILE_NAME_KEY, "override_id")
    target_date = date_from_name("target")
    finding = (
        F.when(F.col("in_force").isNull(), "overruled")
        .when(F.col("file_name_held").isNull(), "unused")
        .when(names.is_canonical_name("file_name"), "ignored")
        .when(~names.is_canonical_name("target") | target_date.isNull(), "bad_target")
        .when(F.col("target_held").isNotNull(), "target_held")
        .when(F.col("parsed_date") != target_date, "replaces_date")
        .when(F.col("parsed_date") == target_date, "same_date")
        .otherwise("needed")
    )
    return (
        overrides.join(
            latest.select("override_id", F.lit(True).alias("in_force")),
            "override_id",
            "left",
        )
        .join(build_name_lookup("file_name"), _FILE_NAME_KEY, "left")
        .join(build_name_lookup("target"), ["folder_id", "target"], "left")
        .withColumn("parsed_date", date_from_messy_name("file_name"))
        .select(
            "override_id",
            "folder_id",
            "file_name",
            "target",
            "parsed_date",
            finding.alias("finding"),
        )
    )


def audit_copies(files: DataFrame) -> DataFrame:
    """Compare each numbered copy with its original by size, to show which copies are safe to drop."""
    copies = files.filter(names.is_copy_name("file_name")).withColumn(
        "original_name", names.original_name("file_name")
    )
    originals = files.selectExpr(
        "folder_id",
        "file_name AS original_name",
        "file_id AS original_file_id",
        "size_bytes AS original_size",
    )
    finding = (
        F.when(F.col("original_file_id").isNull(), "no_original")
        .when(F.col("size_bytes") == F.col("original_size"), "same_size")
        .otherwise("other_size")
    )
    return copies.join(originals, ["folder_id", "original_name"], "left").select(
        "file_id",
        "folder_id",
        "file_name",
        "original_name",
        "original_file_id",
        finding.alias("finding"),
    )
