"""Detect exact duplicate reports by content hash and near-duplicates by their numeric cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.functions.dates import date_from_name
from gridledger.operators.keys import salted_join
from gridledger.sources.storage import materialize


def find_duplicate_workbooks(workbooks: DataFrame) -> DataFrame:
    """Return identical non-empty files within each grid, with each group's earliest file as ``keeper_file_id``.

    Contents are read once and compared by SHA-256, so they are never shuffled.
    """
    group_keys = ["grid_id", "digest"]
    digest = F.unhex(F.sha2("content", 256)).alias("digest")
    files = workbooks.filter(F.length("content") > 0).select(
        "file_id", "grid_id", "file_name", "modified_at", digest
    )
    files = materialize(files)
    groups = files.groupBy(*group_keys).agg(
        F.min(F.struct("modified_at", "file_id"))["file_id"].alias("keeper_file_id"),
        F.count("*").alias("group_size"),
        F.count_distinct(date_from_name("file_name")).alias("named_days"),
    )
    duplicates = salted_join(
        files, groups.filter("group_size > 1"), group_keys, "file_id"
    )
    return duplicates.select(
        "file_id", "grid_id", "file_name", "keeper_file_id", "group_size", "named_days"
    )


def find_similar_reports(
    cells: DataFrame, threshold: float = 0.8, bands: int = 18, band_size: int = 5
) -> DataFrame:
    """Return file pairs in a grid whose non-zero numeric cells have a Jaccard similarity of at least ``threshold``.

    Files with identical numeric cells are grouped by ``family`` and compared once. MinHash banding (Broder, 1997)
    generates candidate group pairs, whose exact similarity is then computed. A pair with similarity ``s`` is
    found with probability ``1 - (1 - s ** band_size) ** bands``: by default 99.9% at 0.8, and always at 1.
    """
    cell_hash = F.xxhash64("sheet", "row_idx", "col_idx", "value")
    features = cells.filter("kind = 'number' AND value <> '0'").withColumn(
        "figure", cell_hash
    )
    signatures = materialize(_compute_signatures(features, bands, band_size))
    groups = signatures.groupBy("family").agg(
        F.min("file_id").alias("file_id"),
        F.count("*").alias("size"),
        F.first("buckets").alias("buckets"),
    )
    matches = _compute_jaccard(
        materialize(_find_candidate_pairs(groups)), features
    ).filter(F.col("similarity") >= threshold)
    exact_matches = groups.filter("size > 1").select("family", "family", F.lit(1.0))
    return _expand_to_file_pairs(matches.union(exact_matches), signatures)


def _compute_signatures(features: DataFrame, bands: int, band_size: int) -> DataFrame:
    """Compute each file's 128-bit fingerprint (``family``) and one LSH bucket per band in a single aggregation."""
    min_hashes = [f"min(xxhash64({seed}, figure))" for seed in range(bands * band_size)]
    buckets = [
        F.expr(f"xxhash64(grid_id, {', '.join(min_hashes[band::bands])})")
        for band in range(bands)
    ]
    second_hash = F.xxhash64("value", "col_idx", "row_idx", "sheet")
    fingerprint = F.concat_ws(
        ":", "grid_id", F.bit_xor("figure"), F.bit_xor(second_hash)
    )
    return features.groupBy("file_id", "grid_id").agg(
        fingerprint.alias("family"), F.array(buckets).alias("buckets")
    )


def _find_candidate_pairs(groups: DataFrame) -> DataFrame:
    """Return group pairs that share a bucket, deduplicated on the first shared one. Salting handles hot buckets."""
    entries = groups.select(
        F.explode("buckets").alias("bucket"), "buckets", "family", "file_id"
    )
    other_entries = _add_other_prefix(entries, "buckets", "family", "file_id")
    pairs = salted_join(entries, other_entries, ["bucket"], "file_id").filter(
        "file_id < other_file_id"
    )
    unique_pairs = pairs.filter(
        F.array_intersect("buckets", "other_buckets")[0] == F.col("bucket")
    )
    return unique_pairs.select("family", "file_id", "other_family", "other_file_id")


def _compute_jaccard(candidates: DataFrame, features: DataFrame) -> DataFrame:
    """Compute each candidate pair's exact Jaccard similarity. Feature sets are built only for candidate files."""
    file_ids = candidates.select(
        F.explode(F.array("file_id", "other_file_id")).alias("file_id")
    ).distinct()
    sets = (
        features.join(file_ids, "file_id", "left_semi")
        .groupBy("file_id")
        .agg(F.collect_list("figure").alias("set"))
    )
    pairs = candidates.join(sets, "file_id").join(
        _add_other_prefix(sets, "file_id", "set"), "other_file_id"
    )
    intersection_size = F.size(F.array_intersect("set", "other_set"))
    similarity = intersection_size / (
        F.size("set") + F.size("other_set") - intersection_size
    )
    return pairs.select("family", "other_family", similarity.alias("similarity"))


def _expand_to_file_pairs(group_pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """Expand group pairs into file pairs, using salted joins to avoid skew from large groups."""
    left_files = salted_join(
        signatures.select("family", "file_id", "grid_id"),
        group_pairs,
        ["family"],
        "file_id",
    )
    right_files = _add_other_prefix(
        signatures.select("family", "file_id"), "family", "file_id"
    )
    return (
        salted_join(right_files, left_files, ["other_family"], "other_file_id")
        .filter("family <> other_family OR file_id < other_file_id")
        .select(
            F.least("file_id", "other_file_id").alias("file_a"),
            F.greatest("file_id", "other_file_id").alias("file_b"),
            "grid_id",
            "similarity",
        )
    )


def _add_other_prefix(df: DataFrame, *columns: str) -> DataFrame:
    return df.withColumnsRenamed({name: f"other_{name}" for name in columns})
