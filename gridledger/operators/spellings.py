"""Group spelling variants of station names by fuzzy matching."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridledger.functions.text import normalize_for_matching
from gridledger.operators.graphs import connected_components
from gridledger.operators.keys import salted_join
from gridledger.operators.sheets import drop_total_rows
from gridledger.sources.storage import materialize, scratch_tables

# In shorter names, a one-character difference is too likely to indicate a different station.
MIN_TYPO_LENGTH = 8


def get_station_names(registry: DataFrame, plant_history: DataFrame) -> DataFrame:
    """Return the distinct station and plant names per grid as ``name``, excluding total rows."""
    names = registry.select("grid_id", "power_station").union(
        plant_history.select("grid_id", "power_plant_name")
    )
    return drop_total_rows(names.toDF("grid_id", "name").distinct(), "name")


def group_spelling_variants(names: DataFrame) -> DataFrame:
    """Return each distinct name with its group's lexicographically smallest name and size.

    Names match if, ignoring case and whitespace, they differ by at most one edit that does not affect
    digits, so ``No.1`` and ``No.2`` stay separate. Groups are the connected components of these matches.
    """
    with scratch_tables(names.sparkSession) as scratch:
        names = scratch.store(names.withColumn("node", spelling_key("name")))
        members = names.join(
            connected_components(build_typo_edges(names), ["grid_id"]),
            ["grid_id", "node"],
            "left",
        )
        members = materialize(
            members.select(
                "grid_id", "name", F.coalesce("component", "node").alias("component")
            )
        )
    group_keys = ["grid_id", "component"]
    groups = members.groupBy(*group_keys).agg(
        F.min("name").alias("group_name"), F.count("*").alias("group_size")
    )
    return salted_join(members, groups, group_keys, "name").select(
        "grid_id", "name", "group_name", "group_size"
    )


def spelling_key(name_col: str) -> Column:
    """Return a fixed-length hash of the name, ignoring case and whitespace."""
    return F.md5(normalize_for_matching(name_col))


def build_typo_edges(names: DataFrame) -> DataFrame:
    """Build edges between the keys (``node``) of names that are one edit apart, without pairwise comparison.

    Each name is expanded into patterns by inserting a wildcard at each position or substituting it for a
    non-digit. Two names share a pattern if and only if they are one such edit apart, so an edge to each pattern's
    minimum key is sufficient. A pattern has at most one key per character that can match the wildcard.
    """
    min_node = F.min("node").over(Window.partitionBy("head", "tail", "grid_id"))
    edges = _hash_wildcard_patterns(names).select(
        "grid_id", "node", min_node.alias("other")
    )
    return edges.filter("node <> other").distinct()


def _hash_wildcard_patterns(names: DataFrame) -> DataFrame:
    """Hash the prefix and suffix around each pattern's wildcard. Cumulative hashes keep the cost linear in name length."""
    normalized_names = names.select(
        "grid_id", "node", normalize_for_matching("name").alias("form")
    ).filter(F.length("form") >= MIN_TYPO_LENGTH)
    # Append a sentinel so a wildcard can be inserted at the end of the name. As a digit, it is never substituted.
    characters = F.regexp_extract_all(F.concat("form", F.lit("0")), F.lit("(?s)."), 0)
    character_rows = (
        normalized_names.distinct()
        .repartition("grid_id", "node")
        .withColumn("length", F.length("form"))
        .select(
            "grid_id",
            "node",
            "length",
            F.posexplode(characters).alias("position", "character"),
        )
    )
    prefix_char_hash = F.xxhash64("character", "position")
    suffix_char_hash = F.xxhash64("character", F.col("length") - F.col("position"))
    name_window = Window.partitionBy("grid_id", "node").orderBy("position")
    preceding_chars = name_window.rowsBetween(Window.unboundedPreceding, -1)
    all_chars = name_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    split_hashes = character_rows.withColumns(
        {
            "head": F.zeroifnull(F.bit_xor(prefix_char_hash).over(preceding_chars)),
            "rest": F.bit_xor(suffix_char_hash)
            .over(all_chars)
            .bitwiseXOR(
                F.zeroifnull(F.bit_xor(suffix_char_hash).over(preceding_chars))
            ),
        }
    )
    insertion_suffix = F.col("rest")
    substitution_suffix = F.col("rest").bitwiseXOR(suffix_char_hash)
    suffix_hashes = F.when(
        F.col("character").between("0", "9"), F.array(insertion_suffix)
    ).otherwise(F.array(insertion_suffix, substitution_suffix))
    return split_hashes.select(
        "grid_id", "node", "head", F.explode(suffix_hashes).alias("tail")
    )
