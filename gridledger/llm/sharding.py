"""Sharding that preserves the corpus's source distribution, using proportional stratified interleaving.

The rows of each source are shuffled and given evenly spaced fractional ranks between 0 and 1. Sorting by that rank
interleaves the sources, so any contiguous range, whether a whole shard or part of one, contains them in proportion.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.documents import deduplicate_by_id
from gridledger.operators.ordering import with_running_totals, assign_range_partitions
from gridledger.sources.storage import materialize, scratch_tables


def assign_shards(
    docs: DataFrame, shards: int, stratum_col: str = "source", seed: int = 0
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both zero-based. Other columns are preserved.

    Shard sizes differ by at most one row. Both rankings are range-partitioned, so no task sorts a whole source, and
    they process only keys rather than full rows. Null is treated as its own source. Ties in fractional rank are broken
    by shuffle order, then by id. Rows with a null id are dropped, and for duplicate ids the row with the greatest
    source is kept. With fewer rows than shards, some shards are empty.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    docs = deduplicate_by_id(docs, value=stratum_col)
    # Hash the source so that null behaves like any other key.
    stratum_hash = F.xxhash64(F.lit(seed), F.col(stratum_col).cast("string"))
    keys = docs.select(
        "doc_id",
        stratum_hash.alias("stratum"),
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
    )
    shuffle_order = ["draw", "doc_id"]
    interleave_order = ["fraction", "draw", "doc_id"]
    with scratch_tables(docs.sparkSession) as scratch:
        by_source = assign_range_partitions(
            keys, "stratum", *shuffle_order, store=scratch.store
        )
        ranked = with_running_totals(
            by_source, ["stratum"], shuffle_order, {"rank": F.lit(1)}
        )
        # Offset each source differently; otherwise all single-row sources would land in the middle shard.
        rank_offset = F.pmod("stratum", F.lit(1 << 20)) / (1 << 20)
        fractional_ranks = ranked.select(
            "doc_id",
            "draw",
            ((F.col("rank") - rank_offset) / F.col("rank_total")).alias("fraction"),
        )
        by_fraction = assign_range_partitions(
            fractional_ranks, *interleave_order, store=scratch.store
        )
        global_ranks = with_running_totals(
            by_fraction, [], interleave_order, {"place": F.lit(1)}
        )
        sharded = global_ranks.withColumn(
            "shard", F.expr(f"int((place - 1) * {shards} DIV place_total)")
        )
        shard_start_expr = f"(shard * place_total + {shards} - 1) DIV {shards}"
        assignments = materialize(
            sharded.selectExpr(
                "doc_id", "shard", f"place - 1 - {shard_start_expr} AS slot"
            )
        )
    return docs.drop("shard", "slot").join(assignments, "doc_id")


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write a new Parquet table partitioned by shard. Reading a shard's files in name order yields slot order."""
    sorted_docs = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(output_dir)
