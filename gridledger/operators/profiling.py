"""Profile cell values to find new captions, placeholders and values that fail type conversion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.functions.text import number


def profile_cells(cells: DataFrame) -> DataFrame:
    """Compute value statistics per grid, sheet and cell kind. Each distinct value is parsed only once."""
    group_keys = ["grid_id", "sheet", "kind"]
    value_counts = (
        cells.groupBy(*group_keys, "value")
        .count()
        .withColumn("number", number("value"))
    )

    def count_cells_where(condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), F.col("count")).otherwise(0))

    group_counts = cells.groupBy(*group_keys).agg(
        F.count("*").alias("cells"), F.count_distinct("file_id").alias("files")
    )
    profile = value_counts.groupBy(*group_keys).agg(
        count_cells_where("value IS NULL").alias("null_values"),
        F.count("value").alias("distinct_values"),
        count_cells_where("number IS NOT NULL").alias("numeric_values"),
        F.min("number").alias("min_number"),
        F.max("number").alias("max_number"),
        F.max(F.length("value")).alias("max_length"),
    )
    return group_counts.join(profile, group_keys)


def find_frequent_texts(cells: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return exact counts for the values that account for at least ``min_share`` of all text cells."""
    counts = (
        cells.filter("kind = 'text' AND value IS NOT NULL")
        .groupBy("value")
        .agg(F.count("*").alias("occurrences"))
    )
    counts = counts.withColumn("total", counts.agg(F.sum("occurrences")).scalar())
    return counts.filter(F.col("occurrences") / F.col("total") >= min_share)
