"""Shared table-level helpers for the operators, including deduplication by id and text span removal."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridledger.llm.arrays import (
    lengths_to_bounds,
    lists,
    merge_spans,
    parent_indices,
    span_mask,
    make_struct_array,
    segment_sums,
    flatten_lists,
)
from gridledger.llm.texts import Texts
from gridledger.operators.keys import first_per_key

SPANS = "array<struct<start: bigint, end: bigint>>"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", value: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``value`` for each id.

    The id column is checked for duplicates first, to avoid shuffling the full table when ids are already unique.
    """
    df = df.withColumn(key, F.col(key).cast("bigint")).filter(F.col(key).isNotNull())
    if df.groupBy(key).count().filter("count > 1").isEmpty():
        return df
    nested = df.select(key, F.struct("*").alias("row"))
    return first_per_key(
        nested, [key], F.col("row")[value].desc(), F.xxhash64(F.to_json("row"))
    ).select("row.*")


def text_bytes() -> Column:
    return F.col("text").cast("string").cast("binary").alias("text")


def sanitize_text(column: Column) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with the Unicode replacement character."""
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def to_span_lists(
    texts: Texts, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> pa.ListArray:
    """Group spans of ``texts.data`` into one list per text, with offsets relative to the start of that text."""
    text_offsets = texts.bounds[parent_indices(bounds)]
    return lists(
        make_struct_array(start=starts - text_offsets, end=ends - text_offsets), bounds
    )


def remove_spans(texts: Texts, spans: pa.ListArray) -> tuple[Texts, pa.ListArray]:
    """Return the texts with the given byte spans removed, along with those spans merged into maximal runs."""
    flat_spans, bounds = flatten_lists(spans)
    text_offsets = texts.bounds[parent_indices(bounds)]
    starts, ends, bounds = merge_spans(
        *[field.to_numpy() + text_offsets for field in flat_spans.flatten()],
        texts.bounds,
    )
    remaining_bytes = texts.data[~span_mask(starts, ends, len(texts.data))]
    return Texts(
        remaining_bytes,
        texts.bounds - lengths_to_bounds(segment_sums(ends - starts, bounds)),
    ), to_span_lists(texts, starts, ends, bounds)
