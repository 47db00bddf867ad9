"""Exact substring deduplication: remove long repeated byte strings using difference-cover suffix arrays.

A suffix array needs random access to its text, so the corpus is first partitioned such that all occurrences of a
substring land in the same shard. The partition key is a suffix's *anchor* (minimizer): the smallest hash among the
shorter substrings in its first ``min_length`` bytes. Suffixes that share that prefix have the same anchor. Adjacent
suffixes usually share an anchor too, and are shuffled together as one *segment*. Anchors that occur only once cannot
match and are dropped, and identical segments are deduplicated and sorted once, with a copy count. If an anchor's
segments are still too large for one task, they are recursively repartitioned using longer anchors.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.arrays import (
    merge_spans,
    splitmix64,
    concat_ranges,
    run_bounds,
    span_mask,
    make_struct_array,
    segment_sums,
)
from gridledger.llm.documents import (
    SPANS,
    remove_spans,
    deduplicate_by_id,
    to_span_lists,
    text_bytes,
)
from gridledger.llm.suffix_array import SuffixSorter
from gridledger.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    chunked_udf,
    map_chunks,
    map_groups,
)
from gridledger.llm.texts import Texts
from gridledger.sources.storage import ScratchTables, materialize, scratch_tables

_SUFFIXES_PER_BLOCK = 1 << 16
_SUFFIXES_PER_SEGMENT = 1 << 10
_SUFFIXES_PER_BUCKET = 1 << 15


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 400, shard_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that occurs more than once, within or across documents.

    All occurrences are removed, including overlapping ones, and matches never span a document boundary. Adds ``kept``,
    the remaining UTF-8 bytes, which may be split mid-character, and ``spans``, the maximal removed byte ranges. Other
    columns are passed through.

    Null text is treated as empty, and texts shorter than ``min_length`` are unchanged. Longer identical texts all
    become empty. Rows with a null id are dropped, and the rest are deduplicated by id. ``shard_bytes`` limits the
    amount of text per suffix array; it does not affect the result.
    """
    if min_length < 1:
        raise ValueError("a repeated string has at least one byte")
    docs = deduplicate_by_id(docs)
    texts = docs.select(
        F.col("doc_id").alias("text_id"),
        F.lit(1).cast("bigint").alias("copies"),
        text_bytes(),
    )
    with scratch_tables(docs.sparkSession) as scratch:
        spans = _find_repeated_spans(
            texts, _Lengths(min_length, max(min_length // 6, 1)), shard_bytes, scratch
        )
        spans_to_remove = materialize(spans.withColumnRenamed("text_id", "doc_id"))
    remove_bytes_udf = chunked_udf(_remove_bytes, f"kept binary, spans {SPANS}")
    result = (
        docs.drop("spans")
        .join(spans_to_remove, "doc_id", "left")
        .withColumn("spans", remove_bytes_udf(text_bytes(), "spans"))
    )
    return result.withColumns(
        {name: F.col("spans")[name] for name in ("kept", "spans")}
    )


class _Lengths(NamedTuple):
    match: int
    anchor: int

    def finer(self) -> "_Lengths":
        return _Lengths(self.match, self.match - (self.match - self.anchor) // 8)


def _find_repeated_spans(
    texts: DataFrame, lengths: _Lengths, shard_bytes: int, scratch: ScratchTables
) -> DataFrame:
    """Return the repeated ``spans`` of each text that has any. Expects ``text_id``, ``copies`` and ``text`` columns."""
    segments = _find_shared_segments(texts, lengths, scratch)
    distinct_segments = scratch.store(_deduplicate_segments(segments, texts))

    def find_repeats(shards: DataFrame) -> DataFrame:
        schema = f"text_id binary, spans {SPANS}"
        return map_groups(
            shards,
            ["anchor"],
            partial(_find_repeats_in_shard, lengths.match),
            schema,
            CHUNK_BYTES // 2,
        )

    anchor_sizes = distinct_segments.groupBy("anchor").agg(
        F.sum("length").alias("size")
    )
    skewed_anchors = scratch.store(
        anchor_sizes.filter(F.col("size") > shard_bytes).select("anchor")
    )
    # An anchor as long as the match identifies a single string, so it has few distinct segments.
    if lengths.anchor == lengths.match or skewed_anchors.isEmpty():
        segment_spans = find_repeats(distinct_segments)
    else:
        skewed_spans = _find_repeated_spans(
            distinct_segments.join(skewed_anchors, "anchor", "left_semi"),
            lengths.finer(),
            shard_bytes,
            scratch,
        )
        segment_spans = find_repeats(
            distinct_segments.join(skewed_anchors, "anchor", "left_anti")
        ).unionByName(skewed_spans)
    absolute_spans = F.transform(
        "spans",
        lambda span: F.struct(
            *[
                (span[field] + F.col("offset")).alias(field)
                for field in ("start", "end")
            ]
        ),
    )
    matched_segments = segments.join(
        segment_spans.withColumnRenamed("text_id", "fingerprint"), "fingerprint"
    )
    return matched_segments.groupBy("text_id").agg(
        F.flatten(F.collect_list(absolute_spans)).alias("spans")
    )


def _find_shared_segments(
    texts: DataFrame, lengths: _Lengths, scratch: ScratchTables
) -> DataFrame:
    """Return the locations of segments whose anchor occurs more than once, without shuffling any text."""
    id_type = texts.schema["text_id"].dataType.simpleString()
    schema = f"""
        text_id {id_type}, copies bigint, offset int, length int, anchor bigint, recurs boolean, fingerprint binary"""
    segments = scratch.store(
        map_chunks(
            texts.select("text_id", "copies", "text"),
            partial(_split_into_segments, lengths),
            schema,
        )
    )
    anchor_counts = segments.groupBy("anchor").agg(
        F.sum(F.col("copies") + F.col("recurs").cast("int")).alias("uses")
    )
    # Materializing both sides of the join lets Spark split the skewed partition of a hot anchor.
    shared_anchors = scratch.store(anchor_counts.filter("uses > 1").select("anchor"))
    shared_segments = scratch.store(
        segments.drop("recurs").join(shared_anchors, "anchor", "left_semi")
    )
    scratch.release(segments, shared_anchors)
    return shared_segments


def _deduplicate_segments(segments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the bytes of each distinct segment, using its fingerprint as ``text_id``."""
    distinct_segments = segments.groupBy("fingerprint", "anchor", "length").agg(
        F.sum("copies").alias("copies"),
        F.min(F.struct("text_id", "offset")).alias("first"),
    )
    segment_struct = F.struct(
        "fingerprint", "anchor", "copies", "first.offset", "length"
    )
    segments_by_text = distinct_segments.groupBy("first.text_id").agg(
        F.collect_list(segment_struct).alias("wanted")
    )

    def extract_segments(text: Column) -> Column:
        return F.transform(
            "wanted",
            lambda segment: segment.withField(
                "text", text.substr(segment["offset"] + 1, segment["length"])
            ),
        )

    # Binding the text to a lambda variable copies it out of its row once instead of once per segment.
    result = texts.select("text_id", "text").join(segments_by_text, "text_id")
    result = result.select(F.inline(F.transform(F.array("text"), extract_segments)[0]))
    return result.drop("offset").withColumnRenamed("fingerprint", "text_id")


def _split_into_segments(lengths: _Lengths, chunk: pa.RecordBatch) -> Iterator[Columns]:
    """Split texts into segments, processing one block of suffixes at a time to bound memory use on long texts."""
    texts = Texts.of(chunk["text"])
    start_limits = np.maximum(texts.bounds[1:] - lengths.match + 1, texts.bounds[:-1])
    is_valid_start = span_mask(texts.bounds[:-1], start_limits, len(texts.data))
    is_text_start = np.zeros(len(texts.data) + 1, bool)
    is_text_start[texts.bounds] = True
    blocks = []
    for block_start in range(
        0, len(texts.data) - lengths.match + 1, _SUFFIXES_PER_BLOCK
    ):
        hashes = _string_hashes(
            texts.data[
                block_start : block_start + _SUFFIXES_PER_BLOCK + lengths.match - 1
            ],
            lengths.anchor,
        )
        anchors = _sliding_minimum(hashes, lengths.match - lengths.anchor + 1)
        block = slice(block_start, block_start + len(anchors))
        bounds = np.union1d(
            run_bounds(anchors, is_valid_start[block]),
            np.flatnonzero(is_text_start[block]),
        )
        is_valid_run = is_valid_start[block][bounds[:-1]]
        run_starts = bounds[:-1][is_valid_run]
        run_lengths = np.diff(bounds)[is_valid_run]
        blocks.append(
            (
                block_start + run_starts,
                run_lengths,
                anchors[run_starts],
                _is_repeated_anchor(anchors[run_starts], hashes),
            )
        )
    if not blocks:
        return
    run_starts, run_lengths, anchors, is_repeated = map(np.concatenate, zip(*blocks))
    segment_counts = -(-run_lengths // _SUFFIXES_PER_SEGMENT)
    starts = np.repeat(
        run_starts, segment_counts
    ) + _SUFFIXES_PER_SEGMENT * concat_ranges(0, segment_counts)
    ends = (
        np.minimum(
            starts + _SUFFIXES_PER_SEGMENT,
            np.repeat(run_starts + run_lengths, segment_counts),
        )
        + lengths.match
        - 1
    )
    row_indices = np.searchsorted(texts.bounds, starts, "right") - 1
    content = memoryview(texts.data)
    yield {
        "text_id": chunk["text_id"].take(row_indices),
        "copies": chunk["copies"].take(row_indices),
        "offset": starts - texts.bounds[row_indices],
        "length": ends - starts,
        "anchor": np.repeat(anchors.view(np.int64), segment_counts),
        "recurs": np.repeat(is_repeated, segment_counts),
        "fingerprint": [
            xxhash.xxh3_128_digest(content[start:end])
            for start, end in zip(starts.tolist(), ends.tolist())
        ],
    }


def _string_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes by repeatedly combining hashes of overlapping or adjacent substrings."""
    multipliers = iter(splitmix64(np.arange(64)) | np.uint64(1))
    hashes = (data + next(multipliers)) * next(multipliers)
    current_length = 1
    while step := min(current_length, length - current_length):
        combined = hashes[:-step] * next(multipliers)
        combined += hashes[step:]
        hashes = combined
        current_length = current_length + step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _is_repeated_anchor(anchors: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of anchors that occur more than once in ``hashes``, as when a segment has internal repeats."""
    candidates = np.sort(hashes[hashes <= anchors.max(initial=0)])
    return (
        np.searchsorted(candidates, anchors, "right")
        - np.searchsorted(candidates, anchors)
        > 1
    )


def _find_repeats_in_shard(min_length: int, shard: pa.RecordBatch) -> Iterator[Columns]:
    """Yield the spans of repeated substrings in a shard.

    A substring is repeated if the adjacent suffix array entries that start with it total at least two copies.
    """
    texts = Texts.of(shard["text"])
    sizes = np.diff(texts.bounds)
    copies = np.repeat(
        np.minimum(shard["copies"].to_numpy(), 2).astype(np.int32), sizes
    )
    suffixes = concat_ranges(texts.bounds[:-1], sizes - min_length + 1)
    is_repeated = np.zeros(len(texts.data), bool)
    for bucket, is_group_start in SuffixSorter(texts.data, min_length).buckets(
        suffixes, _SUFFIXES_PER_BUCKET
    ):
        runs = np.append(np.flatnonzero(is_group_start), len(bucket))
        is_repeated[bucket] = np.repeat(
            segment_sums(copies[bucket], runs) > 1, np.diff(runs)
        )
    starts = np.flatnonzero(is_repeated)
    starts, ends, bounds = merge_spans(starts, starts + min_length, texts.bounds)
    has_spans = np.diff(bounds) > 0
    spans = to_span_lists(texts, starts, ends, bounds)
    yield {
        "text_id": shard["text_id"].filter(has_spans),
        "spans": spans.filter(has_spans),
    }


def _remove_bytes(column: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    cleaned_texts, spans = remove_spans(Texts.of(column), spans)
    return make_struct_array(kept=cleaned_texts.column(), spans=spans)
