"""Substring deduplication: remove word n-grams that occur in an earlier document, found by level-wise doubling.

A window (word n-gram) can only be a duplicate if every shorter window inside it is. Short windows are therefore
counted first, using cheap fingerprints. Only passages in which all of them are duplicates remain candidates for the
next level, which doubles the length. This repeats until no candidates remain or the full window length is reached.
The final level compares 128-bit fingerprints.

Each level is an aggregation with a map-side combiner: a chunk emits each distinct window once, and the result is
returned to at most one occurrence of the window. This avoids skew even when a passage occurs in every document.
Windows are shuffled as arrays, one row per chunk and hash bucket, since per-row overhead would otherwise dominate.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.arrays import (
    lengths_to_bounds,
    lists,
    merge_spans,
    splitmix64,
    parent_indices,
    run_bounds,
    make_struct_array,
    segment_sums,
    flatten_lists,
)
from gridledger.llm.documents import SPANS, remove_spans, deduplicate_by_id, text_bytes
from gridledger.llm.tasks import Columns, chunked_udf, map_chunks, map_groups
from gridledger.llm.texts import Texts, split_words, window_hashes
from gridledger.sources.storage import materialize, scratch_tables

_PASSAGES_SCHEMA = (
    "doc_id bigint, size bigint, passages array<struct<offset: bigint, text: binary>>"
)
_REPEATED = -1


def remove_repeated_windows(
    docs: DataFrame,
    window: int = 13,
    initial_length: int = 4,
    bucket_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization, always against the original input. Each
    word is removed with its trailing whitespace; all other bytes are preserved. Returns the documents with updated
    ``text``, plus ``n_words``, ``n_removed`` and the removed byte ``spans``. Other columns are passed through.

    Null texts and texts shorter than the window are unchanged, and repeats within a single document are kept. Among
    identical texts, all but the first have every word removed. Rows with a null id are dropped, and the rest are
    deduplicated by id. ``bucket_bytes`` is the amount of text whose windows a task holds in memory at a time; it does
    not affect the result.
    """
    if min(window, initial_length) < 1:
        raise ValueError("a window has at least one word")
    docs = deduplicate_by_id(docs)
    initial_passages = F.array(
        F.struct(F.lit(0).cast("bigint").alias("offset"), text_bytes())
    )
    passages = docs.select(
        "doc_id",
        F.octet_length(text_bytes()).alias("size"),
        initial_passages.alias("passages"),
    )
    spans_to_remove = docs.select(
        "doc_id", F.lit(None).cast(SPANS).alias("spans")
    ).limit(0)
    with scratch_tables(docs.sparkSession) as scratch:
        length = min(initial_length, window)
        while total_bytes := passages.agg(F.sum("size")).first()[0]:
            level = _Level(length, window, math.ceil(total_bytes / bucket_bytes))
            # Materialize the bitmaps to free the window shuffle data before the texts are shuffled for the join.
            with_bitmaps = passages.join(
                scratch.store(_find_retained_windows(passages, level, bucket_bytes)),
                "doc_id",
                "left",
            )
            if level.is_last:
                spans_to_remove = materialize(
                    map_chunks(
                        with_bitmaps,
                        partial(_find_spans_to_remove, level),
                        f"doc_id bigint, spans {SPANS}",
                    )
                )
                break
            passages = scratch.store(
                map_chunks(
                    with_bitmaps,
                    partial(_extract_candidate_passages, level),
                    _PASSAGES_SCHEMA,
                )
            )
            length = min(2 * length, window)

    remove_words_udf = chunked_udf(
        _remove_words, f"text binary, n_words bigint, n_removed bigint, spans {SPANS}"
    )
    result = (
        docs.drop("spans")
        .join(spans_to_remove, "doc_id", "left")
        .withColumn("spans", remove_words_udf(text_bytes(), "spans"))
    )
    text = F.when(F.col("text").isNotNull(), F.col("spans.text").cast("string"))
    return result.withColumns(
        {"text": text}
        | {name: F.col("spans")[name] for name in ("n_words", "n_removed", "spans")}
    )


class _Level(NamedTuple):
    length: int
    window: int
    buckets: int

    @property
    def is_last(self) -> bool:
        return self.length == self.window


def _find_retained_windows(
    passages: DataFrame, level: _Level, chunk_bytes: int
) -> DataFrame:
    """Return per-document bitmaps marking unique windows or, at the last level, one first occurrence of each window."""
    location_schema = "bucket int, doc_id array<bigint>, position array<int>"
    key_schema = (
        "key array<bigint>, check array<bigint>" if level.is_last else "key array<int>"
    )
    windows = map_chunks(
        passages,
        partial(_emit_windows, level),
        f"{location_schema}, {key_schema}",
        chunk_bytes,
    )
    retained = map_groups(
        windows, ["bucket"], partial(_reduce_bucket, level), location_schema
    )
    return map_groups(
        retained, ["bucket"], _build_bitmaps, "doc_id bigint, cleared binary"
    )


class _Windows:
    """The windows of one level in a chunk of documents. Positions are word indices across a document's passages."""

    def __init__(self, level: _Level, chunk: pa.RecordBatch):
        self._level, self._chunk = level, chunk
        passages, self._passage_bounds = flatten_lists(chunk["passages"])
        self._offsets = passages.field("offset").to_numpy()
        self.words = split_words(Texts.of(passages.field("text")))
        self.firsts, bounds = self.words.windows(level.length)
        self.rows = parent_indices(bounds[self._passage_bounds])
        self.positions = (
            self.firsts - self.words.bounds[self._passage_bounds][self.rows]
        ).astype(np.int32)

    def fingerprints(self) -> dict[str, np.ndarray]:
        hashes = self.words.hashes()
        names = ("key", "check") if self._level.is_last else ("key",)
        return {
            name: window_hashes(hashes, self._level.length, seed)[self.firsts].view(
                np.int64
            )
            for seed, name in enumerate(names)
        }

    def are_cleared(self) -> np.ndarray:
        bitmaps = Texts.of(self._chunk["cleared"])
        bits = np.unpackbits(np.append(bitmaps.data, np.uint8(0))).view(bool)
        bit_indices = 8 * bitmaps.bounds[self.rows] + self.positions
        return bits[
            np.where(bit_indices < 8 * bitmaps.bounds[1:][self.rows], bit_indices, -1)
        ]

    def covered(self, start_words: np.ndarray) -> tuple[np.ndarray, Texts, np.ndarray]:
        """Merge the full windows at ``start_words`` and return their document offsets, texts and per-document bounds."""
        words = self.words
        start_words, end_words, bounds = merge_spans(
            start_words, start_words + self._level.window, words.bounds
        )
        passage_indices = parent_indices(bounds)
        starts = words.starts[start_words]
        ends = np.minimum(
            np.append(words.starts, len(words.texts.data))[end_words],
            words.texts.bounds[passage_indices + 1],
        )
        offsets = (
            self._offsets[passage_indices]
            + starts
            - words.texts.bounds[passage_indices]
        )
        return offsets, words.texts.excerpts(starts, ends), bounds[self._passage_bounds]


def _emit_windows(level: _Level, chunk: pa.RecordBatch) -> Iterator[Columns]:
    windows = _Windows(level, chunk)
    locations = {
        "doc_id": chunk["doc_id"].to_numpy()[windows.rows],
        "position": windows.positions,
    }
    records = _combine(level, locations | windows.fingerprints())
    buckets = _hash_to_bucket(records["key"].view(np.uint64), level)
    if not level.is_last:
        # Within a bucket, 32 bits suffice: a collision only passes a false positive to the next level.
        records["key"] = records["key"].astype(np.int32)
    yield _pack_by_bucket(records, buckets)


def _reduce_bucket(level: _Level, rows: pa.RecordBatch) -> Iterator[Columns]:
    records = _combine(level, _unpack_records(rows))
    is_retained = records["position"] != _REPEATED
    locations = {name: records[name][is_retained] for name in ("doc_id", "position")}
    yield _pack_by_bucket(
        locations, _hash_to_bucket(splitmix64(locations["doc_id"]), level)
    )


def _combine(level: _Level, records: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Deduplicate records by fingerprint. The last level keeps the lowest ``doc_id``; earlier levels flag repeats."""
    if level.is_last:
        order = np.lexsort([records["doc_id"], records["check"], records["key"]])
        bounds = run_bounds(records["key"][order], records["check"][order])
    else:
        order = np.argsort(records["key"])
        bounds = run_bounds(records["key"][order])
        records["position"] = records["position"].copy()
        records["position"][order[bounds[:-1][np.diff(bounds) > 1]]] = _REPEATED
    keep_indices = np.sort(order[bounds[:-1]])
    return {name: values[keep_indices] for name, values in records.items()}


def _build_bitmaps(rows: pa.RecordBatch) -> Iterator[Columns]:
    doc_ids = rows["doc_id"].flatten().dictionary_encode()
    positions = rows["position"].flatten().to_numpy()
    doc_indices = doc_ids.indices.to_numpy()
    max_positions = np.zeros(len(doc_ids.dictionary), np.int32)
    np.maximum.at(max_positions, doc_indices, positions)
    bounds = lengths_to_bounds(max_positions // 8 + 1)
    bits = np.zeros(8 * bounds[-1], bool)
    bits[8 * bounds[doc_indices] + positions] = True
    yield {
        "doc_id": doc_ids.dictionary,
        "cleared": Texts(np.packbits(bits), bounds).column(),
    }


def _extract_candidate_passages(
    level: _Level, chunk: pa.RecordBatch
) -> Iterator[Columns]:
    """Yield the passages covered by full windows that contain no unique window at this level."""
    windows = _Windows(level, chunk)
    is_unique = np.zeros(len(windows.words.starts), bool)
    is_unique[windows.firsts] = windows.are_cleared()
    unique_prefix_sums = lengths_to_bounds(is_unique)
    start_words, _ = windows.words.windows(level.window)
    start_words = start_words[
        unique_prefix_sums[start_words]
        == unique_prefix_sums[start_words + level.window - level.length + 1]
    ]
    offsets, texts, bounds = windows.covered(start_words)
    passages = lists(make_struct_array(offset=offsets, text=texts.column()), bounds)
    sizes = np.diff(texts.bounds[bounds])
    has_candidates = sizes > 0
    yield {
        "doc_id": chunk["doc_id"].filter(has_candidates),
        "size": sizes[has_candidates],
        "passages": passages.filter(has_candidates),
    }


def _find_spans_to_remove(level: _Level, chunk: pa.RecordBatch) -> Iterator[Columns]:
    """Yield the byte spans of windows that first occur in an earlier document."""
    windows = _Windows(level, chunk)
    keys = [*windows.fingerprints().values(), windows.rows]
    order = np.lexsort(keys)
    runs = run_bounds(*[key[order] for key in keys])
    is_duplicate = np.repeat(
        segment_sums(windows.are_cleared()[order], runs) == 0, np.diff(runs)
    )
    offsets, texts, bounds = windows.covered(windows.firsts[order[is_duplicate]])
    spans = lists(
        make_struct_array(start=offsets, end=offsets + np.diff(texts.bounds)), bounds
    )
    has_spans = np.diff(bounds) > 0
    yield {
        "doc_id": chunk["doc_id"].filter(has_spans),
        "spans": spans.filter(has_spans),
    }


def _remove_words(column: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    texts = Texts.of(column)
    cleaned_texts, spans = remove_spans(texts, spans)
    n_words = np.diff(split_words(texts).bounds)
    n_remaining = np.diff(split_words(cleaned_texts).bounds)
    return make_struct_array(
        text=cleaned_texts.column(),
        n_words=n_words,
        n_removed=n_words - n_remaining,
        spans=spans,
    )


def _hash_to_bucket(hashes: np.ndarray, level: _Level) -> np.ndarray:
    return ((hashes >> 32) * level.buckets >> 32).view(np.int64)


def _pack_by_bucket(records: dict[str, np.ndarray], buckets: np.ndarray) -> Columns:
    """Pack records into one row of arrays per bucket, preserving input order because it compresses well."""
    sort_keys = np.sort(buckets << 32 | np.arange(len(buckets)))
    buckets = sort_keys >> 32
    order = sort_keys & 0xFFFFFFFF
    bounds = run_bounds(buckets)
    return {"bucket": buckets[bounds[:-1]]} | {
        name: lists(values[order], bounds) for name, values in records.items()
    }


def _unpack_records(rows: pa.RecordBatch) -> dict[str, np.ndarray]:
    return {
        name: rows[name].flatten().to_numpy()
        for name in rows.schema.names
        if name != "bucket"
    }
