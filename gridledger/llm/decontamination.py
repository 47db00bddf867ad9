"""Benchmark decontamination: BM25 candidate retrieval followed by n-gram verification of question and answer.

Benchmark items are indexed as short overlapping windows of terms, called *entries*. Each document is split into
overlapping passages so that any entry fits entirely within one passage. Each passage is a query that retrieves all
entries whose BM25 score reaches a given fraction of their self-score (the score of the entry's own text). BM25 ignores
word order, so each candidate item is then verified by the n-gram overlap of its question and answer with the document.

Spark computes the postings and their statistics. The index is broadcast in shards of bounded size, with one pass over
the documents per shard, so the documents are never shuffled.
"""

import math
from collections.abc import Iterator
from functools import cache, partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.arrays import (
    lengths_to_bounds,
    lists,
    is_run_start,
    parent_indices,
    run_bounds,
    flatten_lists,
)
from gridledger.llm.documents import deduplicate_by_id, sanitize_text
from gridledger.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    chunked_udf,
    iter_chunks,
    map_stream,
)
from gridledger.llm.texts import split_terms, window_hashes
from gridledger.llm.wand import BlockMaxIndex
from gridledger.sources.storage import ScratchTables, materialize, scratch_tables

# Standard BM25 parameters.
K1, B = 1.2, 0.75

_FULL_SCORE = 1_000_000
_MEASURES = {
    "score": "double",
    "question_overlap": "double",
    "answer_overlap": "double",
    "shared_terms": "bigint",
}
_LEAK_COLUMNS = {"doc_id": "bigint", "item": "bigint", **_MEASURES}
_LEAKS_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in _LEAK_COLUMNS.items())


class LeakRules(NamedTuple):
    """Window sizes and thresholds for leak detection.

    An entry is retrieved if it scores at least ``min_score`` times its self-score. Entries overlap enough that every
    excerpt of ``long_match`` terms contains a complete entry and is therefore guaranteed to be retrieved.

    The *overlap* of a question or answer is the fraction of its terms covered by an ``ngram`` that also occurs in the
    document. A retrieved item has leaked if both overlaps reach ``min_overlap``, or if at least ``long_match`` of its
    terms are shared, regardless of position.
    """

    entry_terms: int = 10
    passage_terms: int = 20
    min_score: float = 0.75
    ngram: int = 5
    min_overlap: float = 0.5
    long_match: int = 13

    @property
    def entry_stride(self) -> int:
        return self.long_match - self.entry_terms + 1


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text`` into a question (the first half of the words) and an answer (the rest)."""
    words = F.regexp_extract_all(sanitize_text(F.col("text")), F.lit(r"\S+"), 0)
    tokenized = benchmark.select("item_id", words.alias("words")).withColumn(
        "half", F.expr("int((size(words) + 1) / 2)")
    )
    return tokenized.selectExpr(
        "item_id",
        "array_join(slice(words, 1, half), ' ') AS question",
        "array_join(slice(words, half + 1, half), ' ') AS answer",
    )


def mark_contaminated(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Add a ``contaminated`` flag, the sorted leaked ``item_ids`` and the maximum overlaps. See ``find_leaks``."""
    docs = deduplicate_by_id(docs)
    overlap_cols = ["question_overlap", "answer_overlap"]
    leaks_by_doc = (
        find_leaks(docs, items, rules)
        .groupBy("doc_id")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            *[F.max(name).alias(name) for name in overlap_cols],
        )
    )
    joined = docs.drop("item_ids", *overlap_cols).join(leaks_by_doc, "doc_id", "left")
    is_contaminated = F.col("item_ids").isNotNull()
    return joined.withColumns(
        {"contaminated": is_contaminated, "item_ids": F.coalesce("item_ids", F.array())}
    )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rules: LeakRules = LeakRules(),
    part_terms: int = 500_000,
) -> DataFrame:
    """Return one row per document and leaked item, with its score and overlaps.

    ``items`` must have ``item_id``, ``question`` and ``answer`` columns. Terms are case-insensitive runs of letters and
    digits. A question or answer shorter than an n-gram must match in full. A null or empty one has a null overlap and
    is not required to match. Items without terms and documents with null or empty text never match.

    Identical item rows are deduplicated; items with a null or duplicate id are treated like any other. Documents are
    deduplicated by id, those with a null id are dropped, and other columns are ignored. ``part_terms`` is the number
    of item terms per broadcast shard and does not affect the result.
    """
    if not 0 < rules.entry_terms < rules.passage_terms or not 0 < rules.min_score <= 1:
        raise ValueError(
            "passages must be longer than entries, and the least score a share above 0"
        )
    if rules.entry_stride < 1:
        raise ValueError("a long match cannot be shorter than an entry")
    spark = docs.sparkSession
    texts = deduplicate_by_id(
        docs.select("doc_id", sanitize_text(F.col("text")).alias("text"))
    )
    hash_terms_udf = chunked_udf(_hash_terms, "array<bigint>")
    distinct_items = items.select("item_id", "question", "answer").distinct()
    hashed = distinct_items.withColumns(
        {
            name: hash_terms_udf(sanitize_text(F.col(name)))
            for name in ("question", "answer")
        }
    )
    with scratch_tables(spark) as scratch:
        items = scratch.store(
            hashed.withColumn("item", F.monotonically_increasing_id())
        )
        postings = scratch.store(_build_postings(items, rules, scratch))
        num_shards = math.ceil(
            (items.selectExpr("sum(size(question) + size(answer))").first()[0] or 0)
            / part_terms
        )
        shard_results = [spark.createDataFrame([], _LEAKS_SCHEMA).limit(0)]
        for shard in range(num_shards):
            in_shard = F.pmod(F.xxhash64("item"), F.lit(num_shards)) == shard
            shard_postings = postings.where(in_shard).toArrow()
            if len(shard_postings):
                shard_items = (
                    items.where(in_shard).select("item", "question", "answer").toArrow()
                )
                index = spark.sparkContext.broadcast((shard_items, shard_postings))
                shard_results.append(
                    scratch.store(
                        map_stream(texts, partial(_search, rules, index), _LEAKS_SCHEMA)
                    )
                )
                index.unpersist()
        leaks = reduce(DataFrame.union, shard_results).join(
            items.select("item", "item_id"), "item"
        )
        return materialize(leaks.select("doc_id", "item_id", *_MEASURES))


def _build_postings(
    items: DataFrame, rules: LeakRules, scratch: ScratchTables
) -> DataFrame:
    """Compute each term's BM25 weight per entry, as an ``impact`` in millionths of the entry's self-score."""
    item_terms = items.select("item", F.concat("question", "answer").alias("terms"))
    # Shift the last entry back to keep it full length, since any passage would match a short remainder.
    last_start = F.greatest(F.size("terms") - rules.entry_terms, F.lit(0))
    starts = F.sequence(
        F.lit(0), last_start + rules.entry_stride - 1, F.lit(rules.entry_stride)
    )
    slices = F.transform(
        starts,
        lambda start: F.slice(
            "terms", F.least(start, last_start) + 1, rules.entry_terms
        ),
    )
    terms = item_terms.select(
        "item", F.posexplode(slices).alias("entry", "term")
    ).withColumn("term", F.explode("term"))
    term_freqs = terms.groupBy("item", "entry", "term").agg(
        F.count("*").alias("frequency")
    )
    term_freqs = scratch.store(
        term_freqs.selectExpr(
            "*", "sum(frequency) OVER (PARTITION BY item, entry) AS length"
        )
    )
    num_entries, total_terms = term_freqs.agg(
        F.count_distinct("item", "entry"), F.sum("frequency")
    ).first()
    doc_freqs = scratch.store(
        term_freqs.groupBy("term").agg(F.count("*").alias("holders"))
    )
    idf = F.log1p((num_entries - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    length_norm = K1 * (1 - B + B * F.col("length") * num_entries / (total_terms or 1))
    weight = idf * F.col("frequency") * (K1 + 1) / (F.col("frequency") + length_norm)
    weighted = term_freqs.join(doc_freqs, "term").withColumn("weight", weight)
    impact = f"ceil({_FULL_SCORE} * weight / sum(weight) OVER (PARTITION BY item, entry)) AS impact"
    return weighted.selectExpr("item", "entry", "term", impact)


def _hash_terms(column: pa.Array) -> pa.ListArray:
    terms = split_terms(column)
    return lists(terms.hashes().view(np.int64), terms.bounds)


def _search(
    rules: LeakRules, index: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    searcher = _Searcher(rules, *index.value)
    for chunk in iter_chunks(batches, CHUNK_BYTES):
        yield from searcher.leaks(chunk)


class _Searcher:
    """Searches one index shard within a Spark task."""

    def __init__(self, rules: LeakRules, items: pa.Table, postings: pa.Table):
        self._rules = rules
        items, postings = items.sort_by("item"), postings.sort_by(
            [("item", "ascending"), ("entry", "ascending")]
        )
        self._items = items["item"].to_numpy()
        self._parts = [
            flatten_lists(items[name].combine_chunks())
            for name in ("question", "answer")
        ]
        entry_bounds = run_bounds(
            postings["item"].to_numpy(), postings["entry"].to_numpy()
        )
        impacts = postings["impact"].to_numpy()
        # Sort entries by descending maximum impact, so score upper bounds decrease as a query advances.
        order = np.argsort(-np.maximum.reduceat(impacts, entry_bounds[:-1]))
        self._item_of_entry = np.searchsorted(
            self._items, postings["item"].to_numpy()[entry_bounds[order]]
        )
        vocabulary, term_ids = np.unique(
            postings["term"].to_numpy(), return_inverse=True
        )
        self._vocabulary = pd.Index(vocabulary.view(np.uint64))
        self._index = BlockMaxIndex(
            term_ids, np.argsort(order)[parent_indices(entry_bounds)], impacts
        )

    def leaks(self, chunk: pa.RecordBatch) -> Iterator[Columns]:
        terms = split_terms(chunk["text"])
        hashes = terms.hashes()

        @cache
        def get_doc_ngrams(row: int, width: int) -> np.ndarray:
            return np.sort(
                window_hashes(hashes[terms.bounds[row] : terms.bounds[row + 1]], width)
            )

        def count_shared_terms(item_terms: np.ndarray, row: int) -> int:
            """Count the terms covered by an n-gram that also occurs in the document."""
            if not (width := min(self._rules.ngram, len(item_terms))):
                return 0
            item_ngrams = window_hashes(item_terms, width)
            doc_ngrams = get_doc_ngrams(row, width)
            is_shared = np.searchsorted(doc_ngrams, item_ngrams) < np.searchsorted(
                doc_ngrams, item_ngrams, "right"
            )
            return int(np.count_nonzero(np.convolve(is_shared, np.ones(width))))

        matches = []
        for row, item, score in self._retrieve(hashes, terms.bounds).tolist():
            parts = [
                values[bounds[item] : bounds[item + 1]].to_numpy()
                for values, bounds in self._parts
            ]
            shared_counts = [
                count_shared_terms(part.view(np.uint64), row) for part in parts
            ]
            overlaps = [
                count / len(part) if len(part) else None
                for count, part in zip(shared_counts, parts)
            ]
            meets_min_overlap = all(
                overlap is None or overlap >= self._rules.min_overlap
                for overlap in overlaps
            )
            # An excerpt may span the question/answer boundary, with less than a full n-gram on one side.
            total_shared = max(
                sum(shared_counts),
                count_shared_terms(np.concatenate(parts).view(np.uint64), row),
            )
            if meets_min_overlap or total_shared >= self._rules.long_match:
                norm_score = min(score / _FULL_SCORE, 1.0)
                matches.append(
                    (
                        chunk["doc_id"][row].as_py(),
                        self._items[item],
                        norm_score,
                        *overlaps,
                        total_shared,
                    )
                )
        if matches:
            yield dict(zip(_LEAK_COLUMNS, map(list, zip(*matches))))

    def _retrieve(self, hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Query the index with every passage and return rows of (document, item, best score)."""
        length = self._rules.passage_terms
        stride = self._rules.passage_terms - self._rules.entry_terms
        passage_bounds = lengths_to_bounds(
            np.maximum(-((length - np.diff(bounds)) // stride), 0) + 1
        )
        term_ids = self._vocabulary.get_indexer(hashes)
        positions = np.flatnonzero(term_ids >= 0)
        rows = parent_indices(np.searchsorted(positions, bounds))
        latest_passage, offset = np.divmod(positions - bounds[rows], stride)
        first_passage = passage_bounds[rows]
        end_passage = passage_bounds[rows + 1]
        term_ids = term_ids[positions]
        pairs = []
        for lag in range(math.ceil(length / stride)):
            passage = first_passage + latest_passage - lag
            in_passage = (
                (latest_passage >= lag)
                & (passage < end_passage)
                & (offset + lag * stride < length)
            )
            pairs.append((passage << 32 | term_ids)[in_passage])
        pairs = np.sort(np.concatenate(pairs))
        pairs = pairs[is_run_start(pairs)]
        hits = self._index.search(
            pairs >> 32,
            pairs & 0xFFFFFFFF,
            math.ceil(self._rules.min_score * _FULL_SCORE),
        )
        rows = np.searchsorted(passage_bounds, hits[:, 0], "right") - 1
        items = self._item_of_entry[hits[:, 1]]
        hits = np.column_stack([rows, items, hits[:, 2]])[
            np.lexsort([-hits[:, 2], items, rows])
        ]
        return hits[is_run_start(hits[:, 0], hits[:, 1])]
