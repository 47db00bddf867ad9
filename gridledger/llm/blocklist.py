"""Word blocklist for the quality filter. Abusive text is well-formed prose, so the labelling functions miss it."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.arrays import lists, segment_sums
from gridledger.llm.documents import sanitize_text
from gridledger.llm.tasks import chunked_udf
from gridledger.llm.texts import split_terms


def learn_blocked_words(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 20_000,
    min_texts: int = 3,
    min_toxic_ratio: float = 0.9,
) -> list[str]:
    """Build a word blocklist from texts labelled ``toxic``.

    A word is blocked if it appears in at least ``min_texts`` toxic texts and at least ``min_toxic_ratio`` of the texts
    containing it are toxic. With more labels, more words qualify by chance, so a word must also appear in at least
    1 in 500 toxic texts. About ``sample_size`` labels are sampled by id hash. Null labels and null ids are ignored.
    Identical texts are deduplicated and count as toxic if any copy is. The result is empty if there are no labels.
    """
    is_sampled = (
        F.pmod(
            F.xxhash64(F.col("doc_id").cast("bigint")), F.lit(max(labels.count(), 1))
        )
        < sample_size
    )
    sampled_labels = (
        labels.where(is_sampled)
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .dropna()
    )
    texts = (
        docs.where(is_sampled)
        .select("doc_id", sanitize_text(F.col("text")).alias("text"))
        .join(sampled_labels, "doc_id")
    )
    distinct_texts = texts.groupBy("text").agg(F.max("toxic").alias("toxic"))
    words = distinct_texts.select(
        "toxic", chunked_udf(_tokenize, "array<string>")("text").alias("words")
    )
    by_word = words.select(
        "toxic", F.explode(F.array_distinct("words")).alias("word")
    ).groupBy("word")
    min_texts = max(min_texts, sampled_labels.where("toxic > 0").count() // 500)
    is_blocked = (F.sum("toxic") >= min_texts) & (F.avg("toxic") >= min_toxic_ratio)
    return sorted(
        row.word
        for row in by_word.agg(is_blocked.alias("is_blocked"))
        .where("is_blocked")
        .collect()
    )


def is_abusive(column: pa.Array, blocked_words: Sequence[str]) -> np.ndarray:
    """Flag texts with at least two blocklist matches and at least one match per 500 words."""
    if not blocked_words:
        return np.zeros(len(column), bool)
    terms = split_terms(column)
    match_counts = segment_sums(
        pd.Index(terms.hashes()).isin(split_terms(pa.array(blocked_words)).hashes()),
        terms.bounds,
    )
    return (match_counts >= 2) & (500 * match_counts >= np.diff(terms.bounds))


def _tokenize(column: pa.Array) -> pa.ListArray:
    terms = split_terms(column)
    return lists(terms.texts.excerpts(terms.starts, terms.ends).column(), terms.bounds)
