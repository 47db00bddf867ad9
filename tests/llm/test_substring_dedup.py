"""Test that deduplication by window doubling removes the same words as a brute-force search of all windows."""

import random

import pytest

from gridledger.llm.substring_dedup import remove_repeated_windows
from tests.llm.brute_force import deduplicate_word_spans, split_words
from tests.llm.corpus import documents, generate_edge_case_texts, create_dirty_documents
from tests.support import collect_sorted_rows


def assert_matches_brute_force(result, texts, window):
    rows = collect_sorted_rows(result, "doc_id", "text", "n_words", "n_removed")
    assert [(doc_id, split_words(text), *counts) for doc_id, text, *counts in rows] == [
        (
            doc_id,
            retained_words,
            n_words := len(split_words(texts[doc_id])),
            n_words - len(retained_words),
        )
        for doc_id, retained_words in deduplicate_word_spans(texts, window).items()
    ]


def test_handles_edge_case_rows(spark):
    texts = generate_edge_case_texts()
    texts[12] = texts[10][900_000:901_000]
    result = remove_repeated_windows(create_dirty_documents(spark, texts)).toArrow()
    assert_matches_brute_force(result, texts, 13)
    for doc_id, text, n_removed, *extra_values in collect_sorted_rows(
        result, "doc_id", "text", "n_removed", "row", "size", "a.b"
    ):
        assert (n_removed or text == texts[doc_id]) and extra_values == ["extra"] * 3


@pytest.mark.parametrize(
    ("window", "first_length", "vocabulary"),
    [(13, 4, "ab"), (8, 2, "abc"), (3, 4, "abcdefghij")],
)
def test_deduplicates_random_texts_across_many_buckets(
    spark, many_partitions, window, first_length, vocabulary
):
    rng = random.Random(window)
    doc_ids = rng.sample(range(1000), 120)
    texts = {
        doc_id: " ".join(rng.choices(vocabulary, k=rng.randrange(90)))
        for doc_id in doc_ids
    }
    result = remove_repeated_windows(
        documents(spark, texts), window, first_length, bucket_bytes=600
    )
    assert_matches_brute_force(result, texts, window)


def test_preserves_whitespace_and_within_document_repeats(spark):
    texts = {1: "a b c x a b c", 2: " p\n\na  b\tc q\r\nr a b c "}
    assert collect_sorted_rows(
        remove_repeated_windows(documents(spark, texts), window=3),
        "doc_id",
        "text",
        "spans",
    ) == [
        (1, texts[1], []),
        (2, " p\n\nq\r\nr ", [{"start": 4, "end": 11}, {"start": 16, "end": 22}]),
    ]


def test_doubling_stops_when_no_candidates_remain(spark):
    texts = {
        doc_id: " ".join(f"w{doc_id}-{position}" for position in range(30))
        for doc_id in range(3)
    }
    assert_matches_brute_force(
        remove_repeated_windows(documents(spark, texts)), texts, 13
    )
