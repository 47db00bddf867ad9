"""Test that incrementally updated token counts match a full re-encoding of the edited text."""

import random

import pytest

from gridledger.llm.token_counts import apply_edits, build_count_trees, with_edits
from gridledger.sources.storage import materialize
from tests.llm.brute_force import encode_text
from tests.llm.corpus import (
    documents,
    generate_edge_case_texts,
    generate_prose,
    create_dirty_documents,
)
from tests.support import create_dataframe, collect_sorted_rows

EDIT_LOG_SCHEMA = (
    "doc_id bigint, edit_no int, start bigint, length int, replacement string"
)
REPLACEMENTS = [
    "",
    " ",
    "  ",
    "\n",
    "s",
    "'",
    ".",
    "é\xa0",
    "\N{COMBINING ACUTE ACCENT}",
    "1",
    generate_prose(300, 9),
]


def apply_edit_log(spark, trees, edit_log, tokenizer):
    return materialize(
        apply_edits(
            with_edits(trees, create_dataframe(spark, EDIT_LOG_SCHEMA, edit_log)),
            tokenizer,
        )
    )


@pytest.mark.parametrize("tokenizer_name", ["byte_tokenizer", "word_tokenizer"])
def test_counts_stay_exact_across_batches_of_random_edits(
    spark, request, tokenizer_name
):
    tokenizer = request.getfixturevalue(tokenizer_name)
    rng = random.Random(0)
    texts = {
        doc_id: generate_prose(rng.choice([0, 1, 17, 40, 200]), doc_id)
        for doc_id in range(150)
    }
    trees = build_count_trees(documents(spark, texts), tokenizer)
    for _ in range(2):
        edit_log, previous_counts = [], {
            doc_id: len(encode_text(tokenizer, text)) for doc_id, text in texts.items()
        }
        for edit_no in range(2000):
            text = texts[doc_id := rng.randrange(len(texts))]
            start = rng.randint(0, len(text))
            length = rng.choice([0, 0, 1, 1, 2, 7, 150, 5000])
            edit_log.append(
                (
                    doc_id,
                    edit_no,
                    start,
                    length,
                    replacement := rng.choice(REPLACEMENTS),
                )
            )
            texts[doc_id] = text[:start] + replacement + text[start + length :]
        trees = apply_edit_log(spark, trees, edit_log, tokenizer)
        assert collect_sorted_rows(
            trees, "doc_id", "text", "n_tokens", "token_change"
        ) == [
            (
                doc_id,
                text,
                count := len(encode_text(tokenizer, text)),
                count - previous_counts[doc_id],
            )
            for doc_id, text in texts.items()
        ]
    for (token_sums,) in collect_sorted_rows(trees, "token_sums"):
        assert all(
            token_sums[node] == token_sums[2 * node] + token_sums[2 * node + 1]
            for node in range(1, len(token_sums) // 2)
        )


def test_counts_edge_case_rows_and_reencodes_only_edited_region(spark, byte_tokenizer):
    texts = generate_edge_case_texts()
    trees = build_count_trees(create_dirty_documents(spark, texts), byte_tokenizer)
    trees = apply_edit_log(
        spark, trees, [(10, 1, 500_000, 3, "new words")], byte_tokenizer
    )
    texts[10] = f"{texts[10][:500_000]}new words{texts[10][500_003:]}"
    assert collect_sorted_rows(trees, "doc_id", "n_tokens") == [
        (doc_id, len(encode_text(byte_tokenizer, texts[doc_id]))) for doc_id in texts
    ]
    assert (
        0
        < sum(
            encoded_chars
            for (encoded_chars,) in collect_sorted_rows(trees, "encoded_chars")
        )
        < 500
    )


def test_handles_edge_case_edits(spark, byte_tokenizer):
    trees = build_count_trees(
        documents(spark, {1: "one two", 2: None, 3: "three", 4: "ab"}), byte_tokenizer
    )
    edit_log = [
        (1, 1, -4, 7, "ONE"),
        (1, 2, 99, 5, "!"),
        (1, 2, 99, 5, "!"),
        (2, None, 0, None, "filled"),
        (3, 1, None, 2, "ignored"),
        (3, 2, 1, 2, None),
        (4, 1, 1, -1, "y"),
        (4, 1, 1, -1, "x"),
        (None, 1, 0, 0, "nowhere"),
        (77, 1, 0, 0, "nowhere"),
    ]
    assert collect_sorted_rows(
        apply_edit_log(spark, trees, edit_log, byte_tokenizer), "doc_id", "text"
    ) == [
        (1, "ONE two!"),
        (2, "filled"),
        (3, "tee"),
        (4, "ayxb"),
    ]
