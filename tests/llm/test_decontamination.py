"""Test that retrieval pruning is lossless and that injected items are detected without flagging near misses."""

import random

import numpy as np
import pytest

from gridledger.llm.decontamination import (
    LeakRules,
    find_leaks,
    mark_contaminated,
    split_items,
)
from gridledger.llm.wand import BlockMaxIndex
from tests.llm.corpus import (
    documents,
    generate_edge_case_texts,
    generate_prose,
    create_dirty_documents,
    with_conflicting_columns,
)
from tests.support import create_dataframe, collect_sorted_rows

ITEM_SCHEMA = "item_id bigint, question string, answer string"


@pytest.mark.parametrize(
    ("blocks", "threshold"),
    [(1, 150), (4, 1), (0.25, 200), (0.1, 320), (0.01, 260), (4, 10**6)],
)
def test_block_max_wand_matches_exhaustive_scoring(blocks, threshold):
    rng = np.random.default_rng(threshold)
    density = 0.9 / np.arange(1, 61)[:, None] ** 0.7
    impacts = rng.integers(1, 100, (60, 300)) * (rng.random((60, 300)) < density)
    query_terms = rng.random((200, 60)) < rng.random((200, 1)) / 2
    scores = query_terms @ impacts
    index = BlockMaxIndex(*np.nonzero(impacts), impacts[impacts > 0], blocks)
    expected = [
        [query, entry, scores[query, entry]]
        for query, entry in np.argwhere(scores >= threshold)
    ]
    assert (
        sorted(index.search(*np.nonzero(query_terms), threshold).tolist()) == expected
    )


@pytest.mark.parametrize("part_terms", [1_000_000, 1200])
def test_detects_items_regardless_of_offset_case_and_punctuation(spark, part_terms):
    items = [
        (n, generate_prose(6 + 2 * n, 1000 + n), generate_prose(1 + n, 2000 + n))
        for n in range(40)
    ]
    items.append((40, "Wie heißt die größte Straße in der alten Stadt?", "Don't know"))
    item_texts = [f"{question} {answer}" for _, question, answer in items]
    texts = {
        n: f"{generate_prose(n, n)} {item_texts[n % 40]}\n{generate_prose(n % 7 * 9, -n)}"
        for n in range(140)
    }
    texts[200] = (
        "“WIE HEISST DIE GRÖSSTE STRASSE\xa0IN DER — ALTEN STADT” **Don’t** know"
    )
    texts[201] = item_texts[30].replace(item_texts[30].split()[33], "changed", 1)
    texts[202] = f"{generate_prose(50, 7)} {items[35][1]}"
    texts[300] = " ".join(
        random.Random(0).sample(item_texts[5].split(), len(item_texts[5].split()))
    )
    texts |= {n: generate_prose(300, n) for n in range(301, 340)}
    leaks_df = find_leaks(
        documents(spark, texts),
        create_dataframe(spark, ITEM_SCHEMA, items),
        part_terms=part_terms,
    )
    *exact_matches, fuzzy_match, question_only = collect_sorted_rows(
        leaks_df, "doc_id", "item_id", "score", "question_overlap", "answer_overlap"
    )
    assert exact_matches == [
        *[(n, n % 40, 1.0, 1.0, 1.0) for n in range(140)],
        (200, 40, 1.0, 1.0, 1.0),
    ]
    assert fuzzy_match[:2] == (201, 30) and 0.9 < fuzzy_match[3] < 1
    assert question_only == (202, 35, 1.0, 1.0, 0.0)


@pytest.mark.parametrize(
    "rules", [LeakRules(), LeakRules(entry_terms=8, long_match=16)]
)
def test_detects_excerpts_at_long_match_threshold_but_not_below(spark, rules):
    items = [
        (n, generate_prose(20 + n, 1000 + n), generate_prose(20, 2000 + n))
        for n in range(9)
    ]
    texts, expected = {}, []
    for item_id, question, answer in items:
        terms = f"{question} {answer}".split()
        for length in (rules.long_match, rules.long_match - 1):
            for start in range(len(terms) - length + 1):
                doc_id = len(texts)
                excerpt = " ".join(terms[start : start + length])
                texts[doc_id] = (
                    f"{generate_prose(doc_id % 23, doc_id)} quote {excerpt} unquote {generate_prose(doc_id % 7, -doc_id)}"
                )
                if length == rules.long_match:
                    expected.append((doc_id, item_id, length))
    leaks_df = find_leaks(
        documents(spark, texts), create_dataframe(spark, ITEM_SCHEMA, items), rules
    )
    assert (
        collect_sorted_rows(leaks_df, "doc_id", "item_id", "shared_terms") == expected
    )


def test_rejects_rules_that_could_miss_a_long_match(spark):
    with pytest.raises(ValueError, match="long match"):
        find_leaks(
            documents(spark, {}),
            create_dataframe(spark, ITEM_SCHEMA, []),
            LeakRules(long_match=9),
        )


def test_handles_edge_case_documents_and_items(spark):
    texts = generate_edge_case_texts()
    excerpt = " ".join(texts[10].split()[150_000:150_030])
    null_id_text = generate_prose(20, 77)
    texts[12] = null_id_text
    rows = [
        (1, excerpt),
        (1, excerpt),
        (2, excerpt),
        (None, null_id_text),
        (3, None),
        (4, ""),
        (5, "?! ..."),
    ]
    items_df = split_items(
        with_conflicting_columns(
            create_dataframe(spark, "item_id bigint, text string", rows)
        )
    )
    marked_df = mark_contaminated(create_dirty_documents(spark, texts), items_df)
    assert collect_sorted_rows(
        marked_df, "doc_id", "contaminated", "item_ids", "item"
    ) == [
        (doc_id, doc_id in (10, 12), [1, 2] if doc_id == 10 else [], "extra")
        for doc_id in sorted(texts)
    ]
