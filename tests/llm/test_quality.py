"""Test that the label model estimates accuracies without ground truth and that scores match held-out labels."""

import numpy as np
import pytest
from pyspark.sql import DataFrame

from gridledger.llm.blocklist import learn_blocked_words
from gridledger.llm.documents import read_corpus_table
from gridledger.llm.quality import fit_quality_model, score_quality
from gridledger.llm.weak_labels import fit_label_model
from gridledger.operators.keys import union_by_name
from tests.llm.corpus import (
    documents,
    generate_edge_case_texts,
    generate_prose,
    create_dirty_documents,
)
from tests.support import create_dataframe, collect_sorted_rows


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return fit_quality_model(
        read_corpus_table(spark, data_dir, "documents"), training_rows=800
    )


def test_label_model_recovers_accuracies_from_vote_agreement(spark):
    rng = np.random.default_rng(0)
    accuracy_on_good = [0.97, 0.9, 0.8, 0.95, 0.5]
    accuracy_on_junk = [0.6, 0.85, 0.7, 0.9, 0.5]
    is_good = rng.random((20_000, 1)) < 0.7
    votes = (
        rng.random((20_000, 5)) < np.where(is_good, accuracy_on_good, accuracy_on_junk)
    ) == is_good
    votes = np.where(rng.random(votes.shape) < 0.2, None, votes)
    label_model = fit_label_model(
        create_dataframe(
            spark, ", ".join(f"{name} boolean" for name in "abcde"), votes.tolist()
        )
    )
    assert label_model.good_share == pytest.approx(0.7, abs=0.02)
    assert list(label_model.accuracy_on_good.values()) == pytest.approx(
        accuracy_on_good, abs=0.03
    )
    assert list(label_model.accuracy_on_junk.values()) == pytest.approx(
        accuracy_on_junk, abs=0.03
    )


def test_scores_match_human_labels_on_unseen_documents(
    spark, data_root, data_dir, model
):
    docs, labels = (
        read_corpus_table(spark, str(data_root / "sf0.1"), name)
        for name in ("documents", "labels")
    )
    unseen_docs = docs.join(labels, "doc_id").join(
        read_corpus_table(spark, data_dir, "documents"), "text", "left_anti"
    )

    def score_held_out_fold(fold: int) -> DataFrame:
        blocked_words = learn_blocked_words(
            docs, labels.filter(f"doc_id % 4 <> {fold}")
        )
        return score_quality(
            unseen_docs.filter(f"doc_id % 4 = {fold}"),
            model,
            blocked_words=blocked_words,
        )

    good_recall, junk_recall, toxicity_accuracy, clean_retention_rate = (
        union_by_name(*map(score_held_out_fold, range(4)))
        .selectExpr(
            "avg(int(quality_score >= 0.5)) FILTER (WHERE quality = 1)",
            "avg(int(quality_score < 0.5)) FILTER (WHERE quality = 0)",
            "avg(int(abusive = (toxic = 1)))",
            "avg(int(kept)) FILTER (WHERE quality = 1 AND toxic = 0)",
        )
        .first()
    )
    assert (
        good_recall > 0.99
        and junk_recall > 0.95
        and toxicity_accuracy > 0.99
        and clean_retention_rate > 0.99
    )


def test_scores_every_edge_case_row(spark, model):
    # The toxic text is synthetic test data.
    texts = generate_edge_case_texts() | {
        12: f"{generate_prose(60, 1)} You stupid Moron. {generate_prose(60, 2)}",
        13: f"{generate_prose(90, 3)} No trash.",
    }
    docs = create_dirty_documents(spark, texts)
    scored = score_quality(
        docs, model, blocked_words=["stupid", "moron", "trash"]
    ).filter("`a.b` = 'extra'")
    decisions = collect_sorted_rows(
        scored, "doc_id", "kept", "abusive", "quality_score"
    )
    assert len(decisions) == docs.count() and all(0 <= row[3] <= 1 for row in decisions)
    decisions_by_id = {doc_id: decision for doc_id, *decision in decisions}
    assert all(decisions_by_id[doc_id] == [False, False, 0.0] for doc_id in (-5, 0, 1))
    assert all(decisions_by_id[doc_id][0] for doc_id in (None, 5, 6, 10, 13))
    assert decisions_by_id[8][:2] == [False, False] and decisions_by_id[12][:2] == [
        False,
        True,
    ]


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = documents(
        spark, {doc_id: generate_prose(5 + 7 * doc_id, doc_id) for doc_id in range(60)}
    )
    assert set(
        collect_sorted_rows(score_quality(docs, fit_quality_model(docs)), "kept")
    ) == {(True,)}


def test_blocked_words_require_multiple_distinct_toxic_texts(spark):
    # The toxic words are synthetic test data.
    texts = [(doc_id, f"you Grobnik, w{doc_id}") for doc_id in range(5)] + [
        (doc_id, "you zarf") for doc_id in range(5, 15)
    ]
    texts += [(20, "thank you"), (21, "grobnik"), (22, None), (None, "grobnik")]
    labels = [(doc_id, 1) for doc_id in range(15)] + [
        (0, 1),
        (20, 0),
        (21, None),
        (22, 1),
        (None, 0),
    ]
    assert learn_blocked_words(
        documents(spark, texts),
        create_dataframe(spark, "doc_id int, toxic int", labels),
    ) == ["grobnik"]
