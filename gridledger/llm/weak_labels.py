"""Weak supervision: labelling functions vote on each text, and their accuracies are estimated from their agreement."""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# SQL predicates over ``text_features.STATISTICS_SCHEMA``: true votes good, false votes junk, and null abstains.
# They overlap on purpose, so each kind of junk triggers several and no single function determines the label.
LABELLING_FUNCTIONS = {
    "few_symbols": "symbols < 0.08 * visible",
    "mostly_alphanumeric": "if(words < 4, NULL, letters + digits > 0.88 * visible)",
    "words_have_letters": "letterless_words < 0.2 * words",
    "words_end_plainly": "symbol_endings < 0.2 * words",
    "not_shouting": "if(letters < 10, NULL, capitals < 0.4 * letters)",
    "usual_word_length": "if(words < 10, NULL, visible BETWEEN 3 * words AND 10 * words)",
    "has_short_words": "if(words < 30, NULL, short_words > 0.05 * words)",
    "has_sentences": "if(words < 30, NULL, sentence_ends BETWEEN 0.01 * words AND 0.3 * words)",
    "varied_vocabulary": "if(words < 20, NULL, distinct_words > pow(words, 0.75))",
    "phrases_do_not_recur": "if(words < 10, NULL, repeated_trigrams < 0.45 * words)",
    "no_stutter": "if(words < 5, NULL, doubled_words < 0.3 * words)",
}

# Priors and their weight as a pseudo-count of documents. They prevent label switching, and keep a corpus without
# junk from being split into two classes.
_PRIOR_GOOD_SHARE = 0.85
_PRIOR_ON_GOOD = 0.98
_PRIOR_ON_JUNK = 0.4
_PRIOR_WEIGHT = 20


class LabelModel(NamedTuple):
    """The share of good texts and each labelling function's per-class accuracy (Dawid and Skene, 1979)."""

    good_share: float
    accuracy_on_good: Mapping[str, float]
    accuracy_on_junk: Mapping[str, float]

    def posterior(self) -> Column:
        """Return the probability that a text is good, given vote columns named after the labelling functions."""
        log_odds = F.lit(float(np.log(self.good_share / (1 - self.good_share))))
        for name, good_accuracy in self.accuracy_on_good.items():
            good_llr, junk_llr = _log_likelihood_ratios(
                good_accuracy, self.accuracy_on_junk[name]
            )
            log_odds += (
                F.when(F.col(name), float(good_llr))
                .when(~F.col(name), float(junk_llr))
                .otherwise(0.0)
            )
        return 1 / (1 + F.exp(-log_odds))


def fit_label_model(
    votes: DataFrame, tolerance: float = 1e-9, max_iterations: int = 500
) -> LabelModel:
    """Estimate accuracies by expectation-maximisation over all rows, given one boolean column per labelling function.

    Rows with identical votes are interchangeable, so Spark counts the vote patterns once and EM iterates on those
    counts. With ``n`` labelling functions there are at most ``3 ** n`` patterns, regardless of corpus size.
    """
    patterns = sorted(votes.groupBy(*votes.columns).count().collect(), key=repr)
    matrix = np.array(patterns, float).reshape(-1, len(votes.columns) + 1)
    voted_good = matrix[:, :-1] == 1
    voted_junk = matrix[:, :-1] == 0
    counts = matrix[:, -1]
    has_vote = voted_good | voted_junk

    def smoothed_rate(count: np.ndarray, total: np.ndarray, prior: float) -> np.ndarray:
        return (count + _PRIOR_WEIGHT * prior) / (total + _PRIOR_WEIGHT)

    good_counts = np.zeros_like(counts)
    junk_counts = np.zeros_like(counts)
    for _ in range(max_iterations):
        good_share = smoothed_rate(
            good_counts.sum(), good_counts.sum() + junk_counts.sum(), _PRIOR_GOOD_SHARE
        )
        good_accuracy = smoothed_rate(
            good_counts @ voted_good, good_counts @ has_vote, _PRIOR_ON_GOOD
        )
        junk_accuracy = smoothed_rate(
            junk_counts @ voted_junk, junk_counts @ has_vote, _PRIOR_ON_JUNK
        )
        good_llr, junk_llr = _log_likelihood_ratios(good_accuracy, junk_accuracy)
        log_odds = (
            np.log(good_share / (1 - good_share))
            + voted_good @ good_llr
            + voted_junk @ junk_llr
        )
        prev_good_counts = good_counts
        good_counts = counts / (1 + np.exp(-log_odds))
        junk_counts = counts - good_counts
        if np.all(np.abs(good_counts - prev_good_counts) <= tolerance * counts):
            break
    return LabelModel(
        float(good_share),
        *[
            dict(zip(votes.columns, rates.tolist()))
            for rates in (good_accuracy, junk_accuracy)
        ]
    )


def _log_likelihood_ratios(
    good_accuracy: np.ndarray | float, junk_accuracy: np.ndarray | float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the contributions of a good vote and a junk vote to the log odds that a text is good."""
    return np.log(good_accuracy / (1 - junk_accuracy)), np.log(
        (1 - good_accuracy) / junk_accuracy
    )
