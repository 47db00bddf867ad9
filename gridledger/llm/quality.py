"""A weakly supervised quality classifier that needs no labelled data.

Heuristic labelling functions vote on every document, and expectation-maximisation estimates their accuracies. The
resulting probabilities are soft labels for a logistic regression on hashed features, and only that regression is used
for scoring. It is trained by parallel stochastic gradient descent on random partitions of the rows, followed by weight
averaging (Zinkevich et al., 2010).
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import cycle, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridledger.llm.arrays import (
    lists,
    parent_indices,
    run_bounds,
    make_struct_array,
    segment_sums,
    flatten_lists,
)
from gridledger.llm.blocklist import is_abusive
from gridledger.llm.documents import text_bytes, sanitize_text
from gridledger.llm.tasks import Columns, chunked_udf, map_groups
from gridledger.llm.text_features import STATISTICS_SCHEMA, hashed_features, statistics
from gridledger.llm.weak_labels import LABELLING_FUNCTIONS, LabelModel, fit_label_model

_ROWS_PER_PARTITION = 2048
_STEPS = 1000
_ROWS_PER_STEP = 64
_RATE = 1.0
_MOMENTUM = 0.95


class QualityModel(NamedTuple):
    labels: LabelModel
    weights: np.ndarray
    intercept: float


def fit_quality_model(
    docs: DataFrame,
    labelling_functions: Mapping[str, str] = LABELLING_FUNCTIONS,
    training_rows: int = 20_000,
    dimensions: int = 1 << 16,
    penalty: float = 1e-5,
    seed: int = 0,
) -> QualityModel:
    """Fit the label model on all documents, and the classifier on a sample of about ``training_rows``.

    Rows are sampled by hash. Texts without words are excluded from training; if no texts remain, the model predicts
    0.5 for every text. Rows are not deduplicated by id.
    """
    texts = docs.select(
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"), text_bytes()
    )

    def compute_votes(df: DataFrame, **extra_cols: Column) -> DataFrame:
        with_stats = df.withColumns(
            extra_cols | {"counts": chunked_udf(statistics, STATISTICS_SCHEMA)("text")}
        )
        votes = [F.expr(rule).alias(name) for name, rule in labelling_functions.items()]
        return (
            with_stats.select(*extra_cols, "counts.*")
            .filter("words > 0")
            .select(*extra_cols, *votes)
        )

    label_model = fit_label_model(compute_votes(texts))
    num_rows = max(docs.count(), 1)
    # Compute the vectors in the same projection as the votes to avoid a second Python worker.
    vector = chunked_udf(
        partial(_vectorize, dimensions), "features array<int>, values array<float>"
    )("text")
    sample = compute_votes(
        texts.filter(F.pmod("draw", F.lit(num_rows)) < training_rows),
        draw=F.col("draw"),
        vector=vector,
    )
    examples = sample.select("draw", label_model.posterior().alias("good"), "vector.*")
    num_partitions = math.ceil(min(num_rows, training_rows) / _ROWS_PER_PARTITION)
    partitioned = examples.withColumn(
        "share", F.pmod(F.xxhash64("draw"), F.lit(num_partitions))
    )
    partition_weights = map_groups(
        partitioned,
        ["share"],
        partial(_run_gradient_descent, dimensions, penalty),
        "feature int, weight double",
    )
    weight_sums = (
        partition_weights.groupBy("feature")
        .agg(F.sum("weight").alias("weight"))
        .toArrow()
    )
    weights = np.zeros(dimensions + 1)
    weights[weight_sums["feature"].to_numpy()] = (
        weight_sums["weight"].to_numpy() / num_partitions
    )
    return QualityModel(label_model, weights[:-1], float(weights[-1]))


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = 0.5,
    blocked_words: Sequence[str] = (),
) -> DataFrame:
    """Add ``quality_score`` (0 to 1), ``abusive`` and ``kept`` (scores at least ``min_score`` and is not abusive).

    Abuse is detected using ``blocked_words``; see ``blocklist``. Null and blank texts score 0. Each row is scored
    independently on its full text, so duplicate rows and rows with a null id are retained. Other columns are preserved.
    """
    score_udf = chunked_udf(
        partial(_score_texts, model, blocked_words),
        "quality_score double, abusive boolean",
    )
    prediction = F.col("kept")
    return docs.withColumn("kept", score_udf(sanitize_text(F.col("text")))).withColumns(
        {
            "quality_score": prediction["quality_score"],
            "abusive": prediction["abusive"],
            "kept": (prediction["quality_score"] >= min_score) & ~prediction["abusive"],
        }
    )


def _vectorize(dimensions: int, column: pa.Array) -> pa.StructArray:
    """Build sparse vectors of feature counts divided by word count, plus a constant feature of 1 for the intercept."""
    features, bounds = hashed_features(column, dimensions)
    features = np.vstack([features, np.full(bounds[-1], dimensions)])
    flat_indices = np.sort(
        parent_indices(bounds) * (dimensions + 1) + features, axis=None
    )
    runs = run_bounds(flat_indices)
    rows, features = np.divmod(flat_indices[runs[:-1]], dimensions + 1)
    row_bounds = np.searchsorted(rows, np.arange(len(column) + 1))
    values = lists(
        (np.diff(runs) / np.diff(bounds)[rows]).astype(np.float32), row_bounds
    )
    return make_struct_array(features=lists(features, row_bounds), values=values)


def _run_gradient_descent(
    dimensions: int, penalty: float, share: pa.RecordBatch
) -> Iterator[Columns]:
    """Minimise cross-entropy against one partition's soft labels, decaying the learning rate linearly to zero."""
    batches = []
    for batch_indices in np.array_split(
        np.argsort(share["draw"].to_numpy()), math.ceil(len(share) / _ROWS_PER_STEP)
    ):
        batch = share.take(batch_indices)
        (features, bounds), values = (
            flatten_lists(batch["features"]),
            batch["values"].flatten(),
        )
        batches.append(
            (features.to_numpy(), values.to_numpy(), bounds, batch["good"].to_numpy())
        )
    weights, velocity = np.zeros((2, dimensions + 1))
    for step, (features, values, bounds, labels) in enumerate(
        islice(cycle(batches), _STEPS)
    ):
        errors = (
            _sigmoid(segment_sums(weights[features] * values, bounds)) - labels
        ) / len(labels)
        gradient = (
            np.bincount(
                features, values * np.repeat(errors, np.diff(bounds)), len(weights)
            )
            + penalty * weights
        )
        velocity = _MOMENTUM * velocity + gradient
        weights -= _RATE * (1 - step / _STEPS) * velocity
    yield {"feature": np.flatnonzero(weights), "weight": weights[weights != 0]}


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _score_texts(
    model: QualityModel, blocked_words: Sequence[str], column: pa.Array
) -> pa.StructArray:
    features, bounds = hashed_features(column, len(model.weights))
    word_counts = np.diff(bounds)
    log_odds = model.intercept + segment_sums(
        model.weights[features].sum(axis=0), bounds
    ) / np.maximum(word_counts, 1)
    scores = np.where(word_counts > 0, _sigmoid(log_odds), 0.0)
    return make_struct_array(
        quality_score=scores, abusive=is_abusive(column, blocked_words)
    )
