"""Toxicity scores from a sparse logistic regression trained with FTRL-proximal.

A text is the set of its hashed words, word pairs and pairs with one word between them. Training
keeps one learning rate per coordinate; the L1 term leaves most weights at exactly zero, so the
model is a short list of positions and weights that every task can hold.

Defined results: NULL and empty texts have no features and score as the intercept says. Without
labels of both kinds the model is empty and every text scores 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.corpus import fold_of, mixed, read_corpus_table, word_hashes

HELD_OUT_FOLD, FOLDS = 1, 3
TOXIC_FROM = 0.7
_BITS = 20


@dataclass(frozen=True)
class SparseWeights:
    """Non-zero weights by feature position, and the intercept (None: nothing was learned)."""

    positions: np.ndarray
    weights: np.ndarray
    intercept: float | None


def features(text: str | None) -> np.ndarray:
    """Positions of all words, adjacent pairs and pairs that skip a word, repeats included."""
    words = word_hashes(text)
    pairs = words[:-1] * np.uint64(1_000_003) + words[1:] + np.uint64(1 << 40)
    skips = words[:-2] * np.uint64(1_000_033) + words[2:] + np.uint64(2 << 40)
    return (mixed(np.concatenate([words, pairs, skips])) >> np.uint64(64 - _BITS)).astype(np.int32)


def train_ftrl(
    examples: list[np.ndarray],
    labels: np.ndarray,
    epochs: int = 5,
    alpha: float = 2.0,
    beta: float = 1.0,
    l1: float = 4.0,
    l2: float = 0.1,
) -> SparseWeights:
    """Fit on sets of feature positions with labels 0 and 1, in the given order.

    Each coordinate's rate falls with the squared gradients it has seen. The intercept is an
    extra coordinate that the L1 term spares; in the end it is moved to where both classes are
    equally common, so that a score doesn't depend on how many of each kind were labelled.
    """
    size = 1 << _BITS
    z, n = np.zeros(size + 1), np.zeros(size + 1)
    sparing = np.full(size + 1, l1)
    sparing[size] = 0.0

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.maximum(np.abs(z[at]) - sparing[at], 0.0)
        return -np.sign(z[at]) * pull / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(epochs):
        for example, label in zip(examples, labels, strict=True):
            at = np.append(example, size)
            w = weights(at)
            error = _sigmoid(w.sum()) - label
            step = (np.sqrt(n[at] + error * error) - np.sqrt(n[at])) / alpha
            z[at] += error - step * w
            n[at] += error * error
    final = weights(slice(None))
    positions = np.flatnonzero(final[:size])
    toxic = np.mean(labels)
    return SparseWeights(positions, final[positions], float(final[size] + np.log((1 - toxic) / toxic)))


def _sigmoid(x: float) -> float:
    return float(1.0 / (1.0 + np.exp(-np.clip(x, -35.0, 35.0))))


def fit_toxicity(documents: DataFrame, labels: DataFrame, most_texts: int = 9000) -> SparseWeights:
    """Train on ``documents`` (doc_id, text) with ``labels`` (doc_id, toxic).

    The sample is bounded: the ``most_texts`` labelled documents whose ids have the smallest hashes,
    in the mix of classes that they come in, so that harmless texts are as varied as the labels
    allow. Rows with a NULL label are ignored; a document with several labels counts
    as toxic if any of them says so.
    """

    @F.pandas_udf("array<int>")
    def distinct_features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: np.unique(features(text)))

    labelled = (
        labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("order", F.xxhash64("doc_id"))
    )
    # At most ``most_texts`` rows of three numbers.
    sample = F.broadcast(labelled.orderBy("order").limit(most_texts))
    rows = (
        documents.select("doc_id", "text")
        .join(sample, "doc_id")
        .select("order", "toxic", distinct_features("text").alias("features"))
        .toArrow()
        .combine_chunks()
    )
    toxic = rows["toxic"].to_numpy()
    if len(np.unique(toxic)) < 2:
        return SparseWeights(np.empty(0, np.int64), np.empty(0), None)
    # Views of one buffer: the driver holds every example once.
    column = rows["features"].combine_chunks()
    column = column.chunk(0) if hasattr(column, "chunk") else column
    ends, values = column.offsets.to_numpy(), column.values.to_numpy()
    order = np.argsort(rows["order"].to_numpy())
    return train_ftrl([values[ends[i] : ends[i + 1]] for i in order], toxic[order])


def toxicity_score(text: Column, model: SparseWeights) -> Column:
    """Probability from 0 to 1 that a text is toxic, over the whole text."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        dense = np.zeros(1 << _BITS)
        dense[model.positions] = model.weights

        def score(value: str | None) -> float:
            if model.intercept is None:
                return 0.0
            at = features(value)
            return _sigmoid(model.intercept + dense[np.unique(at[dense[at] != 0.0])].sum())

        for batch in batches:
            yield batch.map(score, na_action=None).astype("float64")

    return scored(text)


def _learned(spark: SparkSession, documents: DataFrame, folder: str) -> SparseWeights:
    labels = read_corpus_table(spark, folder, "labels").select("doc_id", "toxic")
    return fit_toxicity(documents, labels.filter(fold_of("doc_id", FOLDS) != HELD_OUT_FOLD))


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; the labels of a third of the documents are held out."""
    documents = read_corpus_table(spark, folder, "documents").select("doc_id", "text")
    score = toxicity_score(F.col("text"), _learned(spark, documents, folder))
    return documents.select(
        "doc_id",
        F.coalesce(fold_of("doc_id", FOLDS) == HELD_OUT_FOLD, F.lit(True)).alias("held_out"),
        score.alias("score"),
    ).withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def keep_civil_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents that score below the toxic threshold, with all their columns."""
    score = toxicity_score(documents["text"], _learned(spark, documents, folder))
    return documents.filter(score < TOXIC_FROM)
