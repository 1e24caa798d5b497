import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from lendwise.llm.toxicity import features, fit_toxicity, keep_civil_documents, toxicity_score, train_ftrl

from .rows import documents, invented, odd_texts


def _rows(seeds):
    """Made-up insults in every third text."""
    return [(i, invented(i, 50) + (" you blockhead you dunce " if i % 3 == 0 else " ") + invented(-i, 50)) for i in seeds]


def _labels(spark, seeds):
    return spark.createDataFrame([(i, int(i % 3 == 0)) for i in seeds] + [(1, None), (None, 1)], "doc_id long, toxic int")


def test_held_out_documents_are_told_apart(spark):
    rows = documents(spark, _rows(range(500)))
    model = fit_toxicity(rows, _labels(spark, range(400)))
    scores = dict(rows.filter("doc_id >= 400").select("doc_id", toxicity_score(F.col("text"), model)).collect())
    assert all((score >= 0.7) == (i % 3 == 0) for i, score in scores.items())
    assert 0 < len(model.positions) < 500


def test_odd_texts_and_missing_labels(spark):
    odd = documents(spark, odd_texts())
    for labels in (_labels(spark, range(5)), _labels(spark, []).limit(0)):
        scores = [s for (s,) in odd.select(toxicity_score(F.col("text"), fit_toxicity(odd, labels))).collect()]
        assert len(scores) == odd.count() and all(0 <= s <= 1 for s in scores)


def test_stage_removes_toxic_documents(spark, scratch_dir):
    rows = documents(spark, _rows(range(300)))
    _labels(spark, range(300)).write.parquet(f"{scratch_dir}/labels.parquet")
    kept = keep_civil_documents(spark, rows, scratch_dir)
    assert kept.columns == rows.columns
    assert {row["doc_id"] for row in kept.collect()} == {i for i in range(300) if i % 3}


def test_features_are_words_pairs_and_skips():
    assert len(features("a b c d")) == 4 + 3 + 2 and len(features(None)) == 0
    assert np.array_equal(features("A b"), features("a, B"))


def _plain_ftrl(examples, labels, epochs=5, alpha=2.0, beta=1.0, l1=4.0, l2=0.1):
    """One coordinate at a time, from the published update rule."""
    z, n = defaultdict(float), defaultdict(float)

    def weight(i):
        spared = 0.0 if i == "bias" else l1
        if abs(z[i]) <= spared:
            return 0.0
        return -(z[i] - math.copysign(spared, z[i])) / ((beta + math.sqrt(n[i])) / alpha + l2)

    for _ in range(epochs):
        for example, label in zip(examples, labels, strict=True):
            held = [*example, "bias"]
            old = {i: weight(i) for i in held}
            gradient = 1 / (1 + math.exp(-sum(old.values()))) - label
            for i in held:
                rate = (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / alpha
                z[i] += gradient - rate * old[i]
                n[i] += gradient**2
    toxic = sum(labels) / len(labels)
    return {i: w for i in list(z) if i != "bias" and (w := weight(i))}, weight("bias") + math.log((1 - toxic) / toxic)


def test_training_equals_plain_version():
    texts = [text for _, text in _rows(range(120))]
    examples, labels = [np.unique(features(text)) for text in texts], np.array([int(i % 3 == 0) for i in range(120)])
    model = train_ftrl(examples, labels)
    weights, intercept = _plain_ftrl([e.tolist() for e in examples], labels.tolist())
    assert dict(zip(model.positions.tolist(), np.round(model.weights, 9), strict=True)) == {i: round(w, 9) for i, w in weights.items()}
    assert abs(model.intercept - intercept) < 1e-9
