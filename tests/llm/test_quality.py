from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from roamlens.llm.quality import N_FEATURES, FactorisationMachine, fit_on, held_out, score


def test_score_equals_the_sum_over_all_pairs():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(0.3, rng.normal(size=N_FEATURES), rng.normal(size=(N_FEATURES, 3)))
    slot, value = rng.choice(N_FEATURES, 9, replace=False), rng.normal(size=9)
    raw = 0.3 + model.weights[slot] @ value
    raw += sum(model.factors[slot[i]] @ model.factors[slot[j]] * value[i] * value[j] for i, j in itertools.combinations(range(9), 2))
    assert model.score(slot, value, np.array([0, 9]))[0] == pytest.approx(1 / (1 + np.exp(-raw)))


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet").withColumn("label", F.col("quality"))
    model = fit_on(docs, labels.filter(~held_out()))
    rows = score(docs, model).join(labels.select("doc_id", "label"), "doc_id").filter(held_out()).select("score", "label").collect()
    right = np.mean([(r.score >= 0.3) == (r.label == 1) for r in rows])
    assert len(rows) > 50 and right > 0.95


def test_odd_rows(spark):
    """Missing, empty and very long texts get a score between 0 and 1; clashing columns are replaced."""
    pick = random.Random(3)
    long = " ".join(pick.choice(["a", "bb", "ccc"]) for _ in range(200_000))
    rows = [(1, None, "x"), (2, "", "x"), (3, long, "x"), (3, long, "x"), (4, " \n", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    for labels in ([], [(1, 1)], [(1, 1), (3, 0), (None, 1), (2, None), (2, 7)]):
        model = fit_on(docs, spark.createDataFrame(labels, "doc_id long, label int"))
        got = score(docs, model).collect()
        assert sorted(r.doc_id for r in got) == [1, 2, 3, 3, 4]
        assert all(0 <= r.score <= 1 for r in got)
    assert score(docs.limit(0), model).count() == 0
