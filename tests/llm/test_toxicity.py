"""The classifier's accuracy on labels that it never saw, and its behaviour without examples."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import toxicity
from tests.llm.conftest import sentence


def test_finds_held_out_toxic_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter("toxic is not null").select("doc_id", "toxic")
    judged = toxicity.toxicity_job(spark, folder).filter("held_out").join(labels, "doc_id")
    caught, alarms = judged.agg(F.avg(F.when(F.col("toxic") == 1, F.col("predicted"))), F.avg(F.when(F.col("toxic") == 0, F.col("predicted")))).first()
    assert caught > 0.9 and alarms < 0.01


@pytest.fixture(scope="module")
def model(spark):
    # Harmless invented words; one of them plays the insult.
    toxic = spark.createDataFrame([(sentence(i, 60).replace(" ", " zzyzx ", 4),) for i in range(60)], "text string")
    other = spark.createDataFrame([(sentence(i, 60 + i % 50).replace(" ", " zzyzx ", 4 * (i % 10 == 0)),) for i in range(1000, 1600)], "text string")
    return toxicity.train(toxic, other, prior=0.1)


def test_learns_from_positive_and_unlabelled_texts(spark, model):
    texts = [sentence(i, 80).replace(" ", " Zzyzx, ", 4 * (i % 2)) for i in range(3000, 3100)]
    scored = toxicity.toxicity_scores(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), model).collect()
    assert all(r.predicted == r.doc_id % 2 for r in scored)


def test_odd_texts(docs, no_docs, model):
    scored = toxicity.toxicity_scores(docs, model)
    assert scored.columns == ["doc_id", "score", "predicted"] and scored.count() == docs.count()
    assert scored.filter("score is null or score < 0 or score > 1 or predicted <> int(score >= 0.5)").count() == 0
    assert toxicity.toxicity_scores(no_docs, model).count() == 0


@pytest.mark.parametrize("prior,score", [(0.0, 0.0), (1.0, 1.0)])
def test_nothing_to_tell_apart(docs, prior, score):
    model = toxicity.train(docs, docs, prior)
    assert {r.score for r in toxicity.toxicity_scores(docs, model).collect()} == {score}


def test_no_examples(docs, no_docs):
    assert {r.score for r in toxicity.toxicity_scores(docs, toxicity.train(no_docs, docs, 0.1)).collect()} == {0.0}


def test_risk_never_rewards_overfitting():
    """One sign per example would separate them all; the correction keeps their scores in bounds."""
    n = 50
    rows = lambda first: (np.arange(n), np.arange(first, first + n), np.ones(n), n)
    weights, _ = toxicity._fit(rows(0), rows(n), 2 * n, 0.4, 2000, 0.05, 0.0)
    assert np.abs(weights).max() < 50
