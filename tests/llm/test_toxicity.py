"""Tests for the toxicity classifier, trained with positive-unlabelled (PU) learning."""

import random

import numpy as np
import pytest

from floorgauge.llm.corpus import sample_texts
from floorgauge.llm.toxicity import (
    THRESHOLD,
    FeatureCounts,
    TrainingConfig,
    drop_toxic,
    minimise_risk,
    score_toxicity,
    train_from_labels,
    train_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_multiset,
    create_documents_df,
    add_toxic_words,
    get_executed_plan,
    generate_text,
)


def generate_mixed_documents(seed, num_docs):
    """Generate ``(doc_id, text)`` rows in which every fifth document is toxic."""
    rng = random.Random(seed)
    texts = (generate_text(rng, rng.randint(20, 200)) for _ in range(num_docs))
    return [
        (i, text if i % 5 else add_toxic_words(rng, text))
        for i, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    docs = create_documents_df(spark, generate_mixed_documents(1, 600))
    return train_toxicity(docs, docs.filter("doc_id % 15 = 0"), prior=0.2)


@pytest.mark.parametrize("seed", [1, 2], ids=["unconfirmed", "held out"])
def test_detects_unlabelled_toxic_documents(spark, model, seed):
    scores = score_toxicity(
        create_documents_df(spark, generate_mixed_documents(seed, 600)), model
    ).collect()
    assert sum((row.score >= THRESHOLD) != (row.doc_id % 5 == 0) for row in scores) <= 3


def test_learns_rare_class_with_varied_vocabulary(spark):
    rng = random.Random(6)
    toxic_words = ["".join(rng.choices("bcfgjqwxz", k=6)) for _ in range(16)]

    def generate_corpus(num_docs):
        injected_words = (
            rng.sample(toxic_words, 2 * (i % 20 == 0)) for i in range(num_docs)
        )
        return create_documents_df(
            spark,
            enumerate(
                " ".join([generate_text(rng, 40), *words]) for words in injected_words
            ),
        )

    docs = generate_corpus(1600)
    model = train_toxicity(docs, docs.filter("doc_id % 40 = 0"), prior=0.05)
    flagged_df = score_toxicity(generate_corpus(2000), model).filter(
        f"score >= {THRESHOLD}"
    )
    label_counts = to_multiset(flagged_df.selectExpr("doc_id % 20 = 0"))
    assert label_counts[True,] >= 80 and label_counts[False,] <= 5


def test_detects_toxicity_at_end_of_long_text(spark, model):
    rng = random.Random(3)
    padding = "0 " * 1_500_000
    docs = create_documents_df(
        spark, [(1, padding), (2, padding + add_toxic_words(rng, "1 2"))]
    )
    assert [
        row.doc_id for row in drop_toxic(docs, model).select("doc_id").collect()
    ] == [1]


def test_edge_case_rows_are_scored_and_preserved(spark, model):
    rows = [(i or None, text, "mine") for i, text in enumerate(EDGE_CASE_TEXTS)] * 2
    docs = create_documents_df(spark, rows, "score string")
    scored_df = score_toxicity(docs, model)
    assert [0 < row.score < THRESHOLD for row in scored_df.collect()] == [True] * len(
        rows
    )
    assert to_multiset(drop_toxic(docs, model)) == to_multiset(rows)
    assert "Exchange" not in get_executed_plan(scored_df)


def test_applies_non_negative_risk_correction():
    # Each positive example has a unique feature, which the uncorrected risk would overfit.
    positives = FeatureCounts(20, np.arange(20), np.arange(20), np.ones(20))
    unlabelled = FeatureCounts(200, np.empty(0, int), np.empty(0, int), np.empty(0))
    weights, bias = minimise_risk(
        positives, unlabelled, 20, 0.3, TrainingConfig(steps=600)
    )
    positive_scores, unlabelled_score = (
        1 / (1 + np.exp(-logit)) for logit in (weights + bias, bias)
    )
    assert unlabelled_score - 0.3 * positive_scores.mean() > -0.05


@pytest.mark.parametrize("toxic", [[], [0, None], [1]])
def test_scores_equal_prior_with_fewer_than_two_classes(spark, toxic):
    docs = create_documents_df(spark, generate_mixed_documents(1, 5))
    labels_df = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    scores = score_toxicity(docs, train_from_labels(docs, labels_df)).collect()
    assert [row.score for row in scores] == pytest.approx(
        [float(1 in toxic)] * 5, abs=1e-6
    )


def test_sample_is_bounded_and_deterministic_with_duplicate_ids(spark):
    docs = create_documents_df(
        spark,
        generate_mixed_documents(1, 200)
        + [(7, f"again {i}") for i in range(100)]
        + [(None, "x")],
    )
    sample_df = sample_texts(docs, docs, limit=30)
    assert sample_df.count() == 30
    assert to_multiset(sample_df) == to_multiset(
        sample_texts(docs.repartition(5), docs.repartition(2), limit=30)
    )
