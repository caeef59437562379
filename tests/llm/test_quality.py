import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.brute_force import (
    make_documents_df,
    preserves_clashing_columns,
    random_text,
    with_clashing_columns,
)
from themeloom.llm.jobs import quality_scores, read_corpus_table
from themeloom.llm.quality import (
    BAD,
    GOOD,
    LABELLERS,
    LabelModel,
    WordFeatures,
    QualityClassifier,
)

# Synthetic corruptions applied to clean text.
CORRUPTIONS = (
    lambda words: " ".join(f"{word}@@@" for word in words),
    lambda words: " ".join(f"{word.upper()}?!" for word in words[:10] * 9),
    lambda words: " / ".join(word.strip(".") for word in words if len(word) > 4),
    lambda words: " ".join(word for word in words[:6] for _ in range(20)),
)


def make_clean_texts(seed, n_texts):
    rng = random.Random(seed)
    return [random_text(rng, rng.choice((3, 12, 80, 300))) for _ in range(n_texts)]


def make_junk_texts(seed, n_texts):
    rng = random.Random(seed)
    return [
        CORRUPTIONS[i % len(CORRUPTIONS)](random_text(rng, 120).split())
        for i in range(n_texts)
    ]


def score_texts(spark, classifier, texts):
    return np.array(
        [
            row.quality
            for row in classifier.score(
                make_documents_df(spark, enumerate(texts))
            ).collect()
        ]
    )


def test_label_model_recovers_known_accuracies():
    rng = np.random.default_rng(0)
    accuracy_on_good = np.array([0.999, 0.992, 0.995, 0.997, 0.993])
    accuracy_on_bad = np.array([0.75, 0.3, 0.5, 0.65, 0.4])
    is_good = rng.random((200_000, 1)) < 0.7
    is_correct = rng.random((len(is_good), 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_good == is_correct, GOOD, BAD) * (
        rng.random(is_correct.shape) < 0.85
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.7, abs=0.01)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.003)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.015)


def reference_posteriors(label_matrix):
    """Run expectation-maximisation over per-text votes, with Laplace smoothing and clipped accuracies."""

    def likelihood(votes, label, accuracies):
        return math.prod(
            p if vote == label else 1 - p for vote, p in zip(votes, accuracies) if vote
        )

    def estimate_accuracies(weights, label, lower, upper):
        for votes in zip(*label_matrix):
            n_correct = sum(
                weight for weight, vote in zip(weights, votes) if vote == label
            )
            yield min(
                max(
                    (n_correct + 1)
                    / (sum(weight for weight, vote in zip(weights, votes) if vote) + 2),
                    lower,
                ),
                upper,
            )

    prior, accuracy_on_good, accuracy_on_bad = (
        0.5,
        [0.99495] * len(LABELLERS),
        [0.5] * len(LABELLERS),
    )
    for _ in range(300):
        ratios = [
            likelihood(votes, BAD, accuracy_on_bad)
            / likelihood(votes, GOOD, accuracy_on_good)
            for votes in label_matrix
        ]
        posteriors = [prior / (prior + (1 - prior) * ratio) for ratio in ratios]
        accuracy_on_good, accuracy_on_bad = [
            *estimate_accuracies(posteriors, GOOD, 0.99, 0.9999)
        ], [*estimate_accuracies([1 - p for p in posteriors], BAD, 0.2, 0.8)]
        prior = (sum(posteriors) + 1) / (len(posteriors) + 2)
    return np.array(posteriors), prior


def test_scores_match_em_and_newton_reference(spark):
    texts = [*make_clean_texts(8, 50), *make_junk_texts(9, 12)]
    l2 = 0.01
    profiles = [WordFeatures(pa.array([text])) for text in texts]
    targets, prior = reference_posteriors(
        [
            [int(labeller.vote(profile)[0]) for labeller in LABELLERS]
            for profile in profiles
        ]
    )
    feature_counts = [
        Counter(np.concatenate(profile.features()).tolist()) for profile in profiles
    ]
    feature_ids = sorted(set().union(*feature_counts))
    features = np.array(
        [
            [2 * counts[feature] / counts.total() for feature in feature_ids]
            for counts in feature_counts
        ]
    )
    weights = np.zeros(features.shape[1])
    for _ in range(12):
        expected = 1 / (1 + (1 - prior) / prior * np.exp(-features @ weights))
        hessian = features.T * (expected * (1 - expected)) @ features / len(
            texts
        ) + l2 * np.eye(len(weights))
        weights -= np.linalg.solve(
            hessian, (expected - targets) @ features / len(texts) + l2 * weights
        )
    classifier = QualityClassifier.fit(
        make_documents_df(spark, enumerate(texts * 2)), l2=l2
    )
    assert classifier.label_model.good_share == pytest.approx(prior, abs=1e-7)
    assert score_texts(spark, classifier, texts) == pytest.approx(expected, abs=0.005)


def test_classifier_learns_from_small_word_sample(spark):
    texts = [*make_clean_texts(1, 300), *make_junk_texts(2, 60)]
    classifier = QualityClassifier.fit(
        make_documents_df(spark, enumerate(texts)), sample_words=20
    )
    assert score_texts(spark, classifier, make_junk_texts(6, 50)).max() < 0.5
    assert score_texts(spark, classifier, make_clean_texts(4, 50)).min() > 0.5


def test_fit_and_score_handle_empty_input(spark):
    assert (
        QualityClassifier.fit(make_documents_df(spark, []))
        .score(make_documents_df(spark, []))
        .collect()
        == []
    )


@pytest.mark.parametrize("flood", [0, 400])
def test_classifier_separates_held_out_junk_from_clean_text(spark, flood):
    texts = [
        *make_clean_texts(1, 300),
        *make_junk_texts(2, 60),
        *make_junk_texts(3, 1) * flood,
        None,
        "",
    ]
    classifier = QualityClassifier.fit(
        make_documents_df(spark, enumerate(texts)), sample_texts=250
    )
    assert (
        score_texts(
            spark,
            classifier,
            [*make_clean_texts(4, 100), random_text(random.Random(5), 50_000)],
        ).min()
        > 0.5
    )
    assert score_texts(spark, classifier, make_junk_texts(6, 40)).max() < 0.5


@pytest.mark.parametrize("n_texts", [1, 200])
def test_clean_corpus_scores_above_threshold(spark, n_texts):
    texts = make_clean_texts(7, n_texts)
    assert (
        score_texts(
            spark,
            QualityClassifier.fit(make_documents_df(spark, enumerate(texts))),
            texts,
        ).min()
        > 0.5
    )


def test_blank_texts_score_zero_and_other_columns_are_preserved(spark):
    docs = make_documents_df(spark, [(None, None), (1, ""), (1, " \n")])
    docs = with_clashing_columns(docs).selectExpr("*", "'x' AS quality")
    rows = QualityClassifier.fit(docs).score(docs).collect()
    assert [row.quality for row in rows] == [0, 0, 0] and preserves_clashing_columns(
        rows
    )


def test_job_agrees_with_held_out_labels(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    labels = read_corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    predictions = (
        quality_scores(spark, data_dir)
        .join(labels, "doc_id")
        .selectExpr("label", "int(kept)")
    )
    retention_rates = dict(predictions.groupBy("label").avg("kept").collect())
    assert retention_rates[1] >= 0.99 and retention_rates[0] <= 0.1
