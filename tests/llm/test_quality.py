"""Tests for the quadratic discriminant against its textbook formula, and for quality scores on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest

from shardwright.llm import quality
from shardwright.llm.discriminant import QuadraticDiscriminant
from tests.comparison import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_low_quality_text, generate_prose

LABELS_SCHEMA = "doc_id bigint, quality int"


def moments_of(points):
    augmented = np.column_stack([np.ones(len(points)), points])
    return augmented.T @ augmented


def make_labelled_texts(doc_ids):
    return [
        (
            n,
            (
                generate_prose(n, 60 + n % 300)
                if n % 3
                else generate_low_quality_text(n, 60 + n % 300)
            ),
            int(n % 3 > 0),
        )
        for n in doc_ids
    ]


@pytest.fixture(scope="module")
def model(table, documents):
    examples = make_labelled_texts(range(300))
    labels = [(doc_id, label) for doc_id, _, label in examples] + [
        (1, 1),
        (2, None),
        (4, 7),
        (None, 0),
        (9999, 0),
    ]
    statistics = quality.compute_document_statistics(
        documents([row[:2] for row in examples])
    )
    return quality.fit_quality_model(statistics, table(labels, LABELS_SCHEMA))


def test_scores_match_regularized_gaussian_posterior():
    rng = np.random.default_rng(3)
    classes = [
        rng.normal(shift, 1, (count, 3)) @ rng.normal(size=(3, 3))
        for shift, count in ((0, 30), (1, 70))
    ]
    priors = [31 / 102, 71 / 102]
    covariances = [np.cov(points.T, bias=True) for points in classes]
    pooled = np.average(covariances, axis=0, weights=priors)
    target = np.diag(np.vstack(classes).var(axis=0))
    test_points = rng.normal(size=(20, 3))
    densities = []
    for points, prior, class_covariance in zip(classes, priors, covariances):
        covariance = 0.9 * (0.7 * class_covariance + 0.3 * pooled) + 0.1 * target
        centered = test_points - points.mean(axis=0)
        distances = np.einsum(
            "pi,ij,pj->p", centered, np.linalg.inv(covariance), centered
        )
        densities.append(
            prior * np.exp(-distances / 2) / np.sqrt(np.linalg.det(covariance))
        )

    fitted = QuadraticDiscriminant.from_moments(
        np.array([*map(moments_of, classes)]), pooling=0.3, shrinkage=0.1
    )
    assert fitted.probability(test_points) == pytest.approx(
        densities[1] / sum(densities)
    )


def test_distributed_fit_matches_local_fit(model):
    _, texts, labels = zip(*make_labelled_texts(range(300)))
    points = quality.compute_text_statistics(pa.array(texts))
    moments = np.array(
        [moments_of(points[np.array(labels) == label]) for label in (0, 1)]
    )
    local_model = QuadraticDiscriminant.from_moments(
        moments, quality.POOLING, quality.SHRINKAGE
    )
    assert model.positive.log_density(points) == pytest.approx(
        local_model.positive.log_density(points), rel=1e-5
    )


def test_text_statistics_are_independent_of_batching():
    batched = quality.compute_text_statistics(
        pa.array(EDGE_CASE_TEXTS * 2, pa.string())
    )
    unbatched = np.vstack(
        [
            quality.compute_text_statistics(pa.array([text], pa.string()))
            for text in EDGE_CASE_TEXTS * 2
        ]
    )
    assert np.array_equal(batched, unbatched) and np.isfinite(batched).all()


def test_drops_low_quality_text_and_keeps_prose_on_held_out_data(documents, model):
    held_out = make_labelled_texts(range(1000, 1150))
    corpus = documents([row[:2] for row in held_out])
    filtered_df = quality.drop_low_quality(corpus, model)
    misclassified = set(rows(filtered_df, "doc_id")) ^ {
        (doc_id,) for doc_id, _, label in held_out if label
    }
    assert filtered_df.columns == corpus.columns and len(misclassified) <= 3


def test_scores_every_row_using_full_text(documents, model):
    input_rows = [
        (None, "a"),
        *enumerate(EDGE_CASE_TEXTS),
        (50, "b"),
        (50, "b"),
        (99, generate_prose(1, 300) + " ####" * 500_000),
    ]
    scores = rows(
        quality.score_quality(
            quality.compute_document_statistics(documents(input_rows)), model
        )
    )
    assert [doc_id for doc_id, _ in scores] == [doc_id for doc_id, _ in input_rows]
    assert (
        all(0 <= score <= 1 for _, score in scores)
        and scores[1][1] == scores[2][1]
        and scores[-1][1] < 0.01
    )


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_scores_are_constant_when_a_class_is_missing(table, documents, labels, score):
    statistics = quality.compute_document_statistics(
        documents([(1, generate_prose(1, 90)), (2, generate_prose(2, 9)), (3, None)])
    )
    scores = quality.score_quality(
        statistics, quality.fit_quality_model(statistics, table(labels, LABELS_SCHEMA))
    )
    assert rows(scores, "score") == [(pytest.approx(score),)] * 3


def test_empty_input_returns_no_rows(documents, model):
    assert (
        rows(
            quality.score_quality(
                quality.compute_document_statistics(documents([])), model
            )
        )
        == []
    )
    assert rows(quality.drop_low_quality(documents([]), model)) == []
