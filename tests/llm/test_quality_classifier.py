import zlib

import numpy as np
import pytest

from shelflift.llm.byte_cnn import CHUNK_BYTES, Network
from shelflift.llm.quality_classifier import (
    TrainingConfig,
    score_quality,
    train_quality_model,
)
from shelflift.llm.queries import quality_classifier, read_table
from shelflift.session import create_local_dataframe
from tests.llm.corpus import documents, edge_case_documents, random_text

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture
def network():
    rng = np.random.default_rng(1)
    return Network(
        *(
            weights + rng.normal(0, 0.1, weights.shape)
            for weights in Network.untrained(rng)
        )
    )


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    texts = rng.integers(256, size=(6, 1, CHUNK_BYTES), dtype=np.uint8)
    labels = np.arange(6) % 2

    def compute_loss(model):
        scores = model.probabilities(texts.ravel(), np.arange(7) * CHUNK_BYTES)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, weights, gradient in zip(
        Network._fields, network, network.gradient(texts, labels)
    ):
        step = 1e-7 * rng.normal(size=weights.shape)
        loss_delta = compute_loss(
            network._replace(**{name: weights + step})
        ) - compute_loss(network)
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_every_byte_affects_score(network):
    size = 3 * CHUNK_BYTES + 11
    texts = np.full((size + 1, size), ord("a"), np.uint8)
    texts[np.arange(size), np.arange(size)] = ord("#")
    *perturbed_scores, baseline_score = network.probabilities(
        texts.ravel(), np.arange(size + 2) * size
    )
    assert not np.isclose(perturbed_scores, baseline_score, rtol=0, atol=1e-9).any()


def test_training_is_deterministic_and_edge_cases_are_scored(spark):
    # Every other text is deliberately corrupted with symbols.
    rows = [
        (
            doc_id,
            random_text(60, doc_id).replace(" ", " " if doc_id % 2 else "### "),
            None,
        )
        for doc_id in range(60)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(40)]
    labels += [
        (None, 1),
        (9000, None),
        (9004, 1),
        (9004, 1),
        (41, 0),
        (41, 1),
        (7777, 0),
    ]
    docs_df = documents(spark, rows + edge_case_documents())
    config = TrainingConfig(max_documents=30, updates=60)
    model = train_quality_model(
        docs_df, create_local_dataframe(spark, labels, LABELS_SCHEMA), config
    )
    retrained_model = train_quality_model(
        docs_df.repartition(4),
        create_local_dataframe(spark, labels[::-1], LABELS_SCHEMA),
        config,
    )
    assert all(
        np.array_equal(weights, retrained_weights)
        for weights, retrained_weights in zip(model, retrained_model)
    )
    scored = score_quality(docs_df, model).select("doc_id", "score").collect()
    assert len(scored) == docs_df.count() and all(
        0 <= score <= 1 for _, score in scored
    )
    scores = dict(scored)
    assert all(round(scores[doc_id]) == doc_id % 2 for doc_id in range(40, 60))
    assert scores[9000] == pytest.approx(scores[9001], abs=1e-5)


def test_model_trained_without_labels_scores_one_half(spark):
    model = train_quality_model(
        documents(spark, []), create_local_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert score_quality(documents(spark, []), model).collect() == []
    assert (
        score_quality(documents(spark, [(1, "text", None)]), model).first().score == 0.5
    )


def test_report_is_accurate_on_held_out_labels(spark, medium_dir):
    report = quality_classifier(spark, medium_dir).collect()
    true_labels = dict(
        read_table(spark, medium_dir, "labels").select("doc_id", "quality").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in report
    )
    assert all(row.predicted == (row.score >= 0.3) for row in report)
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in report
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) > 0.9
