"""Toxicity classifier tests. The insults are nonsense words made up for the tests."""

import random

import numpy as np
import pyarrow as pa
import pytest

from facetloom.llm.convnet import ConvNet, EncodedTexts, NetSettings, sigmoid
from facetloom.llm.toxicity import calibrate, fit_toxicity, score_toxicity, with_labels
from tests.llm.support import (
    generate_text,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support.data import as_tuples, create_df

LABELLED_SCHEMA = "text string, lang string, toxic int"
INSULTS = {"aa": ("grobnix", "fluzzard"), "bb": ("snorkwit", "blargo")}


def generate_labelled_rows(rng: random.Random, count: int) -> list[tuple]:
    rows = []
    for _ in range(count):
        language, toxic = rng.choice(["aa", "bb"]), int(rng.random() < 0.2)
        parts = [generate_text(rng, rng.randint(1, 60), language) for _ in range(2)]
        rows.append(
            (f" {rng.choice(INSULTS[language]) * toxic} ".join(parts), language, toxic)
        )
    return rows


@pytest.fixture(scope="module")
def model(spark, vocabulary):
    rows = [
        *generate_labelled_rows(random.Random(1), 700),
        (None, None, 0),
        ("", "aa", 0),
    ]
    return fit_toxicity(
        create_df(spark, LABELLED_SCHEMA, rows), vocabulary, sample_rows=500
    )


@pytest.fixture
def random_net() -> ConvNet:
    net = ConvNet(NetSettings(buckets=50, dimensions=3, filters_per_width=2))
    net.embeddings[1:] = np.random.default_rng(0).normal(size=(49, 3))
    return net


def test_gradients_match_finite_differences(rng, random_net):
    texts = pa.array([generate_text(rng, count) for count in (0, 1, 5, 9)])
    labels = np.array([0, 1, 1, 0])
    random_net.biases += 0.05

    def compute_loss() -> float:
        label_prob = sigmoid(random_net.log_odds(texts).to_numpy() * (2 * labels - 1))
        noise = NetSettings().label_noise
        return -np.log(label_prob * (1 - noise) + (1 - label_prob) * noise).mean()

    for name, rows, gradient in list(
        random_net.gradients(EncodedTexts.of(texts, 50), labels)
    ):
        parameter = getattr(random_net, name)
        step = np.sign(gradient) * 1e-4
        initial_loss = compute_loss()
        parameter[rows] += step
        assert compute_loss() - initial_loss == pytest.approx(
            (gradient * step).sum(), rel=0.02
        ), name
        parameter[rows] -= step


def test_batched_scores_match_individual_scores(rng, random_net):
    texts = [generate_text(rng, count) for count in (3, 0, 4090, 1, 9000, 2)]
    individual_scores = [
        random_net.log_odds(pa.array([text]))[0].as_py() for text in texts
    ]
    assert random_net.log_odds(pa.array(texts)).to_pylist() == pytest.approx(
        individual_scores, abs=1e-6
    )


def test_classifies_held_out_texts(spark, rng, model):
    scored_df = score_toxicity(
        create_df(spark, LABELLED_SCHEMA, generate_labelled_rows(rng, 400)), model
    )
    assert scored_df.where("predicted = toxic").count() >= 392
    assert model.thresholds.keys() == {"aa", "bb", "und"}


def test_scoring_handles_edge_case_inputs(spark, rng, model):
    texts = [None, "", "GROBNIX!", "GROBNIX!", f"{'kalo ' * 300_000} fluzzard"]
    documents_df = with_conflicting_columns(
        create_documents_df(spark, texts), "score", "predicted", "lang_pred"
    )
    scored_rows = sorted(
        as_tuples(
            score_toxicity(documents_df, model).select("doc_id", "predicted", "score")
        )
    )
    assert [predicted for _, predicted, _ in scored_rows] == [0, 0, 1, 1, 1]
    assert 0 < scored_rows[0][2] == scored_rows[1][2]
    assert score_toxicity(create_documents_df(spark, []), model).count() == 0


def test_calibration_finds_separating_threshold_per_language(spark):
    rows = [("aa", 0, -1.0), ("aa", 1, 5.0), ("bb", 0, -6.0), ("bb", 1, 0.0)] * 500 + [
        ("rare", 0, -4.0)
    ]
    thresholds = calibrate(
        spark.createDataFrame(rows, "lang string, toxic int, log_odds double")
    )
    assert thresholds == pytest.approx({"aa": 2, "bb": -3, "rare": 0}, abs=0.15)


def test_with_labels_handles_null_and_conflicting_labels(spark):
    rows = [(1, "a", "aa"), (2, "b", None), (None, "c", "aa")]
    documents_df = create_df(spark, "doc_id bigint, text string, lang string", rows)
    labels_df = create_df(
        spark,
        "doc_id bigint, toxic int",
        [(1, 0), (1, 1), (2, None), (None, 1), (3, 1)],
    )
    assert as_tuples(with_labels(documents_df, labels_df)) == [("a", "aa", 1)]


def test_empty_training_set_predicts_non_toxic(spark, vocabulary):
    untrained_model = fit_toxicity(create_df(spark, LABELLED_SCHEMA, []), vocabulary)
    assert (
        score_toxicity(create_documents_df(spark, ["grobnix"]), untrained_model)
        .first()
        .predicted
        == 0
    )
