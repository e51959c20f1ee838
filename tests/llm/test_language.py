"""Test ByteConvNet gradients and language identification on held-out texts."""

import numpy as np
import pytest

from shardwright.llm import language
from shardwright.llm.convnet import ByteConvNet
from tests.comparison import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose

LABELLED_SCHEMA = "text string, lang string"
# Synthetic languages. The first two use the same letters in a different order.
SYLLABLES = {"ab": "kat rop mis nul", "ba": "tak por sim lun", "cy": "жу да ли мо"}


def make_labelled_examples(seeds):
    return [
        (generate_prose(seed, 12 + seed % 150, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(table):
    invalid_rows = [(None, "ab"), ("12345", "digits"), ("unlabelled", None)]
    return language.train_language_model(
        table(make_labelled_examples(range(40)) + invalid_rows, LABELLED_SCHEMA),
        steps=200,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(4)
    network = ByteConvNet(3, rng, widths=(1, 3), filters_per_width=2, embedding_size=2)
    network.weights = {
        name: weights.astype(float) for name, weights in network.weights.items()
    }
    windows = rng.integers(0, 6, (5, 9), dtype=np.uint8)
    labels = rng.integers(0, 3, 5)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for name, gradient in network.gradients(windows, labels).items():
        weights = network.weights[name]
        step = (
            1e-4
            * rng.standard_normal(weights.shape)
            * ((weights != 0) | name.endswith("biases"))
        )
        network.weights[name] = weights + step
        loss_plus = compute_loss()
        network.weights[name] = weights - step
        assert (loss_plus - compute_loss()) / 2 == pytest.approx(
            (gradient * step).sum(), rel=0.02
        ), name
        network.weights[name] = weights


def test_identifies_languages_of_held_out_texts(documents, model):
    texts, languages = zip(*make_labelled_examples(range(500, 560)))
    predictions = rows(language.identify_languages(documents(enumerate(texts)), model))
    assert model.languages == list(SYLLABLES)
    assert [lang for _, lang, _ in predictions] == list(languages) and all(
        0.5 < score <= 1 for *_, score in predictions
    )


def test_prediction_uses_full_text_not_just_prefix(documents, model):
    text = (
        f"{generate_prose(1, 3000, SYLLABLES['ab'])} "
        + f"{generate_prose(2, 3000, SYLLABLES['ba'])} " * 99
    )
    predictions_df = language.identify_languages(documents([(1, text)]), model)
    assert rows(predictions_df) == [(1, "ba", pytest.approx(0.99, abs=0.009))]


def test_texts_without_letters_are_undetermined(documents, model):
    input_rows = [
        (None, "x"),
        *enumerate([*EDGE_CASE_TEXTS, "12 + 3 = 15!", "😀 ½"]),
        (99, "ж"),
        (99, "ж"),
    ]
    predictions = rows(language.identify_languages(documents(input_rows), model))
    for (doc_id, text), (actual_id, lang, score) in zip(
        input_rows, predictions, strict=True
    ):
        assert actual_id == doc_id and (lang == "und") == (score == 0) == (
            not any(map(str.isalpha, text or ""))
        )


def test_bounded_sample_keeps_rare_languages_and_ignores_row_order(table, documents):
    majority_rows = [
        (generate_prose(seed, 200, SYLLABLES["ab"]), "ab") for seed in range(300)
    ]
    majority_rows += [(generate_prose(0, 9, SYLLABLES["cy"]), "cy")] * 900
    training_rows = majority_rows + make_labelled_examples(range(100, 104))
    forward_model, reversed_model = (
        language.train_language_model(
            table(training_rows[::step], LABELLED_SCHEMA), 60, 200
        )
        for step in (1, -1)
    )
    assert all(
        np.array_equal(weights, reversed_model.network.weights[name])
        for name, weights in forward_model.network.weights.items()
    )
    texts, languages = zip(*make_labelled_examples([700]))
    assert rows(
        language.identify_languages(documents(enumerate(texts)), forward_model),
        "lang_pred",
    ) == list(zip(languages))


def test_handles_empty_training_data_or_documents(table, documents, model):
    untrained_model = language.train_language_model(table([], LABELLED_SCHEMA))
    assert rows(
        language.identify_languages(documents([(1, "text")]), untrained_model)
    ) == [(1, "und", 0)]
    assert rows(language.identify_languages(documents([]), model)) == []
