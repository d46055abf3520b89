import random
from itertools import batched

import numpy as np
import pytest

from askline.llm.byte_network import PADDING, ByteNetwork
from askline.llm.language_id import LanguageIdentifier, TrainingSettings
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

# Synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES = {"aa": "kal mon tis rev", "bb": "lak nom sit ver", "cc": "жу пё щи да"}
FAST_TRAINING = TrainingSettings(steps=150)
RNG = random.Random(1)
ROWS = [
    (n, generate_text(RNG, RNG.randint(8, 80), SYLLABLES[lang]), lang)
    for n, lang in enumerate([*SYLLABLES] * 80)
]


@pytest.fixture(scope="module")
def model(spark):
    rows_without_letters = [(500, None, "zz"), (501, "1 2", "zz")]
    return LanguageIdentifier.fit(
        documents(spark, [*ROWS[:120], *EDGE_CASE_ROWS, *rows_without_letters]),
        FAST_TRAINING,
    )


def test_predictions_match_reference_forward_pass(spark, model):
    network, width = model.network, model.window_bytes
    taps = network.filters.reshape(
        -1, network.embedding.shape[1], network.filters.shape[1]
    )

    def predict_proba(window: bytes) -> np.ndarray:
        padded = window.ljust(width + len(taps), bytes([PADDING]))
        conv_outputs = [
            sum(network.embedding[padded[pos + n]] @ tap for n, tap in enumerate(taps))
            for pos in range(width)
        ]
        exp_logits = np.exp(
            np.maximum(np.max(conv_outputs, axis=0) + network.filter_bias, 0)
            @ network.weights
            + network.bias
        )
        return exp_logits / exp_logits.sum()

    texts = [
        f"{first[1]} {second[1].upper()}" for first, second in zip(ROWS[:6], ROWS[1:])
    ]
    predictions = (
        documents(spark, enumerate(texts))
        .select("text", model.predict("text"))
        .collect()
    )
    for text, (lang, score) in predictions:
        windows = [bytes(window) for window in batched(text.lower().encode(), width)]
        probs = np.average(
            [*map(predict_proba, windows)], axis=0, weights=[*map(len, windows)]
        )
        assert (lang, score) == (
            model.languages[probs.argmax()],
            pytest.approx(probs.max(), abs=1e-4),
        )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteNetwork(
        *(
            array.astype(float)
            for array in vars(ByteNetwork.untrained(3, (1, 3), 2, 2, rng)).values()
        )
    )
    windows = rng.integers(0, 5, (6, 9)).astype(np.uint8)
    labels = rng.integers(0, 3, 6)

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for param, gradient in zip(network.parameters, network.gradients(windows, labels)):
        for idx in np.ndindex(param.shape):
            base_loss = compute_loss()
            param[idx] += 1e-7
            numerical_grad = (
                (compute_loss() - base_loss)
                / 1e-7
                * (network.taps[idx] if param is network.filters else 1)
            )
            param[idx] -= 1e-7
            assert gradient[idx] == pytest.approx(numerical_grad, abs=1e-5)


def test_identifies_language_of_held_out_texts(spark, model):
    mixed_text = (
        generate_text(RNG, 3_000, SYLLABLES["aa"])
        + " "
        + generate_text(RNG, 30_000, SYLLABLES["bb"])
    )
    rows = [*ROWS[120:], (900, mixed_text, "bb"), (901, ROWS[122][1].upper(), "cc")]
    predictions = documents(spark, rows).select("lang", model.predict("text")).collect()
    assert model.languages == ("aa", "bb", "cc")
    assert all(
        prediction.lang == lang and 0.5 < prediction.score <= 1
        for lang, prediction in predictions
    )


def test_texts_without_letters_are_undetermined_and_filtered_out(spark, model):
    df = documents(
        spark, [ROWS[200], ROWS[200], (1, None), (2, ""), (None, "12 + 3 🙂")]
    )
    predictions = [
        tuple(prediction)
        for (prediction,) in df.select(model.predict("text")).collect()
    ]
    assert predictions.count(("und", 0.0)) == 3
    assert model.keep_recognised(df).collect() == df.filter("doc_id = 200").collect()


def test_fit_depends_only_on_labelled_rows(spark, model):
    refitted = LanguageIdentifier.fit(
        documents(spark, ROWS[119::-1]).repartition(5), FAST_TRAINING
    )
    assert all(
        map(np.array_equal, refitted.network.parameters, model.network.parameters)
    )


@pytest.mark.parametrize(
    ("taught", "expected"), [([], ("und", 0.0)), (ROWS[:1], ("aa", 1.0))]
)
def test_fit_handles_zero_or_one_language(spark, taught, expected):
    prediction_col = LanguageIdentifier.fit(
        documents(spark, taught), FAST_TRAINING
    ).predict("text")
    assert (
        tuple(documents(spark, ROWS[1:2]).select(prediction_col).first()[0]) == expected
    )
