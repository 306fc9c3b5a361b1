"""Test ConvNet gradients, and language identification on held-out and edge-case documents."""

import numpy as np
import pytest

from orderloom.llm import language
from orderloom.llm.convnet import ConvNet, init_network
from orderloom.llm.corpus import read_table
from orderloom.llm.language import (
    drop_unidentified,
    fit_language_model,
    predict_language,
)
from orderloom.llm.queries import document_languages
from tests.llm.support import EDGE_CASE_ROWS, make_dataframe, generate_text
from tests.support import assert_same_rows, rows_of

# Synthetic languages for testing.
ALPHABETS = {"low": "abcdefghijklmnopé", "high": "qrstuvwxyzae", "greek": "αβγδεζηθ"}
TRAINING_ROWS = [
    (seed, generate_text(seed, 150, letters), name)
    for name, letters in ALPHABETS.items()
    for seed in range(8)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_dataframe(
            spark,
            [*TRAINING_ROWS, *EDGE_CASE_ROWS, (1, "123", "digits"), (2, None, "none")],
        )
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    network = ConvNet(*(weights.astype(float) for weights in init_network(3, rng)))
    windows = rng.integers(0, 256, (6, 20), np.uint8)
    labels = rng.integers(3, size=6)

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(6), labels]).mean()

    for weights, gradient in zip(network, network.gradients(windows, labels)):
        loss_before = compute_loss()
        delta = 1e-7 * rng.normal(size=weights.shape) * (gradient != 0)
        weights += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_predicts_language_of_held_out_documents(spark, samples):
    data_dir = str(samples / "sf0.01")
    predictions_df = document_languages(spark, data_dir).join(
        read_table(spark, data_dir, "documents"), "doc_id"
    )
    recall_df = (
        predictions_df.filter("held_out")
        .selectExpr("lang", "int(lang = lang_pred) AS hit")
        .groupBy("lang")
        .avg("hit")
    )
    assert (
        len(recall_by_lang := dict(rows_of(recall_df))) == 4
        and min(recall_by_lang.values()) > 0.9
    )


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark, model):
    mostly_greek_text = (
        generate_text(50, 2000, ALPHABETS["high"])
        + " "
        + generate_text(51, 3000, ALPHABETS["greek"])
    )
    rows = [
        *EDGE_CASE_ROWS,
        (1, mostly_greek_text, "high"),
        (2, "12 + 3 = 15 📦"),
        (3, "γαβ"),
    ]
    predictions = rows_of(
        make_dataframe(spark, rows).select("doc_id", predict_language(model))
    )
    assert len(predictions) == len(rows) and all(
        0 <= result["score"] <= 1 for _, result in predictions
    )
    languages = {doc_id: result["lang_pred"] for doc_id, result in predictions}
    assert [languages[doc_id] for doc_id in (1, 3, -9009)] == ["greek", "greek", "low"]
    assert {languages[doc_id] for doc_id in (2, 9001, 9002, 9003)} == {"und"}


def test_training_is_independent_of_partitioning_and_duplicates(spark, model):
    retrained_model = fit_language_model(
        make_dataframe(spark, TRAINING_ROWS[::-1] * 2).repartition(5)
    )
    assert retrained_model.languages == model.languages == ("greek", "high", "low")
    assert all(map(np.array_equal, retrained_model.network, model.network))


@pytest.fixture
def sample_sizes(monkeypatch) -> list[int]:
    """Stub out training and record the number of excerpts sampled per language."""
    sizes = []
    monkeypatch.setattr(
        language,
        "_training_batches",
        lambda excerpts, _: sizes.extend(map(len, excerpts)),
    )
    monkeypatch.setattr(language, "train", lambda *_: None)
    return sizes


def test_duplicates_and_rows_without_letters_do_not_reduce_sample_size(
    spark, sample_sizes
):
    rows = [(i, f"{lang} {i}", lang) for lang in ("rare", "usual") for i in range(50)]
    rows += (
        [(1, "rare 0", "rare")] * 3000
        + [(2, str(i), "rare") for i in range(3000)]
        + [(3, "7", "digits")]
    )
    assert fit_language_model(
        make_dataframe(spark, rows), sample_documents=20
    ).languages == ("rare", "usual")
    assert sample_sizes == [10, 10]


def test_sampling_includes_every_language(spark, sample_sizes):
    fit_language_model(
        make_dataframe(
            spark, [(n, f"text {n}", f"tongue {n % 40}") for n in range(2000)]
        ),
        sample_documents=40,
    )
    assert sample_sizes == [1] * 40


def test_drops_low_confidence_documents(spark, model):
    mixed_text = (
        generate_text(1, 300, ALPHABETS["low"])
        + " "
        + generate_text(1, 300, ALPHABETS["high"])
    )
    documents = make_dataframe(
        spark, [(1, generate_text(60, 50)), (2, None), (3, "42"), (4, mixed_text)]
    )
    filtered_df = drop_unidentified(documents, model, min_score=0.8)
    assert filtered_df.dtypes == documents.dtypes and rows_of(
        filtered_df.select("doc_id")
    ) == [(1,)]


def test_empty_training_set(spark):
    documents = make_dataframe(spark, [(1, "text"), (2, "42")])
    model = fit_language_model(make_dataframe(spark, []))
    assert_same_rows(
        documents.select(predict_language(model)["lang_pred"]), [("und",)] * 2
    )
    assert rows_of(drop_unidentified(documents, model).select("doc_id")) == [(1,)]
