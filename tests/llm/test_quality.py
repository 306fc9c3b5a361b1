"""Test the additive model on known functions, and quality scores on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm.additive import fit_additive_model
from orderloom.llm.corpus import read_table
from orderloom.llm.quality import (
    FEATURES,
    fit_quality_model,
    quality_score,
    extract_text_features,
)
from orderloom.llm.queries import document_quality
from tests.llm.support import EDGE_CASE_ROWS, make_dataframe, generate_text
from tests.support import rows_of

LABEL_COLUMN_TYPES = {"doc_id": pa.int64(), "label": pa.int32()}


def test_learning_an_interaction_requires_a_pairwise_term():
    features = np.random.default_rng(1).random((6000, 5))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(float)

    def compute_accuracy(model) -> float:
        return np.mean((model.probabilities(features[4000:]) >= 0.5) == labels[4000:])

    pairwise_model = fit_additive_model(features[:4000], labels[:4000], pairs=1)
    assert (1, 3) in pairwise_model.tables and compute_accuracy(pairwise_model) > 0.95
    assert (
        compute_accuracy(fit_additive_model(features[:4000], labels[:4000], pairs=0))
        < 0.6
    )


def test_additive_model_recovers_feature_shape_functions():
    features = np.random.default_rng(2).random((4000, 2))
    model = fit_additive_model(
        features, (abs(features[:, 0] - 0.5) < 0.2).astype(float)
    )
    assert model.tables[0,][32] > 1 > -1 > max(model.tables[0,][[3, 60]])
    assert np.ptp(model.tables[1,]) < 1


def test_features_are_extracted_per_text():
    _, features, _ = extract_text_features(
        [b"before", b"Go go go!\nGo go go!\n#12345", b"after"]
    )
    byte_ratios = [count / 26 for count in (2, 5, 0, 2, 1, 2, 4)]
    expected = [26, 20 / 7, 6, *byte_ratios, 6 / 7, 3 / 7, 2 / 7, 4 / 5, 2 / 3, 2 / 3]
    assert dict(zip(FEATURES, features)) == pytest.approx(
        dict(zip(FEATURES, expected, strict=True))
    )


def test_classifies_held_out_documents(spark, samples):
    data_dir = str(samples / "sf0.01")
    predictions_df = (
        document_quality(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .filter("held_out")
    )
    positive_rates = dict(rows_of(predictions_df.groupBy("quality").avg("predicted")))
    assert positive_rates[0] < 0.1 and positive_rates[1] > 0.97


def test_scores_are_independent_of_partitioning_with_edge_case_rows_and_labels(spark):
    # The low-quality text is synthetic.
    rows = [
        (i, generate_text(i, 40).replace(" ", " " if i % 2 else "$$$ "))
        for i in range(60)
    ]
    label_rows = [
        *((i, i % 2) for i in range(50)),
        (None, 1),
        (3, None),
        (9001, 0),
        (9001, 1),
        (9008, 1),
    ]
    documents = make_dataframe(spark, rows + EDGE_CASE_ROWS)
    labels = make_dataframe(spark, label_rows * 2, LABEL_COLUMN_TYPES)

    def fit_and_score(training_df) -> list[tuple]:
        scores_df = documents.select(
            "doc_id",
            quality_score(fit_quality_model(training_df, labels, sample_rows=45)),
        )
        return sorted(rows_of(scores_df), key=str)

    scores = fit_and_score(documents)
    assert scores == fit_and_score(documents.repartition(5))
    assert len(scores) == len(rows + EDGE_CASE_ROWS) and all(
        0 < score < 1 for _, score in scores
    )
    assert [round(dict(scores)[doc_id]) for doc_id in range(50, 60)] == [0, 1] * 5


def test_empty_labels_and_documents(spark):
    score = quality_score(
        fit_quality_model(
            make_dataframe(spark, []), make_dataframe(spark, [], LABEL_COLUMN_TYPES)
        )
    )
    assert rows_of(make_dataframe(spark, [(1, "text"), (2, None)]).select(score)) == [
        (0.5,),
        (0.5,),
    ]
    assert rows_of(make_dataframe(spark, []).select(score)) == []
