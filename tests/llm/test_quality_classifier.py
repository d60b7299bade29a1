import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from docferry.llm import queries
from docferry.llm.frames import sample_labelled_docs
from docferry.llm.quality_classifier import (
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_regression,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_text_df,
    held_out_class_recalls,
    enumerate_texts,
    generate_text,
    read_rows,
    with_clashing_columns,
)


def make_label_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    scale = np.array([1.0, 2.0, 3.0])
    features = FourierFeatures.draw(scale, 20_000, seed=0)(points)
    squared_distances = (((points[:, None] - points[None]) / scale) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 2), abs=0.04
    )


@given(st.lists(st.integers(0, 1), min_size=1, max_size=12))
def test_isotonic_regression_matches_min_max_formula(labels):
    n = len(labels)
    expected = {
        max(
            min(np.mean(labels[low : high + 1]) for high in range(i, n))
            for low in range(i + 1)
        )
        for i in range(n)
    }
    _, levels = fit_isotonic_regression(np.ones(n), np.arange(n), np.array(labels))
    assert list(levels) == sorted(levels) and set(levels) == expected


def test_learns_nonlinear_decision_boundary(spark):
    lengths = [(5, 100, 2000)[seed % 3] + seed % 7 for seed in range(150)]
    labels = [int(50 < length < 500) for length in lengths]
    docs_df = make_text_df(
        spark,
        enumerate_texts(
            [generate_text(seed, length) for seed, length in enumerate(lengths)]
        ),
    )
    labels_df = make_label_df(spark, enumerate_texts(labels[:90]))
    model = fit_quality_model(docs_df, labels_df)
    assert [row.predicted for row in model.score(docs_df).collect()] == labels
    assert fit_quality_model(docs_df.coalesce(1), labels_df).weights == pytest.approx(
        model.weights
    )


@pytest.mark.parametrize(
    "labels, scores",
    [
        ([], {0.5}),
        ([(1, 1), (2, None), (None, 0), (3, 7)], {1.0}),
        ([(1, 0), (1, 0)], {0.0}),
    ],
)
def test_scores_are_defined_for_edge_case_rows_and_labels(spark, labels, scores):
    rows = [*enumerate_texts(EDGE_CASE_TEXTS), (1, ""), (None, "no id")]
    docs_df = with_clashing_columns(make_text_df(spark, rows), "score", "label", "fold")
    scored = (
        fit_quality_model(docs_df, make_label_df(spark, labels))
        .score(docs_df)
        .collect()
    )
    assert [(row.doc_id, row.text) for row in scored] == rows
    assert {row.score for row in scored} == scores and {
        row.label for row in scored
    } == {"mine"}


def test_handles_empty_input(spark):
    docs_df = make_text_df(spark, [])
    assert (
        fit_quality_model(docs_df, make_label_df(spark, [(1, 1)]))
        .score(docs_df)
        .collect()
        == []
    )


def test_labelled_sample_respects_size_limit(spark):
    docs_df = make_text_df(spark, enumerate_texts(["a"] * 50))
    labels_df = make_label_df(spark, enumerate_texts([1] * 50))
    assert sample_labelled_docs(docs_df, labels_df, 20).count() == 20


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1"])
def test_held_out_recall_meets_threshold(spark, datasets, tables):
    scored_df = queries.quality_scores(spark, datasets[tables])
    assert (
        min(
            held_out_class_recalls(
                scored_df, read_rows(datasets[tables], "labels"), "quality"
            )
        )
        >= 0.95
    )
