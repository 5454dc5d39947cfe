"""Tests for the compression-based quality classifier on held-out texts. The low-quality texts are synthetic."""

import numpy as np
import pytest

from scorebook.llm.learning import LogisticCalibration, sample_labelled_examples
from scorebook.llm.quality import drop_poor_documents, fit_quality, score_quality
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support.frames import df_from_tuples

LABEL_SCHEMA = "doc_id bigint, quality int"


def text(seed, is_high_quality, words=150):
    clean_text = generate_text(seed, words, vocabulary=800)
    return clean_text if is_high_quality else clean_text.upper().replace(" ", "!! ")


@pytest.fixture(scope="module")
def model(spark):
    rows = [(seed, text(seed, seed % 4 > 0)) for seed in range(600)]
    return fit_quality(
        documents(spark, rows),
        df_from_tuples(spark, LABEL_SCHEMA, [(n, int(n % 4 > 0)) for n, _ in rows]),
    )


def test_classifies_held_out_texts_of_any_length(spark, model):
    rows = [
        (seed, text(seed, seed % 2, words=[30, 300, 30_000][seed % 3]))
        for seed in range(1000, 1060)
    ]
    filtered_df = drop_poor_documents(
        with_conflicting_columns(documents(spark, rows)), model
    )
    assert filtered_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(1001, 1060, 2)
    )


def test_low_quality_text_with_high_quality_prefix_scores_low(spark, model):
    (row,) = score_quality(
        documents(spark, [(1, f"{text(1, True, 2000)} {text(2, False, 30_000)}")]),
        model,
    ).collect()
    assert row.score < 0.1


def test_learns_word_repetition_not_captured_by_either_dictionary(spark):
    rows = [
        (
            seed,
            text(seed, True) if seed % 3 else f"{generate_text(seed, 1, 800)} " * 300,
        )
        for seed in range(450)
    ]
    labels_df = df_from_tuples(
        spark, LABEL_SCHEMA, [(seed, int(seed % 3 > 0)) for seed in range(300)]
    )
    scores = score_quality(
        documents(spark, rows[300:]), fit_quality(documents(spark, rows), labels_df)
    ).collect()
    assert all((row.score > 0.5) == (row.doc_id % 3 > 0) for row in scores)


def test_scores_edge_case_rows(spark, model):
    scores = score_quality(
        with_conflicting_columns(documents(spark, make_edge_case_rows(0))), model
    ).collect()
    assert len(scores) == len(make_edge_case_rows(0)) and all(
        0 <= row.score <= 1 for row in scores
    )
    assert [row.saving for row in scores if row.doc_id in (0, 1)] == [0, 0]


@pytest.mark.parametrize(
    "labels", [[], [(0, 1), (1, 0), (2, None), (4, 1), (6, 1), (50, 0), (50, 1)]]
)
def test_fitting_on_few_or_no_examples(spark, labels):
    docs_df = documents(spark, make_edge_case_rows(0))
    model = fit_quality(docs_df, df_from_tuples(spark, LABEL_SCHEMA, labels))
    assert all(
        0 <= row.score <= 1 if labels else row.score == 0.5
        for row in score_quality(docs_df, model).collect()
    )
    assert score_quality(documents(spark, []), model).collect() == []


def test_sample_size_is_capped(spark):
    docs_df = documents(spark, [(doc_id, f"text {doc_id}") for doc_id in range(500)])
    assert (
        sample_labelled_examples(
            docs_df, docs_df.selectExpr("doc_id", "1 AS quality"), "quality", 50
        ).count()
        == 50
    )


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(1)
    feature = rng.normal(size=50_000)
    labels = rng.random(len(feature)) < LogisticCalibration((-1.0, 2.0)).probabilities(
        [feature]
    )
    assert LogisticCalibration((5.0, -5.0)).refitted(
        [feature], labels, 0.1
    ).coefficients == pytest.approx((-1, 2), abs=0.06)
