"""Tests for language identification on synthetic languages and held-out documents."""

import numpy as np
import pytest

from scorebook.llm import queries
from scorebook.llm.language_id import identify_language, train_language_model
from scorebook.llm.softmax import Ftrl, fit_temperature, log_softmax
from tests.llm.corpus import (
    documents,
    collect_columns,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df

LABELLED_SCHEMA = "text string, lang string"
LANGUAGE_SYLLABLES = {
    "ka": ["ka", "ki", "ko", "ta", "n"],
    "ul": ["ul", "ör", "sz", "é", "n"],
    "ру": ["ру", "да", "не", "к"],
}


def test_l1_penalty_zeroes_uninformative_feature_weights():
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 3, 600)
    examples = [
        (np.array([label, rng.integers(3, 200)]), np.ones(2)) for label in labels
    ]
    sparse_weights, dense_weights = (
        Ftrl(l1=l1).fit(examples, labels, (200, 3)) for l1 in (2, 0)
    )
    assert sparse_weights[:3].argmax(axis=1).tolist() == [0, 1, 2]
    assert not sparse_weights[3:].any() and dense_weights[3:].any(axis=1).mean() > 0.9


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(5000, 3)) * 2
    labels = [rng.choice(3, p=probs) for probs in np.exp(log_softmax(logits))]
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_predicts_known_language_unless_text_has_no_letters(spark):
    train_rows = [
        (prose(seed, 40, syllables), lang)
        for lang, syllables in LANGUAGE_SYLLABLES.items()
        for seed in range(12)
    ]
    invalid_rows = [(None, "xx"), ("123 !", "yy"), ("unlabelled", None)]
    model = train_language_model(
        with_conflicting_columns(
            make_df(spark, train_rows + train_rows[:3] + invalid_rows, LABELLED_SCHEMA)
        )
    )
    assert model.languages == tuple(LANGUAGE_SYLLABLES)

    held_out_rows = [
        (doc_id, prose(99, 15, syllables).upper())
        for doc_id, syllables in enumerate(LANGUAGE_SYLLABLES.values())
    ]
    mixed_language_row = (
        3,
        prose(1, 2000, LANGUAGE_SYLLABLES["ka"])
        + prose(1, 40_000, LANGUAGE_SYLLABLES["ul"]),
    )
    rows = [*make_edge_case_rows(), *held_out_rows, mixed_language_row]
    predictions_df = identify_language(
        with_conflicting_columns(documents(spark, rows), "score", "lang_pred"), model
    )
    actual = collect_columns(predictions_df, "doc_id", "text", "lang_pred", "score")
    assert len(actual) == len(rows)
    assert {
        doc_id: lang for doc_id, _, lang, _ in actual if doc_id in range(4)
    } == dict(enumerate([*LANGUAGE_SYLLABLES, "ul"]))
    for _, text, lang, score in actual:
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            lang in LANGUAGE_SYLLABLES and 0.33 < score <= 1
            if has_letter
            else (lang, score) == ("und", 0)
        )
    assert_rows_equal(identify_language(documents(spark, []), model))


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    model = train_language_model(make_df(spark, [], LABELLED_SCHEMA))
    assert model.predict("some text") == ("und", 0.0)


def test_held_out_predictions_are_accurate_and_calibrated(spark, small_dir):
    predictions_df = queries.language_predictions(spark, small_dir).where("held_out")
    held_out_pdf = predictions_df.join(
        queries.read_corpus(spark, small_dir), "doc_id"
    ).toPandas()
    accuracy = (held_out_pdf.lang_pred == held_out_pdf.lang).mean()
    assert (
        len(held_out_pdf) > 200
        and accuracy > 0.98
        and abs(held_out_pdf.score.mean() - accuracy) < 0.02
    )
