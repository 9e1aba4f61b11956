"""Tests for the linear-chain CRF against brute-force enumeration, and for the quality scores derived from it."""

from itertools import pairwise, product

import numpy as np
import pytest

from scorebook.llm import queries
from scorebook.llm.chain_crf import ChainCrf, fit_chain_crf
from scorebook.llm.line_quality import score_quality, train_line_model
from tests.llm.corpus import (
    documents,
    junk,
    collect_columns,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal, make_df

LABELS_SCHEMA = "doc_id long, quality int"
FEATURES = np.random.default_rng(0).normal(size=(9, 3))
OFFSETS = np.array([0, 0, 5, 6, 6, 9])
IS_GOOD = np.array([1, 1, 0, 0, 1, 0, 1, 1, 1], bool)


def test_marginals_and_likelihood_match_brute_force():
    model = ChainCrf(np.array([0.5, -2.0, 1.0]), 1.3)
    marginals, loss = [], 0.0
    for start, stop in pairwise(np.unique(OFFSETS)):
        labellings = np.array(list(product([0, 1], repeat=stop - start)))
        scores = labellings @ FEATURES[start:stop] @ model.weights + model.coupling * (
            np.diff(labellings) == 0
        ).sum(1)
        probs = np.exp(scores) / np.exp(scores).sum()
        marginals.extend(probs @ labellings)
        loss -= np.log(probs[(labellings == IS_GOOD[start:stop]).all(axis=1)].item())
    assert model.marginals(FEATURES, OFFSETS) == pytest.approx(marginals)
    assert model.loss(FEATURES, OFFSETS, IS_GOOD)[0] == pytest.approx(loss)


def test_gradient_matches_finite_differences_and_fit_converges():
    def compute_loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        return ChainCrf(params[:-1], params[-1]).loss(FEATURES, OFFSETS, IS_GOOD)

    model = fit_chain_crf(FEATURES, OFFSETS, IS_GOOD, penalty=1.0)
    params = np.append(model.weights, model.coupling)
    numerical_grad = [
        (
            compute_loss_and_grad(params + step)[0]
            - compute_loss_and_grad(params - step)[0]
        )
        / 2e-5
        for step in 1e-5 * np.eye(4)
    ]
    assert compute_loss_and_grad(params)[1] == pytest.approx(numerical_grad, abs=1e-6)
    assert compute_loss_and_grad(params)[1] == pytest.approx(-params, abs=0.02)


def test_document_score_is_length_weighted_mean_of_line_scores(spark):
    train_df = documents(
        spark,
        [
            (doc_id, (junk if doc_id % 4 == 0 else prose)(doc_id, 120))
            for doc_id in range(200)
        ],
    )
    noisy_labels_df = make_df(
        spark,
        [
            (doc_id, int((doc_id % 4 > 0) != (doc_id % 23 == 0)))
            for doc_id in range(200)
        ],
        LABELS_SCHEMA,
    )
    model = train_line_model(
        with_conflicting_columns(train_df, "good", "share"), noisy_labels_df
    )

    good_text = prose(500, 200)
    bad_text = junk(501, 200)
    rows = [
        *make_edge_case_rows(),
        (1, good_text),
        (2, bad_text),
        (3, f"{good_text}\n \n{bad_text}"),
        (4, f"{good_text}\n{junk(502, 40_000)}"),
    ]
    scored_df = score_quality(
        with_conflicting_columns(documents(spark, rows), "score", "predicted"), model
    )
    actual = collect_columns(
        scored_df, "doc_id", "text", "line_scores", "score", "predicted"
    )
    assert len(actual) == len(rows)
    for _, text, line_scores, score, predicted in actual:
        lengths = [len(line) for line in (text or "").split("\n") if words(line)]
        assert score == pytest.approx(
            np.average(line_scores, weights=lengths) if lengths else 0
        )
        assert 0 <= score <= 1 and predicted == (score >= 0.3)

    results_by_id = {
        doc_id: (line_scores, predicted)
        for doc_id, _, line_scores, _, predicted in actual
    }
    assert [results_by_id[doc_id][1] for doc_id in (1, 2, 4)] == [1, 0, 0]
    expected_labels = [True] * len(good_text.splitlines()) + [False] * len(
        bad_text.splitlines()
    )
    assert np.mean((np.array(results_by_id[3][0]) > 0.5) == expected_labels) >= 0.9
    assert_rows_equal(score_quality(documents(spark, []), model))


def test_score_defaults_to_half_without_labels(spark):
    docs_df = documents(spark, [(1, "some text")])
    assert_rows_equal(
        score_quality(
            docs_df, train_line_model(docs_df, make_df(spark, [], LABELS_SCHEMA))
        ).select("score"),
        (0.5,),
    )


def test_held_out_accuracy_exceeds_baseline(spark, large_dir):
    scored_df = queries.quality_scores(spark, large_dir).where("held_out")
    held_out_pdf = scored_df.join(
        queries.read_table(spark, large_dir, "labels"), "doc_id"
    ).toPandas()
    assert (held_out_pdf.predicted == held_out_pdf.quality).mean() > max(
        0.93, held_out_pdf.quality.mean()
    )
