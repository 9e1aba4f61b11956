"""Tests for text statistics against a pure Python reference, and for the quality rules learned from them."""

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql.functions import struct

from scorebook.llm import queries
from scorebook.llm.decision_list import (
    Condition,
    Rule,
    first_matching_rule,
    learn_rules,
)
from scorebook.llm.quality_rules import COUNTS, apply_quality_rules, learn_quality_rules
from tests.llm.corpus import (
    assert_columns_equal,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal, make_df


def reference_quality_result(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[pos : pos + 8]) for pos in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    failed = len(tokens) < 20 or 100 * num_repeated > 30 * len(tokens)
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
        not failed,
    )


def test_counts_and_base_rules_match_reference(spark):
    nine_words = "a b c d e f g h i "
    boundary_texts = [
        prose(1, 19),
        prose(1, 20),
        nine_words * 2 + prose(1, 42),
        nine_words * 2 + prose(1, 41),
        "#a|\n \n#a|\n \n#a| ",
    ]
    rows = [*make_edge_case_rows(), *enumerate(boundary_texts)]
    result_df = apply_quality_rules(
        with_conflicting_columns(
            documents(spark, rows), "kept", "n_words", "symbol_share"
        ),
        [],
    )
    expected = [(doc_id, *reference_quality_result(text)) for doc_id, text in rows]
    assert_columns_equal(
        result_df, ("doc_id", *COUNTS, "base_failed", "kept"), expected
    )


def test_sequential_covering_recovers_rules_from_noisy_labels():
    rng = np.random.default_rng(0)
    features_pdf = pd.DataFrame(rng.random((6000, 4)), columns=list("abcd"))
    is_bad = (
        (features_pdf.a > 0.7) & (features_pdf.b <= 0.5) | (features_pdf.c > 0.9)
    ).to_numpy()
    rules = learn_rules(features_pdf, is_bad ^ (rng.random(len(features_pdf)) < 0.05))
    is_rejected = np.any(
        [
            np.all(
                [condition.test(features_pdf) for condition in rule.conditions], axis=0
            )
            for rule in rules
        ],
        axis=0,
    )
    assert len(rules) == 2 and (is_rejected == is_bad).mean() > 0.99


def test_random_or_single_class_labels_yield_no_rules():
    rng = np.random.default_rng(0)
    features_pdf = pd.DataFrame(rng.random((2000, 4)), columns=list("abcd"))
    assert [
        learn_rules(features_pdf, rng.random(len(features_pdf)) < positive_rate)
        for positive_rate in (0, 0.2, 1)
    ] == [[], [], []]


def test_reports_first_matching_rule(spark):
    high_a = Condition("a", True, 2.0)
    low_b = Condition("b", False, 1.0)
    df = make_df(spark, [(3, 1), (3, 2), (2, 1)], "a int, b int")
    reason_col = first_matching_rule(
        [Rule((high_a, low_b), 1, 0), Rule((high_a,), 1, 0)], struct("a", "b")
    )
    assert_rows_equal(
        df.select("*", reason_col),
        (3, 1, "a > 2.0 AND b <= 1.0"),
        (3, 2, "a > 2.0"),
        (2, 1, None),
    )


def test_learned_rules_generalize_to_held_out_documents(spark, small_dir):
    corpus_df = queries.read_corpus(spark, small_dir)
    labels_df = queries.read_table(spark, small_dir, "labels")
    result_df = apply_quality_rules(
        corpus_df, learn_quality_rules(corpus_df, labels_df.where("doc_id % 3 > 0"))
    )
    held_out_pdf = (
        result_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id")
        .where("n_words >= 20")
        .toPandas()
    )
    assert held_out_pdf.kept[held_out_pdf.quality == 1].mean() > 0.95
    assert (held_out_pdf.kept == (held_out_pdf.quality == 1)).mean() > max(
        0.92, held_out_pdf.quality.mean()
    )


def test_learned_rules_accept_long_and_unpunctuated_prose(spark, large_dir):
    corpus_df = queries.read_corpus(spark, large_dir)
    labels_df = queries.read_table(spark, large_dir, "labels")
    good_texts = [
        row.text
        for row in corpus_df.join(labels_df, "doc_id")
        .where("quality = 1 AND doc_id < 300")
        .collect()
    ]
    variants = [
        " ".join(words(" ".join(good_texts))),
        *[re.sub(r"[.,]", "", text).lower() for text in good_texts],
    ]
    result_df = apply_quality_rules(
        documents(spark, list(enumerate(variants))),
        learn_quality_rules(corpus_df, labels_df),
    )
    assert_rows_equal(result_df.where("rejected_by IS NOT NULL"))


def test_empty_input_returns_no_rules_or_rows(spark):
    empty_df = documents(spark, [])
    assert (
        learn_quality_rules(empty_df, make_df(spark, [], "doc_id long, quality int"))
        == []
    )
    assert_rows_equal(apply_quality_rules(empty_df, []))
