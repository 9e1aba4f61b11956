"""Tests for retrieval against exhaustive scoring, and for contamination by synthetic benchmark items."""

import math
from collections import Counter

import numpy as np
import pytest

from scorebook.llm import queries
from scorebook.llm.block_max import BlockMaxIndex
from scorebook.llm.decontamination import (
    flag_contamination,
    terms_of,
    build_item_postings,
)
from tests.llm.corpus import (
    documents,
    collect_columns,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import assert_rows_equal, make_df

ITEMS_SCHEMA = "item_id long, text string, answer string"


@pytest.mark.parametrize("block_entries", [1, 8, 64])
@pytest.mark.parametrize("threshold", [0.1, 0.4, 0.7])
def test_block_max_pruning_matches_exhaustive_scoring(block_entries, threshold):
    rng = np.random.default_rng(0)
    term_probs = 1 / np.arange(1, 121) ** 0.7
    impacts = rng.random((120, 150)) * (rng.random((120, 150)) < term_probs[:, None])
    impacts /= impacts.sum(axis=0)
    query_term_mask = rng.random((400, 120)) < 2 * term_probs
    index = BlockMaxIndex(*np.nonzero(impacts), impacts[impacts > 0], block_entries)
    hits = sorted(index.search(*np.nonzero(query_term_mask), threshold))
    scores = query_term_mask @ impacts
    assert [hit[:2] for hit in hits] == list(zip(*np.nonzero(scores >= threshold)))
    assert [hit[2] for hit in hits] == pytest.approx(
        scores[scores >= threshold].tolist()
    )


def test_impacts_are_normalized_bm25_weights(spark):
    texts = ["a a b", "A, c d e f", "b c"]
    postings_df = build_item_postings(
        make_df(spark, list(enumerate(texts)), ITEMS_SCHEMA), "text", None
    )
    doc_freqs = Counter(term for text in texts for term in set(terms_of(text)))
    for item in postings_df.collect():
        terms = terms_of(texts[item.item_id])
        length_norm = 1.2 * (0.25 + 0.75 * len(terms) / (10 / 3))
        weights = {
            term: math.log(1 + (3 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
            * tf
            / (tf + length_norm)
            for term, tf in Counter(terms).items()
        }
        expected = {
            term: weight / sum(weights.values()) for term, weight in weights.items()
        }
        assert {
            posting.term: posting.impact for posting in item.postings
        } == pytest.approx(expected)


@pytest.mark.parametrize("index_words", [1_000_000, 150])
def test_flags_contamination_without_false_positives(spark, index_words):
    question = prose(20, 30)
    answer = prose(21, 4)
    essay = prose(22, 300)
    items = [
        (1, question, answer),
        (1, question, answer),
        (2, essay, None),
        (3, None, None),
        (None, "one", ""),
    ]
    edited_words = words(question)
    edited_words[10] = edited_words[20] = edited_words[29] = "changed"
    cases = {
        11: (f"{prose(30, 50)} {question} {answer} {prose(31, 50)}", [(1, 1.0, 1.0)]),
        12: (question.upper().replace(" ", "!! "), [(1, 1.0, 0.0)]),
        13: (" ".join([*edited_words, "Answer:", answer]), [(1, 0.9, 1.0)]),
        14: (
            f"{prose(32, 30_000)} {essay} {question}",
            [(1, 1.0, 0.0), (2, 1.0, None)],
        ),
        15: (" ".join(sorted(words(question))), []),
        16: (f"{prose(33, 40)} {answer}", []),
    }
    rows = [
        *make_edge_case_rows(),
        *[(doc_id, text) for doc_id, (text, _) in cases.items()],
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "leaks", "contaminated")
    flagged_df = flag_contamination(
        docs_df,
        make_df(spark, items, ITEMS_SCHEMA),
        "text",
        "answer",
        index_words=index_words,
    )
    actual = collect_columns(flagged_df, "doc_id", "contaminated", "leaks")
    assert len(actual) == len(rows)
    for doc_id, contaminated, leaks in actual:
        expected = cases[doc_id][1] if doc_id in cases else []
        assert (
            contaminated,
            [(item_id, *overlaps) for item_id, _, *overlaps in leaks],
        ) == (bool(expected), expected)


def test_empty_inputs_flag_no_documents(spark):
    flagged_df = flag_contamination(
        documents(spark, [(1, "some text")]), make_df(spark, [], ITEMS_SCHEMA)
    )
    assert_rows_equal(flagged_df.select("contaminated"), (False,))
    assert_rows_equal(
        flag_contamination(
            documents(spark, []), make_df(spark, [(1, prose(1, 20))], ITEMS_SCHEMA)
        )
    )


def test_query_flags_only_documents_containing_benchmark_items(spark, small_dir):
    items = [
        " ".join(terms_of(row.text))
        for row in queries.read_table(spark, small_dir, "benchmark").collect()
    ]
    corpus = {
        row.doc_id: " ".join(terms_of(row.text))
        for row in queries.read_corpus(spark, small_dir).collect()
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in corpus.items()
    ]
    assert any(contaminated for _, contaminated in expected)
    assert_rows_equal(
        queries.benchmark_leaks(spark, small_dir).select("doc_id", "contaminated"),
        *expected,
    )
