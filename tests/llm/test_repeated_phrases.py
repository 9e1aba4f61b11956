"""Tests for phrase-level deduplication against a brute-force n-gram reference."""

import random

from scorebook import plain_sql
from scorebook.llm import queries, repeated_phrases
from scorebook.llm.common import parcels
from scorebook.llm.repeated_phrases import remove_repeated_phrases
from tests.llm.corpus import (
    Row,
    assert_columns_equal,
    documents,
    collect_columns,
    make_edge_case_rows,
    prose,
    find_marked_spans,
    with_conflicting_columns,
    words,
)
from tests.support import ShuffleLossInjector, assert_equals_sql, assert_rows_equal

COLUMNS = ("doc_id", "n_words", "n_removed", "removed_spans")


def reference_remove_repeated_phrases(rows: list[Row], width: int) -> list[tuple]:
    def get_ngrams(doc_id: int | None, tokens: list[str]) -> list[tuple]:
        return (
            []
            if doc_id is None
            else [
                tuple(tokens[pos : pos + width])
                for pos in range(len(tokens) - width + 1)
            ]
        )

    min_id_by_ngram: dict[tuple, int] = {}
    for doc_id, text in rows:
        for ngram in get_ngrams(doc_id, words(text)):
            min_id_by_ngram[ngram] = min(doc_id, min_id_by_ngram.get(ngram, doc_id))
    results = []
    for doc_id, text in rows:
        removed_mask = [False] * len(words(text))
        for pos, ngram in enumerate(get_ngrams(doc_id, words(text))):
            if min_id_by_ngram[ngram] < doc_id:
                removed_mask[pos : pos + width] = [True] * width
        results.append(
            (
                doc_id,
                len(removed_mask),
                sum(removed_mask),
                find_marked_spans(removed_mask),
            )
        )
    return results


def test_deduplication_matches_reference_on_edge_cases(spark):
    long_word_text = f"{'y' * 300_000} {prose(6, 20)} nul\x00 𝒳"
    rows = [
        *make_edge_case_rows(),
        (2**62 + 1, prose(5, 40_000)),
        (1, long_word_text),
        (2, long_word_text),
        (3, f"z{long_word_text}"),
    ]
    deduped_df = remove_repeated_phrases(
        with_conflicting_columns(documents(spark, rows), "n_words", "kept_text")
    )
    assert_columns_equal(
        deduped_df, COLUMNS, reference_remove_repeated_phrases(rows, 13)
    )


def test_finds_overlapping_duplicates_across_shards_despite_shuffle_loss(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(parcels, "MAX_PARCELS", 3)
    monkeypatch.setattr(repeated_phrases, "_TEXT_BYTES_PER_SHARD", 4000)
    rng = random.Random(0)
    rows = [
        (rng.randrange(200), " ".join(rng.choices("abcde", k=rng.randrange(40))))
        for _ in range(200)
    ]
    rows += [
        (doc_id, f"{prose(doc_id, 3)} {prose(0, 30)}") for doc_id in range(1000, 1100)
    ]
    docs_df = with_conflicting_columns(documents(spark, rows).repartition(5, "text"))
    with ShuffleLossInjector(spark):
        deduped_df = remove_repeated_phrases(docs_df, 5, automaton_words=100)
    assert_columns_equal(
        deduped_df, COLUMNS, reference_remove_repeated_phrases(rows, 5)
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "a b c d"), (2, " x\n\na  b\tc \ny\tz b c d"), (3, "a b C d\n")]
    deduped_df = remove_repeated_phrases(
        with_conflicting_columns(documents(spark, rows)), window_words=3
    )
    assert sorted(collect_columns(deduped_df, "doc_id", "kept_text")) == [
        (1, "a b c d"),
        (2, " x\n\ny\tz "),
        (3, "a b C d\n"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(remove_repeated_phrases(documents(spark, [])))


def test_query_matches_reference_sql(spark, small_dir):
    statement = plain_sql.statement("repeated_phrase_digests")
    reference_sql = (
        f"WITH documents AS (FROM '{small_dir}/documents.parquet') FROM ({statement})"
    )
    assert_equals_sql(
        queries.repeated_phrase_digests(spark, small_dir), small_dir, reference_sql
    )
