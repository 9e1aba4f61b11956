"""Tests for the pipeline, using a synthetic corpus with one injected case per stage."""

import pytest
from pyspark.sql.functions import col, lit

import corpus_pipeline
from scorebook.llm.byte_bpe import ByteBpe
from scorebook.llm.queries import BYTE_RANKS, tokenizer_path
from tests.llm.corpus import (
    documents,
    junk,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import make_df

ITEM, PASSAGE = prose(900, 30), prose(901, 60)
BASE_DOCS = {
    doc_id: (junk if doc_id % 4 == 0 else prose)(doc_id, 120)
    for doc_id in range(300, 380)
}
INJECTED_DOCS = {
    400: BASE_DOCS[301],
    401: BASE_DOCS[302].replace("\n", "  "),
    402: f"{prose(402, 80)}\n{PASSAGE}",
    403: f"{prose(403, 80)}\n{PASSAGE}",
    404: f"{prose(404, 80)} {ITEM} {prose(405, 80)}",
}


def make_documents_with_metadata(spark, rows):
    null_col = lit(None).cast("string")
    return documents(spark, rows).withColumns(
        {"lang": null_col, "source": null_col, "n_chars": null_col.cast("long")}
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": make_documents_with_metadata(
            spark, [*BASE_DOCS.items(), *INJECTED_DOCS.items(), (500, None), (501, "")]
        ),
        "labels": make_df(
            spark,
            [(doc_id, int(doc_id % 4 > 0)) for doc_id in BASE_DOCS],
            "doc_id long, quality int",
        ),
        "benchmark": make_df(spark, [(1, ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, folder):
    decoded_col = (
        ByteBpe(spark, tokenizer_path(BYTE_RANKS)).decode(col("ids")).cast("string")
    )
    actual = dict(
        corpus_pipeline.run(spark, folder).select("doc_id", decoded_col).collect()
    )
    clean_docs = {doc_id: text for doc_id, text in BASE_DOCS.items() if doc_id % 4}
    assert actual == clean_docs | {402: INJECTED_DOCS[402], 403: f"{prose(403, 80)}\n"}


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = make_edge_case_rows()
    result_df = stage(
        spark,
        with_conflicting_columns(
            make_documents_with_metadata(spark, rows),
            "predicted",
            "n_removed",
            "leaks",
            "ids",
        ),
        folder,
    )
    if stage is not corpus_pipeline.encode_tokens:
        assert result_df.dtypes == make_documents_with_metadata(spark, []).dtypes
    expected_counts = {
        "quality_classifier": sum(bool(words(text)) for _, text in rows),
        "simhash_near_dedup": len({tuple(words(text)) for _, text in rows}),
    }
    assert len(result_df.collect()) == expected_counts.get(name, len(rows))
    assert stage(spark, make_documents_with_metadata(spark, []), folder).collect() == []
