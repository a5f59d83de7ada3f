"""Test on synthetic data that each corpus pipeline stage removes only the content it targets."""

import pytest

import corpus_pipeline
from gleanery.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from gleanery.runtime.scratch import stage
from tests.llm.corpus import (
    assert_extra_columns_unchanged,
    make_edge_case_rows,
    generate_text,
    with_extra_columns,
)
from tests.odd_tables import write_tables
from tests.support import assert_same_rows

ITEM = generate_text("item", 20)
PASSAGE = generate_text("passage", 60)
# "zorblewit" is a made-up insult used as the toxic term.
TEXTS = {
    **{i: f"{generate_text(i, 40)}\n{generate_text(-i, 9)}" for i in range(1, 100)},
    **{i: f"{generate_text(i, 40)} zorblewit" for i in range(100, 130)},
    200: generate_text("copied", 3000),
    201: generate_text("copied", 3000),
    202: generate_text("copied", 3001),
    300: f"{generate_text(300, 90)} {PASSAGE}",
    301: f"{PASSAGE} {generate_text(301, 90)}",
    302: PASSAGE,
    400: f"{generate_text(400, 500)} {ITEM} {generate_text(401, 500)}",
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    texts = [*TEXTS.items(), *make_edge_case_rows()]
    rows = [(i, text, None, "made up", len(text or "")) for i, text in texts]
    labels = [(i, None, int(i >= 100)) for i in range(1, 130)]
    rows_by_table = {DOCUMENTS: rows, LABELS: labels, BENCHMARK: [(1, ITEM)]}
    return write_tables(tmp_path_factory.mktemp("corpus"), rows_by_table)


def test_each_stage_removes_expected_rows_and_preserves_columns(spark, data_dir):
    docs_df = with_extra_columns(
        DOCUMENTS.read(spark, data_dir), ["n_removed", "given", "score", "leaks"]
    )
    removed_ids = []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        filtered_df = stage(transform(spark, docs_df, data_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        removed_df = docs_df.select("doc_id").exceptAll(filtered_df.select("doc_id"))
        removed_ids.append(
            [row.doc_id for row in removed_df.orderBy("doc_id").collect()]
        )
        docs_df = filtered_df
    assert removed_ids == [
        [*range(100, 130)],
        [None, -7, -7, -2, -1, 201, 202],
        [302],
        [400],
    ]
    assert_extra_columns_unchanged(docs_df.collect())


def test_run_encodes_clean_text_unchanged_and_removes_repeated_passages(
    spark, data_dir
):
    rows = corpus_pipeline.run(spark, data_dir).collect()
    assert all(row.round_trip and row.n_chars == len(row.text) for row in rows)
    unchanged_rows = [(i, TEXTS[i]) for i in [*range(1, 100), 200]]
    trimmed_rows = [(i, generate_text(i, 90)) for i in (300, 301)]
    assert_same_rows(
        [row[:2] for row in rows if row.doc_id in TEXTS], unchanged_rows + trimmed_rows
    )


def test_empty_tables(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, dict.fromkeys([DOCUMENTS, LABELS, BENCHMARK], [])
    )
    assert corpus_pipeline.run(spark, input_dir).isEmpty()
