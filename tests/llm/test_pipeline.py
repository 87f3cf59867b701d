"""Integration tests for the five-stage corpus pipeline, using injected defects and edge case rows."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from kithgraph.llm.corpus import resolve_tokenizer_path
from kithgraph.llm.queries import PIECE_MODEL_FILE
from tests.llm.support import EDGE_CASE_ROWS, make_documents, random_text, replace_words

CLEAN = {n: f"{random_text(n)}\n{random_text(n + 500)}" for n in range(100, 140)}
# Deliberately corrupted synthetic text.
JUNK = {n: random_text(n).upper().replace(" ", "#$! ") for n in range(200, 220)}
PASSAGE = random_text(300, 55)
ITEM = random_text(301, 30)
PLANTED_DOCS = {
    300: CLEAN[100],
    301: replace_words(CLEAN[101], 20),
    302: f"{random_text(302)}\n{PASSAGE}",
    303: f"{PASSAGE}\n{random_text(303)}",
    304: f"{random_text(304)} {replace_words(ITEM, 9, 19)} {random_text(305)}",
    305: PASSAGE,
    306: f"{random_text(306)} {PASSAGE} {random_text(307)}",
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN | JUNK | PLANTED_DOCS
    tables = {
        "documents": [
            {"doc_id": n, "text": t, "n_chars": len(t)} for n, t in texts.items()
        ],
        "labels": [{"doc_id": n, "quality": int(n in CLEAN)} for n in CLEAN | JUNK],
        "benchmark": [{"item_id": 0, "text": ITEM}],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), output_dir / f"{name}.parquet")
    return str(output_dir)


def test_removes_injected_defects_and_keeps_clean_documents(spark, data_dir):
    reference = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(PIECE_MODEL_FILE)
    )
    texts = CLEAN | {
        302: PLANTED_DOCS[302],
        303: random_text(303),
        306: f"{random_text(306)}  {random_text(307)}",
    }
    expected = [
        (n, t, len(t), ids := reference.encode(t), len(ids), True)
        for n, t in texts.items()
    ]
    assert sorted(corpus_pipeline.run(spark, data_dir).collect()) == expected


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_every_stage_handles_edge_case_rows_and_preserves_columns(
    spark, data_dir, pool, rows
):
    docs_df = make_documents(spark, rows)

    def run_stage(stage):
        result_df = stage(spark, docs_df, data_dir)
        return result_df.columns, [row[:2] for row in result_df.collect()]

    outputs = list(pool.map(run_stage, dict(corpus_pipeline.STAGES).values()))
    assert [columns for columns, _ in outputs[:-1]] == [docs_df.columns] * 4
    assert all(
        ((6, random_text(66)) in result_rows) == bool(rows)
        for _, result_rows in outputs
    )
    assert [len(result_rows) for _, result_rows in outputs[1:]] == (
        [11, 12, 14, 14] if rows else [0] * 4
    )
