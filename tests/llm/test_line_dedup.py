"""Tests for line, paragraph and passage deduplication, using hand-written cases and brute force."""

import re

import pytest
from pyspark.sql import functions as F

from kithgraph.llm import queries
from kithgraph.llm.corpus import read_corpus_table
from kithgraph.llm.line_dedup import (
    DedupUnits,
    remove_repeated_units,
    deduplicate_units,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_and_check_rows,
    make_documents,
    distinct_rows_by_id,
    random_text,
)

A = "first line, é, long enough"
B = "second line, long enough"
C = "a third one of some length"


def brute_force(rows):
    seen, results = set(), {}
    for doc_id, text in distinct_rows_by_id(rows):
        data = (text or "").encode()
        words = [word.span() for word in re.finditer(rb"\S+", data)]
        lines = [("line", *line.span()) for line in re.finditer(rb".+\n?", data)]
        passages = [
            ("passage", first[0], last[1]) for first, last in zip(words, words[49:])
        ]
        removal_mask = bytearray(len(data))
        for kind, start, end in lines + passages:
            normalized = b" ".join(data[start:end].split()).decode().lower()
            if (kind, normalized) in seen and normalized:
                removal_mask[start:end] = b"x" * (end - start)
            seen.add((kind, normalized))
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        spans = [run.span() for run in re.finditer(b"x+", removal_mask)]
        results[doc_id, text] = (
            doc_id,
            text and remaining.decode(),
            spans,
            len(data) - len(remaining),
        )
    return sorted((results[row] for row in rows), key=str)


def collect_outcomes(result_rows):
    rows = (
        (r.doc_id, r.text, list(map(tuple, r.removed_spans)), r.n_removed)
        for r in result_rows
    )
    return sorted(rows, key=str)


def texts_by_id(df):
    return dict(df.select("doc_id", "text").collect())


def test_query_matches_brute_force(spark, medium_dir):
    rows = (
        read_corpus_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert collect_outcomes(
        queries.repeated_lines(spark, medium_dir).collect()
    ) == brute_force(rows)


def test_removes_later_occurrences_and_reports_byte_offsets(spark):
    rows = [(2, f"ok\n  {A.upper()}\r\n{C}\n{C}"), (1, f"{A}\nok\n{B}")]
    result_df = remove_repeated_units(
        make_documents(spark, rows), DedupUnits(min_chars=20)
    )
    first, second = result_df.orderBy("doc_id").collect()
    assert (first.text, first.removed_spans, first.n_removed) == (rows[1][1], [], 0)
    assert second.text == f"ok\n{C}\n"
    assert (second.removed_spans, second.n_removed) == ([(3, 34), (61, 87)], 57)


def test_paragraph_dedup_ignores_line_breaks_and_respects_rank(spark):
    rows = [(1, f"{A}\n{B}\n\n\n{C}"), (2, f"{A}\n\n{A} {B}"), (3, f"{C}\n\n")]
    docs_df = make_documents(spark, rows)
    units = DedupUnits("paragraph", 20, passage_words=None)
    result_df = deduplicate_units(docs_df, units, rank=F.when(F.col("doc_id") == 2, 0))
    assert texts_by_id(result_df) == {1: C, 2: rows[1][1]}
    assert result_df.columns == docs_df.columns


def test_keeps_one_copy_of_line_shared_by_all_documents(spark):
    rows = [(n, f"{random_text(-1, 20)}\n{random_text(n, 8)}") for n in range(300)]
    actual = texts_by_id(remove_repeated_units(make_documents(spark, rows)))
    assert actual == {n: random_text(n, 8) if n else text for n, text in rows}


def test_removes_short_duplicate_lines_and_keeps_blank_lines(spark):
    # Synthetic footers.
    first_text = f"{A}\n\nAll rights reserved.\né"
    rows = [
        (1, first_text),
        (2, f"É\n{B}\n \n\nall rights  reserved.\n \n"),
        (3, "ALL RIGHTS RESERVED."),
    ]
    assert texts_by_id(deduplicate_units(make_documents(spark, rows))) == {
        1: first_text,
        2: f"{B}\n \n\n \n",
    }


def test_removes_same_span_from_every_duplicate_row(spark):
    line = f"{random_text(-1, 20)}\n"
    rows = [(1, line), *[(2, f"{line}own words")] * 500]
    result_df = remove_repeated_units(make_documents(spark, rows)).filter("doc_id = 2")
    assert (
        result_df.select("text", "n_removed").collect()
        == [("own words", len(line.encode()))] * 500
    )


def test_handles_edge_case_rows_and_passages_within_lines(spark):
    words = random_text(10, 80).split()
    rows = [
        *EDGE_CASE_ROWS,
        (10, " ".join(words)),
        (11, " ".join(["é", *words[:49], "end"])),
        (
            12,
            " ".join(["é", *words[20:45]])
            + "\n"
            + "  ".join([*words[45:70], "end"]).upper(),
        ),
        (13, "again " * 300),
    ]
    result_df = remove_repeated_units(make_documents(spark, rows))
    result_rows = collect_and_check_rows(result_df, rows, "removed_spans", "n_removed")
    assert collect_outcomes(result_rows) == brute_force(rows)
    assert {(11, rows[-3][1]), (12, "é   END")} <= {row[:2] for row in result_rows}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]], ids=len)
def test_handles_input_without_text(spark, rows):
    assert texts_by_id(remove_repeated_units(make_documents(spark, rows))) == dict(rows)


def test_rejects_unknown_unit_kind():
    with pytest.raises(ValueError, match="kind"):
        DedupUnits("page")
