"""Tests for benchmark decontamination, using the full edit distance table as the reference."""

import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kithgraph.llm import decontamination, queries
from kithgraph.llm.corpus import read_corpus_table
from kithgraph.llm.decontamination import (
    distances,
    find_contamination,
    drop_contaminated,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_and_check_rows,
    make_documents,
    physical_plan,
    random_text,
    replace_words,
)

ITEM_SCHEMA = "item_id long, text string"
SYMBOLS = st.lists(st.integers(0, 3), min_size=1, max_size=150)


def edit_distance_table(pattern, text):
    column = list(range(len(pattern) + 1))
    for symbol in text:
        prev_column, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            substitution_cost = prev_column[row] + (pattern_symbol != symbol)
            column.append(
                min(substitution_cost, prev_column[row + 1] + 1, column[-1] + 1)
            )
        yield column[-1]


@settings(deadline=None, derandomize=True)
@given(SYMBOLS, SYMBOLS)
def test_bit_vector_distances_match_edit_distance_table(pattern, text):
    assert list(distances(pattern, text)) == list(edit_distance_table(pattern, text))


@pytest.mark.parametrize("shard_bytes", [1 << 20, 250])
def test_finds_all_matches_with_tiny_vocabulary(spark, shard_bytes):
    rng = random.Random(0)
    items = [rng.choices("abc", k=rng.randint(8, 22)) for _ in range(20)]
    texts = [rng.choices("abc", k=rng.randint(1, 60)) for _ in range(80)]
    docs_df = make_documents(spark, list(enumerate(map(" ".join, texts))))
    benchmark_df = spark.createDataFrame(
        list(enumerate(map(" ".join, items))), ITEM_SCHEMA
    )
    result_rows = find_contamination(
        docs_df, benchmark_df, shard_bytes=shard_bytes
    ).collect()
    assert 20 < sum(row.contaminated for row in result_rows) < 80
    for row in result_rows:
        tables = [list(edit_distance_table(item, texts[row.doc_id])) for item in items]
        best_matches = [
            (n, min(table), table.index(min(table)) + 1)
            for n, table in enumerate(tables)
        ]
        assert row.matches == [
            match for match in best_matches if match[1] <= len(items[match[0]]) // 5
        ]


def find_matches(items, texts):
    table = pa.table({"item_id": range(len(items)), "text": items})
    results = decontamination.PieceIndex(table, 0.2, 8).search(pa.array(texts))
    return [
        [tuple(match.values()) for match in matches] for matches in results.to_pylist()
    ]


@pytest.mark.parametrize("block", [1, 7, 1 << 16])
def test_matches_are_independent_of_block_size(monkeypatch, block):
    monkeypatch.setattr(decontamination, "HITS_PER_BLOCK", block)
    monkeypatch.setattr(decontamination, "WORDS_PER_BLOCK", 10 * block)
    rng = random.Random(1)
    items = [rng.choices("abcd", k=rng.randint(8, 25)) for _ in range(15)]
    texts = [
        [
            token
            for word in 2 * item
            for token in rng.choice([*[word] * 12, "", "z", f"{word}z"])
        ]
        for item in items * 3
    ]
    results = find_matches(
        *([" ".join(words) for words in dataset] for dataset in (items, texts))
    )
    assert 20 < sum(map(bool, results)) < len(texts)
    for text, matches in zip(texts, results):
        tables = [list(edit_distance_table(item, text)) for item in items]
        best_matches = [
            (n, min(table), table.index(min(table)) + 1)
            for n, table in enumerate(tables)
        ]
        assert matches == [
            match for match in best_matches if match[1] <= len(items[match[0]]) // 5
        ]


def test_phrase_shared_by_all_items_triggers_no_comparisons(monkeypatch):
    compared_patterns = []

    def spy_distances(pattern, text):
        compared_patterns.append(pattern)
        return distances(pattern, text)

    monkeypatch.setattr(decontamination, "distances", spy_distances)
    # Synthetic questions, all generated from one template.
    items = [
        f"Which of the following is true? {random_text(n, 24)}" for n in range(500)
    ]
    texts = [
        f"{random_text(n)} which of the following is true {random_text(n + 1)}"
        for n in range(500, 700)
    ]
    assert find_matches(items, [*texts, items[3]]) == [*[[]] * 200, [(3, 0, 30)]]
    assert len(compared_patterns) <= 3


def test_short_items_require_exact_match_and_trivial_items_are_ignored():
    # Synthetic questions; the second is short enough to occur by chance.
    items = ["Which river flows through northern Kalomi?", "Why not?"]
    texts = [
        "Quiz: WHICH river flows through northern Kalomi",
        replace_words(items[0], 2),
        "Why not?",
    ]
    assert find_matches(items, texts) == [[(0, 0, 7)], [], []]


def test_item_without_spaces_matches_as_substring_and_with_edits():
    # Synthetic question.
    item = "小明有三个苹果又买了五个，他现在一共有多少个苹果"
    texts = [
        f"请问{item}呢",
        item.replace("三", "四"),
        item[:12],
        "ありがとうございます",
    ]
    assert find_matches([item, texts[-1]], texts) == [
        [(0, 0, 25)],
        [(0, 1, 23)],
        [],
        [],
    ]


def test_drops_matches_within_edit_budget_ignoring_case_and_punctuation(spark):
    item = random_text(40, 19) + " straße"
    rows = [
        (1, f"{random_text(1)} ({item.upper().replace(' ', ',-')}) {random_text(2)}"),
        (2, replace_words(item, 2, 6, 10, 14)),
        (3, replace_words(item, 2, 6, 10, 14, 15)),
        (4, " ".join(item.split()[:10])),
        (5, " ".join(item.split()[10:])),
    ]
    clean_df = drop_contaminated(
        make_documents(spark, rows), spark.createDataFrame([(9, item)], ITEM_SCHEMA)
    )
    assert sorted(row.doc_id for row in clean_df.collect()) == [3, 4, 5]
    assert "Exchange" not in physical_plan(clean_df)


def test_query_flags_exactly_the_documents_containing_an_item(spark, medium_dir):
    def read_normalized_texts(table_name):
        rows = read_corpus_table(spark, medium_dir, table_name).collect()
        return {
            row[0]: " ".join(re.findall(r"\w+", row.text.casefold())) for row in rows
        }

    texts = read_normalized_texts("documents")
    items = read_normalized_texts("benchmark")
    result_rows = queries.benchmark_leaks(spark, medium_dir).collect()
    assert sum(row.contaminated for row in result_rows) > 10
    for row in result_rows:
        expected_ids = [
            item_id for item_id, item in items.items() if item in texts[row.doc_id]
        ]
        assert [match.item_id for match in row.matches] == expected_ids


def test_handles_edge_case_rows(spark):
    items = [
        (1, None),
        (2, ""),
        (3, "ß"),
        (None, random_text(5)),
        *[(4, random_text(1699, 50))] * 2,
    ]
    benchmark_df = spark.createDataFrame(items, ITEM_SCHEMA)
    result_df = find_contamination(make_documents(spark, EDGE_CASE_ROWS), benchmark_df)
    expected = {
        random_text(5): [(None, 0, 60)],
        EDGE_CASE_ROWS[-1][1]: [(4, 0, 35_000)],
    }
    for row in collect_and_check_rows(
        result_df, EDGE_CASE_ROWS, "matches", "contaminated"
    ):
        assert (row.matches, row.contaminated) == (
            expected.get(row.text, []),
            row.text in expected,
        )
    assert find_contamination(make_documents(spark, []), benchmark_df).collect() == []


@pytest.mark.parametrize("items", [[], [(1, None), (2, "too short")]], ids=len)
def test_benchmark_without_usable_items_flags_nothing(spark, items):
    clean_df = drop_contaminated(
        make_documents(spark, EDGE_CASE_ROWS), spark.createDataFrame(items, ITEM_SCHEMA)
    )
    assert clean_df.count() == len(EDGE_CASE_ROWS)
