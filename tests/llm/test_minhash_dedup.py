"""Tests for MinHash document deduplication, using all-pairs comparison as the reference."""

import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from kithgraph.llm import queries, queries_sql
from kithgraph.llm.minhash import MinHash
from kithgraph.llm.minhash_dedup import near_duplicate_groups, deduplicate_documents
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_equals_sql,
    collect_and_check_rows,
    make_documents,
    distinct_rows_by_id,
    random_text,
    replace_words,
)


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force(rows, threshold_pct):
    rows = distinct_rows_by_id(rows)
    sets, roots = [shingles(text) for _, text in rows], list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= threshold_pct * len(
            sets[a] | sets[b]
        ):
            new_root, old_root = sorted((roots[a], roots[b]))
            roots = [new_root if root == old_root else root for root in roots]
    return {
        row: (len(sets[n]), rows[roots[n]][0], roots[n] == n)
        for n, row in enumerate(rows)
    }


def assert_equals_brute_force(spark, rows, **options):
    result_df = near_duplicate_groups(
        make_documents(spark, rows), MinHash(threshold=0.85), **options
    )
    result_rows = collect_and_check_rows(
        result_df, rows, "n_shingles", "component_id", "kept"
    )
    expected = brute_force(rows, 85)
    assert {
        row[:2]: (row.n_shingles, row.component_id, row.kept) for row in result_rows
    } == expected
    return {doc_id: component for (doc_id, _), (_, component, _) in expected.items()}


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_corrected_jaccard_estimate_is_unbiased(bits):
    minhash = MinHash(bits=bits)
    pairs = [
        (random_text(n, 104), replace_words(random_text(n, 104), 10, 30, 50, 70, 90))
        for n in range(200)
    ]
    left, right = (
        minhash.sketch(minhash.shingles(pa.array(texts)))[1] for texts in zip(*pairs)
    )
    similarities = [
        minhash.estimates(sketch, other[None])[0] for sketch, other in zip(left, right)
    ]
    assert np.mean(similarities) == pytest.approx(75 / 125, abs=0.015)
    assert np.mean(minhash.estimates(left[0], right[1:])) == pytest.approx(0, abs=0.015)
    # A near-binomial standard deviation shows that the hash functions are sufficiently independent.
    match_prob = 0.6 + 0.4 / 2**bits
    assert np.std(similarities) < 1.2 * np.sqrt(
        match_prob * (1 - match_prob) / minhash.minima
    ) / (1 - 2**-bits)


def test_query_matches_reference_sql(spark, medium_dir):
    result_df = queries.similar_documents(spark, medium_dir)
    assert_equals_sql(result_df, queries_sql.SIMILAR_DOCUMENTS, medium_dir, "documents")


def test_handles_edge_case_rows_threshold_boundary_and_transitive_matches(spark):
    def make_prefix(seed, num_words):
        return " ".join(random_text(seed, 104).split()[:num_words])

    chain = [
        (30 + n, replace_words(random_text(30, 104), *range(10, 10 + 10 * n, 10)))
        for n in range(6)
    ]
    rows = [
        (10, make_prefix(10, 104)),
        (11, make_prefix(10, 89)),
        (12, make_prefix(12, 104)),
        (13, make_prefix(12, 88)),
        (20, "Two\tWORDS "),
        (21, "two words"),
        (22, "two words"),
        (23, "É"),
        (24, "é"),
        (25, replace_words(LONG_TEXT, 7)),
    ]
    groups = assert_equals_brute_force(spark, EDGE_CASE_ROWS + rows + chain)
    assert [groups[n] for n in (11, 13, 21, 22, 24, 35, 2**63 - 1)] == [
        10,
        13,
        20,
        22,
        24,
        30,
        25,
    ]


def test_finds_all_matches_when_candidates_span_many_tiles(tight_spark):
    base_text = random_text(0, 150)
    similar_texts = [replace_words(base_text, 5 + n, mark=n) for n in range(60)]
    distant_texts = [
        replace_words(base_text, 10 + n, 50 + n, 90 + n, mark=-n) for n in range(30)
    ]
    # Each of these matches only one text, and random assignment is unlikely to put both in one tile.
    near_duplicates = [
        replace_words(text, 120, 135, mark=n)
        for n, text in enumerate(similar_texts[:6] + distant_texts[:6])
    ]
    rows = list(
        enumerate(
            distant_texts + near_duplicates + similar_texts + [similar_texts[9]] * 50
        )
    )
    groups = assert_equals_brute_force(tight_spark, rows, tile_bytes=50_000)
    assert len(set(groups.values())) < 35


def test_keeps_one_row_per_group(spark):
    docs_df = make_documents(spark, EDGE_CASE_ROWS)
    result_df = deduplicate_documents(docs_df)
    expected = [
        row
        for row, (_, _, is_kept) in brute_force(EDGE_CASE_ROWS, 80).items()
        if is_kept
    ]
    assert sorted((row[:2] for row in result_df.collect()), key=str) == sorted(
        expected, key=str
    )
    assert result_df.columns == docs_df.columns


def test_handles_empty_input(spark):
    assert_equals_brute_force(spark, [])
