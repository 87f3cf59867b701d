"""Tests for suffix sorting and substring deduplication against a brute-force reference."""

import hashlib
import random
import re

import numpy as np
import pytest

from kithgraph.llm import queries, suffix_dedup, suffix_sort
from kithgraph.llm.corpus import read_corpus_table
from kithgraph.llm.suffix_dedup import remove_repeated_strings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_and_check_rows,
    make_documents,
    distinct_rows_by_id,
    random_text,
)


def brute_force(rows, window):
    seen, results = set(), {}
    for doc_id, text in distinct_rows_by_id(rows):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (substring := data[start : start + window]) in seen:
                duplicate_mask[start : start + window] = b"x" * window
            seen.add(substring)
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        results[doc_id, text] = kept_bytes, spans, len(data) - len(kept_bytes)
    return results


def assert_equals_brute_force(spark, rows, window):
    result_df = remove_repeated_strings(make_documents(spark, rows), window)
    expected = brute_force(rows, window)
    for row in collect_and_check_rows(
        result_df, rows, "kept", "removed_spans", "n_removed"
    ):
        assert (row.kept, row.removed_spans, row.n_removed) == expected[
            row.doc_id, row.text
        ]


@pytest.mark.parametrize("prime", [suffix_sort.PRIME, 101], ids=["sound", "colliding"])
def test_suffix_sort_handles_hash_collisions(prime):
    rng = np.random.default_rng(3)
    data = rng.choice(np.array([0, 255], np.uint8), 400, p=[0.8, 0.2])
    starts = rng.permutation(400)
    groups = np.sort(rng.integers(0, 4, 400))
    sizes = np.minimum(rng.integers(0, 30, 400), 400 - starts)
    order, lcp_lengths = suffix_sort.sort_suffixes(data, starts, sizes, groups, prime)
    suffixes = list(
        zip(
            groups,
            (data[start : start + n].tobytes() for start, n in zip(starts, sizes)),
        )
    )
    assert [suffixes[index] for index in order] == (expected := sorted(suffixes))
    for lcp, (group, suffix), (prev_group, prev_suffix) in zip(
        lcp_lengths[1:], expected[1:], expected
    ):
        expected_lcp = max(
            n for n in range(len(prev_suffix) + 1) if suffix[:n] == prev_suffix[:n]
        )
        assert lcp == (expected_lcp if group == prev_group else 0)


def test_query_matches_brute_force(spark, medium_dir):
    rows = (
        read_corpus_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            len(kept_bytes) + n_removed,
            n_removed,
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, _), (kept_bytes, spans, n_removed) in brute_force(
            rows, 100
        ).items()
    ]
    assert sorted(queries.repeated_strings(spark, medium_dir).collect()) == expected


def test_edge_case_rows_periodic_texts_and_window_boundary(spark):
    passage = random_text(20).encode("ascii", "ignore").decode()
    rows = [
        (10, "a" * 40_000),
        (11, "abc" * 200),
        (12, passage),
        (13, f"<{passage[:99]}>"),
        (14, f"[{passage[100:200]}]"),
        (15, passage[200:300] + passage[:100]),
        (16, "q" * 60),
        (17, "q" * 60),
    ]
    assert_equals_brute_force(spark, EDGE_CASE_ROWS + rows, 100)


@pytest.mark.parametrize("window", [1, 12, 100])
def test_anchors_in_many_contexts_are_split(tight_spark, window):
    rng = random.Random(window)
    noise = [
        "".join(rng.choices("ab", [5, 1], k=rng.randrange(150))) for _ in range(160)
    ]
    rows = [(n, noise[n] + random_text(0, 11) + noise[-n]) for n in range(80)]
    assert_equals_brute_force(tight_spark, rows, window)


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")], [(1, random_text(1))]], ids=len
)
def test_tables_without_duplicate_substrings(spark, rows):
    assert_equals_brute_force(spark, rows, 100)


def test_exact_duplicates_are_removed_before_sorting(spark, monkeypatch):
    def fail_on_sort(bucket, window):
        raise AssertionError("a snippet without a rival was sorted")

    monkeypatch.setattr(suffix_dedup, "_sort_bucket", fail_on_sort)
    rows = [(n, random.Random(n % 5).randbytes(400).hex()) for n in range(12)]
    assert_equals_brute_force(spark, rows, 100)
