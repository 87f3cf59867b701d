"""Tests for selecting candidate texts that may contain a duplicate substring."""

import random

from kithgraph.llm.anchors import find_candidate_runs
from kithgraph.llm.tasks import bytes_of
from kithgraph.operators.skew import split_by_bloom_filter
from tests.support import make_df, tuples


def test_candidates_require_full_shared_window(spark):
    # Synthetic random bytes; each text has a unique byte on both sides of the shared phrase.
    noise = random.Random(1).randbytes
    phrase, window = noise(64), noise(100)
    rows = [
        (n, noise(150) + bytes([n]) + phrase + bytes([n]) + noise(150))
        for n in range(200)
    ]
    rows += [(n, noise(n) + window + noise(70)) for n in (200, 70_000)]
    texts_df = make_df(spark, rows, "id bigint, text binary").repartition(5)
    candidates_df = find_candidate_runs(texts_df, ["id"], bytes_of, 100, 34)
    assert tuples(candidates_df.select("id")) == [(200,), (70_000,)]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    positives, negatives = map(
        tuples, split_by_bloom_filter(spark.range(5_000), spark.range(0, 5_000, 10))
    )
    assert sorted(positives + negatives) == [(n,) for n in range(5_000)]
    assert len(negatives) > 4_200 and all(n % 10 for (n,) in negatives)
