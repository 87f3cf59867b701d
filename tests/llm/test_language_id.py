"""Tests for language identification, using a reference PPM coder and held-out documents."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from kithgraph.llm import queries
from kithgraph.llm.corpus import read_corpus_table
from kithgraph.llm.language_id import fit_language_models, identify_language
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_and_check_rows,
    make_documents,
    random_text,
)

# Two synthetic languages, plus a third with the same training data as the first.
EXAMPLES = [
    ("aa", random_text(1)),
    ("aa", random_text(2)),
    ("bb", "abracadabra é"),
    ("bb", "a"),
    ("bb", "a"),
]
EXAMPLES += [("zz", random_text(1)), ("zz", random_text(2))]
SCHEMA = "lang string, text string"


def reference_bits(examples, text, order):
    counts_by_context = defaultdict(Counter)
    for example in examples:
        data = b"\xff" * order + example.encode()
        for i in range(order, len(data)):
            for length in range(order + 1):
                counts_by_context[data[i - length : i]][data[i]] += 1
    bits, data = 0.0, b"\xff" * order + text.encode()
    for i in range(order, len(data)):
        excluded = set()
        for length in range(order, -1, -1):
            if counts := counts_by_context.get(data[i - length : i]):
                total = sum(
                    count for byte, count in counts.items() if byte not in excluded
                )
                bits -= math.log2(
                    (counts[data[i]] or len(counts)) / (total + len(counts))
                )
                if data[i] in counts:
                    break
                excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def examples(spark):
    edge_cases = [(None, "no language"), ("cc", None), ("cc", "")]
    return spark.createDataFrame(EXAMPLES + edge_cases, SCHEMA)


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_coder(examples, order):
    (models,) = fit_language_models(examples, order).shards()
    texts = ["", random_text(3), "abrakadabra", "", "日本", "a", ""]
    assert list(models.trees) == ["aa", "bb", "zz"]
    for lang, bits in zip(models.trees, models.code_lengths(pa.array(texts)).T):
        train_texts = [text for name, text in EXAMPLES if name == lang]
        assert bits.tolist() == pytest.approx(
            [reference_bits(train_texts, text, order) for text in texts]
        )


def test_shards_are_bounded_and_sum_to_unsharded_code_lengths(examples):
    ngrams = int.from_bytes(b"ren") << 8 | np.arange(256)
    (unsharded,) = fit_language_models(examples).shards()
    assert 0.5 < np.exp2(-unsharded.trees["aa"].code_lengths(ngrams)).sum() <= 1 + 1e-9
    texts = pa.array([random_text(3, 500), "abrakadabra", "", "日本\0a\0\0k"])
    bits = Counter()
    for shard in fit_language_models(examples, max_grams=200).shards():
        levels = [level for tree in shard.trees.values() for level in tree._levels]
        escape_overhead = sum(
            level.symbols.max() for level in unsharded.trees[shard.start[0]]._levels
        )
        assert sum(len(level.grams) for level in levels) <= 200 + escape_overhead
        bits.update(dict(zip(shard.trees, shard.code_lengths(texts).T)))
    assert np.column_stack([*bits.values()]) == pytest.approx(
        unsharded.code_lengths(texts), rel=1e-12
    )


def test_sharded_models_stay_exact_and_retain_rare_language(spark):
    train_rows = [*EXAMPLES, ("rare", "日本")]
    models = fit_language_models(
        spark.createDataFrame(train_rows, SCHEMA), max_grams=500
    )
    rows = [*EDGE_CASE_ROWS, (10, "日本"), (11, "abracadabra")]
    result_df = identify_language(make_documents(spark, rows), models)
    for row in collect_and_check_rows(
        result_df, rows, "lang_pred", "score", "code_bits"
    ):
        if not any(map(str.isalpha, row.text or "")):
            assert (row.lang_pred, row.score, row.code_bits) == ("und", 0, None)
        elif len(row.text) > 1:
            lang, score = {10: ("rare", 1), 11: ("bb", 1)}.get(row.doc_id, ("aa", 0.5))
            train_texts = [text for name, text in train_rows if name == lang]
            assert (row.lang_pred, row.score) == (lang, pytest.approx(score))
            assert row.code_bits == pytest.approx(
                reference_bits(train_texts, row.text, 3), rel=1e-9
            )


def test_accuracy_on_held_out_documents(spark, medium_dir):
    docs_df = read_corpus_table(spark, medium_dir, "documents")
    predictions = (
        queries.languages(spark, medium_dir)
        .join(docs_df, "doc_id")
        .filter("held_out")
        .collect()
    )
    assert len(predictions) > 200
    assert sum(row.lang_pred == row.lang for row in predictions) >= 0.97 * len(
        predictions
    )


def test_handles_edge_case_rows_and_ties(spark, examples):
    models = fit_language_models(examples)
    result_df = identify_language(make_documents(spark, EDGE_CASE_ROWS), models)
    for row in collect_and_check_rows(
        result_df, EDGE_CASE_ROWS, "lang_pred", "score", "code_bits"
    ):
        if not any(map(str.isalpha, row.text or "")):
            assert (row.lang_pred, row.score, row.code_bits) == ("und", 0, None)
        elif len(row.text) > 1:
            assert (row.lang_pred, row.score) == ("aa", 0.5)
    assert identify_language(make_documents(spark, []), models).collect() == []
    assert (
        identify_language(make_documents(spark, [(1, None)]), models).first().lang_pred
        == "und"
    )


def test_language_is_undetermined_without_training_data(spark):
    models = fit_language_models(spark.createDataFrame([], SCHEMA))
    predictions = identify_language(
        make_documents(spark, EDGE_CASE_ROWS), models
    ).collect()
    assert {row.lang_pred for row in predictions} == {"und"}
