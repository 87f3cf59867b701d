"""Tests for the quality classifier: gradients, full-text coverage and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kithgraph.llm import convnet, queries
from kithgraph.llm.corpus import held_out, read_corpus_table
from kithgraph.llm.quality import fit_quality_model, filter_by_quality, score_quality
from kithgraph.llm.tasks import bytes_of
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect_and_check_rows,
    make_documents,
    physical_plan,
    random_text,
)

LABEL_SCHEMA = "doc_id long, quality int"


def junk(seed: int) -> str:
    """Generate synthetic low-quality text by corrupting random prose."""
    return random_text(seed).upper().replace(" ", "#$! ")


@pytest.fixture(scope="module")
def examples(spark):
    rows = [(n, junk(n) if n % 3 == 0 else random_text(n)) for n in range(100, 160)]
    labels = [(n, int(n % 3 > 0)) for n, _ in rows]
    edge_case_labels = [
        (None, 1),
        (101, None),
        (103, 7),
        (102, 1),
        (999, 0),
        (1, 0),
        (5, 1),
        *labels[:5],
    ]
    return make_documents(spark, rows + EDGE_CASE_ROWS), spark.createDataFrame(
        labels + edge_case_labels, LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_quality_model(*examples, max_examples=50)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    initial_params = vars(convnet.ByteConvNet.untrained(0.5, rng)).values()
    network = convnet.ByteConvNet(
        *(rng.normal(0, 0.2, param.shape) for param in initial_params)
    )
    data, offsets = bytes_of(pa.array([random_text(1, 90), "tiny", junk(2)]))
    starts, ends, counts = convnet.get_chunk_bounds(offsets)
    labels = np.array([1, 1, 0])
    sample_weights = np.array([0.5, 1.0, 2.0])

    def loss():
        return -sample_weights @ np.log(
            np.abs(1 - labels - network.score(data, offsets))
        )

    gradients = network.gradients(
        convnet.read_chunks(data, starts, ends), counts, labels, sample_weights
    )
    for param, gradient in zip(vars(network).values(), gradients, strict=True):
        step = rng.normal(0, 1e-7, param.shape)
        loss_before = loss()
        param += step
        assert loss() - loss_before == pytest.approx((gradient * step).sum(), rel=1e-3)


@pytest.mark.parametrize("size", [0, 1, 255, 256, 257, 496, 497, 5000])
def test_chunks_cover_full_text_with_overlap(size):
    starts, ends, _ = convnet.get_chunk_bounds(np.array([0, size]))
    assert (starts[0], ends[-1]) == (0, size)
    assert (ends[:-1] - starts[1:] >= convnet.WIDTH).all()


def test_held_out_recall_meets_per_class_thresholds(spark, medium_dir):
    scores = {
        row.doc_id: row for row in queries.quality_scores(spark, medium_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, row in scores.items()
    )
    assert all(row.predicted == (row.score >= 0.7) for row in scores.values())
    labels = read_corpus_table(spark, medium_dir, "labels").filter(held_out()).collect()
    for quality, min_recall in ((1, 0.98), (0, 0.8)):
        predictions = [
            scores[row.doc_id].predicted for row in labels if row.quality == quality
        ]
        assert predictions.count(quality) >= min_recall * len(predictions)


def test_filter_drops_long_text_with_low_quality_suffix(spark, model):
    rows = [
        (1, random_text(1, 400)),
        (2, random_text(1, 400) + "".join(map(junk, range(60)))),
    ]
    assert [
        row.doc_id
        for row in filter_by_quality(make_documents(spark, rows), model).collect()
    ] == [1]


def test_model_is_independent_of_partitioning(examples, model):
    refitted_model = fit_quality_model(
        *(df.repartition(3, F.rand(1)) for df in examples), max_examples=50
    )
    assert (refitted_model.filters == model.filters).all()


def test_scores_edge_case_rows(spark, model):
    scored_df = score_quality(make_documents(spark, EDGE_CASE_ROWS), model)
    actual = collect_and_check_rows(scored_df, EDGE_CASE_ROWS, "score", "predicted")
    assert all(0 <= row.score <= 1 for row in actual)
    assert len({row.score for row in actual if not row.text}) == 1
    assert len({row.score for row in actual if row.text == random_text(5)}) == 1
    assert score_quality(make_documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "marks, score", [([], 0.99), ([(5, 1)], 0.99), ([(5, 0), (5, 1)], 0.01)]
)
def test_score_is_constant_when_a_class_is_missing(spark, marks, score):
    docs_df = make_documents(spark, EDGE_CASE_ROWS)
    fitted_model = fit_quality_model(
        docs_df, spark.createDataFrame(marks, LABEL_SCHEMA)
    )
    assert {row.score for row in score_quality(docs_df, fitted_model).collect()} == {
        score
    }


def test_filter_scores_once_without_shuffle(spark, model):
    plan = physical_plan(
        filter_by_quality(make_documents(spark, EDGE_CASE_ROWS), model)
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
