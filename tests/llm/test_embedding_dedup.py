"""Tests for the HNSW index and embedding deduplication, using all-pairs search as the reference."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kithgraph.llm import queries, queries_sql
from kithgraph.llm.embedding_dedup import (
    INITIAL_BEAM_WIDTH,
    tune_beam_width,
    embedding_groups,
)
from kithgraph.llm.hnsw import NO_NODE, Hnsw
from tests.llm.support import assert_equals_sql

SCHEMA = "vec_id long, embedding array<double>, label int"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    """Write isolated vectors, near-threshold pairs, a dense cluster, a chain, duplicates and edge cases."""
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.normal(size=(600, 24)))
    angles = np.arange(12)[:, None] * 0.15
    parts = [
        base_vectors,
        base_vectors[:200] + rng.normal(0, 0.042, (200, 24)),
        base_vectors[200] + rng.normal(0, 0.027, (250, 24)),
        np.cos(angles) * np.eye(24)[0] + np.sin(angles) * np.eye(24)[1],
        np.repeat(base_vectors[200:202], 40, axis=0),
        base_vectors[300:310] * 7,
    ]
    edge_cases = [
        None,
        [],
        [0.0] * 24,
        [float("nan")] * 24,
        [float("inf")] * 24,
        [None] + [1.0] * 23,
    ]
    vectors = [*np.vstack(parts).tolist(), *edge_cases, *edge_cases]
    columns = {
        "vec_id": rng.permutation(len(vectors)),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
        "label": rng.choice([0, 1, None], len(vectors), p=[0.9, 0.07, 0.03]).tolist(),
    }
    output_dir = tmp_path_factory.mktemp("vectors")
    pq.write_table(pa.table(columns), output_dir / "embeddings.parquet")
    return str(output_dir)


def test_query_matches_reference_sql(spark, planted_dir):
    result_df = queries.similar_embeddings(spark, planted_dir)
    assert_equals_sql(
        result_df, queries_sql.SIMILAR_EMBEDDINGS, planted_dir, "embeddings"
    )


def test_finds_near_duplicates_across_shards(tight_spark, planted_dir):
    embeddings_df = tight_spark.read.parquet(f"{planted_dir}/embeddings.parquet")
    result_df = embedding_groups(embeddings_df, shard_size=400).drop(
        "embedding", "label"
    )
    assert_equals_sql(
        result_df, queries_sql.SIMILAR_EMBEDDINGS, planted_dir, "embeddings"
    )


def test_tuned_beam_is_narrow_and_keeps_recall_on_unseen_queries():
    rng = np.random.default_rng(1)
    graph = Hnsw.build(vectors := l2_normalize(rng.normal(size=(3000, 48))))
    query_vectors = l2_normalize(vectors + rng.normal(0, 0.015, vectors.shape))
    beam_width = tune_beam_width(graph, query_vectors[:5], None, 0.98, 0.999)
    assert len(graph.layers) == 3 and INITIAL_BEAM_WIDTH <= beam_width <= 128
    assert (
        sum(
            (rows == nodes).sum()
            for rows, nodes in graph.within(query_vectors, 0.98, beam_width)
        )
        >= 2985
    )


def test_initial_beam_width_finds_all_pairs_in_dense_cluster():
    rng = np.random.default_rng(3)
    base_vectors = l2_normalize(rng.normal(size=(1500, 64)))
    vectors = l2_normalize(
        rng.permutation(
            np.vstack([base_vectors, base_vectors[0] + rng.normal(0, 0.012, (400, 64))])
        )
    )
    matches = Hnsw.build(vectors).within(
        vectors, 0.98, INITIAL_BEAM_WIDTH, np.arange(len(vectors))
    )
    assert (
        sum(len(rows) for rows, _ in matches)
        == (vectors @ vectors.T >= 0.98).sum()
        > 400**2
    )


def test_beam_tuning_falls_back_to_full_scan_on_disconnected_graph():
    vectors = l2_normalize(np.random.default_rng(2).normal(size=(300, 8)))
    assert (
        tune_beam_width(
            Hnsw(vectors, [np.full((300, 4), NO_NODE)]), vectors, None, 0.98, 0.9
        )
        >= 300
    )


@pytest.mark.parametrize("place", [1000, 2000, 3998])
def test_self_matches_do_not_mask_rare_pair_in_beam_tuning(place):
    vectors = l2_normalize(np.random.default_rng(4).normal(size=(4000, 32)))
    vectors[[place + 1]] = l2_normalize(vectors[[place]] + 0.01)
    graph = Hnsw(vectors, [np.full((4000, 4), NO_NODE)])
    hints = np.arange(4000)
    matches = graph.within(
        vectors, 0.98, tune_beam_width(graph, vectors, hints, 0.98, 0.999), hints
    )
    assert sum((rows != nodes).sum() for rows, nodes in matches) == 2


def test_handles_edge_case_rows(spark):
    cases = {
        (1, (1e300, 1e300), 0): (3, 1, True),
        (2, (1e-300, 1e-300), 0): (3, 1, False),
        (3, (1.0, 1.01), 0): (3, 1, False),
        (None, (1.0, 1.01), 0): (3, 1, False),
        (3, (-1.0, 1.0), 0): (0, 3, True),
        (4, (1.0, 1.0, 0.0), 0): (0, 4, True),
        (5, (1.0, 1.0), 1): (0, 5, True),
        (6, (1.0, 1.0), None): (0, 6, True),
        (7, (1.0, 1.0), None): (0, 7, True),
        (None, None, None): (0, None, True),
    }
    embeddings_df = spark.createDataFrame([*cases, *cases], SCHEMA)
    embeddings_df = embeddings_df.selectExpr(
        "*", "0 AS node", "0 AS vector", "0 AS kept"
    )
    result_rows = embedding_groups(embeddings_df).collect()
    assert len(result_rows) == 2 * len(cases)
    for row in result_rows:
        input_row = row.vec_id, row.embedding and tuple(row.embedding), row.label
        assert (row.n_links, row.component_id, row.kept, row.node) == (
            *cases[input_row],
            0,
        )


def test_handles_empty_input(spark):
    assert embedding_groups(spark.createDataFrame([], SCHEMA)).collect() == []
