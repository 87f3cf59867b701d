"""Near-duplicate embedding detection using one HNSW index per shard.

Exact duplicates are collapsed into one node. Each label's nodes are hash-partitioned into shards of
bounded size, and each shard is indexed. Every shard then queries every index of its label, with one
task per pair of shards. A task widens its beam until it passes a recall audit, verifies candidates
in double precision, and returns link counts and a spanning forest instead of all matching pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.llm import hnsw
from kithgraph.llm.corpus import (
    KEY_COLUMNS,
    join_findings,
    row_key,
    settle,
    unpack_rows,
)
from kithgraph.llm.groups import (
    collapse_exact_duplicates,
    assign_component_ids,
    unique_row_digest,
    find_component_roots,
    union_components,
    with_root,
)
from kithgraph.llm.hnsw import Hnsw
from kithgraph.llm.tasks import to_matrix, sizes_to_offsets, splitmix64, get_lengths
from kithgraph.operators.skew import salted_join, repartition_for_fanout

VECTOR_SPACE_KEY = ["label", "dimensions"]
INITIAL_BEAM_WIDTH = 8
AUDIT_QUERIES = 256
# The index uses single precision, so the search threshold is lowered slightly to allow for rounding.
ROUNDING_TOLERANCE = 1e-4


def embedding_groups(
    vectors: DataFrame,
    threshold: float = 0.98,
    shard_size: int = 16_384,
    recall: float = 0.999,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` to ``vectors(vec_id, embedding, label)``.

    Two vectors with the same label and dimension are linked if their double-precision cosine
    similarity is at least ``threshold``. There are no false positives, and every search is audited
    against the target ``recall``. ``n_links`` counts a vector's direct links, ``component_id`` is
    the first id in its connected component, and ``kept`` flags that first vector.

    A vector has no links if its label is null, or if it is null, empty, all zeros, or contains a
    null or non-finite element. Null ids sort last. Rows with the same id, label and embedding count
    as one vector and get the same result. Empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall <= 1 and shard_size >= 1):
        raise ValueError(
            "threshold and recall must be above 0 and at most 1, shard_size positive"
        )
    vector = F.col("embedding").cast("array<double>")
    key = row_key("vec_id", F.to_json(F.struct("label", vector)))
    rows = settle(
        _deduplicate_rows(
            vectors.select(*key, "vec_id", "label", vector.alias("vector"))
        )
    )
    nodes = collapse_exact_duplicates(rows, ["label", "vector"])
    indexes = settle(
        _build_shard_indexes(nodes.filter(F.isnotnull("vector")), shard_size)
    )
    matches = settle(_search_shards(indexes, threshold, recall))

    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    nodes_with_counts = nodes.join(
        link_counts.hint("merge"), "node", "left"
    ).selectExpr("digest", "node", "copies - 1 + coalesce(links, 0) AS n_links")
    nodes_with_roots = with_root(nodes_with_counts, find_component_roots(matches))
    groups = assign_component_ids(
        rows.select(*KEY_COLUMNS, "vec_id", "digest"), nodes_with_roots, "vec_id"
    )
    columns = {name: F.col(name) for name in ("n_links", "component_id", "kept")}
    return unpack_rows(join_findings(vectors, groups, key), **columns)


def _deduplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate by key and add ``digest``. Invalid vectors become null and get a unique digest."""
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.isnotnull("label") & is_finite & F.exists("vector", lambda value: value != 0)
    )
    content = F.when(is_valid, F.to_json(F.struct("label", "vector")))
    return df.dropDuplicates(KEY_COLUMNS).withColumns(
        {
            "digest": F.coalesce(F.unhex(F.md5(content)), unique_row_digest()),
            "vector": F.when(is_valid, F.col("vector")),
        }
    )


def _build_shard_indexes(nodes: DataFrame, shard_size: int) -> DataFrame:
    """Add each node's ``shard``, its position in it (``place``) and its per-layer ``neighbours``."""
    nodes = nodes.withColumns(
        {"dimensions": F.size("vector"), "draw": F.xxhash64("digest")}
    )
    shard_counts = nodes.groupBy(*VECTOR_SPACE_KEY).agg(
        F.ceil(F.count("*") / shard_size).alias("shards")
    )
    sharded = salted_join(nodes, shard_counts, VECTOR_SPACE_KEY, by=["node"]).drop(
        "digest"
    )
    sharded = sharded.withColumn("shard", F.pmod("draw", "shards"))
    schema = f"{sharded.schema.toDDL()}, place long, neighbours array<int>"
    return (
        repartition_for_fanout(sharded, *VECTOR_SPACE_KEY, "shard")
        .groupBy(*VECTOR_SPACE_KEY, "shard")
        .applyInArrow(_build_hnsw, schema)
    )


def _search_shards(indexes: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Return rows of ``node``, its ``links`` count in one shard, and an ``other`` in its component."""
    task_key = [*VECTOR_SPACE_KEY, "searched", "asking"]
    all_shards = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))

    def group_by_task(index_shard: Column, query_shard: Column, *columns: str):
        task_columns = [
            *VECTOR_SPACE_KEY,
            index_shard.alias("searched"),
            query_shard.alias("asking"),
        ]
        rows = indexes.select(*task_columns, "node", "place", "vector", *columns)
        return repartition_for_fanout(rows.toDF(*rows.columns), *task_key).groupBy(
            *task_key
        )

    def search(shard: pa.Table, queries: pa.Table) -> pa.Table:
        return _search(
            shard.sort_by("place"), queries.sort_by("place"), threshold, recall
        )

    shards = group_by_task(F.col("shard"), all_shards, "copies", "neighbours")
    queries = group_by_task(all_shards, F.col("shard"))
    return shards.cogroup(queries).applyInArrow(
        search, "node long, links long, other long"
    )


def _build_hnsw(shard: pa.Table) -> pa.Table:
    shard = shard.take(np.argsort(splitmix64(shard["draw"].to_numpy().view(np.uint64))))
    layers = Hnsw.build(_l2_normalize(_rescale_vectors(shard))).layers
    node_indices = np.concatenate([np.arange(len(layer)) for layer in layers])
    adjacency = np.vstack(layers)[np.argsort(node_indices, kind="stable")]
    offsets = sizes_to_offsets(np.bincount(node_indices) * adjacency.shape[1])
    return shard.append_column("place", pa.array(np.arange(len(shard)))).append_column(
        "neighbours", pa.ListArray.from_arrays(offsets, adjacency.ravel())
    )


def _load_hnsw(shard: pa.Table, units: np.ndarray) -> Hnsw:
    neighbours = shard["neighbours"].combine_chunks()
    width = 2 * hnsw.DEGREE
    adjacency = neighbours.flatten().to_numpy().reshape(-1, width)
    layer_counts = get_lengths(neighbours) // width
    starts = sizes_to_offsets(layer_counts)[:-1]
    return Hnsw(
        units,
        [
            adjacency[starts[layer_counts > layer] + layer]
            for layer in range(layer_counts.max())
        ],
    )


def _search(
    shard: pa.Table, queries: pa.Table, threshold: float, recall: float
) -> pa.Table:
    node_ids = np.concatenate([queries["node"].to_numpy(), shard["node"].to_numpy()])
    link_counts = np.zeros(len(node_ids), np.int64)
    labels = np.arange(len(node_ids))
    if len(shard) and len(queries):
        shard_vectors = _rescale_vectors(shard)
        query_vectors = _rescale_vectors(queries)
        copies = shard["copies"].to_numpy()
        graph = _load_hnsw(shard, _l2_normalize(shard_vectors))
        unit_queries = _l2_normalize(query_vectors)
        # When a shard queries itself, each query can use its own node as an entry point.
        hints = np.arange(len(shard)) if node_ids[0] == node_ids[len(queries)] else None
        beam_width = tune_beam_width(graph, unit_queries, hints, threshold, recall)
        for query_rows, shard_rows in graph.within(
            unit_queries, threshold - ROUNDING_TOLERANCE, beam_width, hints
        ):
            targets = len(queries) + shard_rows
            is_match = (
                _cosine_similarities(
                    query_vectors, query_rows, shard_vectors, shard_rows
                )
                >= threshold
            )
            is_match &= node_ids[query_rows] != node_ids[targets]
            np.add.at(link_counts, query_rows[is_match], copies[shard_rows[is_match]])
            union_components(labels, query_rows[is_match], targets[is_match])
    result = pa.table(
        {"node": node_ids, "links": link_counts, "other": node_ids[labels]}
    )
    return result.filter((link_counts > 0) | (node_ids != node_ids[labels]))


def tune_beam_width(
    graph: Hnsw,
    queries: np.ndarray,
    hints: np.ndarray | None,
    threshold: float,
    recall: float,
) -> int:
    """Double the beam width until the graph passes recall audits against a brute-force scan.

    The first audit uses a sample of the real queries and ignores matches on their hint nodes. Those
    queries may have no other matches, which would make it inconclusive. A second audit therefore
    runs without hints, on synthetic probes whose similarity to a random node equals the threshold.
    It uses enough probes that zero misses establishes ``recall`` with 95% confidence. Only a full
    scan can guarantee a recall of 1.
    """
    num_nodes = len(graph.vectors)
    rng = np.random.default_rng(0)
    min_similarity = threshold - ROUNDING_TOLERANCE
    if recall == 1:
        return num_nodes
    sample = rng.permutation(len(queries))[:AUDIT_QUERIES]
    audits = [(queries[sample], None if hints is None else hints[sample], recall)]
    if queries.shape[1] > 1:
        targets = rng.choice(graph.vectors, round(3 / (1 - recall))).astype(float)
        orthogonal = rng.normal(size=targets.shape)
        orthogonal = _l2_normalize(
            orthogonal - targets * np.vecdot(orthogonal, targets)[:, None]
        )
        audits.append(
            (threshold * targets + np.sqrt(1 - threshold**2) * orthogonal, None, 1)
        )

    def count_matches(
        audit_queries: np.ndarray, audit_hints: np.ndarray | None, beam_width: int
    ) -> int:
        return sum(
            (
                len(rows)
                if audit_hints is None
                else np.count_nonzero(nodes != audit_hints[rows])
            )
            for rows, nodes in graph.within(
                audit_queries, min_similarity, beam_width, audit_hints
            )
        )

    beam_width = INITIAL_BEAM_WIDTH
    for audit_queries, audit_hints, min_recall in audits:
        min_matches = min_recall * count_matches(audit_queries, audit_hints, num_nodes)
        while count_matches(audit_queries, audit_hints, beam_width) < min_matches:
            # A search compares about beam_width * DEGREE nodes, so scan once that covers the shard.
            beam_width = (
                2 * beam_width if beam_width * hnsw.DEGREE < num_nodes else num_nodes
            )
    return beam_width


def _rescale_vectors(table: pa.Table) -> np.ndarray:
    """Scale each vector by a power of two, which is exact and prevents overflow when squaring."""
    vectors = to_matrix(table["vector"])
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _cosine_similarities(
    a: np.ndarray, a_rows: np.ndarray, b: np.ndarray, b_rows: np.ndarray
) -> np.ndarray:
    cosines = np.empty(len(a_rows))
    for start in range(0, len(a_rows), hnsw.PAIRS_PER_PASS):
        chunk = slice(start, start + hnsw.PAIRS_PER_PASS)
        x, y = a[a_rows[chunk]], b[b_rows[chunk]]
        cosines[chunk] = np.vecdot(x, y) / np.sqrt(np.vecdot(x, x) * np.vecdot(y, y))
    return cosines
