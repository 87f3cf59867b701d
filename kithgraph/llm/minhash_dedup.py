"""Near-duplicate document detection using b-bit MinHash with exact verification.

Exact duplicates collapse into one node. Nodes with the same band key share an LSH bucket, and
buckets with the same minimum node merge into one *candidate group* (the ``meeting`` column), so a
pair is compared about once however many bands it shares. Pairs are never materialized as rows: a
task processes a *tile*, a bounded part of a candidate group, and returns a spanning forest of its
edges. Tiles are first screened by signature, so only texts that may have a match are sent to them.

A candidate group too large for one tile is randomly partitioned into tiles twice, which connects
large clusters of near duplicates at linear cost. Nodes still outside the group's largest connected
component are then compared with every group member, tile by tile, so no candidate pair is lost.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.llm.corpus import (
    KEY_COLUMNS,
    join_findings,
    pack_rows,
    row_key,
    settle,
    text_bytes,
    unpack_rows,
    valid_text,
)
from kithgraph.llm.groups import (
    collapse_exact_duplicates,
    assign_component_ids,
    unique_row_digest,
    find_component_roots,
    with_root,
)
from kithgraph.llm.minhash import ExactSimilarity, MinHash
from kithgraph.llm.tasks import lists_of, map_values, to_matrix
from kithgraph.operators.lineage import union_all
from kithgraph.operators.skew import salted_join, split_by_bloom_filter

SKETCH_SCHEMA = (
    "struct<n_shingles: bigint, bands: array<bigint>, signature: array<bigint>>"
)
TILE_KEY = ["meeting", "row", "column"]
TILE_BYTES = 2 << 20
# Per-member overhead added to the text size. This bounds a tile's pair count as well as its bytes.
MEMBER_BYTES = 4096
BLOCKING_ROUNDS = 2


def near_duplicate_groups(
    docs: DataFrame, method: MinHash = MinHash(), tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Group near-duplicate documents, adding ``n_shingles``, ``component_id`` and ``kept``.

    Texts are split on ASCII whitespace, with A-Z lowercased. Each document is represented by its
    distinct shingles, or by a single shingle of all its words if there are too few. Two documents
    share an edge if the Jaccard similarity of their full shingle sets meets the threshold, and each
    connected component is a group. ``component_id`` is the first id in the group, and ``kept``
    marks that document.

    A text that is null or has no words has no shingles and no edges. Null ids sort last, duplicate
    rows count as one document and get the same result, and empty input returns no rows.
    """
    columns = {name: F.col(name) for name in ("n_shingles", "component_id", "kept")}
    return unpack_rows(
        join_findings(docs, _compute_groups(docs, method, tile_bytes)), **columns
    )


def deduplicate_documents(
    docs: DataFrame, method: MinHash = MinHash(), tile_bytes: int = TILE_BYTES
) -> DataFrame:
    """Return one unchanged row per ``near_duplicate_groups`` group, even with duplicate rows."""
    groups = _compute_groups(docs, method, tile_bytes)
    # Only dropped or duplicated rows need to be joined with their result.
    affected = settle(
        groups.filter("NOT kept OR repeats > 1").select(*KEY_COLUMNS, "kept")
    )
    maybe_affected, unaffected = split_by_bloom_filter(
        pack_rows(docs, *row_key()), affected.select(*KEY_COLUMNS)
    )
    canonical_row = F.min_by(
        "row", F.xxhash64(F.to_json(F.col("row").dropFields("text")))
    )
    unique_docs = maybe_affected.groupBy(*KEY_COLUMNS).agg(canonical_row.alias("row"))
    retained = unique_docs.join(
        affected.filter("NOT kept").hint("merge"), KEY_COLUMNS, "left_anti"
    )
    return unpack_rows(union_all([unaffected, retained]))


def _compute_groups(docs: DataFrame, method: MinHash, tile_bytes: int) -> DataFrame:
    texts = docs.select(
        *row_key(),
        "doc_id",
        F.unhex(F.md5(text_bytes())).alias("digest"),
        valid_text().alias("text"),
    )
    sketch = map_values(
        F.col("text"), lambda batch: _compute_sketches(batch, method), SKETCH_SCHEMA
    )
    weight = F.least(
        F.octet_length("text") + MEMBER_BYTES, F.lit(tile_bytes // 2)
    ).alias("weight")
    sketches = settle(
        texts.select(*KEY_COLUMNS, "doc_id", "digest", weight, sketch.alias("sketch"))
    )
    # Give texts with no words a unique digest so they are not treated as exact duplicates.
    digest = F.when(F.col("sketch.n_shingles") > 0, F.col("digest")).otherwise(
        unique_row_digest()
    )
    sketches = sketches.withColumn("digest", digest)
    nodes = collapse_exact_duplicates(sketches, [*KEY_COLUMNS, "weight", "sketch"])
    members = settle(
        _with_block_count(settle(_assign_lsh_buckets(nodes)), ["meeting"], tile_bytes)
    )
    roots = _find_roots(members, nodes, texts, method, tile_bytes)
    nodes_with_root = with_root(
        nodes.select("digest", "node", "sketch.n_shingles"), roots
    )
    row_counts = sketches.groupBy(*KEY_COLUMNS, "doc_id", "digest").agg(
        F.count("*").alias("repeats")
    )
    groups = assign_component_ids(row_counts, nodes_with_root, "doc_id")
    return groups.select(*KEY_COLUMNS, "n_shingles", "component_id", "kept", "repeats")


def _find_roots(
    members: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    method: MinHash,
    tile_bytes: int,
) -> DataFrame:
    """Find component roots across all candidate groups, fetching the needed texts in one scan."""
    candidates = _screen_candidates(_build_random_tiles(members), nodes, method)
    large_groups = members.filter("blocks > 1")
    required_nodes = candidates.select("node").union(large_groups.select("node"))
    keys = settle(
        nodes.join(required_nodes.hint("merge"), "node", "left_semi").select(
            *KEY_COLUMNS
        )
    )
    filtered_texts, _ = split_by_bloom_filter(texts, keys.select("id"))
    deduped_texts = filtered_texts.groupBy(*KEY_COLUMNS).agg(
        F.first("text").alias("text")
    )
    candidate_texts = settle(deduped_texts.join(keys.hint("merge"), KEY_COLUMNS))

    roots = settle(
        find_component_roots(_verify_candidates(candidates, candidate_texts, method))
    )
    if large_groups.isEmpty():
        return roots
    tiles = _build_remaining_tiles(
        settle(with_root(large_groups.drop("blocks"), roots)), tile_bytes
    )
    new_edges = settle(
        _verify_candidates(
            _screen_candidates(tiles, nodes, method), candidate_texts, method
        )
    )
    return (
        roots if new_edges.isEmpty() else find_component_roots(new_edges.union(roots))
    )


def _assign_lsh_buckets(nodes: DataFrame) -> DataFrame:
    """Bucket nodes by LSH band and return one row per (candidate group, node)."""
    node_bands = nodes.filter("sketch.n_shingles > 0").select(
        "node", "weight", F.explode("sketch.bands").alias("band")
    )
    min_node = F.min("node").alias("meeting")
    buckets = node_bands.groupBy("band").agg(min_node, F.count("*").alias("size"))
    members = salted_join(node_bands, buckets.filter("size > 1"), ["band"])
    return members.select("meeting", "node", "weight").distinct()


def _with_block_count(
    members: DataFrame, group_cols: list[str], tile_bytes: int
) -> DataFrame:
    """Add the number of ``blocks`` that each member's group needs."""
    block_counts = members.groupBy(*group_cols).agg(
        F.ceil(F.sum("weight") / tile_bytes).alias("blocks")
    )
    return salted_join(members, block_counts, group_cols)


def _block_id(block_count_col: str, salt: Column) -> Column:
    return F.pmod(F.xxhash64("meeting", "node", salt), F.col(block_count_col))


def _build_random_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per small candidate group, and one per block and round for large groups."""
    rounds = F.sequence(
        F.lit(1), F.when(F.col("blocks") > 1, BLOCKING_ROUNDS).otherwise(1)
    )
    return members.withColumn("row", F.explode(rounds)).select(
        "meeting",
        "row",
        _block_id("blocks", F.col("row")).alias("column"),
        "node",
        F.col("node").alias("root"),
        F.lit(0).alias("side"),
    )


def _build_remaining_tiles(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Build tiles pairing nodes outside a group's largest component with every group member."""
    component_sizes = members.groupBy("meeting", "root").agg(
        F.sum("weight").alias("weight")
    )
    tiling_plans = component_sizes.groupBy("meeting").agg(
        F.max(F.struct("weight", "root"))["root"].alias("core"),
        F.ceil(F.max("weight") / tile_bytes).alias("inner"),
        F.ceil((F.sum("weight") - F.max("weight")) / tile_bytes).alias("outer"),
    )
    # Blocks outside the largest component (the core) are numbered first. Core blocks are already
    # connected, so they need not be compared with each other.
    in_core = F.col("root") == F.col("core")
    n_outer = F.col("outer")
    block = F.col("block")
    block_id = F.when(in_core, n_outer + _block_id("inner", F.lit(0))).otherwise(
        _block_id("outer", F.lit(0))
    )
    partner_blocks = F.sequence(
        F.lit(0), n_outer + F.when(in_core, 0).otherwise(F.col("inner")) - 1
    )
    return (
        salted_join(members, tiling_plans.filter(n_outer > 0), ["meeting"])
        .withColumn("block", block_id)
        .withColumn("partner", F.explode(partner_blocks))
        .select(
            "meeting",
            F.least(block, "partner").alias("row"),
            F.greatest(block, "partner").alias("column"),
            "node",
            "root",
            F.sign(block - F.col("partner")).cast("int").alias("side"),
        )
    )


def _screen_candidates(
    tiles: DataFrame, nodes: DataFrame, method: MinHash
) -> DataFrame:
    """Filter each tile to the members whose sketches indicate a possible match within it."""
    sketches = nodes.select("node", *KEY_COLUMNS, "sketch.bands", "sketch.signature")
    tile_sketches = tiles.join(sketches.hint("merge"), "node")
    by_tile = tile_sketches.groupBy(*TILE_KEY)
    return settle(
        by_tile.applyInArrow(
            lambda tile: _screen_tile(tile, method), tile_sketches.schema
        )
    )


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, method: MinHash
) -> DataFrame:
    """Return a spanning forest of each tile's edges, verified by exact Jaccard similarity."""
    by_tile = tiles.join(texts.hint("merge"), KEY_COLUMNS).groupBy(*TILE_KEY)
    return by_tile.applyInArrow(
        lambda tile: _verify_tile(tile, method), "node long, other long"
    )


def _compute_sketches(texts: pa.Array, method: MinHash) -> pa.Array:
    shingle_sets = method.shingles(texts)
    columns = [
        [len(shingles) for shingles in shingle_sets],
        *map(lists_of, method.sketch(shingle_sets)),
    ]
    return pa.StructArray.from_arrays(columns, ["n_shingles", "bands", "signature"])


def _iter_candidate_matches(
    tile: pa.Table, roots: np.ndarray, method: MinHash
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(row index, candidate indices)`` for each row that has candidate matches.

    Candidates are earlier rows with a different root that share a band and pass the signature
    filter. A two-block tile has sides 1 and -1, and only cross-side pairs are compared. In a
    single-block tile, every side is 0.
    """
    bands = to_matrix(tile["bands"])
    signatures = to_matrix(tile["signature"])
    sides = tile["side"].to_numpy()
    for idx in range(1, len(tile)):
        candidates = np.flatnonzero(
            (sides[:idx] == -sides[idx]) & (roots[:idx] != roots[idx])
        )
        candidates = candidates[(bands[candidates] == bands[idx]).any(axis=1)]
        estimates = method.estimates(signatures[idx], signatures[candidates])
        if len(candidates := candidates[estimates >= method.least_estimate]):
            yield idx, candidates


def _screen_tile(tile: pa.Table, method: MinHash) -> pa.Table:
    is_candidate = np.zeros(len(tile), bool)
    for idx, candidates in _iter_candidate_matches(
        tile, tile["root"].to_numpy(), method
    ):
        is_candidate[idx] = is_candidate[candidates] = True
    return tile.filter(is_candidate)


def _verify_tile(tile: pa.Table, method: MinHash) -> pa.Table:
    similarity = ExactSimilarity(method, tile["text"].combine_chunks())
    nodes = tile["node"].to_numpy()
    roots = tile["root"].to_numpy().copy()
    edges = []
    for idx, candidates in _iter_candidate_matches(tile, roots, method):
        # One edge per component is enough, so only check its other members if the first fails.
        for batch in (
            candidates[np.unique(roots[candidates], return_index=True)[1]],
            candidates,
        ):
            if len(batch := batch[roots[batch] != roots[idx]]):
                for match_idx in batch[similarity.reaches(idx, batch)].tolist():
                    if roots[match_idx] != roots[idx]:
                        roots[roots == roots[match_idx]] = roots[idx]
                        edges.append((idx, match_idx))
    endpoints = nodes[np.array(edges, int).reshape(-1, 2)]
    return pa.table({"node": endpoints[:, 0], "other": endpoints[:, 1]})
