"""Graph distances: exact multi-source shortest paths and sketch-based all-pairs estimates."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.values import deterministic_rand, coalesce_zero
from kithgraph.operators.lineage import (
    UnionAccumulator,
    materialize_and_count,
    measured,
    union_all,
)
from kithgraph.operators.neighbours import Neighbours
from kithgraph.operators.skew import NARROW_ROW_BYTES

# HyperLogLog sketches of 2^10 one-byte registers have a standard error of 3.3%.
SKETCH_BITS = 10
SKETCH_WIDTH = 2**SKETCH_BITS / NARROW_ROW_BYTES
# 64-bit columns that store either a Flajolet-Martin sketch or one bit per exact BFS source.
SKETCH_WORD_COLUMNS = ["w0", "w1", "w2", "w3"]
MAX_PROBES = 64 * len(SKETCH_WORD_COLUMNS)
# A bitmap of n ids has about log2(n * BITMAP_BIAS) bits set.
BITMAP_BIAS = 1.26


def nearest_source(
    graph: Neighbours, sources: DataFrame, persons: DataFrame
) -> DataFrame:
    """Return each person's ``nearest`` source and the ``hops`` to it, or null if unreachable.

    Runs a multi-source BFS, breaking ties by smallest source id. The graph is undirected, so a step
    can only revisit nodes in the last two frontiers, and earlier frontiers are not read again.
    """
    frontier, frontier_size = materialize_and_count(
        sources.selectExpr("person", "0L AS hops", "person AS nearest")
    )
    recent_frontiers, visited = [], UnionAccumulator()
    while True:
        recent_frontiers = [*recent_frontiers[-1:], frontier]
        visited.add(frontier)
        candidates = graph.send(frontier, frontier_size).selectExpr(
            "person", "hops + 1 AS hops", "nearest"
        )
        frontier, frontier_size = materialize_and_count(
            union_all(
                [
                    candidates,
                    *(previous.select("person") for previous in recent_frontiers),
                ]
            )
            .groupBy("person")
            .agg(
                F.min("hops").alias("hops"),
                F.min("nearest").alias("nearest"),
                F.max(F.isnull("hops")).alias("seen"),
            )
            .filter("NOT seen")
            .drop("seen")
        )
        if not frontier_size:
            return persons.join(visited.rows(), "person", "left")


def two_hop_reach(graph: Neighbours, persons: DataFrame) -> DataFrame:
    """Return each person's ``degree`` and ``reach``, the estimated count of others within 2 hops."""
    sizes = _expand_hll_balls(graph, _init_hll_balls(graph)).select(
        "person", _estimate_reach().alias("reach")
    )
    return (
        graph.with_degree(persons)
        .join(graph.per_person(sizes), "person", "left")
        .withColumn("reach", F.greatest("reach", "degree"))
    )


def separation_profile(graph: Neighbours, max_hops: int = 8) -> DataFrame:
    """Estimate ``pairs_within``, the number of ordered pairs at most ``hops`` apart.

    Each node's ball (the nodes within a given distance) is tracked as a 32-byte sketch (ANF; Palmer
    et al., 2002). Errors are correlated across large balls, so they do not average out. Estimates
    are instead calibrated against exact ball sizes for nodes sampled in proportion to their share
    of the totals.
    """
    sketches = _iter_bitmap_balls(
        graph, graph.degrees.select("person", *_initial_fm_sketch()), max_hops
    )
    sizes = [graph.degrees.selectExpr("person", "1 AS hops", "double(degree) AS size")]
    sizes += [
        _estimate_ball_sizes(ball, hops)
        for hops, ball in enumerate(sketches, 1)
        if hops > 1
    ]
    sizes = union_all(sizes)
    totals = dict(sizes.groupBy("hops").sum("size").collect())
    estimates = np.zeros(max_hops)
    if totals:
        totals = np.array([totals[hops] for hops in range(1, max_hops + 1)])
        sample_ids, weights, estimated_sizes = _draw_priority_sample(sizes, totals)
        estimates = totals * (
            weights @ _compute_exact_ball_sizes(graph, sample_ids, max_hops)
        )
        estimates = np.maximum.accumulate(estimates / (weights @ estimated_sizes))
    hops = graph.edges.sparkSession.range(1, max_hops + 1, 1, 1).toDF("hops")
    pairs_within = F.element_at(F.lit(estimates.tolist()), F.col("hops").cast("int"))
    return hops.withColumn("pairs_within", F.round(pairs_within))


def _initial_fm_sketch() -> list[Column]:
    """Pack two 32-bit Flajolet-Martin bitmaps per word, each holding a hash's lowest set bit."""

    def build_bitmap(seed: int) -> Column:
        hash_value = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "person"), 33) + 2**31
        return hash_value.bitwiseAND(-hash_value)

    return [
        F.shiftleft(build_bitmap(2 * index), 32)
        .bitwiseOR(build_bitmap(2 * index + 1))
        .alias(word)
        for index, word in enumerate(SKETCH_WORD_COLUMNS)
    ]


def _estimate_ball_sizes(balls: DataFrame, hops: int) -> DataFrame:
    """Estimate ball sizes, excluding the centre. A bitmap gains a bit each time the size doubles."""
    raw_estimate = (
        F.pow(2, F.col("bits") / (2 * len(SKETCH_WORD_COLUMNS))) / BITMAP_BIAS - 1.5
    )
    size = F.greatest(F.round(raw_estimate), F.lit(1.0))
    return balls.select("person", F.lit(hops).alias("hops"), size.alias("size"))


def _iter_bitmap_balls(
    graph: Neighbours, bitmaps: DataFrame, max_hops: int
) -> Iterator[DataFrame]:
    """After each hop, yield the bitwise OR of ``SKETCH_WORD_COLUMNS`` over each node's ball."""
    bit_count = sum(map(F.bit_count, SKETCH_WORD_COLUMNS)).alias("bits")
    has_grown = F.col("grew")
    balls, sender_count = materialize_and_count(
        bitmaps.select("*", bit_count, F.lit(True).alias("grew"))
    )
    for _ in range(max_hops):
        if sender_count:
            updates = balls.filter(has_grown).select("person", *SKETCH_WORD_COLUMNS)
            merged = (
                union_all([graph.send(updates, 2 * sender_count), balls])
                .groupBy("person")
                .agg(
                    *(F.bit_or(word).alias(word) for word in SKETCH_WORD_COLUMNS),
                    F.max("bits").alias("had"),
                )
                .select(
                    "person",
                    *SKETCH_WORD_COLUMNS,
                    bit_count,
                    (bit_count > coalesce_zero("had")).alias("grew"),
                )
            )
            balls, metrics = measured(merged, senders=F.count_if(has_grown))
            sender_count = metrics["senders"]
        yield balls


def _draw_priority_sample(
    sizes: DataFrame, totals: np.ndarray
) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Return the ids, weights and estimated sizes of a priority sample (Duffield et al., 2007)."""
    sizes_by_hop = F.sort_array(F.collect_list(F.struct("hops", "size")))["size"].alias(
        "sizes"
    )
    share = sum(
        F.get("sizes", index) / total for index, total in enumerate(totals.tolist())
    )
    population = sizes.groupBy("person").agg(sizes_by_hop).withColumn("share", share)
    ranked = population.withColumn(
        "wait", deterministic_rand("person") / F.col("share")
    ).orderBy("wait", "person")
    rows = ranked.limit(MAX_PROBES + 1).collect()
    threshold, rows = rows[-1].wait if len(rows) > MAX_PROBES else np.inf, rows[
        :MAX_PROBES
    ]
    weights = np.array([1 / min(1, row.share * threshold) for row in rows])
    return [row.person for row in rows], weights, np.array([row.sizes for row in rows])


def _compute_exact_ball_sizes(
    graph: Neighbours, source_ids: list[int], max_hops: int
) -> np.ndarray:
    """Count the other nodes within each distance of each source, using one bit per BFS."""
    sources = graph.edges.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(F.lit(source_ids).cast("array<bigint>")).alias("at", "person")
    )
    word_exprs = (
        f"if(at DIV 64 = {n}, shiftleft(1L, at), 0L) AS {w}"
        for n, w in enumerate(SKETCH_WORD_COLUMNS)
    )
    balls = _iter_bitmap_balls(
        graph, sources.selectExpr("person", *word_exprs), max_hops
    )
    counts = (
        union_all(ball.withColumn("hop", F.lit(hop)) for hop, ball in enumerate(balls))
        .select(
            "hop", F.posexplode(F.array(*SKETCH_WORD_COLUMNS)).alias("place", "word")
        )
        .groupBy("hop", "place")
        .agg(*(F.expr(f"sum(bit_get(word, {bit}))") for bit in range(64)))
    )
    ball_sizes = np.zeros((len(SKETCH_WORD_COLUMNS), 64, max_hops))
    for hop, word_index, *sizes in counts.collect():
        ball_sizes[word_index, :, hop] = sizes
    return ball_sizes.reshape(-1, max_hops)[: len(source_ids)] - 1


def _estimate_reach() -> Column:
    return F.hll_sketch_estimate("ball") - 1


def _init_hll_balls(graph: Neighbours) -> DataFrame:
    """Build a HyperLogLog sketch of each node and its neighbours."""
    member = F.explode(F.array_append("neighbours", F.col("person"))).alias("near")
    return (
        graph.chunks.select("person", member)
        .groupBy("person")
        .agg(F.hll_sketch_agg("near", SKETCH_BITS).alias("ball"))
    )


def _expand_hll_balls(graph: Neighbours, balls: DataFrame) -> DataFrame:
    """Expand each ball by one hop. The neighbours' balls already cover the node's own."""
    messages = graph.send(balls, graph.person_count * SKETCH_WIDTH)
    return messages.groupBy("person").agg(F.hll_union_agg("ball").alias("ball"))
