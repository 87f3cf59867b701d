"""Build near-duplicate groups from exact duplicates and similarity edges between distinct records."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.graph.components import find_component_leaders
from kithgraph.llm.corpus import KEY_COLUMNS, settle
from kithgraph.operators.adjacency import ENDPOINT_COLUMNS
from kithgraph.operators.skew import salted_join


def unique_row_digest() -> Column:
    """Return a digest of the row key, for rows that must never count as duplicates."""
    return F.unhex(F.sha1(F.to_json(F.struct(*KEY_COLUMNS))))


def collapse_exact_duplicates(
    df: DataFrame, content_columns: Sequence[str]
) -> DataFrame:
    """Return one row per ``digest`` with a ``node`` id, ``content_columns`` and a ``copies`` count.

    Partial aggregation runs before the shuffle, so a large duplicate group does not cause skew.
    """
    collapsed = df.groupBy("digest").agg(
        F.count("*").alias("copies"),
        *(F.first(name).alias(name) for name in content_columns),
    )
    return settle(collapsed.withColumn("node", F.monotonically_increasing_id()))


def find_component_roots(links: DataFrame) -> DataFrame:
    """Map each ``node`` in ``links(node, other)`` to the ``root`` of its connected component."""
    edges = (
        links.select("node", "other").filter("node <> other").toDF(*ENDPOINT_COLUMNS)
    )
    return find_component_leaders(edges).toDF("node", "root")


def with_root(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each node's ``root``. An isolated node is its own root."""
    joined = nodes.join(roots.hint("merge"), "node", "left")
    return joined.withColumn("root", F.coalesce("root", "node"))


def assign_component_ids(df: DataFrame, nodes: DataFrame, id_column: str) -> DataFrame:
    """Join rows to their nodes and pick the first row of each component as its representative.

    Adds ``component_id``, the representative's id, and ``kept``, which flags the representative.
    """
    members = settle(salted_join(df, nodes, ["digest"], by=KEY_COLUMNS))
    representatives = members.groupBy("root").agg(
        F.min(F.struct(*KEY_COLUMNS, id_column)).alias("first")
    )
    is_first = (F.col("id") == F.col("first.id")) & (
        F.col("version") == F.col("first.version")
    )
    joined = salted_join(members, representatives, ["root"], by=KEY_COLUMNS)
    return joined.withColumns(
        {"component_id": F.col("first")[id_column], "kept": is_first}
    )


def union_components(
    labels: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> None:
    """Union the components of each edge in place, labelling each by its smallest node index."""
    while len(unmerged := np.flatnonzero(labels[sources] != labels[targets])):
        sources = labels[sources[unmerged]]
        targets = labels[targets[unmerged]]
        np.minimum.at(
            labels, np.maximum(sources, targets), np.minimum(sources, targets)
        )
        while (labels != (parent_labels := labels[labels])).any():
            labels[:] = parent_labels
