"""Global row numbers and running aggregates over ordered data of any size.

A window function processes a whole group in one task. This module instead splits the sorted data
into ranges that are processed in parallel, and carries values forward via one summary row per range.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithgraph.functions.values import coalesce_zero
from kithgraph.operators.lineage import materialize, measured, write_compact_table
from kithgraph.operators.skew import Lookup, split_hot_keys, repartition_for_fanout
from kithgraph.settings import (
    GROUP_ROWS,
    PAIR_BROADCAST_ROWS,
    num_partitions,
    num_partitions_for_rows,
)

Order = Sequence[Column | str]

ROW_COL = "_row"
RANGE_COL = "_range"
# Part file numbers have five digits, so file names sort in partition order only up to this limit.
MAX_RANGES = 100_000


def range_partition_and_sort(
    df: DataFrame, order_by: Order, num_ranges: int | None = None
) -> DataFrame:
    """Sort into ``num_ranges`` range partitions, by default enough for each to fit in memory.

    Spark samples the input for range boundaries before shuffling it. The input is written first,
    so that the upstream plan runs only once and its shuffle files are freed.
    """
    materialized_df, row_count = write_compact_table(df)
    return _sort_by_range(
        materialized_df, order_by, num_ranges or num_range_partitions(df, row_count)
    )


def num_range_partitions(df: DataFrame, size: float) -> int:
    """Return the number of range partitions needed to sort ``size`` rows in memory."""
    return min(num_partitions_for_rows(df, size), MAX_RANGES)


def _sort_by_range(
    materialized_df: DataFrame, order_by: Order, num_ranges: int
) -> DataFrame:
    return materialized_df.repartitionByRange(
        num_ranges, *order_by
    ).sortWithinPartitions(*order_by)


def _with_range_and_row_ids(sorted_df: DataFrame) -> DataFrame:
    """Add partition and row ids. Range boundaries are sampled, so evaluate the result only once."""
    return sorted_df.withColumns(
        {RANGE_COL: F.spark_partition_id(), ROW_COL: F.monotonically_increasing_id()}
    )


def _build_sorted_ranges(df: DataFrame, order_by: Order) -> DataFrame:
    return _with_range_and_row_ids(
        _sort_by_range(materialize(df), order_by, num_partitions(df))
    )


def assign_global_positions(
    indexed_df: DataFrame, segment_cols: Sequence[str]
) -> DataFrame:
    """Convert ``_row``, consecutive within each ``segment_cols`` group, to a global ``position``.

    ``indexed_df`` is scanned twice. The job fails if the second scan is partitioned differently.
    """
    # The unpartitioned window only processes one row per partition or file split.
    segments = indexed_df.groupBy(*segment_cols).agg(
        F.min(ROW_COL).alias("_first"), F.max(ROW_COL).alias("_last")
    )
    row_id = F.col(ROW_COL)
    first_id = F.col("_first")
    last_id = F.col("_last")
    cumulative_count = F.sum(last_id - first_id + 1).over(Window.orderBy(*segment_cols))
    position = F.when(
        row_id.between(first_id, last_id), F.col("_through") + (row_id - last_id)
    )
    return (
        Lookup.of(segments.withColumn("_through", cumulative_count))
        .onto(indexed_df, segment_cols, "left")
        .withColumn(
            "position",
            position.otherwise(F.raise_error("the rows moved since counted")),
        )
        .drop(*segment_cols, ROW_COL, "_first", "_last", "_through")
    )


def with_position(df: DataFrame, order_by: Order) -> DataFrame:
    """Add ``position``, a consecutive 1-based row number over the whole table."""
    return _assign_range_positions(range_partition_and_sort(df, order_by))


def _assign_range_positions(sorted_df: DataFrame) -> DataFrame:
    indexed_df, _ = write_compact_table(_with_range_and_row_ids(sorted_df))
    return assign_global_positions(indexed_df, [RANGE_COL])


def with_position_prepartitioned(
    df: DataFrame, order_by: Order, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`with_position`, but skip the shuffle if ``df`` is already range-partitioned.

    Each partition is sorted, written, and treated as one segment per value of ``group_cols``, a
    prefix of ``order_by``. If no segments overlap, all positions are derived from their sizes.
    """
    indexed_df, row_count = write_compact_table(
        _with_range_and_row_ids(df.sortWithinPartitions(*order_by))
    )
    segment_cols = [RANGE_COL, *group_cols]
    row_id = F.col(ROW_COL)
    boundary_rank = F.col("_place")
    boundary_rows = [
        F.struct(*(agg_fn(name, ROW_COL).alias(name) for name in indexed_df.columns))
        for agg_fn in (F.min_by, F.max_by)
    ]
    # The unpartitioned windows only process the first and last row of each segment.
    segments, metrics = measured(
        indexed_df.groupBy(*segment_cols)
        .agg(F.array(*boundary_rows).alias("_ends"))
        .select(F.inline("_ends"))
        .withColumn("_place", F.row_number().over(Window.orderBy(*order_by, ROW_COL)))
        .groupBy(*segment_cols)
        .agg(
            F.max(row_id).alias("_last"),
            (F.max(row_id) - F.min(row_id) + 1).alias("_size"),
            F.min(boundary_rank).alias("_start"),
            (F.max(boundary_rank) > F.min(boundary_rank) + 1).alias("_overlaps"),
        )
        .withColumn("_through", F.sum("_size").over(Window.orderBy("_start"))),
        pieces=F.count("*"),
        apart=F.count_if(
            reduce(and_, map(F.isnotnull, segment_cols), ~F.col("_overlaps"))
        ),
    )
    if metrics["apart"] < metrics["pieces"]:
        return _assign_range_positions(
            _sort_by_range(
                indexed_df.drop(RANGE_COL, ROW_COL),
                order_by,
                num_range_partitions(df, row_count),
            )
        )
    offsets = segments.selectExpr(*segment_cols, "_through - _last AS _shift")
    return (
        Lookup(offsets, metrics["pieces"], PAIR_BROADCAST_ROWS)
        .onto(indexed_df, segment_cols)
        .select(*df.columns, (row_id + F.col("_shift")).alias("position"))
    )


def with_preceding_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    *,
    totals: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
    size: int = 0,
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group, excluding the current row.

    ``totals`` are sums, 0 for the first row; ``latest`` are the last non-null values. Empty
    ``group_cols`` treats the table as one group. ``df`` is scanned more than once. Pass its row
    count as ``size`` to scale the number of partitions accordingly.
    """
    totals, latest = totals or {}, latest or {}

    def aggregate_over_window(
        input_df: DataFrame, partition_cols: Sequence[str], sort_cols: Order
    ) -> DataFrame:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*sort_cols)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return input_df.withColumns(
            {name: coalesce_zero(F.sum(name).over(window)) for name in totals}
            | {name: F.last(name, ignorenulls=True).over(window) for name in latest}
        )

    def aggregate_by_range(input_df: DataFrame) -> DataFrame:
        segment_cols = [*group_cols, RANGE_COL]
        sorted_df = materialize(
            _build_sorted_ranges(input_df, [*group_cols, *order_by])
        )
        summaries = sorted_df.groupBy(*segment_cols).agg(
            *(F.sum(name).alias(name) for name in totals),
            *(
                F.max_by(name, F.when(F.isnotnull(name), F.col(ROW_COL))).alias(name)
                for name in latest
            ),
        )
        # A group has at most one summary per range, so this window is small even if unpartitioned.
        prefix_aggregates = aggregate_over_window(
            summaries, group_cols, [RANGE_COL]
        ).select(*segment_cols, F.struct(*totals, *latest).alias("_carried"))
        return (
            aggregate_over_window(sorted_df, segment_cols, [ROW_COL])
            .transform(Lookup.of(prefix_aggregates).onto, segment_cols)
            .withColumns(
                {name: F.col(name) + F.col("_carried")[name] for name in totals}
                | {name: F.coalesce(name, F.col("_carried")[name]) for name in latest}
            )
            .drop(RANGE_COL, ROW_COL, "_carried")
        )

    df = df.withColumns({**totals, **latest})
    if not group_cols:
        return aggregate_by_range(df)
    regular_df, hot_df = split_hot_keys(df, group_cols, GROUP_ROWS.of(df))
    regular_df = (
        repartition_for_fanout(regular_df, *group_cols, rows=size)
        if size
        else regular_df
    )
    result = aggregate_over_window(regular_df, group_cols, order_by)
    return result if hot_df is None else result.unionByName(aggregate_by_range(hot_df))
