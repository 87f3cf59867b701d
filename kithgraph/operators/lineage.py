"""Materialize DataFrames in the shared folder so they are computed once and survive executor loss."""

from collections.abc import Iterable
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from kithgraph.session import apply_required_settings, freeing_shuffles
from kithgraph.sources.folders import create_scratch_folder, shared_folder
from kithgraph.sources.tables import overwrite_table

STEPS_PER_WRITTEN_TABLE = 2
FRAMES_PER_WRITTEN_TABLE = 32
COMPACT_PARQUET = {"compression": "zstd", "parquet.writer.version": "PARQUET_2_0"}


def write_scratch_table(df: DataFrame) -> DataFrame:
    """Write ``df`` as a scratch table. Best for large results that benefit from column pruning."""
    apply_required_settings(df.sparkSession)
    return overwrite_table(df, create_scratch_folder(df.sparkSession, "table"))


def write_compact_table(
    df: DataFrame, folder: str | None = None
) -> tuple[DataFrame, int]:
    """Write a large table as compressed Parquet, count its rows, and free its shuffle files."""
    spark = df.sparkSession
    observation = Observation()
    apply_required_settings(spark)
    folder = folder or create_scratch_folder(spark, "table")
    writer = df.observe(observation, F.count("*").alias("rows")).write.options(
        **COMPACT_PARQUET
    )
    with freeing_shuffles(spark):
        writer.parquet(f"{folder}/rows")
    return (
        spark.read.schema(df.schema).parquet(f"{folder}/rows"),
        observation.get["rows"],
    )


def materialize(df: DataFrame, step: int | None = None) -> DataFrame:
    """Compute ``df`` eagerly and truncate its lineage.

    A checkpoint inherits its plan's size estimate, which every self-join in a loop squares until
    planning takes longer than execution. Loops that self-join their state should therefore pass
    their 1-based ``step``. On the first step and periodically after it, a scratch table is written
    instead of a checkpoint, which resets the estimate to the actual size.
    """
    if step is not None and (step - 1) % STEPS_PER_WRITTEN_TABLE == 0:
        return write_scratch_table(df)
    apply_required_settings(df.sparkSession)
    shared_folder(df.sparkSession)
    return df.checkpoint()


def measured(
    df: DataFrame, step: int | None = None, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and evaluate global ``aggregates`` in the same pass."""
    observation = Observation()
    metric_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(df.observe(observation, *metric_exprs), step), observation.get


def materialize_and_count(
    df: DataFrame, step: int | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows in the same pass."""
    materialized_df, metrics = measured(df, step, rows=F.count("*"))
    return materialized_df, metrics["rows"]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    apply_required_settings(combined_df.sparkSession)
    return combined_df


class UnionAccumulator:
    """Accumulates DataFrames in a loop without adding a query plan branch per iteration."""

    def __init__(self) -> None:
        self._written: list[DataFrame] = []
        self._loose: list[DataFrame] = []

    def add(self, df: DataFrame) -> None:
        """Buffer ``df``, flushing the buffer to a scratch table when it is full."""
        self._loose.append(df)
        if len(self._loose) == FRAMES_PER_WRITTEN_TABLE:
            self._written.append(write_scratch_table(union_all(self._loose)))
            self._loose = []

    def rows(self) -> DataFrame:
        """Return the union of all DataFrames added so far."""
        return union_all(self._written + self._loose)
