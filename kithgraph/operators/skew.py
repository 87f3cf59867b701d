"""Hot key detection and join strategy selection based on measured rather than estimated sizes.

Spark estimates an exploded table at the size of its input, so without a hint it may broadcast a
table of pairs. Joins on such tables set their strategy explicitly through this module.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.values import coalesce_zero
from kithgraph.operators.lineage import materialize_and_count, materialize, measured
from kithgraph.settings import (
    BROADCAST_ROWS,
    CHUNK_SIZE,
    IntSetting,
    num_partitions,
    num_partitions_for_rows,
)

# Hash table footprint of a narrow row (a few ids), and the number of array ids of equal size.
NARROW_ROW_BYTES = 64
IDS_PER_ROW = 8
# Salt buckets are hashed to arbitrary tasks; using several per task balances the load.
SPLITS_PER_TASK = 4
KEYS_PER_BLOOM_WORD = 4


def repartition_for_fanout(df: DataFrame, *keys: str, rows: float = 0) -> DataFrame:
    """Repartition before a fan-out, with an explicit partition count that Spark will not coalesce.

    The partition count scales with ``rows``, the workload size in narrow rows.
    """
    return df.repartition(num_partitions_for_rows(df, rows), *keys)


def repartition_isolating_hot_keys(
    df: DataFrame, key: str, hot_keys: "Lookup", rows: float
) -> list[DataFrame]:
    """Apply :func:`repartition_for_fanout` by ``key``, returning any hot key rows separately."""
    if not hot_keys.rows:
        return [repartition_for_fanout(df, key, rows=rows)]
    keys = with_join_hint(hot_keys.table.toDF(key), hot_keys.rows)
    non_skewed = repartition_for_fanout(df.join(keys, key, "left_anti"), key, rows=rows)
    return [non_skewed, df.join(keys, key, "left_semi")]


def with_join_hint(
    df: DataFrame, rows: float, limit: IntSetting = BROADCAST_ROWS
) -> DataFrame:
    """Add a join hint to a DataFrame whose size is at most ``rows`` narrow rows.

    Uses a broadcast join if the size is within ``limit``, otherwise a sort-merge join, which can
    spill to disk. If the other side may be skewed, use a :class:`Lookup` instead.
    """
    return F.broadcast(df) if rows <= limit.of(df) else df.hint("merge")


def prepare_lookup(
    df: DataFrame, width: Column | float = 1, limit: IntSetting = BROADCAST_ROWS
) -> DataFrame:
    """Materialize, measure and hint a join side. Each row counts as ``width`` narrow rows."""
    lookup = Lookup.of(df, width, limit)
    return with_join_hint(lookup.table, lookup.rows, limit)


@dataclass(frozen=True)
class Lookup:
    """A lookup table of at most ``rows`` narrow rows, for joins on potentially skewed keys.

    It is broadcast if its size is within ``limit``, and joined with :func:`salted_join` otherwise.
    """

    table: DataFrame
    rows: float
    limit: IntSetting = BROADCAST_ROWS

    @classmethod
    def of(
        cls,
        df: DataFrame,
        width: Column | float = 1,
        limit: IntSetting = BROADCAST_ROWS,
    ) -> Self:
        """Materialize and measure ``df``. Each row counts as ``width`` narrow rows."""
        materialized, metrics = measured(df, rows=F.sum(F.lit(width)))
        return cls(materialized, metrics["rows"] or 0, limit)

    def named(self, *names: str) -> Self:
        """Return a copy with the columns renamed."""
        return replace(self, table=self.table.toDF(*names))

    def select(self, *expressions: str) -> Self:
        """Return a copy projected to the given SQL expressions."""
        return replace(self, table=self.table.selectExpr(*expressions))

    def onto(
        self,
        rows: DataFrame,
        keys: str | Sequence[str],
        how: str = "inner",
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Join ``rows`` to the lookup table. ``how`` must be an inner or left-side join type."""
        keys = [keys] if isinstance(keys, str) else list(keys)
        if self.rows <= self.limit.of(rows):
            return rows.join(F.broadcast(self.table), keys, how)
        return salted_join(rows, self.table, keys, how, like=like)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    by: Sequence[str] | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``table`` of any size, salting the hot keys of ``rows`` to reduce skew.

    A key is hot if it has more than half an average partition's rows. Its rows are assigned to salt
    buckets by a hash of the ``by`` columns (default: all), and the matching ``table`` rows are
    replicated to each bucket. Fewer than two keys per partition can be hot, which bounds their
    broadcast. ``how`` must be an inner or left-side join type. ``rows`` is scanned twice, unless
    the keys can be counted in ``like``, a cheaper table with the same keys.
    """
    keys, key_count = list(keys), F.col("_load")
    counts_by_key = (
        (rows if like is None else like).groupBy(*keys).agg(F.count("*").alias("_load"))
    )
    rows_per_partition = counts_by_key.select(
        F.sum(key_count) / num_partitions(rows)
    ).scalar()
    num_buckets = F.ceil(SPLITS_PER_TASK * key_count / rows_per_partition).alias(
        "_pieces"
    )
    is_hot = key_count > F.greatest(rows_per_partition / 2, F.lit(CHUNK_SIZE.of(rows)))
    hot_keys, num_hot_keys = materialize_and_count(
        counts_by_key.filter(is_hot).select(*keys, num_buckets)
    )
    if num_hot_keys == 0:
        return rows.join(table.hint("merge"), keys, how)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_buckets = df.join(F.broadcast(hot_keys), keys, "left").fillna(
            {"_pieces": 1}
        )
        return with_buckets.withColumn("_salt", salt).drop("_pieces")

    # Null keys never match, so those rows can go to any partition.
    has_key = reduce(and_, map(F.isnotnull, keys))
    row_hash = F.xxhash64(*(by or rows.columns))
    salted_rows = add_salt(
        rows, F.when(has_key, F.pmod(row_hash, F.col("_pieces"))).otherwise(row_hash)
    )
    replicated_table = add_salt(
        table, F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
    )
    return salted_rows.join(replicated_table.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys`` on all columns of ``keys``. Both sides may be skewed."""
    return Lookup.of(keys.distinct()).onto(rows, keys.columns, "left_semi")


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches for ``keys``.

    ``rows`` is not shuffled; ``keys`` is scanned twice to build a Bloom filter of bounded size.
    The first result may contain false positives, so it must be followed by an exact join.
    """
    # Equal numbers only hash to the same value if they have the same type.
    key_casts = {
        name: F.col(name).try_cast(rows.schema[name].dataType) for name in keys.columns
    }
    keys = keys.withColumns(key_casts)
    num_words = max(
        1, min(keys.count() // KEYS_PER_BLOOM_WORD, BROADCAST_ROWS.of(rows))
    )
    key_hash = F.xxhash64(*keys.columns)
    word_index = F.pmod(F.shiftright(key_hash, 12), F.lit(num_words))
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    bitmask = first_bit.bitwiseOR(second_bit)
    bloom_filter = F.broadcast(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(bitmask).alias("_bits"))
    )
    might_match = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return rows.join(bloom_filter, might_match, "left_semi"), rows.join(
        bloom_filter, might_match, "left_anti"
    )


def sparse_join(rows: DataFrame, side: Lookup, keys: Sequence[str]) -> DataFrame:
    """Run an inner join in which few ``rows`` match, without shuffling most non-matching rows."""
    if side.rows > side.limit.of(rows):
        rows, _ = split_by_bloom_filter(rows, side.table.select(*keys))
    return rows.join(with_join_hint(side.table, side.rows, side.limit), list(keys))


def with_row_ids(df: DataFrame, id_col: str) -> DataFrame:
    """Repartition and add unique row ids, materialized so that task retries cannot change them."""
    return materialize(
        repartition_for_fanout(df).withColumn(id_col, F.monotonically_increasing_id())
    )


def text_width(column: str) -> Column:
    """Estimate the size, in narrow rows, of a row containing this text column."""
    return 1 + coalesce_zero(F.octet_length(column)) / NARROW_ROW_BYTES


def split_hot_keys(
    rows: DataFrame, keys: Sequence[str], threshold: int, weight: Column | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into non-skewed and hot key rows. The latter is None if no key is hot.

    A key is hot if its row count, or its sum of ``weight`` if given, exceeds ``threshold``. Keys
    must not be null.
    """
    keys = list(keys)
    key_weight = F.count("*") if weight is None else F.sum(weight)
    weights_by_key = rows.groupBy(*keys).agg(key_weight.alias("load"))
    hot_keys = Lookup.of(weights_by_key.filter(F.col("load") > threshold).select(*keys))
    if hot_keys.rows == 0:
        return rows, None
    flagged = hot_keys.select("*", "true AS _is_hot").onto(rows, keys, "left")
    is_hot = F.isnotnull("_is_hot")
    return flagged.filter(~is_hot).drop("_is_hot"), flagged.filter(is_hot).drop(
        "_is_hot"
    )
