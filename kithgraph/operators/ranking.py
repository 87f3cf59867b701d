"""Per-group ranking and top-k operators that tolerate heavily skewed groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithgraph.operators.lineage import materialize, measured
from kithgraph.operators.ordering import Order, with_preceding_aggregates
from kithgraph.operators.skew import Lookup, repartition_for_fanout

RANKS_PER_REQUEST = 1_000


def require_positive(name: str, value: int) -> None:
    """Fail fast with a ``ValueError`` if ``value`` is less than 1."""
    if value < 1:
        raise ValueError(f"{name} must be at least 1, got {value}")


def with_rank(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, row_count: int = 0
) -> DataFrame:
    """Add a consecutive, 1-based ``rank`` within each group. Pass ``row_count`` if it is known."""
    preceding_counts = with_preceding_aggregates(
        df, group_cols, order_by, totals={"rank": F.lit(1)}, size=row_count
    )
    return preceding_counts.withColumn("rank", F.col("rank") + 1)


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their ``rank``.

    Spark limits each group to ``k`` rows per task before the shuffle, but only when ``k`` is within
    ``windowGroupLimitThreshold``.
    """
    require_positive("k", k)
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return with_rank(materialize(df), group_cols, order_by).filter(
            F.col("rank") <= k
        )
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    top_rows = df.withColumn("rank", rank).filter(F.col("rank") <= k)
    return top_rows.withColumn("rank", F.col("rank").cast("bigint"))


def top_overall(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the global top ``k`` rows with their ``rank``. The window runs after the limit."""
    require_positive("k", k)
    rank = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(k).withColumn("rank", rank)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    """Return the first row of each group."""
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def top_k_per_person(scores: DataFrame, score_col: str, k: int) -> DataFrame:
    """Return each person's top ``k`` candidates by ``score_col``, breaking ties by smaller id."""
    return top_per_group(scores, ["person"], [F.desc(score_col), "candidate"], k)


def join_top_n(
    requests: DataFrame, df: DataFrame, join_keys: Sequence[str], order_by: Order
) -> DataFrame:
    """Join each request to the first ``depth`` rows of its group in ``df``, adding ``rank``.

    The rank is part of the join key, so a request is never joined to the rest of its group.
    """
    requests, metrics = measured(requests, deepest=F.max("depth"))
    top_lookup = Lookup.of(
        top_per_group(df, join_keys, order_by, metrics["deepest"] or 1)
    )
    start_ranks = F.sequence(F.lit(1).cast("bigint"), "depth", F.lit(RANKS_PER_REQUEST))
    end_rank = F.least("depth", F.col("_start") + (RANKS_PER_REQUEST - 1))
    return (
        repartition_for_fanout(requests.withColumn("_start", F.explode(start_ranks)))
        .withColumn("rank", F.explode(F.sequence("_start", end_rank)))
        .transform(top_lookup.onto, [*join_keys, "rank"])
        .drop("_start", "depth")
    )
