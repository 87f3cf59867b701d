"""Activity patterns in add events, ``(event_id, person, friend, occurred_at)``, and impressions.

These are plain batch operators. The streaming jobs apply them to the rows affected by a
micro-batch. Durations are in microseconds.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithgraph.functions.values import SECOND, floor_div, period_index
from kithgraph.operators.adjacency import (
    ENDPOINT_COLUMNS,
    PAIR_KEY,
    canonical_endpoints,
)
from kithgraph.operators.ordering import with_preceding_aggregates
from kithgraph.operators.ranking import top_per_group


def with_reciprocal_adds(adds: DataFrame, window: int) -> DataFrame:
    """Add ``returned_at``, the time of the first reciprocal add 0 to ``window`` later, inclusive."""
    occurred_at = F.col("occurred_at")
    is_ascending = F.col("person") < F.col("friend")
    # Emit each add as both a match row and a probe row; match rows sort first on timestamp ties.
    exploded = adds.select(
        "*", *canonical_endpoints(), F.explode(F.lit([False, True])).alias("asks")
    )
    with_next_adds = with_preceding_aggregates(
        exploded,
        ENDPOINT_COLUMNS,
        [occurred_at.desc(), "asks"],
        latest={
            "next_up": F.when(is_ascending, occurred_at),
            "next_down": F.when(~is_ascending, occurred_at),
        },
    )
    reciprocal_at = F.when(is_ascending, F.col("next_down")).otherwise(F.col("next_up"))
    in_window = F.unix_micros(reciprocal_at) - F.unix_micros(occurred_at) <= window
    return with_next_adds.filter("asks").select(
        *adds.columns, F.when(in_window, reciprocal_at).alias("returned_at")
    )


def find_bursts(adds: DataFrame, max_gap: int, min_friends: int) -> DataFrame:
    """Sessionize each person's adds and keep sessions with at least ``min_friends`` distinct friends.

    A session ends when consecutive adds are more than ``max_gap`` apart. Adds are pre-aggregated
    into time buckets of that width, which cannot contain a session boundary, so the window
    processes a bounded number of rows per day regardless of an account's event rate.
    """
    bucketed = adds.withColumn("slot", period_index("occurred_at", max_gap))
    person_window = Window.partitionBy("person").orderBy("slot")
    gap = F.unix_micros("first") - F.unix_micros(F.lag("last").over(person_window))
    sessions = (
        bucketed.groupBy("person", "slot")
        .agg(
            F.min("occurred_at").alias("first"),
            F.max("occurred_at").alias("last"),
            F.count("*").alias("adds"),
        )
        .withColumn("breaks", gap > max_gap)
        .withColumn("run", F.count_if("breaks").over(person_window))
        .withColumn("adds", F.sum("adds").over(Window.partitionBy("person", "run")))
        .filter(F.col("adds") >= min_friends)
    )
    return (
        bucketed.join(sessions.select("person", "slot", "run"), ["person", "slot"])
        .groupBy("person", "run")
        .agg(
            F.min("occurred_at").alias("started_at"),
            F.max("occurred_at").alias("ended_at"),
            F.count("*").alias("add_count"),
            F.count_distinct("friend").alias("friend_count"),
        )
        .filter(F.col("friend_count") >= min_friends)
        .drop("run")
    )


def window_starts(timestamp_col: str, duration: int, slide: int) -> Column:
    """Explode into one row per start time of the sliding windows containing ``timestamp_col``."""
    last_index = period_index(timestamp_col, slide)
    starts = (
        F.timestamp_micros((last_index - offset) * slide)
        for offset in range(duration // slide)
    )
    return F.explode(F.array(*starts))


def join_conversions(impressions: DataFrame, adds: DataFrame, window: int) -> DataFrame:
    """Join each impression to every add of its candidate that follows within ``window``.

    The period is part of the join key, so an impression is only compared with the pair's adds in
    the same or the next period.
    """
    shown_period = period_index("shown_at", window)
    bucketed_impressions = impressions.withColumn(
        "period", F.explode(F.array(shown_period, shown_period + 1))
    )
    bucketed_adds = adds.withColumnRenamed("friend", "candidate").withColumn(
        "period", period_index("occurred_at", window)
    )
    delay = F.unix_micros("occurred_at") - F.unix_micros("shown_at")
    return (
        bucketed_impressions.join(bucketed_adds, [*PAIR_KEY, "period"])
        .filter(delay.between(0, window))
        .select(
            "impression_id",
            "event_id",
            *PAIR_KEY,
            floor_div(delay, SECOND).alias("delay_seconds")
        )
    )


def compute_suppressions(impressions: DataFrame, max_shown: int) -> DataFrame:
    """Return each pair's first ``max_shown`` impressions (``earliest``) and its suppression time.

    ``impressions`` must hold distinct ``(person, candidate, shown_at, impression_id, dismissed)``
    rows. ``reason`` is ``dismissed``, ``overshown``, or null while the pair may still be shown.
    """
    dismissed_at = F.min(F.when(F.col("dismissed"), F.col("shown_at")))
    cap_reached_at = F.min(F.when(F.col("rank") == max_shown, F.col("shown_at")))
    reason = F.when(F.max("dismissed"), "dismissed").when(
        F.count("*") == max_shown, "overshown"
    )
    return (
        top_per_group(impressions, PAIR_KEY, ["shown_at", "impression_id"], max_shown)
        .groupBy(*PAIR_KEY)
        .agg(
            F.coalesce(dismissed_at, cap_reached_at).alias("suppressed_at"),
            reason.alias("reason"),
            F.collect_list(F.struct("shown_at", "impression_id", "dismissed")).alias(
                "earliest"
            ),
        )
    )
