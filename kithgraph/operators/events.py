"""Filtering and deduplication of the event and impression logs. Rows sharing an id are duplicates."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.operators.ranking import require_positive


def link_changes(events: DataFrame) -> DataFrame:
    """Return add and remove events as ``(person, friend, present, changed_at, event_id)``.

    Self-loops are dropped. Duplicates are kept because applying a change is idempotent.
    """
    return events.filter("kind IN ('add', 'remove') AND friend <> person").selectExpr(
        "person",
        "friend",
        "kind = 'add' AS present",
        "occurred_at AS changed_at",
        "event_id",
    )


def as_initial_changes(edges: DataFrame) -> DataFrame:
    """Convert stored edges to adds with a null timestamp and id, so they sort before all events."""
    return edges.select(
        "person",
        "friend",
        F.lit(True).alias("present"),
        F.lit(None).cast("timestamp").alias("changed_at"),
        F.lit(None).cast("bigint").alias("event_id"),
    )


def added_links(events: DataFrame) -> DataFrame:
    """Return the distinct ``(person, friend)`` pairs that were ever added."""
    return link_changes(events).filter("present").select("person", "friend").distinct()


def distinct_adds(events: DataFrame) -> DataFrame:
    """Return distinct adds, excluding self-loops, as ``(event_id, person, friend, occurred_at)``."""
    adds = events.filter("kind = 'add' AND friend <> person")
    return adds.select("event_id", "person", "friend", "occurred_at").distinct()


def distinct_impressions(impression_log: DataFrame, *extra_cols: str) -> DataFrame:
    """Return distinct ``(impression_id, person, candidate, *extra_cols)`` rows for known viewers."""
    with_viewer = impression_log.filter(F.isnotnull("person"))
    return with_viewer.select(
        "impression_id", "person", "candidate", *extra_cols
    ).distinct()


def split_by_arrival(log: DataFrame, batches: int) -> list[DataFrame]:
    """Split a log into ``batches`` equal intervals of ``received_at``, oldest first."""
    require_positive("batches", batches)
    received_micros = F.unix_micros("received_at")
    min_micros, max_micros = log.agg(
        F.min(received_micros), F.max(received_micros)
    ).first()
    if min_micros is None:
        return [log]
    interval = (max_micros - min_micros) // batches + 1
    boundaries = [
        F.timestamp_micros(F.lit(min_micros + interval * index))
        for index in range(batches + 1)
    ]
    received_at = F.col("received_at")
    return [
        log.filter((received_at >= start) & (received_at < end))
        for start, end in pairwise(boundaries)
    ]
