"""Streaming jobs that process suggestion impressions. Durations are in microseconds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.functions.values import DAY
from kithgraph.operators.activity import join_conversions, compute_suppressions
from kithgraph.operators.adjacency import PAIR_KEY
from kithgraph.operators.events import distinct_impressions
from kithgraph.operators.lineage import materialize, union_all
from kithgraph.sources.stored import AppendTable, KeyedTable
from kithgraph.streaming.add_watch import AddHistory
from kithgraph.streaming.job import StreamJob, with_span


class Conversions(StreamJob):
    """Join each impression to every subsequent add of its candidate within ``window``.

    Each match is written exactly once, by the batch in which the second of its two rows arrives.
    """

    logs = ("suggestion_log", "link_events")

    def __init__(self, spark: SparkSession, folder: str, window: int = DAY):
        super().__init__(folder)
        shown_schema = (
            "impression_id bigint, person bigint, candidate bigint, shown_at timestamp"
        )
        schema = (
            "impression_id bigint, event_id bigint, person bigint, candidate bigint, "
            "delay_seconds bigint"
        )
        self.added = AddHistory(spark, folder)
        self.shown = AppendTable(
            spark,
            f"{folder}/impressions",
            shown_schema,
            ["impression_id"],
            ordered_by="shown_at",
        )
        self.output = AppendTable(
            spark, f"{folder}/matches", schema, ["impression_id", "event_id"]
        )
        self.window = window

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_adds, add_span = self.added.record(batch_df, batch_id)
        shown = distinct_impressions(
            batch_df.filter(F.isnotnull("impression_id")), "shown_at"
        )
        shown, span = with_span(shown, "shown_at")
        new_shown = self.shown.write(
            self.shown.unseen(shown, span.holds("shown_at")), batch_id
        )
        all_adds = self.added.table.read().filter(
            span.holds("occurred_at", self.window)
        )
        stored = (
            self.shown.before(batch_id)
            .read()
            .filter(add_span.holds("shown_at", self.window))
        )
        matches = [
            join_conversions(new_shown, all_adds, self.window),
            join_conversions(stored, new_adds, self.window),
        ]
        self.output.write(union_all(matches), batch_id)

    def result(self) -> DataFrame:
        return self.output.read()


class SuppressionList(StreamJob):
    """Track suggestions to suppress because they were dismissed or shown ``max_shown`` times.

    Only a pair's first ``max_shown`` impressions affect the result, so only those are stored.
    """

    logs = ("suggestion_log",)

    def __init__(self, spark: SparkSession, folder: str, max_shown: int = 3):
        super().__init__(folder)
        schema = (
            "person bigint, candidate bigint, suppressed_at timestamp, reason string, "
            "earliest array<struct<shown_at: timestamp, impression_id: bigint, dismissed: boolean>>"
        )
        self.pairs = KeyedTable(spark, f"{folder}/pairs", schema, PAIR_KEY)
        self.max_shown = max_shown

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        flagged = batch_df.withColumn(
            "dismissed", F.col("outcome").eqNullSafe("dismissed")
        )
        impressions = materialize(
            distinct_impressions(flagged, "shown_at", "dismissed")
        )
        stored = self.pairs.before(batch_id).find(impressions.select(*PAIR_KEY))
        merged = impressions.unionByName(
            stored.select(*PAIR_KEY, F.inline("earliest"))
        ).distinct()
        self.pairs.write(compute_suppressions(merged, self.max_shown), batch_id)

    def result(self) -> DataFrame:
        return self.pairs.read().filter(F.isnotnull("reason")).drop("earliest")
