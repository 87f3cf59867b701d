"""Streaming jobs that process add events from the link event log. Durations are in microseconds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.functions.values import DAY, HOUR, MINUTE, coalesce_zero
from kithgraph.operators.activity import (
    find_bursts,
    window_starts,
    with_reciprocal_adds,
)
from kithgraph.operators.adjacency import LINK_KEY, reverse_edges
from kithgraph.operators.events import distinct_adds
from kithgraph.operators.follow_ups import follow_up_suggestions
from kithgraph.operators.lineage import materialize, measured, union_all
from kithgraph.operators.neighbours import Neighbours
from kithgraph.operators.ranking import top_per_group
from kithgraph.operators.skew import Lookup, semi_join
from kithgraph.sources.stored import DELETED, AppendTable, KeyedTable
from kithgraph.streaming.job import StreamJob, TimeSpan, with_span

ADD_SCHEMA = "event_id bigint, person bigint, friend bigint, occurred_at timestamp"


def _time_ordered_table(spark: SparkSession, path: str, schema: str) -> AppendTable:
    return AppendTable(spark, path, schema, ["event_id"], ordered_by="occurred_at")


class AddHistory:
    """Deduplicated history of all add events."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = _time_ordered_table(spark, f"{folder}/adds", ADD_SCHEMA)

    def record(self, events: DataFrame, batch_id: int) -> tuple[DataFrame, TimeSpan]:
        """Append unseen add events and return them with the time span of the batch's adds."""
        adds, span = with_span(distinct_adds(events), "occurred_at")
        new_adds = self.table.unseen(adds, near=span.holds("occurred_at"))
        return self.table.write(new_adds, batch_id), span


class FollowUpSuggestions(StreamJob):
    """For each add event, suggest ``k`` of the new friend's neighbours in ``adjacency``."""

    needs_graph = True

    def __init__(
        self, spark: SparkSession, folder: str, adjacency: DataFrame, k: int = 3
    ):
        super().__init__(folder)
        schema = (
            "event_id bigint, candidate bigint, person bigint, shared_count bigint, rank bigint, "
            "occurred_at timestamp"
        )
        self.output = _time_ordered_table(spark, f"{folder}/follow_ups", schema)
        self.graph = Neighbours.of_links(adjacency)
        self.k = k

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        adds, span = with_span(distinct_adds(batch_df), "occurred_at")
        new_adds = self.output.unseen(adds, near=span.holds("occurred_at"))
        self.output.write(follow_up_suggestions(new_adds, self.graph, self.k), batch_id)

    def result(self) -> DataFrame:
        return self.output.read().drop("occurred_at")


class ReciprocatedAdds(StreamJob):
    """Track each add's ``returned_at``: its first reciprocal add within ``window``, else null."""

    def __init__(self, spark: SparkSession, folder: str, window: int = 7 * DAY):
        super().__init__(folder)
        schema = f"{ADD_SCHEMA}, returned_at timestamp"
        self.output = KeyedTable(
            spark, f"{folder}/returned_adds", schema, ["event_id", *LINK_KEY]
        )
        self.window = window

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        adds, span = with_span(distinct_adds(batch_df), "occurred_at")
        keys = adds.unionByName(reverse_edges(adds)).select(*LINK_KEY)
        stored = self.output.before(batch_id).find(
            keys, span.holds("occurred_at", self.window)
        )
        merged = materialize(
            union_all([adds, stored.withColumn("is_stored", F.lit(True))])
            .groupBy(*adds.columns)
            .agg(
                F.max("returned_at").alias("earlier"),
                F.max("is_stored").alias("is_stored"),
            )
        )
        # A stored add's reciprocals may not all be loaded, so only accept an earlier returned_at.
        changed = (
            "is_stored IS NULL OR least(returned_at, earlier) IS DISTINCT FROM earlier"
        )
        self.output.write(
            with_reciprocal_adds(merged, self.window).filter(changed), batch_id
        )

    def result(self) -> DataFrame:
        return self.output.read().drop("occurred_at")


class AddBursts(StreamJob):
    """Alert on sessions of adds, at most ``gap`` apart, to at least ``min_friends`` people.

    A late event can extend a session or merge two, so alerts can be updated or retracted. All
    session bounds are stored; a batch recomputes only those within ``gap`` of a person's new adds.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        gap: int = 5 * MINUTE,
        min_friends: int = 15,
    ):
        super().__init__(folder)
        schema = (
            "person bigint, started_at timestamp, ended_at timestamp, add_count bigint, "
            "friend_count bigint"
        )
        self.history = AppendTable(
            spark, f"{folder}/adds", ADD_SCHEMA, ["person", "event_id"]
        )
        self.runs = KeyedTable(
            spark, f"{folder}/runs", schema, ["person", "started_at"]
        )
        self.gap, self.min_friends = gap, min_friends

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        adds, span = with_span(distinct_adds(batch_df), "occurred_at")
        new_df = self.history.write(
            self.history.unseen(adds, span.holds("occurred_at")), batch_id
        )
        new_df = new_df.selectExpr(
            "person", "occurred_at AS started_at", "occurred_at AS ended_at"
        )
        spans, _ = _spans_per_person(new_df)
        stored = spans.onto(
            self.runs.before(batch_id).find(new_df.select("person")), "person"
        )
        start_in_range = F.unix_micros("started_at") - self.gap <= F.col("last")
        end_in_range = F.unix_micros("ended_at") + self.gap >= F.col("first")
        affected = materialize(
            stored.filter(start_in_range & end_in_range).select(*new_df.columns)
        )

        spans, span = _spans_per_person(new_df.union(affected))
        history_df = self.history.find(
            new_df.select("person"), span.holds("occurred_at")
        )
        in_span = F.unix_micros("occurred_at").between(F.col("first"), F.col("last"))
        span_adds = spans.onto(history_df, "person").filter(in_span)
        current = find_bursts(
            materialize(span_adds.select(*adds.columns)), self.gap, min_friends=1
        )
        changes = current.join(
            affected.select(*self.runs.key), list(self.runs.key), "full"
        )
        self.runs.write(changes.withColumn(DELETED, F.isnull("ended_at")), batch_id)

    def result(self) -> DataFrame:
        return self.runs.read().filter(F.col("friend_count") >= self.min_friends)


def _spans_per_person(sessions: DataFrame) -> tuple[Lookup, TimeSpan]:
    """Return each person's ``first`` and ``last`` session timestamps, and the overall time span."""
    spans, metrics = measured(
        sessions.groupBy("person").agg(
            F.min(F.unix_micros("started_at")).alias("first"),
            F.max(F.unix_micros("ended_at")).alias("last"),
        ),
        persons=F.count("*"),
        first=coalesce_zero(F.min("first")),
        last=coalesce_zero(F.max("last")),
    )
    return Lookup(spans, metrics["persons"]), TimeSpan(
        metrics["first"], metrics["last"]
    )


class TrendingPersons(StreamJob):
    """Track the ``top_n`` people in each sliding window by how many distinct people added them.

    Counts only increase, so only a window's previous leaders and newly added people need ranking.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        top_n: int = 5,
        length: int = DAY,
        slide: int = 6 * HOUR,
    ):
        super().__init__(folder)
        if length % slide:
            raise ValueError("the window length must be a multiple of the slide")
        schema = (
            "window_start timestamp, friend bigint, adder_count bigint, rank bigint"
        )
        self.history = AddHistory(spark, folder)
        self.ranking = KeyedTable(
            spark, f"{folder}/ranking", schema, ["window_start", "rank"]
        )
        self.top = top_n
        self.length = length
        self.slide = slide

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_adds, span = self.history.record(batch_df, batch_id)
        group_keys = ["window_start", "friend"]
        window = window_starts("occurred_at", self.length, self.slide).alias(
            "window_start"
        )
        history_df = self.history.table.read().filter(
            span.holds("occurred_at", self.length)
        )
        updated_counts = materialize(
            semi_join(
                history_df.select(window, *LINK_KEY), new_adds.select(window, "friend")
            )
            .groupBy(*group_keys)
            .agg(F.count_distinct("person").alias("adder_count"))
        )
        previous_top = self.ranking.before(batch_id).find(
            updated_counts.select("window_start")
        )
        grouped = union_all([updated_counts, previous_top]).groupBy(*group_keys)
        counts = grouped.agg(F.max("adder_count").alias("adder_count"))
        order = [F.desc("adder_count"), "friend"]
        self.ranking.write(
            top_per_group(counts, ["window_start"], order, self.top), batch_id
        )

    def result(self) -> DataFrame:
        return self.ranking.read()
