"""Engagement metrics and attribution for suggestion impressions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.values import DAY, utc_date
from kithgraph.operators.adjacency import PAIR_KEY
from kithgraph.operators.events import distinct_adds, distinct_impressions
from kithgraph.operators.lineage import materialize, union_all
from kithgraph.operators.ordering import with_preceding_aggregates
from kithgraph.operators.skew import (
    prepare_lookup,
    semi_join,
    split_hot_keys,
    repartition_for_fanout,
)
from kithgraph.settings import GROUP_ROWS

# 2^14 registers give a standard error of 0.8%; the error is negligible while a sketch is sparse.
AUDIENCE_SKETCH_BITS = 14


def find_blocked_impressions(impression_log: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the impressions shown while a block was active, and who set it (``blocked_by``).

    A block with a null timestamp is treated as always active. Only the earliest block in each
    direction is used, so duplicate blocks do not fan out the join.
    """
    active_since = F.coalesce(F.unix_micros("blocked_at"), F.lit(-(2**63)))
    by_person = blocks.select(
        "person", F.col("blocked").alias("candidate"), active_since.alias("own")
    )
    by_candidate = by_person.toDF("candidate", "person", "theirs")
    earliest_blocks = (
        union_all([by_person, by_candidate])
        .groupBy(*PAIR_KEY)
        .agg(F.min("own").alias("own"), F.min("theirs").alias("theirs"))
    )
    has_person_block, has_candidate_block = (
        F.col(side) <= F.unix_micros("shown_at") for side in ("own", "theirs")
    )
    blocked_by = (
        F.when(has_person_block & has_candidate_block, "both")
        .when(has_person_block, "person")
        .when(has_candidate_block, "candidate")
    )
    flagged = impression_log.join(prepare_lookup(earliest_blocks), PAIR_KEY).withColumn(
        "blocked_by", blocked_by
    )
    return distinct_impressions(
        flagged.filter(F.isnotnull("blocked_by")), "shown_at", "blocked_by"
    )


def attribute_adds(
    events: DataFrame, impression_log: DataFrame, window: int = 7 * DAY
) -> DataFrame:
    """Attribute each add to the pair's last impression in the preceding ``window`` microseconds.

    To avoid a range join, both boundaries of each add's window are sorted together with the pair's
    impressions. ``match_count`` is the difference between the running counts at those boundaries.
    """
    adds = materialize(distinct_adds(events).withColumnRenamed("friend", "candidate"))
    impressions = distinct_impressions(
        semi_join(impression_log, adds.select(*PAIR_KEY)), "surface", "shown_at"
    ).select(
        *PAIR_KEY,
        F.unix_micros("shown_at").alias("at"),
        F.lit(0).alias("edge"),
        F.struct("impression_id", "surface").alias("impression"),
    )
    boundaries = [
        adds.select(
            *PAIR_KEY, "event_id", (F.unix_micros("occurred_at") - offset).alias("at")
        ).withColumn("edge", F.lit(sign))
        for sign, offset in [(-1, window), (1, 0)]
    ]
    running_totals = with_preceding_aggregates(
        union_all([materialize(impressions), *boundaries]),
        PAIR_KEY,
        ["at", "edge", "impression.impression_id"],
        totals={"shown": F.isnotnull("impression").cast("int")},
        latest={"last": F.col("impression")},
    )
    return (
        running_totals.filter("edge <> 0")
        .groupBy("event_id")
        .agg(
            F.sum(F.col("edge") * F.col("shown")).alias("match_count"),
            F.max_by("last", "edge").alias("last"),
        )
        .withColumn("credited", F.when(F.col("match_count") > 0, F.col("last")))
        .select("event_id", "credited.*", "match_count")
    )


def compute_funnel(impression_log: DataFrame) -> DataFrame:
    """Count impressions, viewers and outcomes by UTC day, by surface, by slot and in total.

    A single shuffle by person into bounded partitions handles both deduplication and viewer counts.
    Null viewers and hot keys would skew a partition, so they are distributed and counted separately.
    """
    impressions = impression_log.select(
        "impression_id",
        "person",
        "outcome",
        utc_date("shown_at").alias("day"),
        "surface",
        "slot",
    )
    regular, hot = split_hot_keys(
        impressions.filter(F.isnotnull("person")),
        ["person"],
        GROUP_ROWS.of(impression_log),
    )
    anonymous = impressions.filter(F.isnull("person"))
    dimensions = {
        "day": F.col("day").cast("string"),
        "surface": F.coalesce("surface", F.lit("unknown")),
        "slot": F.col("slot").cast("string"),
        "total": F.lit("all"),
    }
    counts = {
        "impressions": F.count("*"),
        "requested": F.count_if(F.col("outcome") == "requested"),
        "dismissed": F.count_if(F.col("outcome") == "dismissed"),
        "answered": F.count("outcome"),
    }
    breakdowns = [
        F.struct(F.lit(name).alias("breakdown"), bucket.alias("bucket"))
        for name, bucket in dimensions.items()
    ]
    subsets = [
        repartition_for_fanout(
            regular, "person", rows=len(dimensions) * impression_log.count()
        ),
        anonymous if hot is None else anonymous.unionByName(hot),
    ]
    per_viewer = union_all(
        subset.distinct()
        .select("person", "outcome", F.inline(F.array(*breakdowns)))
        .groupBy("breakdown", "bucket", "person")
        .agg(*(count.alias(name) for name, count in counts.items()))
        for subset in subsets
    )
    return per_viewer.groupBy("breakdown", "bucket").agg(
        F.sum("impressions").alias("impressions"),
        F.count("person").alias("viewers"),
        F.sum("requested").alias("requested"),
        F.sum("dismissed").alias("dismissed"),
        F.try_divide(F.sum("requested"), F.sum("answered")).alias("request_rate"),
    )


def experiment_readout(
    impression_log: DataFrame, control_arm: str = "control"
) -> DataFrame:
    """Compute each arm's request rate per viewer, with a pooled z-test against ``control_arm``.

    The rate is the share of viewers who sent a request. Viewers in more than one arm are excluded.
    """
    arm_stats = materialize(
        impression_log.filter("person IS NOT NULL AND arm IS NOT NULL")
        .groupBy("person", "arm")
        .agg(F.count_if(F.col("outcome") == "requested").alias("requests"))
        .groupBy("person")
        .agg(
            F.count("*").alias("arms"),
            F.max("arm").alias("arm"),
            F.max("requests").alias("sent"),
        )
        .filter("arms = 1")
        .groupBy("arm")
        .agg(
            F.count("*").alias("persons"),
            F.count_if(F.col("sent") > 0).alias("requesters"),
        )
        .withColumn("request_rate", F.col("requesters") / F.col("persons"))
    )
    control_stats = (
        arm_stats.filter(F.col("arm") == control_arm).select(F.struct("*")).scalar()
    )
    pooled_rate = F.expr("(requesters + base.requesters) / (persons + base.persons)")
    standard_error = F.sqrt(
        pooled_rate * (1 - pooled_rate) * F.expr("1 / persons + 1 / base.persons")
    )
    z_score = F.try_divide(F.expr("request_rate - base.request_rate"), standard_error)
    return (
        arm_stats.withColumn("base", control_stats)
        .withColumn("z_score", F.when(F.col("arm") != control_arm, z_score))
        .drop("base")
    )


def weekly_audience(impression_log: DataFrame) -> DataFrame:
    """Estimate each candidate's distinct ``viewers`` per UTC week using mergeable HLL sketches."""
    sketch = F.hll_sketch_agg("person", AUDIENCE_SKETCH_BITS)
    return (
        impression_log.filter(F.isnotnull("person"))
        .groupBy("candidate", F.trunc(utc_date("shown_at"), "week").alias("week_start"))
        .agg(F.hll_sketch_estimate(sketch).alias("viewers"))
    )
