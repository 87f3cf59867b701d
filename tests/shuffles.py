"""Helpers to force large-table query plans on small inputs and measure shuffle writes."""

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kithgraph.settings import BROADCAST_ROWS, PAIR_BROADCAST_ROWS
from tests.support import make_df


def large_table_session(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS.key, 100)
    session.conf.set(PAIR_BROADCAST_ROWS.key, 100)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    return session


def make_ring_graph(spark: SparkSession, n_people: int, radius: int) -> DataFrame:
    """Build a ring lattice linking each person to the nearest ``radius`` ids on either side."""
    offsets = [offset for offset in range(-radius, radius + 1) if offset]
    return make_df(
        spark,
        [(n, [(n + offset) % n_people for offset in offsets]) for n in range(n_people)],
    )


@contextmanager
def shuffled(spark: SparkSession) -> Iterator[Counter]:
    """Measure shuffle writes for the jobs this thread runs inside the block.

    The yielded counter's ``rows`` and ``bytes`` are populated only after the block exits.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Stage info may be missing: Spark evicts skipped stages from the status store first.
        if tracker.getStageInfo(stage_id):
            stage = sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
            metrics.update(
                rows=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes()
            )
