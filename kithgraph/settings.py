"""Size thresholds that select between an operator's default and skew-resistant plans.

Each threshold is a Spark setting (``--conf spark.kithgraph.hubSize=2000``). They affect the
execution strategy but never change an exact result.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SPARK_DEFAULT_PARTITIONS = 200


@dataclass(frozen=True)
class IntSetting:
    """An integer setting with a default."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the effective value in the Spark session of ``df``."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


# An adjacency list with more entries than this is a hub.
HUB_SIZE = IntSetting("spark.kithgraph.hubSize", 1_000)
# Hubs use a separate plan once their total pair count exceeds this.
HUB_PAIRS = IntSetting("spark.kithgraph.hubPairs", 40_000_000)
# Maximum number of list entries collected into a single array per person.
GATHER_SIZE = IntSetting("spark.kithgraph.gatherSize", 100_000)
# Maximum number of rows per group in a single window partition.
GROUP_ROWS = IntSetting("spark.kithgraph.groupRows", 20_000)
# Sets of ids larger than this are split into chunks of about this size.
CHUNK_SIZE = IntSetting("spark.kithgraph.chunkSize", 128)
# Broadcast threshold for narrow DataFrames, by actual row count.
BROADCAST_ROWS = IntSetting("spark.kithgraph.broadcastRows", 500_000)
# Threshold for broadcasts that avoid shuffling all candidate pairs, which justifies more memory.
PAIR_BROADCAST_ROWS = IntSetting("spark.kithgraph.pairBroadcastRows", 5_000_000)
# Target number of narrow rows per task when the row count is known, sized to avoid spills.
TASK_ROWS = IntSetting("spark.kithgraph.taskRows", 4_000_000)
# Target shard size for partitioning large stored tables.
SHARD_BYTES = IntSetting("spark.kithgraph.shardBytes", 8 << 20)


def num_partitions(df: DataFrame) -> int:
    """Return the partition count for a compute-heavy stage that Spark must not coalesce by size.

    Uses the session's shuffle partition count. If that is still Spark's default, which ignores
    the hardware, uses one partition per core locally and the larger of the two on a cluster.
    """
    spark = df.sparkSession
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if configured != SPARK_DEFAULT_PARTITIONS:
        return configured
    cores = spark.sparkContext.defaultParallelism
    return cores if is_single_machine(spark) else max(cores, configured)


def num_partitions_for_rows(df: DataFrame, row_count: float) -> int:
    """Return :func:`num_partitions`, increased if a task would exceed ``TASK_ROWS`` rows."""
    return max(num_partitions(df), math.ceil(row_count / TASK_ROWS.of(df)))


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether all executors run on this machine."""
    return spark.sparkContext.master.startswith("local")
