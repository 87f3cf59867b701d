"""Tests for the size of the Arrow batches sent to Python workers."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from kithgraph.llm.corpus import BATCH_BYTES, BATCH_BYTES_SETTING, settle

TEXT_BYTES = 100_000


def batch_sizes(session, num_texts, text_bytes=TEXT_BYTES):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch(
                {"size": [pc.sum(pc.binary_length(batch["text"])).as_py()]}
            )

    text_col = F.repeat(F.lit("x"), text_bytes)
    docs_df = session.range(num_texts, numPartitions=1).withColumn("text", text_col)
    return [
        row.size
        for row in settle(docs_df.mapInArrow(measure_batches, "size long")).collect()
    ]


def test_large_partition_is_split_into_small_batches(spark):
    sizes = batch_sizes(spark.newSession(), 200)
    assert sum(sizes) == 200 * TEXT_BYTES and max(sizes) <= BATCH_BYTES + TEXT_BYTES


def test_text_larger_than_batch_limit_is_not_split(spark):
    assert batch_sizes(spark.newSession(), 2, 2 * BATCH_BYTES) == [2 * BATCH_BYTES] * 2


def test_session_config_overrides_default_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, "32m")
    assert batch_sizes(session, 200) == [200 * TEXT_BYTES]
