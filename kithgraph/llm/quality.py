"""Document quality classification with a byte-level CNN, trained once and applied in one scan."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.llm import convnet
from kithgraph.llm.convnet import ByteConvNet
from kithgraph.llm.corpus import pack_rows, text_bytes, unpack_rows
from kithgraph.llm.tasks import (
    bytes_of,
    map_values,
    sizes_to_offsets,
    concat_ranges,
    share,
    get_lengths,
)

DEFAULT_THRESHOLD = 0.7
# Constant scores used when the training set is empty or contains only one class.
ALL_GOOD, ALL_BAD = 0.99, 0.01


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 5_000,
    chunks_per_example: int = 12,
    seed: int = 0,
) -> ByteConvNet:
    """Train a classifier to predict ``labels(doc_id, quality)`` from the text alone.

    The training sample is limited to ``max_examples`` labeled documents, selected by a hash of the
    id, each with up to ``chunks_per_example`` chunks spaced evenly over its full text. The sample
    is at most 31 MB by default and does not depend on how the tables are partitioned.

    Labels other than 0 and 1, null ids, and labels with no matching document are ignored. An id
    with conflicting labels is treated as negative (low quality). Every text scores 0.99 if there
    are no negative examples, and 0.01 if there are only negative examples.
    """
    sample_key = F.xxhash64("doc_id", F.lit(seed)).alias("draw")
    sampled_labels = (
        labels.select("doc_id", F.col("quality").cast("int").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .join(docs.select("doc_id").distinct().hint("merge"), "doc_id")
        .orderBy(sample_key)
        .limit(max_examples)
    )
    chunks = map_values(
        F.col("bytes"),
        lambda texts: _sample_chunks(texts, chunks_per_example),
        "array<smallint>",
    )
    examples = (
        docs.select("doc_id", text_bytes().alias("bytes"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .select(sample_key, "label", chunks.alias("chunks"))
        .distinct()
        .orderBy("draw", "chunks")
        .limit(max_examples)
        .toArrow()
    )
    targets = examples["label"].to_numpy()
    if targets.all() or not targets.any():
        constant_score = ALL_GOOD if targets.all() else ALL_BAD
        return ByteConvNet.untrained(constant_score, np.random.default_rng(seed))
    symbols = examples["chunks"].combine_chunks()
    chunk_matrix = symbols.flatten().to_numpy().reshape(-1, convnet.CHUNK_SIZE)
    return convnet.train(
        chunk_matrix, get_lengths(symbols) // convnet.CHUNK_SIZE, targets, seed
    )


def score_quality(
    docs: DataFrame, model: ByteConvNet, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``score`` (probability of good quality) and ``predicted`` (1 if ``score >= threshold``).

    The text is the only input and is never truncated. A null text is scored like an empty one, as
    a single chunk of padding. Rows are scored independently, so null ids and duplicate rows are
    preserved, and empty input returns no rows. No shuffle is required.
    """
    score = F.col("score")
    return unpack_rows(
        _score_documents(docs, model),
        score=score,
        predicted=(score >= threshold).cast("int"),
    )


def filter_by_quality(
    docs: DataFrame, model: ByteConvNet, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the unchanged rows whose ``score_quality`` score is at least ``threshold``."""
    return unpack_rows(
        _score_documents(docs, model).filter(F.col("score") >= threshold)
    )


def _score_documents(docs: DataFrame, model: ByteConvNet) -> DataFrame:
    broadcast_model = share(docs.sparkSession, model)
    score = map_values(
        text_bytes(),
        lambda texts: pa.array(broadcast_model.value.score(*bytes_of(texts))),
        "double",
    )
    # Round because the last digits of a matrix product depend on the other rows in the batch.
    return pack_rows(docs, F.round(score, 6).alias("score"))


def _sample_chunks(texts: pa.Array, max_chunks: int) -> pa.Array:
    data, offsets = bytes_of(texts)
    starts, ends, counts = convnet.get_chunk_bounds(offsets)
    n_sampled = np.minimum(counts, max_chunks)
    text_idx = np.repeat(np.arange(len(counts)), n_sampled)
    midpoints = (
        (2 * concat_ranges(0, n_sampled) + 1)
        * counts[text_idx]
        // (2 * n_sampled[text_idx])
    )
    chunk_idx = sizes_to_offsets(counts)[text_idx] + midpoints
    symbols = convnet.read_chunks(data, starts[chunk_idx], ends[chunk_idx]).ravel()
    return pa.ListArray.from_arrays(
        sizes_to_offsets(n_sampled * convnet.CHUNK_SIZE), symbols
    )
