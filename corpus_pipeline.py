"""A five-stage pipeline that turns raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data directory with the ``documents``, ``labels`` and ``benchmark`` tables. Every
stage except the last preserves its input columns, and all stages handle nulls, duplicate rows and
empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.llm.corpus import (
    held_out,
    read_corpus_table,
    settle,
    resolve_tokenizer_path,
)
from kithgraph.llm.decontamination import drop_contaminated
from kithgraph.llm.line_dedup import deduplicate_units
from kithgraph.llm.minhash_dedup import deduplicate_documents
from kithgraph.llm.pieces import encode_pieces
from kithgraph.llm.quality import fit_quality_model, filter_by_quality
from kithgraph.llm.queries import PIECE_MODEL_FILE


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is treated as empty.

    The classifier is trained on the labelled documents in ``sf_dir``, excluding the 25% holdout.
    """
    examples, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return filter_by_quality(
        docs, fit_quality_model(examples, labels.filter(~held_out()))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster (80% five-word shingle overlap).

    Texts with no words are not considered duplicates of each other; one row is kept per id.
    """
    return deduplicate_documents(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines and 50-word passages, keeping the first occurrence, and update n_chars.

    Documents that become empty are dropped. Texts that were already null or empty are unchanged.
    """
    cleaned = deduplicate_units(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece ``token_ids``, ``n_tokens`` and ``round_trip``. Null counts as empty."""
    return encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL_FILE))


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", drop_repeated_lines),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir))
    return docs
