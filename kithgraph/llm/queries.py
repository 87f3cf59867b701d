"""Queries that run the operators on a data directory with production parameters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.llm.corpus import held_out, read_corpus_table, resolve_tokenizer_path
from kithgraph.llm.decontamination import find_contamination
from kithgraph.llm.embedding_dedup import embedding_groups
from kithgraph.llm.language_id import fit_language_models, identify_language
from kithgraph.llm.line_dedup import remove_repeated_units
from kithgraph.llm.minhash import MinHash
from kithgraph.llm.minhash_dedup import near_duplicate_groups
from kithgraph.llm.pieces import encode_pieces
from kithgraph.llm.quality import fit_quality_model, score_quality
from kithgraph.llm.suffix_dedup import remove_repeated_strings
from kithgraph.llm.token_counts import count_tokens

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the 25% held-out split."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = score_quality(docs, fit_quality_model(docs, labels.filter(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines and 50-word passages, and report the removed spans."""
    cleaned = remove_repeated_units(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "removed_spans", "n_removed")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings and summarize the result per document."""
    return remove_repeated_strings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        (F.length("kept") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors within each label into connected components at cosine similarity >= 0.98."""
    groups = embedding_groups(read_corpus_table(spark, data_dir, "embeddings"))
    return groups.select("vec_id", "n_links", "component_id", "kept")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at 5-word shingle Jaccard similarity >= 0.85."""
    docs = read_corpus_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs, MinHash(threshold=0.85))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and byte-level BPE tokens per document, flagging those over 1,024 tokens."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(docs, resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document to SentencePiece ids and report whether they decode to the same text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = encode_pieces(
        docs, resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with models trained without the 25% held-out split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_language(docs, fit_language_models(docs.filter(~held_out())))
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "code_bits"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, allowing up to 20% of their words to differ."""
    docs, items = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).select("doc_id", "contaminated", "matches")
