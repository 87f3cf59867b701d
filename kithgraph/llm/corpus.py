"""Document table conventions shared by all operators, and helpers for adding result columns.

A table must have an integer ``doc_id`` and a ``text`` column. Operators preserve every input row
and column and add their own columns, which replace input columns of the same name.

Operators that compare documents use id and text as a composite key, and sort by id (nulls last),
then by a hash of the text. Rows with the same key count as one document and get the same result.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.operators.lineage import write_scratch_table
from kithgraph.sources.tables import table_path

KEY_COLUMNS = ["id", "version"]
MAX_ID = 2**63 - 1
FOLDS, HELD_OUT_FOLD = 4, 2
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def text_bytes(column: str = "text") -> Column:
    """Cast the text to binary, treating null as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def valid_text(column: str = "text") -> Column:
    """Return the text with invalid UTF-8 replaced by U+FFFD, treating null as empty."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def held_out() -> Column:
    """Return whether a document is in the 25% held out from all training; false for a null id."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    return fold.eqNullSafe(HELD_OUT_FOLD)


def row_key(id_column: str = "doc_id", *content_columns: Column) -> list[Column]:
    """Build the non-null ``KEY_COLUMNS``, which identify and order rows by id and content."""
    return [
        F.coalesce(F.col(id_column).cast("long"), F.lit(MAX_ID)).alias("id"),
        F.xxhash64(F.isnull(id_column), *(content_columns or [text_bytes()])).alias(
            "version"
        ),
    ]


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at ``BATCH_BYTES``, unless it is already configured.

    A task holds a batch and its result in both the JVM and the Python worker, so Spark's 64 MB
    default uses far more memory than any operator needs. Rows above the limit are still sent whole.
    """
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    return df


def pack_rows(df: DataFrame, *columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions with temporary columns."""
    return limit_arrow_batch_size(df).select(F.struct("*").alias("row"), *columns)


def join_findings(
    df: DataFrame, results: DataFrame, join_key: list[Column] | None = None
) -> DataFrame:
    """Left join ``results`` onto ``df`` and pack the input columns into a ``row`` struct."""
    # Pack after the join so that columns the caller later drops are pruned before the shuffle.
    temp_names = [f"_{i}" for i in range(len(df.columns))]
    keyed_df = df.select("*", *(join_key or row_key())).toDF(*temp_names, *KEY_COLUMNS)
    row_struct = F.struct(
        *(
            F.col(temp_name).alias(name)
            for temp_name, name in zip(temp_names, df.columns)
        )
    )
    joined_df = keyed_df.join(results.hint("merge"), KEY_COLUMNS, "left")
    return joined_df.select(row_struct.alias("row"), *results.columns)


def unpack_rows(packed_df: DataFrame, **new_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``new_columns``, replacing columns of the same name."""
    names = packed_df.schema["row"].dataType.names
    row_columns = [
        new_columns.pop(name.lower(), F.col("row")[name]).alias(name) for name in names
    ]
    return packed_df.select(
        *row_columns, *(column.alias(name) for name, column in new_columns.items())
    )


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and let Spark clean up its shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return write_scratch_table(limit_arrow_batch_size(df))
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)
