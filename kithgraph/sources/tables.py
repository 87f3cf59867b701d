"""Input table schemas and Parquet I/O. Explicit schemas avoid an inference job on each read."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "adjacency_lines": "line string",
    "line_updates": (
        "update_id bigint, delivery_id bigint, exported_at timestamp, received_at timestamp, "
        "line string"
    ),
    "friend_lists": "person bigint, friends array<bigint>",
    "link_events": (
        "event_id bigint, person bigint, friend bigint, kind string, occurred_at timestamp, "
        "received_at timestamp"
    ),
    "suggestion_log": (
        "impression_id bigint, person bigint, candidate bigint, slot int, surface string, "
        "arm string, outcome string, shown_at timestamp, received_at timestamp"
    ),
    "members": (
        "person bigint, display_name string, city string, joined_at timestamp, "
        "account_state string, discoverable boolean, verdict string"
    ),
    "blocked_pairs": "person bigint, blocked bigint, blocked_at timestamp",
    "club_members": "club_id bigint, person bigint, joined_at timestamp",
    "featured_accounts": "person bigint, display_name string",
}


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet file or folder at ``path`` with the schema of the table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table from ``data_dir``."""
    return read_with_schema(spark, table_path(data_dir, name), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables from ``data_dir``."""
    return [read_table(spark, data_dir, name) for name in names]


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
