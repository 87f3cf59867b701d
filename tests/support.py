"""Helpers for building small DataFrames and comparing results with DuckDB."""

from datetime import UTC, datetime, timedelta

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kithgraph.sources.tables import SCHEMAS

START = datetime(2025, 3, 1, tzinfo=UTC)


def at(**offset: float) -> datetime:
    """Return the timestamp ``offset`` after 2025-03-01 00:00 UTC."""
    return START + timedelta(**offset)


def arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, rows: list[tuple], schema: str = "friend_lists"
) -> DataFrame:
    """Create a DataFrame, where ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(arrow_table(rows, schema))


def make_undirected_adjacency(spark: SparkSession, edges) -> DataFrame:
    """Build an adjacency table containing each edge in both directions."""
    return make_df(
        spark, [(src, [dst]) for a, b in edges for src, dst in [(a, b), (b, a)]]
    )


def tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first, ignoring floating-point noise when sorting."""
    table = result.toArrow() if isinstance(result, DataFrame) else result

    def sort_key(row: tuple) -> list:
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(conn.sql(sql))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    expected_approx = [
        tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)
        for row in tuples(expected)
    ]
    assert tuples(actual) == expected_approx
