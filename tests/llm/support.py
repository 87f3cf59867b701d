"""Synthetic text generators and assertion helpers for the corpus tests."""

import random
from collections import Counter

import duckdb

SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "vas",
    "zel",
    "or",
    "pé",
    "dü",
    "sho",
    "bix",
]
# Names that collide with the operators' intermediate and output columns.
CLASHING_COLUMNS = (
    "row id version score kept matches digest rank start bytes edges spans ids n_tokens Predicted "
    "a.b"
).split()


def random_text(seed: int, words: int = 60) -> str:
    """Generate a line of synthetic words that is unique to the seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(words)
    )


def replace_words(text: str, *positions: int, mark: object = "x") -> str:
    """Return the text with the words at ``positions`` replaced by new ones."""
    indexed_words = enumerate(text.split(" "))
    return " ".join(
        f"new{mark}n{i}" if i in positions else word for i, word in indexed_words
    )


LONG_TEXT = "\n".join(random_text(1000 + line % 700, 50) for line in range(800))
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "ß"),
    (5, random_text(5)),
    (5, random_text(5)),
    (6, random_text(6)),
    (6, random_text(66)),
    (7, random_text(5)),
    (None, random_text(5)),
    (None, random_text(8)),
    (None, None),
    (-(2**63), "12345 \U0001f9a9\x00 !!"),
    (2**63 - 1, LONG_TEXT),
]


def make_documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` rows, with extra columns under clashing names."""
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CLASHING_COLUMNS))


def collect_and_check_rows(result_df, input_rows, *added_columns):
    """Collect the result, asserting one row per input row and intact pass-through columns."""
    result_rows = result_df.collect()
    assert Counter(row.doc_id for row in result_rows) == Counter(
        doc_id for doc_id, _ in input_rows
    )
    assert sorted(map(str.lower, result_df.columns)) == sorted(
        {"doc_id", "text", *map(str.lower, CLASHING_COLUMNS), *added_columns}
    )
    passthrough_columns = [
        name for name in CLASHING_COLUMNS if name.lower() not in added_columns
    ]
    assert all(
        row[name] == "extra" for row in result_rows for name in passthrough_columns
    )
    return result_rows


def distinct_rows_by_id(rows):
    """Return distinct rows sorted by ID, nulls last. Assumes texts with the same ID share no content."""
    return sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))


def physical_plan(df) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_equals_sql(result_df, query: str, data_dir, table_name: str):
    """Assert that the result matches a DuckDB query over one table, ignoring row order."""
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(table_name)
        relation = conn.sql(query)
        assert result_df.columns == relation.columns
        result_rows = [
            tuple(row.asDict(recursive=True).values()) for row in result_df.collect()
        ]
        assert sorted(result_rows) == sorted(relation.fetchall())
