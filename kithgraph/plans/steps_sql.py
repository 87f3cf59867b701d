"""DuckDB reference SQL for the queries in :mod:`kithgraph.plans.steps`."""

from functools import partial

from kithgraph.plans.shared_sql import (
    CANDIDATES,
    EXPORTED_GRAPH,
    REPORT,
    comma_join_sql,
    statement,
)

_export_statement = partial(statement, EXPORTED_GRAPH, CANDIDATES, REPORT)

SCAN_LINES = "SELECT line FROM adjacency_lines"

WITH_FRIENDS = _export_statement(
    f"SELECT person, {comma_join_sql('a.friends')} AS friends FROM adjacency a WHERE a.friends IS NOT NULL"
)

FRIENDLESS = _export_statement("SELECT person FROM adjacency WHERE friends IS NULL")

SECOND_DEGREE_PAIRS = _export_statement("SELECT * FROM wedges")

EXCLUDE_EXISTING = _export_statement("SELECT * FROM candidates")

RANK_CANDIDATES = _export_statement("""
    SELECT *, row_number() OVER (PARTITION BY person ORDER BY mutual_count DESC, candidate) AS rank
    FROM candidates""")

TOP_K = _export_statement("SELECT * FROM top_ten")

COLLECT_RECOMMENDATIONS = _export_statement(
    "SELECT person, array_to_string(ranked, ',') AS recommendations FROM lists"
)

APPEND_FRIENDLESS = _export_statement("SELECT person, recommendations FROM report")

SORT_BY_STRENGTH = _export_statement("""
    SELECT *, row_number() OVER (ORDER BY mutual_count DESC, candidate, person) AS position
    FROM candidates""")

SORT_BY_PERSON_COUNT = _export_statement("""
    SELECT *, row_number() OVER (ORDER BY person DESC, mutual_count, candidate) AS position
    FROM candidates""")

SORT_BY_PERSON = _export_statement(
    "SELECT person, recommendations, position FROM report"
)

FORMAT_SLOTS = _export_statement("SELECT person, line FROM report")

FORMAT_PAIRS = _export_statement("""
    SELECT person, chr(9) || printf('(%d,%d) - %d', person, candidate, mutual_count) AS line
    FROM candidates""")

WRITE_RECOMMENDATIONS = _export_statement("SELECT position, line FROM report")

EXPORT_PAIRS = _export_statement("""
    SELECT row_number() OVER (ORDER BY person DESC, mutual_count, candidate) AS position,
        printf('((%d,%d),%d)', person, mutual_count, candidate) AS line
    FROM candidates""")
