"""DuckDB reference SQL for the queries in :mod:`kithgraph.plans.main_job`."""

from functools import partial

from kithgraph.plans.shared_sql import (
    CANDIDATES,
    EXPORTED_GRAPH,
    REPORT,
    STORED_GRAPH,
    statement,
)

_graph_statement = partial(statement, STORED_GRAPH, CANDIDATES, REPORT)

RECOMMEND_TEXT_JOB = statement(
    EXPORTED_GRAPH, CANDIDATES, REPORT, "SELECT position, person, line FROM report"
)

RECOMMEND_LISTS = _graph_statement("SELECT person, recommendations FROM report")

RECOMMEND_RESUMABLE_JOB = _graph_statement("SELECT position, person, line FROM report")

TOP_CANDIDATES = _graph_statement("SELECT * FROM top_ten")

DIRECT_EDGES = _graph_statement("SELECT person, friend FROM edges")

MUTUAL_COUNTS = _graph_statement(
    """
    SELECT s.*, l.person IS NOT NULL AS already_listed
    FROM scores s LEFT JOIN links l ON l.person = s.person AND l.friend = s.candidate"""
)

EXPORT_SCORED_PAIRS = _graph_statement("""
    SELECT person, candidate,
        row_number() OVER (ORDER BY person DESC, mutual_count, candidate) AS position,
        printf('((%d,%d),%d)', person, mutual_count, candidate) AS line
    FROM candidates""")

PAIR_STRENGTH_REPORT = _graph_statement("""
    SELECT *, row_number() OVER (ORDER BY mutual_count DESC, candidate, person) AS position,
        chr(9) || printf('(%d,%d) - %d', person, candidate, mutual_count) AS line
    FROM candidates""")

STAGE_COUNTS = _graph_statement("""
    SELECT 'adjacency' AS stage, count(*) AS row_count FROM adjacency
    UNION ALL SELECT 'with_friends', count(*) FROM adjacency WHERE friends IS NOT NULL
    UNION ALL SELECT 'friendless', count(*) FROM adjacency WHERE friends IS NULL
    UNION ALL SELECT 'edges', count(*) FROM edges
    UNION ALL SELECT 'wedges', count(*) FROM wedges
    UNION ALL SELECT 'scored_pairs', count(*) FROM scores
    UNION ALL SELECT 'candidates', count(*) FROM candidates
    UNION ALL SELECT 'top_ten', count(*) FROM top_ten
    UNION ALL SELECT 'lists', count(*) FROM lists
    UNION ALL SELECT 'output_lines', count(*) FROM report""")
