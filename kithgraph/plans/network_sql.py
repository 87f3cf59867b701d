"""DuckDB reference SQL for the exact queries in :mod:`kithgraph.plans.network`."""

from functools import partial

from kithgraph.plans.shared_sql import STORED_GRAPH, statement

_graph_statement = partial(statement, STORED_GRAPH)

_CORNERS = """
    corners AS (
        SELECT a.person, a.friend, b.friend AS third
        FROM friendships a JOIN friendships b ON b.person = a.person
        JOIN friendships c ON c.person = a.friend AND c.friend = b.friend)"""


def _page_rank_step(step: int) -> str:
    return f"""
    rank_{step} AS MATERIALIZED (
        SELECT person, 0.15 / n + 0.85 * (coalesce(inflow, 0) + idle / n) AS score
        FROM (SELECT *, count(*) OVER () AS n,
                  sum(CASE WHEN size IS NULL THEN score ELSE 0 END) OVER () AS idle
              FROM rank_{step - 1} LEFT JOIN sizes USING (person))
        LEFT JOIN (SELECT friend, sum(score / size) AS inflow
                   FROM links JOIN rank_{step - 1} USING (person) JOIN sizes USING (person)
                   GROUP BY friend) ON friend = person)"""


def _label_step(step: int) -> str:
    return f"""
    labels_{step} AS MATERIALIZED (
        SELECT v.person, community FROM voters v JOIN labels_{step - 1} l ON l.person = v.friend
        GROUP BY v.person, community
        QUALIFY row_number() OVER (PARTITION BY v.person ORDER BY count(*) DESC, community) = 1)"""


COMMON_FRIENDS_OF_FRIENDSHIPS = _graph_statement(
    _CORNERS,
    """
    SELECT person AS person_a, friend AS person_b, count(third) AS shared_count,
        coalesce(string_agg(third::VARCHAR, ',' ORDER BY third), '') AS shared_ids
    FROM friendships LEFT JOIN corners USING (person, friend)
    WHERE person < friend GROUP BY person, friend""",
)

CLUSTERING_COEFFICIENTS = _graph_statement(
    _CORNERS,
    """
    counts AS (
        SELECT person, coalesce(max(degree), 0) AS degree, count(third) // 2 AS triangles
        FROM owners LEFT JOIN degrees USING (person) LEFT JOIN corners USING (person)
        GROUP BY person)""",
    """
    SELECT *, CASE WHEN degree < 2 THEN 0 ELSE 2 * triangles / (degree * (degree - 1)) END
        AS coefficient
    FROM counts""",
)

CONNECTED_COMPONENTS = _graph_statement(
    """
    reached(person, origin) AS (
        SELECT person, person FROM owners
        ANTI JOIN (FROM friendships WHERE friend < person) USING (person)
        UNION
        SELECT friend, origin FROM reached JOIN friendships USING (person)
        WHERE friend > origin)""",
    """
    SELECT person, min(origin) AS component,
        count(*) OVER (PARTITION BY min(origin)) AS component_size
    FROM reached GROUP BY person""",
)

FRIEND_CIRCLES = _graph_statement(
    _CORNERS,
    """
    reached(person, friend, origin) AS (
        SELECT person, friend, friend FROM friendships
        UNION SELECT person, third, origin FROM reached JOIN corners USING (person, friend))""",
    """
    SELECT person, friend, min(origin) AS circle, count(*) AS circle_size
    FROM reached GROUP BY person, friend""",
)

DEGREES_OF_SEPARATION = _graph_statement(
    """
    reached(person, hops, nearest) USING KEY (person) AS (
        SELECT person, 0::BIGINT, person FROM featured_accounts
        UNION ALL
        SELECT f.friend, min(r.hops) + 1, min(r.nearest)
        FROM reached r JOIN friendships f ON f.person = r.person
        ANTI JOIN recurring.reached seen ON seen.person = f.friend GROUP BY f.friend)""",
    "SELECT * FROM owners LEFT JOIN reached USING (person)",
)

INFLUENCE_RANK = _graph_statement(
    "sizes AS (SELECT person, count(*) AS size FROM links GROUP BY person)",
    "rank_0 AS (SELECT person, 1 / count(*) OVER () AS score FROM ids)",
    *map(_page_rank_step, range(1, 21)),
    "SELECT * FROM rank_20",
)

LABEL_COMMUNITIES = _graph_statement(
    "voters AS (FROM friendships UNION ALL SELECT person, person FROM owners)",
    "labels_0 AS (SELECT person, person AS community FROM owners)",
    *map(_label_step, range(1, 11)),
    "SELECT *, count(*) OVER (PARTITION BY community) AS community_size FROM labels_10",
)
