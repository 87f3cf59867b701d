"""DuckDB SQL equivalents of the exact queries in :mod:`kithgraph.plans.variants`."""

from functools import partial

from kithgraph.plans.network_sql import LABEL_COMMUNITIES
from kithgraph.plans.shared_sql import (
    CANDIDATES,
    CURRENT_LINKS,
    EVENTS,
    HOMES,
    IMPRESSIONS,
    STORED_GRAPH,
    top_ten_sql,
    link_top_ten_cte,
    statement,
)

_graph_statement = partial(statement, STORED_GRAPH, CANDIDATES)

_UNLISTED = """
    unlisted AS (
        SELECT s.* FROM scored s
        ANTI JOIN links l ON l.person = s.person AND l.friend = s.candidate)"""

_RECIPROCAL = """
    reciprocal AS (
        SELECT a.person AS person_a, b.person AS person_b, a.mutual_count,
            a.rank AS rank_for_a, b.rank AS rank_for_b
        FROM top_ten a JOIN top_ten b ON a.person = b.candidate AND a.candidate = b.person
        WHERE a.person < b.person)"""

RECOMMEND_ADAMIC_ADAR = _graph_statement(
    """
    scored AS (
        SELECT a.friend AS person, b.friend AS candidate, count(*) AS shared_count,
            sum(1 / ln(degree)) AS score
        FROM friendships a JOIN friendships b ON a.person = b.person AND a.friend <> b.friend
        JOIN degrees d ON d.person = a.person GROUP BY ALL)""",
    _UNLISTED,
    top_ten_sql("unlisted", "round(score, 8) DESC"),
)

RECOMMEND_JACCARD = _graph_statement(
    """
    scored AS (
        SELECT a.friend AS person, b.friend AS candidate, count(*) AS shared_count,
            count(*) / (max(p.degree) + max(c.degree) - count(*)) AS score
        FROM friendships a JOIN friendships b ON a.person = b.person AND a.friend <> b.friend
        JOIN degrees p ON p.person = a.friend JOIN degrees c ON c.person = b.friend
        GROUP BY a.friend, b.friend)""",
    _UNLISTED,
    top_ten_sql("unlisted", "score DESC"),
)

RECOMMEND_WITHOUT_HUBS = _graph_statement(
    """
    close_edges AS (SELECT * FROM edges QUALIFY count(*) OVER (PARTITION BY row_id) <= 50),
    scored AS (
        SELECT a.friend AS person, b.friend AS candidate, count(*) AS mutual_count
        FROM close_edges a JOIN close_edges b ON a.row_id = b.row_id AND a.friend <> b.friend
        GROUP BY ALL)""",
    _UNLISTED,
    top_ten_sql("unlisted", "mutual_count DESC"),
)

RECOMMEND_DIRECTED_PATHS = _graph_statement(
    """
    scored AS (
        SELECT a.person, b.friend AS candidate, count(*) AS path_count
        FROM links a JOIN links b ON a.friend = b.person AND a.person <> b.friend GROUP BY ALL)""",
    _UNLISTED,
    top_ten_sql("unlisted", "path_count DESC"),
)

RECOMMEND_BY_CLUBS = _graph_statement(
    """
    scored AS (
        SELECT a.person, b.person AS candidate, count(DISTINCT a.club_id) AS shared_clubs
        FROM club_members a JOIN club_members b ON a.club_id = b.club_id AND a.person <> b.person
        GROUP BY ALL)""",
    _UNLISTED,
    top_ten_sql("unlisted", "shared_clubs DESC"),
)

RECOMMEND_EXPLAINED = _graph_statement(
    """
    explained AS (
        SELECT person, candidate, mutual_count, rank, list_sort(list(DISTINCT via)) AS vias
        FROM top_ten JOIN wedges USING (person, candidate) GROUP BY ALL)""",
    """
    SELECT e.* EXCLUDE (vias), len(vias) AS connector_count,
        array_to_string(vias[1:3], ',') AS connectors, display_name AS connector_name
    FROM explained e LEFT JOIN members m ON m.person = vias[1]""",
)

RECOMMEND_ELIGIBLE = _graph_statement(
    """
    blocks AS (
        SELECT person, blocked FROM blocked_pairs UNION SELECT blocked, person FROM blocked_pairs),
    allowed AS (
        SELECT s.* FROM candidates s
        JOIN members p ON p.person = s.person JOIN members c ON c.person = s.candidate
        ANTI JOIN blocks b ON b.person = s.person AND b.blocked = s.candidate
        WHERE p.account_state = 'active' AND c.account_state = 'active'
            AND c.discoverable IS NOT FALSE)""",
    top_ten_sql("allowed", "mutual_count DESC"),
)

RECOMMEND_WITH_BACKFILL = _graph_statement(
    HOMES,
    """
    popular AS (
        SELECT h.person, h.city, count(l.person) AS popularity
        FROM homes h LEFT JOIN links l ON l.friend = h.person GROUP BY ALL),
    offers AS (
        SELECT person, candidate, 1 AS tier, mutual_count AS strength
        FROM candidates SEMI JOIN members USING (person)
        UNION ALL
        SELECT p.person, c.person, CASE WHEN p.city = c.city THEN 2 ELSE 3 END, c.popularity
        FROM (FROM homes ANTI JOIN (FROM top_ten WHERE rank = 10) USING (person)) p
        JOIN popular c ON p.person <> c.person
        ANTI JOIN links l ON l.person = p.person AND l.friend = c.person
        ANTI JOIN candidates s ON s.person = p.person AND s.candidate = c.person)""",
    f"""
    SELECT person, candidate, ['mutual', 'city', 'popular'][tier] AS source, rank
    FROM ({top_ten_sql("offers", "tier, strength DESC")})""",
)

RECOMMEND_WITH_FATIGUE = _graph_statement(
    IMPRESSIONS,
    """
    tired AS (
        SELECT person, candidate, mutual_count, count(impression_id) AS times_shown,
            mutual_count / (1 + count(impression_id)) AS score
        FROM candidates LEFT JOIN impressions USING (person, candidate)
        GROUP BY person, candidate, mutual_count
        HAVING count(*) FILTER (outcome IN ('dismissed', 'requested')) = 0)""",
    top_ten_sql("tired", "score DESC"),
)

RECOMMEND_EXPOSURE_LIMITED = _graph_statement(
    """
    audiences AS (
        SELECT * FROM candidates QUALIFY row_number() OVER (
            PARTITION BY candidate ORDER BY mutual_count DESC, person) <= 30)""",
    top_ten_sql("audiences", "mutual_count DESC"),
)

RECOMMEND_DIVERSIFIED = _graph_statement(
    f"communities AS ({LABEL_COMMUNITIES})",
    """
    shortlist AS (
        SELECT s.*, coalesce(c.community, candidate) AS community
        FROM candidates s LEFT JOIN communities c ON c.person = s.candidate
        QUALIFY row_number() OVER (
            PARTITION BY s.person ORDER BY mutual_count DESC, candidate) <= 30),
    turns AS (
        SELECT *, (row_number() OVER (
            PARTITION BY person, community ORDER BY mutual_count DESC, candidate) - 1) // 3 AS turn
        FROM shortlist)""",
    f"SELECT * EXCLUDE (turn) FROM ({top_ten_sql('turns', 'turn, mutual_count DESC')})",
)

RECOMMEND_FOR_RECENT_VISITORS = _graph_statement(
    """
    SELECT * FROM top_ten WHERE person IN (
        SELECT person FROM suggestion_log
        WHERE shown_at > (SELECT max(shown_at) FROM suggestion_log) - INTERVAL 24 HOURS)"""
)

REFRESH_RECOMMENDATIONS = _graph_statement(
    EVENTS,
    CURRENT_LINKS,
    link_top_ten_cte("old_top", "links"),
    link_top_ten_cte("new_top", "current_links"),
    """
    SELECT person, candidate,
        CASE WHEN o.rank IS NULL THEN 'insert' WHEN n.rank IS NULL THEN 'delete' ELSE 'update' END
            AS operation,
        o.rank AS old_rank, o.mutual_count AS old_count,
        n.rank AS new_rank, n.mutual_count AS new_count
    FROM old_top o FULL JOIN new_top n USING (person, candidate)
    WHERE o.rank IS DISTINCT FROM n.rank OR o.mutual_count <> n.mutual_count""",
)

RECIPROCAL_RECOMMENDATIONS = _graph_statement(_RECIPROCAL, "SELECT * FROM reciprocal")
