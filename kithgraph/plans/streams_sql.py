"""DuckDB reference SQL for the final results of the queries in :mod:`kithgraph.plans.streams`."""

from kithgraph.plans.shared_sql import (
    CURRENT_LINKS,
    EVENTS,
    IMPRESSIONS,
    STORED_GRAPH,
    UPDATES,
    comma_join_sql,
    link_top_ten_cte,
    statement,
)

STREAM_LINE_UPDATES = statement(
    UPDATES,
    f"""
    SELECT person, update_id, exported_at, {comma_join_sql("u.friends")} AS friends
    FROM updates u WHERE well_formed
    QUALIFY row_number() OVER (
        PARTITION BY person ORDER BY exported_at DESC, update_id DESC) = 1""",
)

STREAM_RECOMMENDATIONS = statement(
    STORED_GRAPH,
    EVENTS,
    CURRENT_LINKS,
    link_top_ten_cte("best", "current_links"),
    "SELECT * FROM best",
)

STREAM_FRIEND_COUNTS = statement(
    STORED_GRAPH,
    EVENTS,
    CURRENT_LINKS,
    """
    SELECT coalesce(a.person, b.friend) AS person, count(a.person) AS listed_count,
        count(b.person) AS listed_by_count, count(*) FILTER (a.person = b.friend) AS confirmed_count
    FROM current_links a FULL JOIN current_links b ON a.person = b.friend AND a.friend = b.person
    GROUP BY 1""",
)

STREAM_FOLLOW_UP_SUGGESTIONS = statement(
    STORED_GRAPH,
    EVENTS,
    """
    sets AS (SELECT person, list(friend) AS linked FROM links GROUP BY person),
    offers AS (
        SELECT event_id, l.friend AS candidate, a.person,
            len(list_intersect(coalesce(p.linked, []), coalesce(c.linked, []))) AS shared_count
        FROM adds a JOIN links l ON l.person = a.friend AND l.friend <> a.person
        LEFT JOIN sets p ON p.person = a.person LEFT JOIN sets c ON c.person = l.friend
        WHERE NOT list_contains(coalesce(p.linked, []), l.friend))""",
    """
    SELECT *, row_number() OVER (
        PARTITION BY event_id ORDER BY shared_count DESC, candidate) AS rank
    FROM offers QUALIFY rank <= 3""",
)

STREAM_RETURNED_ADDS = statement(
    EVENTS,
    """
    SELECT a.event_id, a.person, a.friend, min(b.occurred_at) AS returned_at
    FROM adds a LEFT JOIN adds b ON b.person = a.friend AND b.friend = a.person
        AND b.occurred_at BETWEEN a.occurred_at AND a.occurred_at + INTERVAL 168 HOURS
    GROUP BY ALL""",
)

STREAM_ADD_BURSTS = statement(
    EVENTS,
    """
    paused AS (
        SELECT *, occurred_at - INTERVAL 5 MINUTES
            > lag(occurred_at) OVER (PARTITION BY person ORDER BY occurred_at) AS starts_run
        FROM adds),
    runs AS (
        SELECT *,
            count(*) FILTER (starts_run) OVER (PARTITION BY person ORDER BY occurred_at) AS run
        FROM paused)""",
    """
    SELECT person, min(occurred_at) AS started_at, max(occurred_at) AS ended_at,
        count(*) AS add_count, count(DISTINCT friend) AS friend_count
    FROM runs GROUP BY person, run HAVING friend_count >= 15""",
)

STREAM_TRENDING_PERSONS = statement(
    EVENTS,
    """
    slotted AS (
        SELECT *, floor(epoch(occurred_at) / 21600) - unnest(range(4)) AS slot FROM adds),
    counts AS (
        SELECT to_timestamp(slot * 21600) AS window_start, friend,
            count(DISTINCT person) AS adder_count
        FROM slotted GROUP BY ALL)""",
    """
    SELECT *, row_number() OVER (
        PARTITION BY window_start ORDER BY adder_count DESC, friend) AS rank
    FROM counts QUALIFY rank <= 5""",
)

STREAM_SUGGESTION_CONVERSIONS = statement(
    EVENTS,
    IMPRESSIONS,
    """
    SELECT impression_id, event_id, i.person, candidate,
        (epoch_us(occurred_at) - epoch_us(shown_at)) // 1000000 AS delay_seconds
    FROM impressions i JOIN adds a ON a.person = i.person AND a.friend = i.candidate
        AND occurred_at BETWEEN shown_at AND shown_at + INTERVAL 24 HOURS""",
)

STREAM_SUPPRESSION_LIST = statement(
    IMPRESSIONS,
    """
    numbered AS (
        SELECT *, row_number() OVER (
            PARTITION BY person, candidate ORDER BY shown_at, impression_id) AS nth
        FROM impressions)""",
    """
    SELECT person, candidate, shown_at AS suppressed_at,
        CASE WHEN outcome = 'dismissed' THEN 'dismissed' ELSE 'overshown' END AS reason
    FROM numbered WHERE outcome = 'dismissed' OR nth = 3
    QUALIFY row_number() OVER (PARTITION BY person, candidate ORDER BY nth) = 1""",
)
