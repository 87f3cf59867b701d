"""DuckDB SQL equivalents of the queries in :mod:`kithgraph.plans.upkeep`."""

from kithgraph.plans.shared_sql import (
    CURRENT_LINKS,
    EVENTS,
    EXPORT_LINES,
    STORED_GRAPH,
    UPDATES,
    comma_join_sql,
    statement,
)

INGEST_ADJACENCY = statement(
    EXPORT_LINES,
    f"SELECT person, {comma_join_sql('e.friends')} AS friends FROM export_lines e",
)

QUARANTINE_LINE_UPDATES = statement(
    UPDATES,
    "SELECT update_id, status, person, len(friends) AS entry_count, bad_token FROM updates",
)

GATE_DELIVERIES = statement(
    UPDATES,
    """
    SELECT delivery_id, count(*) AS line_count,
        count(*) FILTER (NOT well_formed) AS malformed_count,
        min(update_id) FILTER (NOT well_formed) AS first_bad_update,
        count(DISTINCT person) FILTER (well_formed) AS person_count,
        bool_and(well_formed) AS accepted
    FROM updates GROUP BY delivery_id""",
)

MERGE_LINE_UPDATES = statement(
    EXPORT_LINES,
    UPDATES,
    """
    newest AS (
        SELECT person, friends AS entries, update_id FROM updates WHERE well_formed
        QUALIFY row_number() OVER (
            PARTITION BY person ORDER BY exported_at DESC, update_id DESC) = 1),
    merged AS (
        SELECT * FROM newest
        UNION ALL
        SELECT person, flatten(list(coalesce(friends, []))), NULL
        FROM export_lines ANTI JOIN newest USING (person) WHERE well_formed GROUP BY person)""",
    """
    SELECT person, nullif(array_to_string(list_sort(list_distinct(entries)), ','), '') AS friends,
        update_id
    FROM merged""",
)

APPLY_LINK_EVENTS = statement(
    STORED_GRAPH, EVENTS, CURRENT_LINKS, "SELECT * FROM current_links"
)

EXPORT_REPAIRED_LINES = statement(
    STORED_GRAPH,
    """
    SELECT person,
        person || chr(9) || coalesce(string_agg(friend::VARCHAR, ',' ORDER BY friend), '') AS line,
        count(friend) AS friend_count
    FROM owners LEFT JOIN friendships USING (person) GROUP BY person""",
)

LINK_HISTORY = statement(
    STORED_GRAPH,
    EVENTS,
    """
    timeline AS (
        SELECT * FROM changes UNION ALL SELECT NULL, person, friend, 'add', NULL FROM links),
    flips AS (
        SELECT * FROM timeline QUALIFY kind <> lag(kind, 1, 'remove') OVER (
            PARTITION BY person, friend ORDER BY occurred_at NULLS FIRST, event_id))""",
    """
    SELECT person, friend, (row_number() OVER pair + 1) // 2 AS spell,
        occurred_at AS valid_from, lead(occurred_at) OVER pair AS valid_to
    FROM flips
    WINDOW pair AS (PARTITION BY person, friend ORDER BY occurred_at NULLS FIRST, event_id)
    QUALIFY kind = 'add'""",
)

SNAPSHOT_DIFF = statement(
    STORED_GRAPH,
    EXPORT_LINES,
    """
    later AS (
        SELECT * FROM (SELECT person, unnest(friends) AS friend FROM export_lines)
        WHERE person <> friend)""",
    """
    SELECT *, 'added' AS difference FROM (FROM later EXCEPT FROM links)
    UNION ALL SELECT *, 'removed' FROM (FROM links EXCEPT FROM later)""",
)

ERASE_DELETED_MEMBERS = statement(
    """
    erased AS (SELECT person FROM members WHERE account_state = 'deleted'),
    kept_rows AS MATERIALIZED (
        SELECT row_number() OVER () AS row_id, * FROM friend_lists ANTI JOIN erased USING (person)),
    entries AS (
        SELECT *, friend IN (FROM erased) AS is_erased
        FROM (SELECT row_id, unnest(friends) AS friend, generate_subscripts(friends, 1) AS place
              FROM kept_rows))""",
    """
    SELECT person,
        CASE WHEN r.friends IS NOT NULL THEN
            coalesce(string_agg(friend::VARCHAR, ',' ORDER BY place) FILTER (NOT is_erased), '')
        END AS friends,
        count(*) FILTER (is_erased) AS erased_entries
    FROM kept_rows r LEFT JOIN entries USING (row_id) GROUP BY row_id, person, r.friends""",
)

REVERSE_LISTS = statement(
    STORED_GRAPH,
    """
    paged AS (
        SELECT l.friend AS person, l.person AS owner,
            (row_number() OVER (PARTITION BY l.friend ORDER BY l.person) + 999) // 1000 AS page
        FROM links l)""",
    """
    SELECT person, page, string_agg(owner::VARCHAR, ',' ORDER BY owner) AS listed_by,
        count(*) AS owner_count
    FROM paged GROUP BY person, page""",
)
