"""Shared common table expressions (CTEs) used to build the DuckDB reference queries.

They implement the definitions directly, without any of the library's optimizations.
"""


def statement(*parts: str) -> str:
    """Build a SQL statement from any number of CTEs and a final ``SELECT``."""
    *ctes, final_select = (part.strip() for part in parts)
    return "WITH RECURSIVE\n" + ",\n".join(ctes) + "\n" + final_select


def comma_join_sql(ids: str) -> str:
    """Build SQL that joins ``ids`` with commas: empty for an empty list, null for a null list."""
    return f"CASE WHEN len({ids}) = 0 THEN '' ELSE array_to_string({ids}, ',') END"


def top_ten_sql(scores_table: str, order_by: str) -> str:
    """Build a query for the top 10 rows per person, ranked by ``order_by``, then candidate."""
    return f"""
    SELECT *, row_number() OVER (PARTITION BY person ORDER BY {order_by}, candidate) AS rank
    FROM {scores_table} QUALIFY rank <= 10"""


def classified_lines_cte(name: str, lines_table: str) -> str:
    """Build CTEs that parse lines, adding ``status``, ``person``, ``friends`` and ``bad_token``."""
    id_check = "(regexp_full_match({0}, '[+-]?[0-9]+') AND TRY_CAST({0} AS BIGINT) IS NOT NULL)"
    return f"""
    {name}_fields AS (
        SELECT *, string_split(rtrim(line, chr(9)), chr(9)) AS fields FROM {lines_table}),
    {name}_tokens AS (
        SELECT *, CASE WHEN regexp_full_match(fields[2], ',+') THEN []
                       ELSE string_split(rtrim(fields[2], ','), ',') END AS tokens
        FROM {name}_fields),
    {name}_faults AS (
        SELECT *, list_filter(tokens, lambda t: NOT {id_check.format("t")}) AS faults,
            CASE WHEN line IS NULL THEN 'missing'
                 WHEN NOT {id_check.format("fields[1]")} THEN 'bad_person'
                 WHEN len(faults) > 0 THEN 'bad_entry'
                 WHEN len(fields) = 1 THEN 'friendless'
                 ELSE 'ok' END AS status
        FROM {name}_tokens),
    {name} AS (
        SELECT * EXCLUDE (fields, tokens, faults),
            status IN ('ok', 'friendless') AS well_formed,
            CASE WHEN status <> 'bad_person' THEN TRY_CAST(fields[1] AS BIGINT) END AS person,
            CASE WHEN status = 'ok' THEN TRY_CAST(tokens AS BIGINT[]) END AS friends,
            CASE status WHEN 'bad_person' THEN fields[1] WHEN 'bad_entry' THEN faults[1] END
                AS bad_token
        FROM {name}_faults)"""


def link_top_ten_cte(name: str, links_table: str) -> str:
    """Build CTEs for the top 10 candidates per person. ``links_table`` must be deduplicated."""
    return f"""
    {name}_counts AS (
        SELECT a.friend AS person, b.friend AS candidate, count(*) AS mutual_count
        FROM {links_table} a JOIN {links_table} b ON a.person = b.person AND a.friend <> b.friend
        GROUP BY ALL),
    {name}_candidates AS (
        SELECT c.* FROM {name}_counts c
        ANTI JOIN {links_table} l ON l.person = c.person AND l.friend = c.candidate),
    {name} AS ({top_ten_sql(f"{name}_candidates", "mutual_count DESC")})"""


EXPORT_LINES = classified_lines_cte("export_lines", "adjacency_lines")

UPDATES = classified_lines_cte("updates", "(SELECT DISTINCT * FROM line_updates)")

_EDGES = """
    entries AS (
        SELECT row_id, person, unnest(friends) AS friend
        FROM (SELECT row_number() OVER () AS row_id, * FROM adjacency)),
    edges AS MATERIALIZED (SELECT * FROM entries WHERE friend IS NOT NULL),
    links AS (SELECT DISTINCT person, friend FROM edges WHERE person <> friend),
    friendships AS (SELECT * FROM links INTERSECT SELECT friend, person FROM links),
    degrees AS (SELECT person, count(*) AS degree FROM friendships GROUP BY person),
    owners AS (SELECT DISTINCT person FROM adjacency),
    ids AS (SELECT person FROM adjacency UNION SELECT friend FROM edges)"""

STORED_GRAPH = f"adjacency AS (SELECT person, friends FROM friend_lists), {_EDGES}"

EXPORTED_GRAPH = (
    f"{EXPORT_LINES}, adjacency AS (SELECT person, friends FROM export_lines), {_EDGES}"
)

CANDIDATES = f"""
    wedges AS (
        SELECT a.person AS via, a.friend AS person, b.friend AS candidate
        FROM edges a JOIN edges b ON a.row_id = b.row_id AND a.friend <> b.friend),
    scores AS (SELECT person, candidate, count(*) AS mutual_count FROM wedges GROUP BY ALL),
    candidates AS (
        SELECT s.* FROM scores s
        ANTI JOIN links l ON l.person = s.person AND l.friend = s.candidate),
    top_ten AS ({top_ten_sql("candidates", "mutual_count DESC")})"""

REPORT = """
    lists AS (SELECT person, list(candidate ORDER BY rank) AS ranked FROM top_ten GROUP BY person),
    all_lists AS (
        SELECT * FROM lists UNION ALL SELECT person, NULL FROM adjacency WHERE friends IS NULL),
    report AS (
        SELECT row_number() OVER (ORDER BY person, ranked NULLS FIRST) AS position, person,
            array_to_string(ranked, ',') AS recommendations,
            person || chr(9) || array_to_string(
                list_transform(range(1, 11), lambda i: coalesce(ranked[i]::VARCHAR, ' ')), ','
            ) AS line
        FROM all_lists)"""

EVENTS = """
    changes AS (
        SELECT DISTINCT event_id, person, friend, kind, occurred_at FROM link_events
        WHERE kind IN ('add', 'remove') AND friend <> person),
    adds AS (SELECT * EXCLUDE (kind) FROM changes WHERE kind = 'add')"""

CURRENT_LINKS = """
    last_changes AS (
        SELECT * FROM changes QUALIFY row_number() OVER (
            PARTITION BY person, friend ORDER BY occurred_at DESC, event_id DESC) = 1),
    current_links AS (
        SELECT person, friend, occurred_at AS changed_at
        FROM links FULL JOIN last_changes USING (person, friend)
        WHERE kind IS DISTINCT FROM 'remove')"""

IMPRESSIONS = (
    "impressions AS (SELECT DISTINCT * FROM suggestion_log WHERE person IS NOT NULL)"
)

HOMES = (
    "homes AS (SELECT person, nullif(lower(trim(city, ' ')), '') AS city FROM members)"
)
