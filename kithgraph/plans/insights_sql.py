"""DuckDB reference SQL for the exact queries in :mod:`kithgraph.plans.insights`."""

from functools import partial

from kithgraph.plans.network_sql import COMMON_FRIENDS_OF_FRIENDSHIPS
from kithgraph.plans.shared_sql import (
    CANDIDATES,
    CURRENT_LINKS,
    EVENTS,
    HOMES,
    IMPRESSIONS,
    STORED_GRAPH,
    statement,
)
from kithgraph.plans.variants_sql import (
    RECOMMEND_ADAMIC_ADAR,
    RECOMMEND_BY_CLUBS,
    RECOMMEND_JACCARD,
)

_graph_statement = partial(statement, STORED_GRAPH, CANDIDATES)

_OVERLAPS = """
    sizes AS (SELECT person, count(*) AS size FROM links GROUP BY person),
    overlap AS (
        SELECT a.person AS one, b.person AS other, x.size AS one_size, y.size AS other_size,
            count(*) AS shared_count
        FROM links a JOIN links b ON a.friend = b.friend AND a.person <> b.person
        JOIN sizes x ON x.person = a.person JOIN sizes y ON y.person = b.person GROUP BY ALL)"""

# Each link change is valid from its event time until the next; snapshot links start at -infinity.
_STATES = """
    states AS (
        SELECT *, lead(occurred_at, 1, 'infinity') OVER (
            PARTITION BY person, friend ORDER BY occurred_at, event_id) AS replaced_at
        FROM (FROM changes UNION ALL
              SELECT NULL, person, friend, 'add', '-infinity'::TIMESTAMPTZ FROM links)
        QUALIFY kind = 'add')"""

LIST_QUALITY_AUDIT = _graph_statement("""
    SELECT 'repeated_persons' AS defect, count(*) AS occurrences
    FROM (SELECT person FROM adjacency GROUP BY person HAVING count(*) > 1)
    UNION ALL SELECT 'copied_rows', (SELECT count(*) FROM adjacency) - count(*)
        FROM (SELECT DISTINCT * FROM adjacency)
    UNION ALL SELECT 'empty_lists', count(*) FROM adjacency WHERE len(friends) = 0
    UNION ALL SELECT 'null_entries', count(*) FROM entries WHERE friend IS NULL
    UNION ALL SELECT 'self_entries', count(*) FROM edges WHERE friend = person
    UNION ALL SELECT 'repeated_entries', count(*) - count(DISTINCT (row_id, friend)) FROM edges
    UNION ALL SELECT 'one_way_links', count(*) FROM (FROM links EXCEPT FROM friendships)
    UNION ALL SELECT 'ids_without_row', count(*) FROM (FROM ids EXCEPT FROM owners)
    UNION ALL SELECT 'friendless_but_listed', count(DISTINCT person) FROM adjacency
        WHERE friends IS NULL AND person IN (SELECT friend FROM links)""")

ONE_WAY_LINKS = _graph_statement("""
    SELECT person, friend,
        CASE WHEN friend NOT IN (FROM owners) THEN 'no_row'
             WHEN friend NOT IN (SELECT person FROM links) THEN 'no_links'
             ELSE 'not_returned' END AS reason
    FROM (FROM links EXCEPT FROM friendships)""")

HUB_WORKLOAD = statement(
    """
    lengths AS (SELECT person, coalesce(list_count(friends), 0) AS n FROM friend_lists),
    loads AS (
        SELECT person, count(*) AS list_rows, sum(n)::BIGINT AS entry_count,
            sum(n * (n - 1))::BIGINT AS pair_work
        FROM lengths GROUP BY person)""",
    """
    SELECT *, pair_work / nullif(sum(pair_work) OVER (), 0) AS work_share,
        row_number() OVER (ORDER BY pair_work DESC, person) AS rank
    FROM loads QUALIFY rank <= 100""",
)

DEGREE_DISTRIBUTION = _graph_statement(
    """
    directed AS (
        SELECT 'out' AS direction, count(l.friend) AS degree
        FROM ids i LEFT JOIN links l ON l.person = i.person GROUP BY i.person
        UNION ALL SELECT 'in', count(l.person)
        FROM ids i LEFT JOIN links l ON l.friend = i.person GROUP BY i.person
        UNION ALL SELECT 'mutual', coalesce(degree, 0)
        FROM ids LEFT JOIN degrees USING (person))""",
    """
    SELECT direction, degree, count(*) AS id_count,
        sum(count(*)) OVER (PARTITION BY direction ORDER BY degree DESC)
            / (SELECT count(*) FROM ids) AS share_at_least
    FROM directed GROUP BY direction, degree""",
)

CITY_CONNECTEDNESS = _graph_statement(
    HOMES,
    """
    placed AS (
        SELECT *, count(*) OVER (PARTITION BY city) AS size FROM homes WHERE city IS NOT NULL)""",
    """
    SELECT least(a.city, b.city) AS city_a, greatest(a.city, b.city) AS city_b,
        count(*) AS friendships,
        count(*) / max(CASE WHEN a.city = b.city THEN a.size * (a.size - 1) / 2
                            ELSE a.size * b.size END) AS connectedness
    FROM friendships f JOIN placed a ON a.person = f.person JOIN placed b ON b.person = f.friend
    WHERE f.person < f.friend GROUP BY city_a, city_b""",
)

CLONED_ACCOUNTS = _graph_statement(
    _OVERLAPS,
    """
    SELECT one AS suspect, other AS original, shared_count, shared_count / one_size AS overlap_share
    FROM overlap JOIN members s ON s.person = one JOIN members o ON o.person = other
    WHERE nullif(lower(trim(s.display_name, ' ')), '') = lower(trim(o.display_name, ' '))
        AND s.joined_at > o.joined_at AND shared_count >= 3 AND 2 * shared_count >= one_size""",
)

APPROX_SIMILAR_LISTS = _graph_statement(
    _OVERLAPS,
    """
    SELECT one AS person_a, other AS person_b, shared_count,
        shared_count / (one_size + other_size - shared_count) AS similarity
    FROM overlap WHERE one < other AND least(one_size, other_size) >= 10 AND similarity >= 0.6""",
)

DAILY_LINK_GROWTH = _graph_statement(
    EVENTS,
    _STATES,
    """
    event_days AS (SELECT (occurred_at AT TIME ZONE 'UTC')::DATE AS day FROM changes),
    calendar AS (
        SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
        FROM event_days),
    midnights AS (
        SELECT day, day::TIMESTAMP AT TIME ZONE 'UTC' AS instant, false AS at_end FROM calendar
        UNION ALL SELECT day, (day + 1)::TIMESTAMP AT TIME ZONE 'UTC', true FROM calendar),
    standing AS (
        SELECT day, bool_or(NOT at_end) AS was, bool_or(at_end) AS stays
        FROM midnights JOIN states ON occurred_at < instant AND instant <= replaced_at
        GROUP BY day, person, friend)""",
    """
    SELECT day AS event_date, count(*) FILTER (NOT was) AS gained,
        count(*) FILTER (NOT stays) AS lost, count(*) FILTER (stays) AS link_count
    FROM calendar LEFT JOIN standing USING (day) GROUP BY day""",
)

MUTUAL_COUNT_AT_ADD = _graph_statement(
    EVENTS,
    _STATES,
    """
    mutual AS (
        SELECT a.event_id, count(*) AS n FROM adds a
        JOIN states x ON x.friend = a.person
        JOIN states y ON y.friend = a.friend AND y.person = x.person
        WHERE greatest(x.occurred_at, y.occurred_at) < a.occurred_at
            AND a.occurred_at <= least(x.replaced_at, y.replaced_at)
        GROUP BY ALL)""",
    """
    SELECT event_id, person, friend, coalesce(n, 0) AS mutual_count,
        EXISTS (FROM states s WHERE s.person = a.person AND s.friend = a.friend
            AND s.occurred_at < a.occurred_at AND a.occurred_at <= s.replaced_at) AS already_linked
    FROM adds a LEFT JOIN mutual USING (event_id)""",
)

RECOMMENDATION_COVERAGE = _graph_statement(
    """
    tallies AS (
        SELECT person,
            (SELECT count(*) FROM candidates c WHERE c.person = i.person) AS candidate_count,
            (SELECT count(*) FROM adjacency a WHERE a.person = i.person AND friends IS NULL)
                AS blanks
        FROM ids i)""",
    """
    SELECT person, candidate_count,
        CASE WHEN candidate_count >= 10 THEN 'full' WHEN candidate_count > 0 THEN 'partial'
             WHEN blanks > 0 THEN 'friendless' ELSE 'omitted' END AS coverage,
        blanks + least(candidate_count, 1) AS output_lines
    FROM tallies""",
)

CANDIDATE_EXPOSURE = _graph_statement("""
    SELECT candidate, count(*) AS times_recommended, count(*) FILTER (rank = 1) AS times_first,
        sum(count(*)) OVER (ORDER BY count(*) DESC, candidate) / sum(count(*)) OVER ()
            AS cumulative_share
    FROM top_ten GROUP BY candidate""")

BACKTEST_RECOMMENDATIONS = _graph_statement(
    EVENTS,
    """
    truth AS (SELECT person, friend AS candidate FROM adds EXCEPT FROM links),
    per_cut AS (
        SELECT person, rank, unnest(range(1, 11)) AS k
        FROM truth LEFT JOIN top_ten USING (person, candidate)),
    per_person AS (
        SELECT k, person, count(*) FILTER (rank <= k) AS found, count(*) AS wanted
        FROM per_cut GROUP BY k, person)""",
    """
    SELECT k, count(person) AS persons, coalesce(sum(found), 0)::BIGINT AS hits,
        sum(found) / (k * count(person)) AS precision_at_k, avg(found / wanted) AS recall_at_k
    FROM range(1, 11) cuts(k) LEFT JOIN per_person USING (k) GROUP BY k""",
)

CLOSURE_RATE_BY_MUTUAL_COUNT = _graph_statement(
    EVENTS,
    """
    SELECT mutual_count, count(*) AS pair_count, count(a.friend) AS added_pairs,
        count(a.friend) / count(*) AS add_rate
    FROM candidates c LEFT JOIN (SELECT DISTINCT person, friend FROM adds) a
        ON a.person = c.person AND a.friend = c.candidate
    GROUP BY mutual_count""",
)

COMPARE_RECOMMENDERS = _graph_statement(
    EVENTS,
    f"""
    truth AS (SELECT person, friend AS candidate FROM adds EXCEPT FROM links),
    suggested AS (
        SELECT 'mutual_count' AS method, * FROM top_ten
        UNION ALL BY NAME SELECT 'adamic_adar' AS method, * FROM ({RECOMMEND_ADAMIC_ADAR})
        UNION ALL BY NAME SELECT 'jaccard' AS method, * FROM ({RECOMMEND_JACCARD})
        UNION ALL BY NAME SELECT 'shared_clubs' AS method, * FROM ({RECOMMEND_BY_CLUBS}))""",
    """
    SELECT method, count(DISTINCT person) AS persons_served,
        count(DISTINCT candidate) AS accounts_suggested, count(*) AS suggestions,
        count(truth.person) AS hits, hits / nullif((SELECT count(*) FROM truth), 0) AS recall
    FROM suggested LEFT JOIN truth USING (person, candidate) GROUP BY method""",
)

BREAKUP_RATE_BY_COMMON_FRIENDS = _graph_statement(
    EVENTS,
    CURRENT_LINKS,
    f"""
    SELECT shared_count, count(*) AS friendships,
        count(*) FILTER (a.person IS NULL OR b.person IS NULL) AS ended,
        ended / count(*) AS breakup_rate
    FROM ({COMMON_FRIENDS_OF_FRIENDSHIPS})
    LEFT JOIN current_links a ON a.person = person_a AND a.friend = person_b
    LEFT JOIN current_links b ON b.person = person_b AND b.friend = person_a
    GROUP BY shared_count""",
)

STALE_SUGGESTION_AUDIT = _graph_statement(
    EVENTS,
    IMPRESSIONS,
    _STATES,
    """
    SELECT impression_id, i.person, candidate, shown_at,
        CASE WHEN isfinite(occurred_at) THEN occurred_at END AS added_at
    FROM impressions i JOIN states s ON s.person = i.person AND s.friend = i.candidate
    WHERE occurred_at < shown_at AND shown_at <= replaced_at""",
)

BLOCKED_SUGGESTION_AUDIT = statement(
    IMPRESSIONS,
    """
    checked AS (
        SELECT *,
            EXISTS (FROM blocked_pairs b WHERE b.person = i.person AND b.blocked = i.candidate
                AND (blocked_at IS NULL OR blocked_at <= shown_at)) AS own,
            EXISTS (FROM blocked_pairs b WHERE b.person = i.candidate AND b.blocked = i.person
                AND (blocked_at IS NULL OR blocked_at <= shown_at)) AS theirs
        FROM impressions i)""",
    """
    SELECT impression_id, person, candidate, shown_at,
        CASE WHEN own AND theirs THEN 'both' WHEN own THEN 'person' ELSE 'candidate' END
            AS blocked_by
    FROM checked WHERE own OR theirs""",
)

LINK_ATTRIBUTION = statement(
    EVENTS,
    IMPRESSIONS,
    """
    SELECT event_id, impression_id, surface,
        count(impression_id) OVER (PARTITION BY event_id) AS match_count
    FROM adds a LEFT JOIN impressions i ON i.person = a.person AND i.candidate = a.friend
        AND shown_at BETWEEN occurred_at - INTERVAL 168 HOURS AND occurred_at
    QUALIFY row_number() OVER (
        PARTITION BY event_id ORDER BY shown_at DESC, impression_id DESC) = 1""",
)

SUGGESTION_FUNNEL = statement(
    """
    shown AS (SELECT DISTINCT * FROM suggestion_log),
    buckets AS (
        SELECT 'day' AS breakdown, strftime(shown_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS bucket, *
        FROM shown
        UNION ALL SELECT 'surface', coalesce(surface, 'unknown'), * FROM shown
        UNION ALL SELECT 'slot', slot::VARCHAR, * FROM shown
        UNION ALL SELECT 'total', 'all', * FROM shown)""",
    """
    SELECT breakdown, bucket, count(*) AS impressions, count(DISTINCT person) AS viewers,
        count(*) FILTER (outcome = 'requested') AS requested,
        count(*) FILTER (outcome = 'dismissed') AS dismissed,
        requested / nullif(count(outcome), 0) AS request_rate
    FROM buckets GROUP BY breakdown, bucket""",
)

EXPERIMENT_READOUT = statement(
    """
    viewers AS (
        SELECT min(arm) AS only_arm, bool_or(outcome = 'requested') AS requested
        FROM suggestion_log WHERE person IS NOT NULL AND arm IS NOT NULL
        GROUP BY person HAVING count(DISTINCT arm) = 1),
    arms AS (
        SELECT only_arm AS arm, count(*) AS persons, count(*) FILTER (requested) AS requesters,
            requesters / persons AS request_rate
        FROM viewers GROUP BY only_arm),
    compared AS (
        SELECT a.*, a.request_rate - c.request_rate AS lift,
            1 / a.persons + 1 / c.persons AS spread,
            (a.requesters + c.requesters) / (a.persons + c.persons) AS q
        FROM arms a LEFT JOIN arms c ON c.arm = 'control' AND a.arm <> c.arm)""",
    """
    SELECT arm, persons, requesters, request_rate,
        lift / nullif(sqrt(q * (1 - q) * spread), 0) AS z_score
    FROM compared""",
)
