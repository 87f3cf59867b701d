"""Edge-case tests for the analytic operators, with hand-computed results. All data is synthetic."""

import pytest
from kithgraph.operators import audits, engagement, policies, similarity
from tests.support import at, make_df, tuples, make_undirected_adjacency

RANKED_SCHEMA = "person bigint, candidate bigint, mutual_count bigint, rank bigint"


def make_member(person, name=None, city=None, day=0, state="active", discoverable=None):
    return person, name, city, at(days=day), state, discoverable


def shown(impression_id, person, candidate, outcome="ignored", arm=None, **time_offset):
    return (
        impression_id,
        person,
        candidate,
        1,
        "feed",
        arm,
        outcome,
        at(**time_offset),
        at(),
    )


def make_events(spark, *changes):
    """Build link events from ``(person, friend, kind, day)`` tuples, with IDs starting at 1."""
    rows = [
        (n, *change[:3], at(days=change[3]), at())
        for n, change in enumerate(changes, 1)
    ]
    return make_df(spark, rows, "link_events")


def test_ineligible_candidates_do_not_count_toward_top_k(spark):
    member_rows = [
        make_member(1),
        make_member(2, state="suspended"),
        make_member(3, discoverable=False),
    ]
    members_df = make_df(
        spark,
        [*member_rows, make_member(4), make_member(6, discoverable=True)],
        "members",
    )
    graph_df = make_df(spark, [(9, [1, 2, 3, 4, 5, 6])])
    blocks_df = make_df(spark, [(4, 1)], "blocked_pairs")
    result_df = policies.eligible(graph_df, members_df, blocks_df, k=1)
    assert tuples(result_df) == [(1, 6, 1, 1), (3, 1, 1, 1), (4, 6, 1, 1), (6, 1, 1, 1)]


def test_backfill_ranks_mutual_then_city_then_popular_candidates(spark):
    cities = {1: " Ulm", 2: "ulm", 3: "ULM ", 4: None, 5: "", 6: "Ulm"}
    members_df = make_df(
        spark,
        [make_member(person, None, cities[person]) for person in cities],
        "members",
    )
    graph_df = make_df(spark, [(8, [1, 2]), (1, [6]), (9, [5]), (10, [5])])
    result_df = policies.with_backfill(graph_df, members_df, k=3).filter("person = 1")
    assert tuples(result_df) == [
        (1, 2, "mutual", 1),
        (1, 3, "city", 2),
        (1, 5, "popular", 3),
    ]


def test_fatigue_deduplicates_impressions_and_excludes_pairs_with_a_response(spark):
    graph_df = make_df(spark, [(8, [1, 2, 3, 4]), (9, [1, 2, 3])])
    impressions = [
        shown(1, 1, 2),
        shown(1, 1, 2),
        shown(2, 1, 2, None),
        shown(3, 1, 3, "dismissed"),
    ]
    result_df = policies.with_fatigue(
        graph_df, make_df(spark, impressions, "suggestion_log")
    ).filter("person = 1")
    assert tuples(result_df) == [(1, 2, 2, 2, 2 / 3, 2), (1, 4, 1, 0, 1.0, 1)]


def test_exposure_limit_keeps_highest_scoring_viewers_per_candidate(spark):
    result_df = policies.limit_exposure(
        make_df(spark, [(8, [1, 2, 3]), (9, [2, 3])]), max_audience=1
    )
    assert tuples(result_df) == [(2, 1, 1, 2), (2, 3, 2, 1), (3, 2, 2, 1)]


def test_diversification_interleaves_communities_round_robin(spark):
    ranked_df = make_df(
        spark, [(1, 10 + rank, 9, rank) for rank in range(1, 6)], RANKED_SCHEMA
    )
    communities_df = make_df(
        spark, [(11, 7), (12, 7), (13, 7), (14, 8)], "person bigint, community bigint"
    )
    result_df = policies.diversify_by_community(
        ranked_df, communities_df, per_turn=2, k=4
    )
    assert tuples(result_df.select("rank", "candidate")) == [
        (1, 11),
        (2, 12),
        (3, 14),
        (4, 15),
    ]


def test_recent_visitors_window_start_is_exclusive(spark):
    impressions = [
        shown(1, 1, 9),
        shown(2, 2, 9, microseconds=1),
        shown(3, None, 9, days=1),
    ]
    assert tuples(
        policies.recent_visitors(make_df(spark, impressions, "suggestion_log"))
    ) == [(2,)]


def test_block_start_timestamp_is_inclusive(spark):
    blocks_df = make_df(
        spark, [(1, 2, at(days=1)), (2, 1, at(days=2)), (3, 1, None)], "blocked_pairs"
    )
    impressions = [*(shown(day, 1, 2, days=day) for day in range(3)), shown(3, 1, 3)]
    result_df = engagement.find_blocked_impressions(
        make_df(spark, impressions, "suggestion_log"), blocks_df
    )
    blocked_by = tuples(result_df.select("impression_id", "blocked_by"))
    assert blocked_by == [(1, "person"), (2, "both"), (3, "candidate")]


def test_attribution_window_bounds_are_inclusive(spark):
    offsets = [
        {"microseconds": -1},
        {},
        {"days": 7},
        {"days": 7},
        {"days": 7, "microseconds": 1},
    ]
    impressions_df = make_df(
        spark,
        [shown(n, 1, 2, **offset) for n, offset in enumerate(offsets)],
        "suggestion_log",
    )
    result_df = engagement.attribute_adds(
        make_events(spark, (1, 2, "add", 7), (2, 1, "add", 7)), impressions_df
    )
    assert tuples(result_df) == [(1, 3, "feed", 3), (2, None, None, 0)]


def test_request_rate_excludes_null_outcomes(spark):
    impressions = [shown(1, 1, 2, "requested")] * 2 + [
        shown(2, 1, 3, None),
        shown(3, None, 2, "dismissed"),
    ]
    result_df = engagement.compute_funnel(
        make_df(spark, impressions, "suggestion_log")
    ).filter("breakdown = 'total'")
    assert tuples(result_df) == [("total", "all", 3, 1, 1, 1, 0.5)]


def test_experiment_excludes_viewers_in_multiple_arms(spark):
    exposures = [
        (1, "ignored", "control"),
        (2, "ignored", "control"),
        (3, "requested", "compact"),
    ]
    exposures += [
        (4, "requested", "compact"),
        (5, "requested", "control"),
        (5, "ignored", "compact"),
    ]
    impressions = [
        shown(n, person, 9, outcome, arm)
        for n, (person, outcome, arm) in enumerate(exposures)
    ]
    result_df = engagement.experiment_readout(
        make_df(spark, impressions, "suggestion_log")
    )
    assert tuples(result_df) == [
        ("compact", 2, 2, 1.0, 2.0),
        ("control", 2, 0, 0.0, None),
    ]


def test_audit_counts_all_defect_types(spark):
    graph_df = make_df(
        spark, [(1, [1, 2, 2, None, 5])] * 2 + [(2, None), (3, []), (4, [1, 3])]
    )
    assert dict(tuples(audits.list_defects(graph_df))) == {
        "repeated_persons": 1,
        "copied_rows": 1,
        "empty_lists": 1,
        "null_entries": 2,
        "self_entries": 2,
        "repeated_entries": 2,
        "one_way_links": 4,
        "ids_without_row": 1,
        "friendless_but_listed": 1,
    }
    expected_links = [
        (1, 2, "no_links"),
        (1, 5, "no_row"),
        (4, 1, "not_returned"),
        (4, 3, "no_links"),
    ]
    assert tuples(audits.one_way_links(graph_df)) == expected_links
    assert tuples(audits.hub_workload(graph_df, 1)) == [(1, 2, 8, 24, 24 / 26, 1)]


def test_connectedness_within_and_between_cities(spark):
    cities = enumerate(["Ulm", " ulm", "ULM", "Bonn", ""])
    members_df = make_df(
        spark, [make_member(person, city=city) for person, city in cities], "members"
    )
    result_df = audits.city_connectedness(
        make_undirected_adjacency(spark, [(0, 1), (0, 3), (1, 3), (0, 4)]), members_df
    )
    assert tuples(result_df) == [("bonn", "ulm", 2, 2 / 3), ("ulm", "ulm", 1, 1 / 3)]


def test_list_similarity_and_size_thresholds_are_inclusive(spark):
    friend_lists = [
        range(12),
        range(3, 15),
        range(4, 16),
        range(9),
        range(100, 110),
        range(100, 110),
    ]
    graph_df = make_df(
        spark, [(-n, list(ids)) for n, ids in enumerate(friend_lists, 1)]
    )
    result_df = similarity.find_similar_lists(graph_df)
    assert tuples(result_df) == [
        (-6, -5, 10, 1.0),
        (-3, -2, 11, 11 / 13),
        (-2, -1, 9, 0.6),
    ]


def test_cloned_account_is_newer_with_same_name_and_half_its_links_shared(spark):
    member_rows = [
        make_member(1, "Ann"),
        make_member(2, " ANN", day=1),
        make_member(3, "ann", day=1),
        make_member(4, "Ann"),
    ]
    members_df = make_df(spark, [*member_rows, make_member(5, "Bea", day=1)], "members")
    friend_lists = [
        [10, 11, 12, 13, 14, 15],
        [10, 11, 12, 20, 21, 22],
        [10, 11, 12, 30, 31, 32, 33],
    ]
    graph_df = make_df(
        spark, [*enumerate([*friend_lists, [13, 14, 15], [10, 11, 12]], 1)]
    )
    assert tuples(similarity.find_cloned_accounts(graph_df, members_df)) == [
        (2, 1, 3, 0.5)
    ]
