"""Recommendation queries with alternative scoring methods and serving policies."""

from pyspark.sql import DataFrame, SparkSession

from kithgraph.functions.layouts import format_id_list
from kithgraph.graph.communities import label_communities
from kithgraph.graph.matching import greedy_matching
from kithgraph.graph.walks import by_random_walk
from kithgraph.jobs.serving import LiveRecommendations, refresh_recent_visitors
from kithgraph.operators import policies, scoring
from kithgraph.operators.adjacency import distinct_owners
from kithgraph.operators.neighbours import Neighbours
from kithgraph.operators.recommend import reciprocal_pairs, top_candidates
from kithgraph.sources.folders import job_folder
from kithgraph.sources.tables import read_table, read_tables, overwrite_table


def recommend_adamic_adar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten by Adamic-Adar score, which down-weights high-degree mutual friends."""
    return scoring.by_adamic_adar(read_table(spark, data_dir, "friend_lists"))


def recommend_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten candidates by Jaccard similarity of friend sets."""
    return scoring.by_jaccard(read_table(spark, data_dir, "friend_lists"))


def recommend_without_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten candidates, ignoring friend lists with more than 50 entries."""
    return scoring.without_hubs(read_table(spark, data_dir, "friend_lists"))


def recommend_directed_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten accounts to follow, ranked by the number of directed two-hop paths."""
    return scoring.by_directed_paths(read_table(spark, data_dir, "friend_lists"))


def recommend_by_clubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten candidates by number of shared clubs."""
    return scoring.by_clubs(
        *read_tables(spark, data_dir, "club_members", "friend_lists")
    )


def approx_top_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten by estimated mutual count, without expanding long lists into pairs."""
    return scoring.by_estimated_count(read_table(spark, data_dir, "friend_lists"))


def recommend_random_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten by personalised PageRank, which reaches beyond friends of friends."""
    adjacency = read_table(spark, data_dir, "friend_lists")
    return by_random_walk(
        Neighbours.of_friendships(adjacency), Neighbours.of_links(adjacency)
    )


def recommend_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten candidates with the mutual friends to display for each."""
    top = policies.explained(*read_tables(spark, data_dir, "friend_lists", "members"))
    return top.withColumn("connectors", format_id_list("connectors"))


def recommend_eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the top ten, excluding blocked pairs, opt-outs and inactive accounts."""
    tables = read_tables(spark, data_dir, "friend_lists", "members", "blocked_pairs")
    return overwrite_table(policies.eligible(*tables), job_folder(spark, "eligible"))


def recommend_with_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten suggestions per member, backfilled by popularity in their city, then globally."""
    return policies.with_backfill(
        *read_tables(spark, data_dir, "friend_lists", "members")
    )


def recommend_with_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten, dropping dismissed or requested suggestions and demoting ignored ones."""
    return policies.with_fatigue(
        *read_tables(spark, data_dir, "friend_lists", "suggestion_log")
    )


def recommend_exposure_limited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten candidates, suggesting each account to at most 30 people."""
    return policies.limit_exposure(read_table(spark, data_dir, "friend_lists"))


def recommend_diversified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select ten of each person's top 30 candidates, diversified by community."""
    adjacency = read_table(spark, data_dir, "friend_lists")
    labels = label_communities(
        Neighbours.of_friendships(adjacency), distinct_owners(adjacency)
    )
    return policies.diversify_by_community(top_candidates(adjacency, 30), labels)


def recommend_for_recent_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the serving table for the last day's visitors and return their top ten."""
    adjacency, impressions = read_tables(
        spark, data_dir, "friend_lists", "suggestion_log"
    )
    return refresh_recent_visitors(adjacency, impressions, job_folder(spark, "serving"))


def refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply link events and return the inserts, updates and deletes to stored recommendations."""
    adjacency, events = read_tables(spark, data_dir, "friend_lists", "link_events")
    recommendations = LiveRecommendations(spark, job_folder(spark, "refreshed"))
    recommendations.load_graph(adjacency)
    return recommendations.refresh(events)


def reciprocal_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of people who are in each other's top ten."""
    return reciprocal_pairs(top_candidates(read_table(spark, data_dir, "friend_lists")))


def one_to_one_introductions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily match reciprocal pairs, highest mutual count first, at most one per person."""
    return greedy_matching(reciprocal_recommendations(spark, data_dir))
