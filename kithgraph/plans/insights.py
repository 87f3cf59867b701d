"""Graph audit queries and performance metrics for recommendations and suggestions."""

from pyspark.sql import DataFrame, SparkSession

from kithgraph.operators import (
    audits,
    engagement,
    evaluation,
    history,
    scoring,
    similarity,
)
from kithgraph.operators.neighbours import Neighbours
from kithgraph.operators.recommend import top_candidates
from kithgraph.sources.tables import read_table, read_tables


def list_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each data quality defect in the stored graph."""
    return audits.list_defects(read_table(spark, data_dir, "friend_lists"))


def one_way_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links that are not reciprocated."""
    return audits.one_way_links(read_table(spark, data_dir, "friend_lists"))


def hub_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 people whose adjacency lists generate the most pairs."""
    return audits.hub_workload(read_table(spark, data_dir, "friend_lists"))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the out-degree, in-degree and mutual degree distributions."""
    return audits.degree_distribution(read_table(spark, data_dir, "friend_lists"))


def city_connectedness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute friendship counts between cities, normalized by city size."""
    return audits.city_connectedness(
        *read_tables(spark, data_dir, "friend_lists", "members")
    )


def cloned_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that copy an older account's name and friends."""
    return similarity.find_cloned_accounts(
        *read_tables(spark, data_dir, "friend_lists", "members")
    )


def approx_similar_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts with near-duplicate friend lists."""
    return similarity.find_similar_lists(read_table(spark, data_dir, "friend_lists"))


def daily_link_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, gained and lost links per day."""
    return history.daily_growth(
        *read_tables(spark, data_dir, "friend_lists", "link_events")
    )


def mutual_count_at_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the point-in-time mutual friend count for each add event."""
    graph, events = read_tables(spark, data_dir, "friend_lists", "link_events")
    return history.mutual_counts_at_adds(graph, events)


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the main job's recommendation coverage per id, including ids it omits."""
    return evaluation.coverage(read_table(spark, data_dir, "friend_lists"))


def candidate_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated the top-10 recommendations are across candidates."""
    return evaluation.exposure(
        top_candidates(read_table(spark, data_dir, "friend_lists"))
    )


def backtest_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the top-10 recommendations against later add events."""
    return evaluation.backtest(
        *read_tables(spark, data_dir, "friend_lists", "link_events")
    )


def closure_rate_by_mutual_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rate at which candidate pairs become links, by mutual friend count."""
    return evaluation.closure_rates(
        *read_tables(spark, data_dir, "friend_lists", "link_events")
    )


def compare_recommenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four scoring methods by coverage and by recall of newly added links."""
    graph, events = read_tables(spark, data_dir, "friend_lists", "link_events")
    rankings = {
        "mutual_count": top_candidates(graph),
        "adamic_adar": scoring.by_adamic_adar(graph),
        "jaccard": scoring.by_jaccard(graph),
        "shared_clubs": scoring.by_clubs(
            read_table(spark, data_dir, "club_members"), graph
        ),
    }
    return evaluation.compare_rankings(rankings, graph, events)


def breakup_rate_by_common_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of friendships that ended, by common friend count."""
    graph, events = read_tables(spark, data_dir, "friend_lists", "link_events")
    return history.breakup_rates(Neighbours.of_friendships(graph), events)


def stale_suggestion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find impressions where the viewer already had a link to the candidate."""
    tables = read_tables(
        spark, data_dir, "suggestion_log", "friend_lists", "link_events"
    )
    return history.shown_though_linked(*tables)


def blocked_suggestion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find impressions where the viewer or the candidate had blocked the other."""
    suggestion_log, blocked_pairs = read_tables(
        spark, data_dir, "suggestion_log", "blocked_pairs"
    )
    return engagement.find_blocked_impressions(suggestion_log, blocked_pairs)


def link_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each add event to the last impression of that friend in the prior week, if any."""
    return engagement.attribute_adds(
        *read_tables(spark, data_dir, "link_events", "suggestion_log")
    )


def suggestion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate impressions, friend requests and dismissals by day, surface and slot."""
    return engagement.compute_funnel(read_table(spark, data_dir, "suggestion_log"))


def experiment_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare experiment arms by the share of viewers who sent a friend request."""
    return engagement.experiment_readout(read_table(spark, data_dir, "suggestion_log"))


def approx_candidate_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct viewers per candidate per week."""
    return engagement.weekly_audience(read_table(spark, data_dir, "suggestion_log"))
