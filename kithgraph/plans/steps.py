"""Individual steps of the text job, for inspecting how it transforms ``adjacency_lines``."""

from pyspark.sql import DataFrame, SparkSession

from kithgraph.functions.layouts import format_id_list
from kithgraph.jobs import exports
from kithgraph.jobs import recommend as jobs
from kithgraph.operators import adjacency, reports
from kithgraph.operators import recommend as operators
from kithgraph.operators.parsing import parse_adjacency
from kithgraph.sources import text
from kithgraph.sources.folders import job_folder
from kithgraph.sources.tables import read_table


def _read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_adjacency(read_table(spark, data_dir, "adjacency_lines"))


def _score_export(
    spark: SparkSession, data_dir: str, ranged_for: str | None = None
) -> DataFrame:
    return operators.scored_candidates(_read_export(spark, data_dir), ranged_for)


def _stringify_recommendations(df: DataFrame) -> DataFrame:
    return df.withColumn("recommendations", format_id_list("recommendations"))


def scan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of the export from text files."""
    return text.scan_lines(spark, text.unpack_export(spark, data_dir))


def with_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with a non-null friend list."""
    return adjacency.filter_non_null_lists(_read_export(spark, data_dir)).withColumn(
        "friends", format_id_list("friends")
    )


def friendless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the person id of each row with a null friend list."""
    return adjacency.filter_null_lists(_read_export(spark, data_dir)).select("person")


def second_degree_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every ordered pair of distinct ids in each friend list, with the list's owner."""
    return operators.second_degree_pairs(_read_export(spark, data_dir))


def exclude_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scored pairs, excluding candidates already in the person's friend list."""
    graph = _read_export(spark, data_dir)
    scores = operators.mutual_counts(graph).drop("already_listed")
    return operators.exclude_existing(scores, adjacency.direct_edges(graph))


def rank_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all candidates for each person."""
    return operators.rank_candidates(_score_export(spark, data_dir))


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 scored candidates per person."""
    return operators.top_candidates(_read_export(spark, data_dir))


def collect_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each person's top 10 candidates into a single list."""
    return _stringify_recommendations(
        operators.collect_recommendations(top_k(spark, data_dir))
    )


def append_friendless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full job output: the recommendations plus a blank row per null friend list."""
    return _stringify_recommendations(
        operators.recommend(_read_export(spark, data_dir))
    )


def sort_by_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the candidate pairs by mutual friend count descending."""
    return reports.sort_results(_score_export(spark, data_dir, "strength"), "strength")


def sort_by_person_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the candidate pairs by person descending, then mutual friend count ascending."""
    return reports.sort_results(
        _score_export(spark, data_dir, "person_count"), "person_count"
    )


def sort_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the recommendation lists in report order."""
    return _stringify_recommendations(
        reports.sort_results(
            operators.recommend(_read_export(spark, data_dir)), "person"
        )
    )


def format_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each recommendation list as a report line with 10 slots."""
    recommendations = operators.recommend(_read_export(spark, data_dir))
    return reports.format_report(recommendations, "slots").select("person", "line")


def format_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the candidate pairs as human-readable lines."""
    return reports.format_report(_score_export(spark, data_dir), "pairs").select(
        "person", "line"
    )


def write_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report as ordered part files and read it back with line positions."""
    output_dir = job_folder(spark, "split-report")
    jobs.write_recommendations(
        operators.recommend(_read_export(spark, data_dir)), output_dir
    )
    return text.read_report(spark, output_dir).select("position", "line")


def export_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all scored pairs as sorted text tuples and read them back with line positions."""
    output_dir = job_folder(spark, "export-pairs")
    exports.export_pairs(
        _score_export(spark, data_dir, "person_count"), output_dir, ranged=True
    )
    return text.read_report(spark, output_dir).select("position", "line")
