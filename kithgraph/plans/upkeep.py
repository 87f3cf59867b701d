"""Maintenance queries that load, merge and repair the graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithgraph.functions.layouts import format_id_list
from kithgraph.functions.values import coalesce_zero
from kithgraph.jobs import exports, loading
from kithgraph.operators import history
from kithgraph.operators.adjacency import paginate_reverse_adjacency
from kithgraph.operators.events import split_by_arrival
from kithgraph.operators.lineage import union_all
from kithgraph.operators.parsing import classify_lines, parse_valid_adjacency
from kithgraph.sources.folders import job_folder
from kithgraph.sources.tables import read_table, read_tables, overwrite_table
from kithgraph.sources.text import scan_lines, unpack_export

MERGE_BATCHES = 3


def ingest_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the text export into a typed table. A malformed line fails the load."""
    input_dir = unpack_export(spark, data_dir)
    output_dir = job_folder(spark, "adjacency")
    return loading.ingest_adjacency(spark, input_dir, output_dir).withColumn(
        "friends", format_id_list("friends")
    )


def quarantine_line_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid line updates, quarantine malformed ones and return each line's parse status."""
    router = loading.LineSorter(spark, job_folder(spark, "sorted-lines"))
    router.sort(read_table(spark, data_dir, "line_updates"))
    return union_all([router.loaded.read(), router.quarantine.read()]).selectExpr(
        "update_id",
        "status",
        "person",
        "bigint(array_size(friends)) AS entry_count",
        "bad_token",
    )


def gate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered file was loaded or rejected due to a malformed line."""
    validator = loading.DeliveryGate(spark, job_folder(spark, "deliveries"))
    validator.admit(read_table(spark, data_dir, "line_updates"))
    return validator.verdicts.read()


def merge_line_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's friend list from their latest update, falling back to the export."""
    export_lines, updates = read_tables(
        spark, data_dir, "adjacency_lines", "line_updates"
    )
    batches = split_by_arrival(updates, MERGE_BATCHES)
    merged = loading.merge_line_updates(
        export_lines, batches, job_folder(spark, "merged-lists")
    )
    friends_csv = format_id_list(F.sort_array(F.array_distinct("friends")))
    return merged.select(
        "person", F.nullif(friends_csv, F.lit("")).alias("friends"), "update_id"
    )


def apply_link_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all link events into the stored graph and return the active links."""
    graph, events = read_tables(spark, data_dir, "friend_lists", "link_events")
    batches = split_by_arrival(events, MERGE_BATCHES)
    return loading.apply_link_events(graph, batches, job_folder(spark, "links"))


def export_repaired_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export only the reciprocated links as symmetric adjacency text, then parse the output."""
    output_dir = job_folder(spark, "repaired")
    exports.export_repaired_lines(
        read_table(spark, data_dir, "friend_lists"), output_dir
    )
    friend_count = (
        coalesce_zero(F.array_size("friends")).cast("bigint").alias("friend_count")
    )
    return classify_lines(scan_lines(spark, output_dir)).select(
        "person", "line", friend_count
    )


def link_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the validity intervals of each link."""
    intervals = history.link_spells(
        *read_tables(spark, data_dir, "friend_lists", "link_events")
    )
    return overwrite_table(intervals, job_folder(spark, "history"))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links added and removed between the stored graph and the later text export."""
    graph, export_lines = read_tables(
        spark, data_dir, "friend_lists", "adjacency_lines"
    )
    return history.snapshot_diff(graph, parse_valid_adjacency(export_lines))


def erase_deleted_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored graph with all references to deleted accounts removed."""
    graph, members = read_tables(spark, data_dir, "friend_lists", "members")
    cleaned = exports.erase_deleted_members(
        graph, members, job_folder(spark, "cleaned")
    )
    return cleaned.withColumn("friends", format_id_list("friends"))


def reverse_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each person's reverse adjacency list, in pages of 1,000 ids."""
    pages = paginate_reverse_adjacency(read_table(spark, data_dir, "friend_lists"))
    return overwrite_table(pages, job_folder(spark, "reverse")).withColumns(
        {
            "listed_by": format_id_list("listed_by"),
            "owner_count": F.size("listed_by").cast("bigint"),
        }
    )
