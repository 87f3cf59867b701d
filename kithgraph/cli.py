"""Command-line interface for recommendations, text ingestion, streaming jobs and named queries."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from kithgraph.jobs.loading import ingest_adjacency
from kithgraph.jobs.recommend import run_resumable_job, run_table_job, run_text_job
from kithgraph.plans.catalog import named_queries
from kithgraph.session import build_session
from kithgraph.sources.folders import JOB_FOLDER_SETTING, require_no_path_overlap
from kithgraph.sources.tables import (
    SCHEMAS,
    read_with_schema,
    overwrite_table,
    table_path,
)
from kithgraph.streaming.add_watch import (
    AddBursts,
    FollowUpSuggestions,
    ReciprocatedAdds,
    TrendingPersons,
)
from kithgraph.streaming.graph_upkeep import (
    CurrentRecommendations,
    FriendCounts,
    NewestLists,
)
from kithgraph.streaming.inputs import read_inbox
from kithgraph.streaming.suggestion_watch import Conversions, SuppressionList

STREAM_JOBS = {
    "line-updates": NewestLists,
    "recommendations": CurrentRecommendations,
    "friend-counts": FriendCounts,
    "follow-ups": FollowUpSuggestions,
    "returned-adds": ReciprocatedAdds,
    "add-bursts": AddBursts,
    "trending": TrendingPersons,
    "conversions": Conversions,
    "suppression": SuppressionList,
}


def run_stream(
    spark: SparkSession,
    name: str,
    inbox: str,
    folder: str,
    graph: str | None = None,
    every: str | None = None,
) -> None:
    """Run a streaming job on the files in INBOX/<table>, until caught up or indefinitely."""
    job_class = STREAM_JOBS[name]
    if job_class.needs_graph and graph is None:
        raise ValueError(f"{name} starts from a stored graph; pass --graph")
    adjacency = (
        [read_with_schema(spark, graph, "friend_lists")]
        if job_class.needs_graph
        else []
    )
    job = job_class(spark, folder, *adjacency)
    streams = [read_inbox(spark, f"{inbox}/{table}", table) for table in job_class.logs]
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    job.start(*streams, **trigger).awaitTermination()


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None = None,
    keep: str | None = None,
) -> None:
    """Run a named query and either write the result as Parquet or show the first rows."""
    if keep is not None:
        spark = spark.newSession()
        spark.conf.set(JOB_FOLDER_SETTING, keep)
    query = named_queries()[name]
    if output is None:
        query(spark, data_dir).show(truncate=False)
    else:
        require_no_path_overlap(
            spark, output, *(table_path(data_dir, table) for table in SCHEMAS)
        )
        overwrite_table(query(spark, data_dir), output)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    if job is None:
        for name, query in named_queries().items():
            print(f"{name}: {_get_doc_summary(query)}")
    else:
        job(build_session(), **options)


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="kithgraph", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable, *path_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_doc_summary(job),
            description=_get_doc_summary(job),
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    text_parser = add_command("text-job", run_text_job, "input_path", "output_folder")
    table_parser = add_command(
        "table-job", run_table_job, "input_table", "output_table"
    )
    resumable_parser = add_command(
        "resumable-job",
        run_resumable_job,
        "input_table",
        "work_folder",
        "output_folder",
    )
    for job_parser in (text_parser, table_parser, resumable_parser):
        job_parser.add_argument(
            "-k", type=int, help="candidates per person (default: 10)"
        )
    for report_parser in (text_parser, resumable_parser):
        report_parser.add_argument("--files", type=int, help="most files to write")
    add_command("ingest", ingest_adjacency, "input_path", "output_table")
    stream_parser = add_command("stream", run_stream)
    stream_parser.add_argument("name", choices=list(STREAM_JOBS))
    stream_parser.add_argument("inbox", help="folder in which Parquet files arrive")
    stream_parser.add_argument(
        "folder", help="folder for the job's tables and progress"
    )
    stream_parser.add_argument(
        "--graph", help="adjacency table that the events start from"
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    query_parser = add_command("query", run_query)
    query_parser.add_argument("name", choices=list(named_queries()), metavar="name")
    query_parser.add_argument(
        "data_dir", help="folder with one <table>.parquet per table"
    )
    query_parser.add_argument(
        "--output", help="Parquet folder to replace with the result"
    )
    query_parser.add_argument(
        "--keep", help="folder that keeps the tables and models it writes"
    )
    subparsers.add_parser("list", help="Describe the named queries.").set_defaults(
        job=None
    )
    return parser
