"""Registry of named queries and their SQL statements, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kithgraph.plans import (
    insights,
    insights_sql,
    main_job,
    main_job_sql,
    models,
    network,
    network_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
    upkeep,
    upkeep_sql,
    variants,
    variants_sql,
)

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (
            main_job,
            steps,
            upkeep,
            variants,
            insights,
            network,
            streams,
            models,
        )
        for name, member in inspect.getmembers(module, inspect.isfunction)
        if member.__module__ == module.__name__ and not name.startswith("_")
    }


def sql_statements() -> dict[str, str]:
    """Return each query's SQL, if any, from the constant matching its upper-cased name."""
    modules = (
        main_job_sql,
        steps_sql,
        upkeep_sql,
        variants_sql,
        insights_sql,
        network_sql,
        streams_sql,
    )
    return {
        name: getattr(module, name.upper())
        for name in named_queries()
        for module in modules
        if hasattr(module, name.upper())
    }
