"""Named queries. Each takes ``(spark, data_dir)`` and returns one flat DataFrame.

A query passes the tables in a data directory to an operator or a job. A job writes to temporary
storage, or persistently under the directory set in ``spark.kithgraph.jobFolder``, and the query
returns its output. Arrays of ids are returned as comma-separated strings.

Each module has a matching ``*_sql`` module with equivalent DuckDB SQL, which the tests use as a
reference implementation.
"""
