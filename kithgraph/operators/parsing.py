"""Parse adjacency list text into typed rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.lines import (
    extract_list_field,
    split_list_field,
    parse_id,
    parse_list,
    extract_person_field,
)


def is_well_formed() -> Column:
    """Return a predicate that matches classified lines that can be loaded."""
    return F.col("status").isin("ok", "friendless")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column and add ``status``, ``person``, ``friends`` and ``bad_token``.

    The status is the first match among ``missing`` (null line), ``bad_person``, ``bad_entry``,
    ``friendless`` (no list) and ``ok``. Only ``ok`` lines have ``friends``, and ``bad_token`` is
    the first token that is not a valid id.
    """
    line = F.col("line")
    field = F.col("_field")
    entries = F.col("_entries")
    parsed = (
        lines.withColumns(
            {
                "_person": parse_id(extract_person_field(line)),
                "_field": extract_list_field(line),
            }
        )
        .withColumn("_entries", parse_list(field))
        .withColumn(
            "_bad_at",
            F.array_position(F.transform(entries, F.isnull), True).cast("int"),
        )
    )
    has_bad_person = F.isnull("_person")
    has_bad_entry = F.col("_bad_at") > 0
    status = (
        F.when(line.isNull(), "missing")
        .when(has_bad_person, "bad_person")
        .when(has_bad_entry, "bad_entry")
        .when(field.isNull(), "friendless")
        .otherwise("ok")
    )
    bad_token = F.when(has_bad_person, extract_person_field(line)).when(
        has_bad_entry, F.get(split_list_field(field), F.col("_bad_at") - 1)
    )
    parse_result = F.struct(
        status.alias("status"),
        F.col("_person").alias("person"),
        F.when(~has_bad_person & ~has_bad_entry, entries).alias("friends"),
        bad_token.alias("bad_token"),
    )
    # The generator blocks predicate pushdown, so a later filter on status cannot re-parse lines.
    return parsed.select(*lines.columns, F.inline(F.array(parse_result)))


def parse_adjacency(lines: DataFrame) -> DataFrame:
    """Parse lines into ``person`` and ``friends``, failing the job on any malformed line.

    ``friends`` is null for a line without a list and empty for a list of only commas.
    """
    error_message = F.concat(
        F.lit("malformed adjacency line: "),
        F.to_json(F.struct("status", "person", "bad_token")),
    )
    row = F.array(F.struct("person", "friends"))
    # Validate inside a generator so predicate pushdown and column pruning cannot skip the check.
    validated_row = F.inline(
        F.when(is_well_formed(), row).otherwise(F.raise_error(error_message))
    )
    return classify_lines(lines.select("line")).select(validated_row)


def parse_valid_adjacency(lines: DataFrame) -> DataFrame:
    """Parse lines into ``person`` and ``friends``, dropping malformed lines."""
    return (
        classify_lines(lines.select("line"))
        .filter(is_well_formed())
        .select("person", "friends")
    )
