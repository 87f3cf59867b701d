"""Line formats for reports and exports. Each reads the columns named in its format."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EMPTY_SLOT = " "


def _concat_as_string(*parts: Column | str) -> Column:
    return F.concat(*(F.lit(part).cast("string") for part in parts))


def format_id_list(ids: Column | str) -> Column:
    """Format an array of ids as a comma-separated string. A null array yields null."""
    column = F.col(ids) if isinstance(ids, str) else ids
    return F.array_join(column.cast("array<string>"), ",")


def format_adjacency_line() -> Column:
    """Format ``person<TAB>friends``, ending after the tab if there are no friends."""
    return _concat_as_string(
        F.col("person"), "\t", F.coalesce(format_id_list("friends"), F.lit(""))
    )


def format_slots_line(num_slots: int) -> Column:
    """Format ``person<TAB>recommendations``, truncated or space-padded to ``num_slots`` entries."""
    truncated = F.slice(F.coalesce("recommendations", F.array()), 1, num_slots).cast(
        "array<string>"
    )
    padding = F.array_repeat(F.lit(EMPTY_SLOT), num_slots - F.size(truncated))
    return _concat_as_string(
        F.col("person"), "\t", F.array_join(F.concat(truncated, padding), ",")
    )


def format_pair_line() -> Column:
    """Format ``<TAB>(person,candidate) - mutual_count``."""
    return _concat_as_string(
        "\t(", F.col("person"), ",", F.col("candidate"), ") - ", F.col("mutual_count")
    )


def format_tuple_line() -> Column:
    """Format ``((person,mutual_count),candidate)``."""
    return _concat_as_string(
        "((", F.col("person"), ",", F.col("mutual_count"), "),", F.col("candidate"), ")"
    )
