"""Expressions for parsing an adjacency line, ``person<TAB>entry,entry,...``.

Trailing tabs and commas are dropped, fields after the second are ignored, and spaces are not
trimmed. An id is an optionally signed sequence of ASCII digits within the bigint range.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ID_PATTERN = r"\A[+-]?[0-9]+\z"
INVALID_LIST_CHAR_PATTERN = r"[^0-9+,-]"


def parse_id(token: Column) -> Column:
    """Parse ``token`` as an id, or return null if invalid. A plain cast would accept spaces."""
    return F.when(token.rlike(ID_PATTERN), token.try_cast("bigint"))


def extract_person_field(line: Column) -> Column:
    """Return the text before the first tab."""
    return F.substring_index(line, "\t", 1)


def extract_list_field(line: Column) -> Column:
    """Return the second field, or null if only tabs follow the first."""
    return F.get(F.split(F.rtrim(line, F.lit("\t")), "\t", 3), 1)


def split_list_field(field: Column) -> Column:
    """Split on commas. A comma-only field yields no tokens; an empty field, one empty token."""
    trimmed = F.rtrim(field, F.lit(","))
    only_commas = (trimmed == "") & (field != "")
    return F.when(only_commas, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, ",")
    )


def parse_list(field: Column) -> Column:
    """Parse a list field into an array of ids, with null for each invalid entry."""
    tokens = split_list_field(field)
    # With only digits, signs and commas the cast is strict enough and avoids a regex per entry.
    return F.when(
        field.rlike(INVALID_LIST_CHAR_PATTERN), F.transform(tokens, parse_id)
    ).otherwise(tokens.try_cast("array<bigint>"))
