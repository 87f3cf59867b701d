"""Tests for adjacency line parsing. Malformed lines are synthetic test data."""

import pytest
from pyspark.errors import PySparkException

from kithgraph.operators.parsing import (
    classify_lines,
    parse_adjacency,
    parse_valid_adjacency,
)
from tests.support import make_df, tuples

# Maps each input line to its expected (status, person, friends, bad token).
CASES = {
    "0\t1,2": ("ok", 0, [1, 2], None),
    "10": ("friendless", 10, None, None),
    "10\t": ("friendless", 10, None, None),
    "10\t\t": ("friendless", 10, None, None),
    "1\t2,3,,": ("ok", 1, [2, 3], None),
    "1\t2,3\tjunk": ("ok", 1, [2, 3], None),
    "1\t,": ("ok", 1, [], None),
    "1\t,,\tjunk": ("ok", 1, [], None),
    "1\t3,1,3": ("ok", 1, [3, 1, 3], None),
    "+1\t-2,007,-0": ("ok", 1, [-2, 7, 0], None),
    "1\t2147483648,-9223372036854775808": ("ok", 1, [2**31, -(2**63)], None),
    None: ("missing", None, None, None),
    "": ("bad_person", None, None, ""),
    "\t": ("bad_person", None, None, ""),
    "\t2": ("bad_person", None, None, ""),
    "a\t1": ("bad_person", None, None, "a"),
    "1 2,3": ("bad_person", None, None, "1 2,3"),
    "\N{ZERO WIDTH NO-BREAK SPACE}1": (
        "bad_person",
        None,
        None,
        "\N{ZERO WIDTH NO-BREAK SPACE}1",
    ),
    "1\N{LINE SEPARATOR}": ("bad_person", None, None, "1\N{LINE SEPARATOR}"),
    "1\t2,,3": ("bad_entry", 1, None, ""),
    "1\t,2": ("bad_entry", 1, None, ""),
    "1\t\tx": ("bad_entry", 1, None, ""),
    "1\t2, 3,x": ("bad_entry", 1, None, " 3"),
    "1\t ": ("bad_entry", 1, None, " "),
    "1\t3.0": ("bad_entry", 1, None, "3.0"),
    "1\t2,+": ("bad_entry", 1, None, "+"),
    "1\t2-3": ("bad_entry", 1, None, "2-3"),
    "1\t\N{FULLWIDTH DIGIT TWO}": ("bad_entry", 1, None, "\N{FULLWIDTH DIGIT TWO}"),
    "1\t9223372036854775808": ("bad_entry", 1, None, "9223372036854775808"),
}


def make_lines_df(spark, lines):
    return make_df(spark, [(line,) for line in lines], "adjacency_lines")


def test_classifies_all_line_types(spark):
    assert {
        row[0]: row[1:] for row in tuples(classify_lines(make_lines_df(spark, CASES)))
    } == CASES


@pytest.mark.parametrize("bad", [None, "", "1\t2,,3"])
@pytest.mark.parametrize("wanted", ["true", "friends IS NOT NULL", "person = 7"])
def test_malformed_line_raises_even_on_filtered_count(spark, bad, wanted):
    with pytest.raises(PySparkException, match="malformed adjacency line"):
        parse_adjacency(make_lines_df(spark, ["1\t2", bad])).filter(wanted).count()


def test_lenient_parser_skips_malformed_lines(spark):
    assert tuples(
        parse_valid_adjacency(make_lines_df(spark, ["1\t2", "2\tx", "3"]))
    ) == [(1, [2]), (3, None)]


def test_parses_long_line_without_truncation(spark):
    friends = list(range(200_000))
    line = "1\t" + ",".join(map(str, friends))
    assert tuples(parse_adjacency(make_lines_df(spark, [line]))) == [(1, friends)]
