"""Link-line parsing and validation, one line at a time."""

from __future__ import annotations

import pytest

from linkrank.operators.links import adjacency_read, classify_link_lines, link_line_validation
from linkrank.operators.pages import suspicious_titles
from tests.graphs import line_table

VALID = {
    "1: 2 3": (1, [2, 3]),
    "1:2 3": (1, [2, 3]),
    "1:\t2   3 ": (1, [2, 3]),
    "1: 2:3": (1, [2]),
    "5: 6 7 :0": (5, [6, 7]),
    "+1: 02": (1, [2]),
    "1: 0 -4": (1, [0, -4]),
    "-5: 1": (-5, [1]),
    "1: 2\x0b3\f4\r5": (1, [2, 3, 4, 5]),
    "7: 7 7 7": (7, [7, 7, 7]),
    "9223372036854775807: -9223372036854775808": (9223372036854775807, [-9223372036854775808]),
    "1: 2 0000000000000000000003": (1, [2, 3]),
    f"1:{' 12' * 50_000}": (1, [12] * 50_000),
}

MALFORMED = {
    "": "no_colon",
    "1": "no_colon",
    "1 2 3": "no_colon",
    "x: 2": "bad_source",
    " 1: 2": "bad_source",
    "1 : 2": "bad_source",
    ": 2": "bad_source",
    "9223372036854775808: 1": "bad_source",
    "1.5: 2": "bad_source",
    "1:": "no_targets",
    "1: ": "no_targets",
    "1::2": "no_targets",
    "1:\t :9": "no_targets",
    "1: 2,3": "bad_target",
    "1: 2.0": "bad_target",
    "1: 9223372036854775808": "bad_target",
    "99: x": "bad_target",
    "1: 2\u00a03": "bad_target",  # no-break space between the ids
    "1: 2 three": "bad_target",
    "1: ++2": "bad_target",
}


@pytest.fixture(scope="module")
def classified(spark):
    values = list(VALID) + list(MALFORMED)
    frame = classify_link_lines(line_table(spark, values, "links.txt")).collect()
    return {row["value"]: row for row in frame}


@pytest.mark.parametrize("line", list(VALID))
def test_valid_lines(classified, line):
    row = classified[line]
    assert row["reason"] is None
    assert (row["src"], list(row["targets"])) == VALID[line]


@pytest.mark.parametrize("line", list(MALFORMED))
def test_malformed_lines(classified, line):
    assert classified[line]["reason"] == MALFORMED[line]


def test_adjacency_and_quarantine_split_all_lines(spark):
    values = list(VALID) + list(MALFORMED) + ["1: 2 3"]
    lines = line_table(spark, values, "links.txt")
    good = adjacency_read(lines).collect()
    bad = link_line_validation(lines).collect()
    assert len(good) == len(VALID) + 1
    assert len(bad) == len(MALFORMED)
    assert {(r["file"], r["line_no"]) for r in good}.isdisjoint({(r["file"], r["line_no"]) for r in bad})


def test_only_ascii_white_space_counts_and_line_ends_are_no_exception(spark):
    # Lines and titles made up for the test; a carriage return or U+2028 stands where a pattern could end early.
    bad = link_line_validation(line_table(spark, ["5\r: 6", "5: 6\r"])).collect()
    assert [(r["line_no"], r["reason"]) for r in bad] == [(1, "bad_source")]
    titles = spark.createDataFrame([(1, "\u2028"), (2, "A \u2028"), (3, "A ")], "id long, title string")
    assert [(r["id"], r["issue"]) for r in suspicious_titles(titles).collect()] == [(3, "padded")]
