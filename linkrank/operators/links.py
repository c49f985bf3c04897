"""Link lines: validation, parsing into adjacency lists, and line profiles.

A link line reads ``src: dst dst ...``. The source is the text before the
first colon; the targets are the white-space separated tokens between the
first colon and the next one (text after a second colon is ignored). Each
line is judged on its own text only, so these operators are row-local and
need no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.lines import link_line_parts


def classify_link_lines(link_lines: DataFrame) -> DataFrame:
    """All link lines with ``src``, ``targets`` and ``reason`` (null when valid)."""
    parts = link_line_parts(F.col("value"))
    return link_lines.select(
        "file",
        "line_no",
        "value",
        parts["src"].alias("src"),
        parts["targets"].alias("targets"),
        parts["reason"].alias("reason"),
    )


def link_line_validation(link_lines: DataFrame) -> DataFrame:
    """Malformed lines for quarantine: ``file``, ``line_no``, ``value``, ``reason``.

    ``reason`` is the first failing test of: ``no_colon`` (also an empty
    line), ``bad_source``, ``no_targets`` (empty target field) and
    ``bad_target``.
    """
    return (
        classify_link_lines(link_lines)
        .filter(F.col("reason").isNotNull())
        .select("file", "line_no", "value", "reason")
    )


def adjacency_from_classified(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("reason").isNull()).select(
        "file", "line_no", "src", "targets"
    )


def adjacency_read(link_lines: DataFrame) -> DataFrame:
    """Valid lines parsed: ``file``, ``line_no``, ``src``, ``targets`` (array of bigint).

    Targets keep their line order, repeats, self-links and ids that are no
    page. Every valid line gives its own row; lines are never merged.
    """
    return adjacency_from_classified(classify_link_lines(link_lines))


def orphan_link_lines(adjacency: DataFrame, n: int) -> DataFrame:
    """Valid lines whose source is no page (not 1..N): ``file``, ``line_no``, ``src``, ``out_degree``."""
    return adjacency.filter(~F.col("src").between(1, n)).select(
        "file", "line_no", "src", F.size("targets").alias("out_degree")
    )


def duplicate_link_lines(link_lines: DataFrame) -> DataFrame:
    """Line texts occurring on two or more rows: ``value``, ``copies``, ``first_file``, ``first_line_no``.

    Long lines are not shuffled whole to find copies: a first pass counts a
    64-bit hash and the length of each text (map-side combined), and only
    lines whose hash and length occur twice go on to the exact grouping.
    """
    keyed = link_lines.select(
        "file",
        "line_no",
        "value",
        F.xxhash64("value").alias("_h"),
        F.length("value").alias("_len"),
    )
    candidates = (
        keyed.groupBy("_h", "_len")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") >= 2)
        .select("_h", "_len")
    )
    first = F.min(F.struct("file", "line_no"))
    return (
        keyed.join(candidates, ["_h", "_len"], "left_semi")
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("copies"), first.alias("_first"))
        .filter(F.col("copies") >= 2)
        .select(
            "value",
            "copies",
            F.col("_first.file").alias("first_file"),
            F.col("_first.line_no").alias("first_line_no"),
        )
    )
