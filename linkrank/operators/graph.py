"""The link graph: graph lines, their edges and degree profiles.

A graph line is a valid link line whose source is a page (an id in 1..N).
Since page ids run 1..N without gaps, "the source has a title" is the range
test ``1 <= src <= N``; the rank iteration uses it directly and joins titles
only where a title is part of the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def graph_lines(adjacency: DataFrame, n: int) -> DataFrame:
    """Graph lines without titles: ``id``, ``targets``, ``file``, ``line_no``."""
    return adjacency.filter(F.col("src").between(1, n)).select(
        F.col("src").alias("id"), "targets", "file", "line_no"
    )


def graph_join(titles: DataFrame, adjacency: DataFrame, n: int) -> DataFrame:
    """Pages joined to their valid lines: ``id``, ``title``, ``targets``, ``file``, ``line_no``.

    One row per line of a known source; several lines of a source stay
    separate rows, and pages without a valid line (dead ends) are absent.
    """
    return graph_lines(adjacency, n).join(titles, "id").select(
        "id", "title", "targets", "file", "line_no"
    )


def edge_list(graph: DataFrame) -> DataFrame:
    """One row per target token: ``src``, ``dst``, ``file``, ``line_no``, ``pos`` (1-based)."""
    return graph.select(
        F.col("id").alias("src"),
        "file",
        "line_no",
        F.posexplode("targets").alias("_pos", "dst"),
    ).select("src", "dst", "file", "line_no", (F.col("_pos") + 1).alias("pos"))


def out_degree(graph: DataFrame) -> DataFrame:
    """Target tokens per graph line: ``id``, ``file``, ``line_no``, ``out_degree``.

    Repeats, self-links and unknown targets all count; lines of one page are
    not added up.
    """
    return graph.select("id", "file", "line_no", F.size("targets").alias("out_degree"))


def unknown_link_targets(edges: DataFrame, n: int) -> DataFrame:
    """Targets that are no page: ``dst``, ``occurrences``, ``lines`` (distinct graph lines)."""
    return (
        edges.filter(~F.col("dst").between(1, n))
        .groupBy("dst", "file", "line_no")
        .agg(F.count(F.lit(1)).alias("_links"))
        .groupBy("dst")
        .agg(F.sum("_links").alias("occurrences"), F.count(F.lit(1)).alias("lines"))
    )


def repeated_source_lines(graph: DataFrame) -> DataFrame:
    """Pages with several graph lines: ``id``, ``title``, ``lines``, ``distinct_lists``.

    The cheap count of lines per id finds the repeated sources first; only
    their lines are grouped by the parsed target list.
    """
    repeated = (
        graph.groupBy("id").agg(F.count(F.lit(1)).alias("lines")).filter(F.col("lines") >= 2)
    )
    lists = (
        graph.join(repeated.select("id"), "id", "left_semi")
        .groupBy("id", "targets")
        .agg(F.first("title").alias("title"))
        .groupBy("id")
        .agg(F.first("title").alias("title"), F.count(F.lit(1)).alias("distinct_lists"))
    )
    return lists.join(repeated, "id").select("id", "title", "lines", "distinct_lists")


def degree_distribution(out_degrees: DataFrame, in_degrees: DataFrame, n: int) -> DataFrame:
    """Histograms ``kind`` ('out' or 'in'), ``degree``, ``count``.

    'out' counts graph lines per out-degree; 'in' counts pages 1..N per
    number of links received, with the pages receiving nothing under 0.
    """
    out_rows = out_degrees.groupBy(F.col("out_degree").cast("bigint").alias("degree")).agg(
        F.count(F.lit(1)).alias("count")
    ).select(F.lit("out").alias("kind"), "degree", "count")
    in_rows = in_degrees.groupBy(F.col("in_links").cast("bigint").alias("degree")).agg(
        F.count(F.lit(1)).alias("count")
    ).select(F.lit("in").alias("kind"), "degree", "count")
    unreached = (
        in_degrees.agg((F.lit(n) - F.count(F.lit(1))).alias("count"))
        .filter(F.col("count") > 0)
        .select(F.lit("in").alias("kind"), F.lit(0).cast("bigint").alias("degree"), "count")
    )
    return out_rows.unionByName(in_rows).unionByName(unreached)


def top_in_degree_pages(in_degrees: DataFrame, titles: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` pages receiving the most links: ``position``, ``id``, ``title``, ``in_links``.

    Spark runs the ordered limit as a distributed top-k; only k rows meet.
    """
    order = [F.col("in_links").desc(), F.col("id").asc()]
    top = in_degrees.orderBy(*order).limit(k)
    return (
        top.join(titles, "id")
        .select(
            F.row_number().over(Window.orderBy(*order)).alias("position"),
            "id",
            "title",
            "in_links",
        )
    )


def distinct_targets_approx(edges: DataFrame, n: int, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimates of distinct targets: ``targets`` and ``pages_targeted`` (1..N)."""
    return edges.agg(
        F.approx_count_distinct("dst", rsd).cast("bigint").alias("targets"),
        F.approx_count_distinct(F.when(F.col("dst").between(1, n), F.col("dst")), rsd)
        .cast("bigint")
        .alias("pages_targeted"),
    )
