"""Builders of small line tables for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators.graph import graph_lines
from linkrank.operators.links import adjacency_read
from linkrank.operators.pages import count_pages

LINES_SCHEMA = "file string, line_no bigint, value string"


def line_table(spark: SparkSession, values: list[str], file: str = "part-0.txt") -> DataFrame:
    return spark.createDataFrame(
        [(file, i + 1, v) for i, v in enumerate(values)], LINES_SCHEMA
    )


def small_graph(spark: SparkSession, n: int, links: str) -> tuple[DataFrame, DataFrame, int]:
    """Title lines T1..Tn and link lines separated by ';'; returns (titles, graph, N)."""
    titles = line_table(spark, [f"T{i}" for i in range(1, n + 1)], "titles.txt")
    link_lines = line_table(spark, [part.strip() for part in links.split(";")], "links.txt")
    count = count_pages(titles)
    return titles, graph_lines(adjacency_read(link_lines), count), count
