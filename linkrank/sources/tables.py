"""Readers of the line tables the engine works on.

``title_lines`` and ``link_lines`` hold one row per line of a text file
(``file``, ``line_no``, ``value``); ``rank_state`` holds saved rank states,
``title_links`` links whose targets are titles, and ``saved_rankings`` the
ranking lines of earlier runs.
Only the columns an operator needs are selected, so Parquet scans prune the
rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The schemas are declared, so reading a table runs no schema-inference job.
LINE_TABLE_SCHEMA = "file string, line_no bigint, value string"
RANK_STATE_SCHEMA = "variant string, step int, id bigint, rank double, saved_at timestamp"
TITLE_LINK_SCHEMA = "src bigint, target string"
SAVED_RANKING_SCHEMA = "run string, file string, line_no bigint, value string"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_title_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(LINE_TABLE_SCHEMA).parquet(table_path(folder, "title_lines"))


def read_link_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(LINE_TABLE_SCHEMA).parquet(table_path(folder, "link_lines"))


def read_rank_state(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(RANK_STATE_SCHEMA).parquet(table_path(folder, "rank_state"))


def read_title_links(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(TITLE_LINK_SCHEMA).parquet(table_path(folder, "title_links"))


def read_saved_rankings(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SAVED_RANKING_SCHEMA).parquet(table_path(folder, "saved_rankings"))
