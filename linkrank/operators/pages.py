"""Pages: title lines numbered into page ids, and profiles of the titles.

A page's id is the 1-based position of its title line when all title files
are taken in byte-wise order of file name, then line number. Nothing is
trimmed, folded or deduplicated: every line is a page, blank ones included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.lines import JAVA_TRIM_CLASS
from linkrank.operators.positions import line_positions


def page_count(title_lines: DataFrame) -> DataFrame:
    """One row ``n``: the number of title lines, N, counting every line."""
    return title_lines.agg(F.count(F.lit(1)).alias("n"))


def count_pages(title_lines: DataFrame) -> int:
    """N as a Python integer, for use as a constant in rank expressions."""
    return int(page_count(title_lines).first()["n"])


def titles_with_ids(title_lines: DataFrame) -> DataFrame:
    """Give every title line its page id: ``id``, ``title`` (the value unchanged).

    Ids are the 1-based positions of the lines taken in byte-wise order of
    file name, then line number (see :func:`line_positions`).
    """
    numbered = line_positions(title_lines, name="id")
    return numbered.select(F.col("id").cast("bigint").alias("id"), F.col("value").alias("title"))


def duplicate_titles(titles: DataFrame) -> DataFrame:
    """Titles naming two or more pages: ``title``, ``pages``, ``first_id``, ``last_id``.

    Titles compare exactly (case, white space and accent forms count).
    """
    return (
        titles.groupBy("title")
        .agg(
            F.count(F.lit(1)).alias("pages"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .filter(F.col("pages") >= 2)
    )


def suspicious_titles(titles: DataFrame) -> DataFrame:
    """Pages whose title is blank or padded: ``id``, ``title``, ``issue``.

    Only characters up to U+0020 count as padding; a no-break space does not.
    """
    blank = F.col("title").rlike(rf"^{JAVA_TRIM_CLASS}*\z")
    padded = F.col("title").rlike(rf"^{JAVA_TRIM_CLASS}|{JAVA_TRIM_CLASS}\z")
    return titles.filter(blank | padded).select(
        "id", "title", F.when(blank, F.lit("blank")).otherwise(F.lit("padded")).alias("issue")
    )


def dead_end_pages(titles: DataFrame, graph: DataFrame) -> DataFrame:
    """Pages that are the source of no graph line: ``id``, ``title``.

    They count in N but never hold a rank; rank sent to them is lost.
    """
    return titles.join(graph.select("id"), "id", "left_anti")
