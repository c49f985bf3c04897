"""Rankings: titles attached to final ranks, ordered, looked up and profiled.

Orders put the highest rank first and break ties by page id. Ranks are
compared after rounding to 12 significant digits, so ranks that differ only
in the last bits of a floating-point sum order by id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.lines import rank_sort_key
from linkrank.operators.positions import with_positions


def rank_order(rank: str = "rank", id_col: str = "id") -> list:
    return [rank_sort_key(F.col(rank)).desc(), F.col(id_col).asc()]


def title_ranks(state: DataFrame, graph: DataFrame) -> DataFrame:
    """``id``, ``title``, ``rank``, ``file``, ``line_no``: one row per graph line of a live page.

    ``graph`` carries titles (as from ``graph_join``); a page with several
    lines yields that many equal rows.
    """
    return graph.select("id", "title", "file", "line_no").join(state.select("id", "rank"), "id")


def ranking_sorted(ranks: DataFrame) -> DataFrame:
    """``position``, ``id``, ``title``, ``rank``: every row, highest rank first.

    Rows of one page are adjacent. Positions come from a range-partitioned
    distributed numbering, never from a single-task window.
    """
    order = rank_order() + [F.col("file").asc(), F.col("line_no").asc()]
    return with_positions(ranks, order).select("position", "id", "title", "rank")


def state_positions(state: DataFrame, name: str = "position") -> DataFrame:
    """``id``, ``rank`` and the 1-based place of each id among the state's ids."""
    return with_positions(state.select("id", "rank"), rank_order(), name=name)


def top_k_pages(state: DataFrame, titles: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` highest-ranked pages, once each: ``position``, ``id``, ``title``, ``rank``."""
    order = rank_order()
    top = state.select("id", "rank").orderBy(*order).limit(k)
    return top.join(titles, "id").select(
        F.row_number().over(Window.orderBy(*order)).alias("position"), "id", "title", "rank"
    )


def title_rank_lookup(titles: DataFrame, state: DataFrame, wanted: DataFrame) -> DataFrame:
    """Pages whose title equals a wanted title: ``title``, ``id``, ``rank``, ``position``.

    ``wanted`` has a ``title`` column; titles match exactly. Rank and
    position are null for pages that are not live at the end. The list may
    be of any length, so the join strategy is left to the optimizer, which
    broadcasts a short list at run time.
    """
    matches = titles.join(wanted.select("title").distinct(), "title")
    placed = state_positions(state)
    return matches.join(placed, "id", "left").select("title", "id", "rank", "position")


def variant_comparison(untaxed: DataFrame, taxed: DataFrame, titles: DataFrame) -> DataFrame:
    """Each final live page with both ranks and both places."""
    u = state_positions(untaxed, "untaxed_position").withColumnRenamed("rank", "untaxed_rank")
    t = state_positions(taxed, "taxed_position").withColumnRenamed("rank", "taxed_rank")
    return (
        u.join(t, "id")
        .join(titles, "id")
        .select("id", "title", "untaxed_rank", "taxed_rank", "untaxed_position", "taxed_position")
    )


def rank_distribution(state: DataFrame) -> DataFrame:
    """Pages per power of ten: ``decade`` = floor(log10(rank)), ``pages``.

    The decade is corrected where log10 rounds across a power of ten, so
    each rank lies in [10^decade, 10^(decade+1)).
    """
    guess = F.floor(F.log10("rank")).cast("int")
    decade = (
        F.when(F.col("rank") < F.pow(F.lit(10.0), guess), guess - 1)
        .when(F.col("rank") >= F.pow(F.lit(10.0), guess + 1), guess + 1)
        .otherwise(guess)
    )
    return state.groupBy(decade.alias("decade")).agg(F.count(F.lit(1)).alias("pages"))


RANK_QUANTILES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99, 0.999)


def rank_quantiles_approx(
    state: DataFrame, probabilities: Sequence[float] = RANK_QUANTILES, accuracy: int = 10_000
) -> DataFrame:
    """``p``, ``rank``: approximate quantiles (Greenwald-Khanna, rank error 1/accuracy)."""
    probs = list(probabilities)
    values = state.agg(F.percentile_approx("rank", probs, accuracy).alias("_q"))
    return values.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_q").alias("rank"))).alias("z")
    ).select(F.col("z.p").alias("p"), F.col("z.rank").alias("rank"))


def title_search_index(state: DataFrame, titles: DataFrame, k: int = 10) -> DataFrame:
    """``word``, ``position``, ``id``, ``title``, ``rank``: per word the ``k`` best pages titled with it.

    Words are runs of letters, combining marks and numbers, in lower case. Spark cuts each
    partition to k rows per word before the shuffle, so a frequent word stays small.
    """
    words = F.regexp_extract_all("title", F.lit(r"([\p{L}\p{M}\p{N}]+)"), F.lit(1))
    entries = state.join(titles, "id").select(
        F.explode(F.array_distinct(F.transform(words, F.lower))).alias("word"), "id", "title", "rank"
    )
    place = F.row_number().over(Window.partitionBy("word").orderBy(*rank_order()))
    return (
        entries.withColumn("position", place)
        .where(F.col("position") <= k)
        .select("word", "position", "id", "title", "rank")
    )


def top_page_rank_sources(
    graph: DataFrame, before: DataFrame, top: DataFrame, titles: DataFrame, k: int = 10
) -> DataFrame:
    """For each page of ``top`` the ``k`` pages that sent it the most rank in the last step.

    ``before`` is the state before that step and ``top`` a short list as from :func:`top_k_pages`.
    Returns ``position``, ``id``, ``source_position``, ``source_id``, ``source_title``, ``sent`` and
    ``share``, the part of all that the page received. Only links into the list are ever exploded.
    """
    top = top.select("position", "id").checkpoint(eager=True)
    ids = [row["id"] for row in top.select("id").collect()]
    share_of_line = F.col("rank") / F.size("targets")
    sent = (
        graph.join(before.select("id", "rank"), "id")
        .select(
            F.col("id").alias("source_id"),
            share_of_line.alias("_sent"),
            F.explode(F.filter("targets", lambda t: t.isin(ids))).alias("id"),
        )
        .groupBy("id", "source_id")
        .agg(F.sum("_sent").alias("sent"))
        .checkpoint(eager=True)
    )
    received = sent.groupBy("id").agg(F.sum("sent").alias("_received"))
    place = F.row_number().over(
        Window.partitionBy("id").orderBy(*rank_order("sent", "source_id"))
    )
    return (
        sent.withColumn("source_position", place)
        .where(F.col("source_position") <= k)
        .join(received, "id")
        .join(top, "id")
        .join(titles.select(F.col("id").alias("source_id"), F.col("title").alias("source_title")), "source_id")
        .select(
            "position",
            "id",
            "source_position",
            "source_id",
            "source_title",
            "sent",
            (F.col("sent") / F.col("_received")).alias("share"),
        )
    )


def _title_places(ranks: DataFrame, prefix: str) -> DataFrame:
    """Highest rank and place of each title; a place is 1 plus the number of titles ranked higher."""
    best = ranks.groupBy("title").agg(F.max("rank").alias("rank"))
    placed = with_positions(best, [F.col("rank").desc(), F.col("title").asc()])
    places = placed.groupBy("rank").agg(F.min("position").alias("place"))
    return placed.join(places, "rank").select(
        "title", F.col("rank").alias(f"{prefix}_rank"), F.col("place").alias(f"{prefix}_place")
    )


def rank_change_between_runs(earlier: DataFrame, later: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` titles that rose and the ``k`` that fell most between two rankings.

    Both hold ``title`` and ``rank``; titles match exactly, and those in one ranking only are not
    listed. Returns ``direction`` (rose or fell), ``position``, ``title``, ranks, places, ``change``.
    """
    moves = (
        _title_places(earlier, "old")
        .join(_title_places(later, "new"), "title")
        .withColumn("change", F.col("old_place") - F.col("new_place"))
    )

    def most(direction: str, rows: DataFrame, order: list) -> DataFrame:
        return rows.orderBy(*order).limit(k).select(
            F.lit(direction).alias("direction"),
            F.row_number().over(Window.orderBy(*order)).alias("position"),
            "title",
            "old_rank",
            "new_rank",
            "old_place",
            "new_place",
            "change",
        )

    rose = most("rose", moves.where(F.col("change") > 0), [F.col("change").desc(), F.col("title").asc()])
    fell = most("fell", moves.where(F.col("change") < 0), [F.col("change").asc(), F.col("title").asc()])
    return rose.unionByName(fell)
