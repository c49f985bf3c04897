"""Per-step diagnostics of the iteration: live sets, rank mass, movement.

The figures of every step are taken where the ranks are, in the same run, and
travel with them; only a few numbers per step and task are added up at the end.
Which pages are live does not depend on the damping or on any rank, so where
only that is asked, a run sends one bit per page instead of ranks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank import STEPS
from linkrank.operators.blocks import STEP_FIGURES, figures, read
from linkrank.operators.pagerank import start_run


def step_figures(graph: DataFrame, n: int, dampings: dict[str, float], steps: int = STEPS, ranks: bool = True) -> DataFrame:
    """``variant``, ``step`` and STEP_FIGURES of steps 0..``steps`` of one run per damping, from the uniform start.

    The runs share one layout of the links. Without ``ranks`` only the live pages and lines are counted.
    """
    edges, runs = None, []
    every_step = graph.sparkSession.range(steps + 1).select(F.col("id").cast("int").alias("step"))
    for variant, damping in dampings.items():
        run = start_run(graph, n, damping, edges=edges)
        edges = run.edges
        found = every_step.join(figures(edges, *run.after(steps, figures=True, ranks=ranks)), "step", "left")
        columns = (F.coalesce(name, F.lit(0.0)).alias(name) for name in STEP_FIGURES)
        runs.append(found.select(F.lit(variant).alias("variant"), "step", *columns).checkpoint(eager=True))
    edges.release()
    return reduce(DataFrame.unionByName, runs)


def live_set_sizes(graph: DataFrame, n: int, steps: int = STEPS) -> DataFrame:
    """``step``, ``live_pages``, ``live_lines`` for steps 0..``steps``."""
    counts = (F.col(name).cast("bigint").alias(name) for name in ("live_pages", "live_lines"))
    return step_figures(graph, n, {"live": 1.0}, steps, ranks=False).select("step", *counts)


def rank_mass_by_step(by_step: DataFrame) -> DataFrame:
    """``variant``, ``step``, ``total_rank`` (per id) and ``line_rank`` (per graph line)."""
    return by_step.select("variant", "step", "total_rank", "line_rank")


def convergence_report(by_step: DataFrame) -> DataFrame:
    """``variant``, ``step``, ``pages_left``, ``max_change``, ``total_change`` for steps 1..K."""
    before = F.lag("live_pages").over(Window.partitionBy("variant").orderBy("step"))
    return (
        by_step.withColumn("pages_left", (before - F.col("live_pages")).cast("bigint"))
        .where(F.col("step") > 0)
        .select("variant", "step", "pages_left", "max_change", "total_change")
    )


def removed_pages(graph: DataFrame, n: int, titles: DataFrame, steps: int = STEPS) -> DataFrame:
    """Pages live at the start but not after ``steps`` steps: ``id``, ``title``, ``left_at``.

    A page that left never returns, so the first step without it is kept.
    """
    run = start_run(graph, n, 1.0)
    left = read(run.edges, *run.after(steps, left=0, ranks=False)).checkpoint(eager=True)
    run.edges.release()
    return left.join(titles, "id").select("id", "title", "left_at")


def graph_profile(
    classified: DataFrame, graph: DataFrame, n: int, steps: int = STEPS
) -> dict[str, int]:
    """Counts describing the input graph and how many pages survive.

    Each group of counts is one aggregate pass: over the classified link
    lines, over the graph lines (link counts come from the target arrays
    without exploding them), and over the live sets of steps 0, 1 and
    ``steps`` of one run.
    """
    lines = classified.agg(
        F.count(F.lit(1)).alias("link_lines"),
        F.count("reason").alias("malformed_lines"),
        F.count(F.when(F.col("reason").isNull() & ~F.col("src").between(1, n), 1)).alias(
            "orphan_lines"
        ),
    ).first()
    links = graph.agg(
        F.count(F.lit(1)).alias("graph_lines"),
        F.count_distinct("id").alias("sources"),
        F.sum(F.size("targets")).alias("links"),
        F.sum(F.size(F.filter("targets", lambda t: t == F.col("id")))).alias("self_links"),
        F.sum(F.size("targets") - F.size(F.array_distinct("targets"))).alias("repeated_links"),
        F.sum(F.size(F.filter("targets", lambda t: ~t.between(1, n)))).alias("unknown_targets"),
    ).first()
    live = {row["step"]: row["live_pages"] for row in live_set_sizes(graph, n, steps).collect()}
    return {
        "pages": n,
        "link_lines": lines["link_lines"],
        "malformed_lines": lines["malformed_lines"],
        "orphan_lines": lines["orphan_lines"],
        "graph_lines": links["graph_lines"],
        "dead_ends": n - links["sources"],
        "links": links["links"] or 0,
        "self_links": links["self_links"] or 0,
        "repeated_links": links["repeated_links"] or 0,
        "unknown_targets": links["unknown_targets"] or 0,
        "live_start": live[0],
        "live_after_1": live[min(1, steps)],
        "live_after_26": live[steps],
    }
