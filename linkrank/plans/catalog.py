"""Table-level queries: each takes a session and a folder of line tables.

The folder holds ``title_lines``, ``link_lines`` and ``rank_state`` as
Parquet. Each function returns the DataFrame of one question about the
graph or its ranking; shared inputs (N, pages, graph lines) are derived
through :class:`Inputs`.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank import DAMPING, STEPS
from linkrank.operators import graph as g
from linkrank.operators import pagerank as pr
from linkrank.operators import near_titles, neighbours, pages, ranking, reach, title_links, trace
from linkrank.operators.degrees import in_degree as in_degree_of
from linkrank.operators.hubs import hubs_and_authorities as _hubs_and_authorities
from linkrank.operators.links import (
    adjacency_from_classified,
    classify_link_lines,
    duplicate_link_lines as _duplicate_link_lines,
    link_line_validation as _link_line_validation,
    orphan_link_lines as _orphan_link_lines,
)
from linkrank.operators.state import (
    TAXED,
    UNTAXED,
    VARIANT_DAMPING,
    rank_state_latest as _rank_state_latest,
    saved_start,
)
from linkrank.operators.textbook import pagerank_textbook as _pagerank_textbook
from linkrank.plans.job import restart_lines, snapshot_states
from linkrank.session import in_partitions, scratch_path
from linkrank.sources.tables import (
    read_link_lines,
    read_rank_state,
    read_saved_rankings,
    read_title_lines,
    read_title_links,
)
from linkrank.sources.text import parse_ranking_lines, read_ranking_lines, write_ranking_text


class Inputs:
    """Lazily derived inputs of one folder of tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @cached_property
    def title_lines(self) -> DataFrame:
        return read_title_lines(self.spark, self.folder)

    @cached_property
    def link_lines(self) -> DataFrame:
        return in_partitions(read_link_lines(self.spark, self.folder))

    @cached_property
    def rank_state(self) -> DataFrame:
        return read_rank_state(self.spark, self.folder)

    @cached_property
    def n(self) -> int:
        return pages.count_pages(self.title_lines)

    @cached_property
    def titles(self) -> DataFrame:
        return pages.titles_with_ids(self.title_lines)

    @cached_property
    def classified(self) -> DataFrame:
        return classify_link_lines(self.link_lines)

    @cached_property
    def adjacency(self) -> DataFrame:
        return adjacency_from_classified(self.classified)

    @cached_property
    def graph(self) -> DataFrame:
        """Graph lines without titles, materialised once for queries that read them many times."""
        return self.parsed_graph.checkpoint(eager=True)

    @cached_property
    def parsed_graph(self) -> DataFrame:
        """Graph lines without titles, parsed while they are read, for queries that read them once."""
        return g.graph_lines(self.adjacency, self.n)

    @cached_property
    def graph_with_titles(self) -> DataFrame:
        return self.graph.join(self.titles, "id").select("id", "title", "targets", "file", "line_no")

    @cached_property
    def edges(self) -> DataFrame:
        return g.edge_list(self.parsed_graph)

    def state(self, damping: float, steps: int = STEPS) -> DataFrame:
        return pr.run_pagerank(self.graph, self.n, damping, steps)

    def both_states(self, steps: int = STEPS) -> tuple[DataFrame, DataFrame]:
        """Final untaxed and taxed states; the two runs share one edge layout."""
        edges = None
        finals = []
        for damping in (1.0, DAMPING):
            run = pr.start_run(self.graph, self.n, damping, edges=edges)
            edges = run.edges
            finals.append(run.final(steps))
        edges.release()
        return finals[0], finals[1]

    @cached_property
    def taxed(self) -> DataFrame:
        return self.state(DAMPING)

    @cached_property
    def untaxed(self) -> DataFrame:
        return self.state(1.0)


# --- pages and link lines ----------------------------------------------------


def page_count(spark: SparkSession, folder: str) -> DataFrame:
    return pages.page_count(Inputs(spark, folder).title_lines)


def titles_with_ids(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).titles


def duplicate_titles(spark: SparkSession, folder: str) -> DataFrame:
    return pages.duplicate_titles(Inputs(spark, folder).titles)


def suspicious_titles(spark: SparkSession, folder: str) -> DataFrame:
    return pages.suspicious_titles(Inputs(spark, folder).titles)


def link_line_validation(spark: SparkSession, folder: str) -> DataFrame:
    return _link_line_validation(Inputs(spark, folder).link_lines)


def adjacency_read(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).adjacency


def duplicate_link_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _duplicate_link_lines(Inputs(spark, folder).link_lines)


def orphan_link_lines(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return _orphan_link_lines(inputs.adjacency, inputs.n)


# --- the graph --------------------------------------------------------------


def graph_join(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return g.graph_join(inputs.titles, inputs.adjacency, inputs.n)


def dead_end_pages(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return pages.dead_end_pages(inputs.titles, inputs.parsed_graph)


def edge_list(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).edges


def out_degree(spark: SparkSession, folder: str) -> DataFrame:
    return g.out_degree(Inputs(spark, folder).parsed_graph)


def in_degree(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return in_degree_of(inputs.parsed_graph, inputs.n)


def unknown_link_targets(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return g.unknown_link_targets(inputs.edges, inputs.n)


def repeated_source_lines(spark: SparkSession, folder: str) -> DataFrame:
    return g.repeated_source_lines(Inputs(spark, folder).graph_with_titles)


def degree_distribution(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return g.degree_distribution(
        g.out_degree(inputs.parsed_graph), in_degree_of(inputs.parsed_graph, inputs.n), inputs.n
    )


def top_in_degree_pages(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return g.top_in_degree_pages(in_degree_of(inputs.parsed_graph, inputs.n), inputs.titles, 100)


def distinct_targets_approx(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return g.distinct_targets_approx(inputs.edges, inputs.n)


def graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    profile = trace.graph_profile(inputs.classified, inputs.graph, inputs.n, STEPS)
    schema = ", ".join(f"{name} bigint" for name in profile)
    return spark.createDataFrame([tuple(int(v) for v in profile.values())], schema)


# --- the first step, operator by operator --------------------------------------


def rank_init(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return pr.rank_init(inputs.parsed_graph, inputs.n)


def rank_contributions(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return pr.rank_contributions(inputs.parsed_graph, pr.rank_init(inputs.parsed_graph, inputs.n))


def inbound_rank_sum(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return pr.inbound_rank_sum(
        pr.rank_contributions(inputs.parsed_graph, pr.rank_init(inputs.parsed_graph, inputs.n))
    )


def rank_taxation(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    inbound = pr.inbound_rank_sum(
        pr.rank_contributions(inputs.parsed_graph, pr.rank_init(inputs.parsed_graph, inputs.n))
    )
    return pr.rank_taxation(inbound, inputs.n, DAMPING)


def rank_update(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    init = pr.rank_init(inputs.parsed_graph, inputs.n)
    inbound = pr.inbound_rank_sum(pr.rank_contributions(inputs.parsed_graph, init))
    return pr.rank_update(pr.rank_taxation(inbound, inputs.n, DAMPING), init)


# --- full runs ----------------------------------------------------------------


def pagerank_taxed(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).taxed


def pagerank_untaxed(spark: SparkSession, folder: str) -> DataFrame:
    return Inputs(spark, folder).untaxed


def pagerank_with_parameters(
    spark: SparkSession, folder: str, damping: float = 0.9, steps: int = 40
) -> DataFrame:
    return Inputs(spark, folder).state(damping, steps)


def pagerank_converged(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return pr.pagerank_converged(inputs.graph, inputs.n, DAMPING)


def pagerank_textbook(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return _pagerank_textbook(inputs.graph, inputs.n)


def pagerank_personalized(
    spark: SparkSession, folder: str, title_ending: str = "film)"
) -> DataFrame:
    """Textbook PageRank that teleports only to pages whose title ends in ``title_ending``."""
    inputs = Inputs(spark, folder)
    topic = inputs.titles.where(F.col("title").endswith(title_ending))
    return _pagerank_textbook(inputs.graph, inputs.n, topic=topic)


def hubs_and_authorities(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return _hubs_and_authorities(inputs.edges, inputs.n)


def link_distance(spark: SparkSession, folder: str, title_ending: str = "film)") -> DataFrame:
    """How many links lead to each page from the nearest page whose title ends in ``title_ending``."""
    inputs = Inputs(spark, folder)
    start = inputs.titles.where(F.col("title").endswith(title_ending))
    return reach.link_distance(inputs.graph, inputs.n, start)


def strong_components(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return reach.strong_components(reach.links_of_pages(inputs.parsed_graph, inputs.n), inputs.n)


def page_reach(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return reach.page_reach(reach.links_of_pages(inputs.parsed_graph, inputs.n), inputs.n)


def core_numbers(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return neighbours.core_numbers(inputs.graph, inputs.n)


def page_clustering(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return neighbours.page_clustering(inputs.parsed_graph, inputs.n)


def _saved_step(spark: SparkSession, folder: str, variant: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    start, _ = saved_start(_rank_state_latest(inputs.rank_state), variant)
    return pr.pagerank_step(inputs.graph, start, inputs.n, VARIANT_DAMPING[variant])


def pagerank_step_untaxed(spark: SparkSession, folder: str) -> DataFrame:
    return _saved_step(spark, folder, UNTAXED)


def pagerank_step_taxed(spark: SparkSession, folder: str) -> DataFrame:
    return _saved_step(spark, folder, TAXED)


# --- rankings -------------------------------------------------------------------


def title_ranks(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return ranking.title_ranks(inputs.taxed, inputs.graph_with_titles).select("id", "title", "rank")


def ranking_sorted(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return ranking.ranking_sorted(ranking.title_ranks(inputs.taxed, inputs.graph_with_titles))


def ranking_sorted_untaxed(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return ranking.ranking_sorted(ranking.title_ranks(inputs.untaxed, inputs.graph_with_titles))


def _written_ranking(spark: SparkSession, folder: str) -> str:
    path = scratch_path(spark, "ranking")
    write_ranking_text(ranking_sorted(spark, folder), path)
    return path


def ranking_text_sink(spark: SparkSession, folder: str) -> DataFrame:
    return read_ranking_lines(spark, _written_ranking(spark, folder))


def ranking_text_parse(spark: SparkSession, folder: str) -> DataFrame:
    return parse_ranking_lines(read_ranking_lines(spark, _written_ranking(spark, folder)))


def top_k_pages(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return ranking.top_k_pages(inputs.taxed, inputs.titles, 100)


def variant_comparison(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    untaxed, taxed = inputs.both_states()
    return ranking.variant_comparison(untaxed, taxed, inputs.titles)


def title_rank_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Looks up the titles of pages 1, 7 and 100 and the empty title."""
    inputs = Inputs(spark, folder)
    wanted = (
        inputs.titles.filter(F.col("id").isin(1, 7, 100))
        .select("title")
        .unionByName(spark.range(1).select(F.lit("").alias("title")))
    )
    return ranking.title_rank_lookup(inputs.titles, inputs.taxed, wanted)


def rank_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.rank_distribution(Inputs(spark, folder).taxed)


def rank_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return ranking.rank_quantiles_approx(Inputs(spark, folder).taxed)


def title_search_index(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return ranking.title_search_index(inputs.taxed, inputs.titles)


def top_page_rank_sources(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    run = pr.start_run(inputs.graph, inputs.n)
    before = state = run.start
    for step, state in run.states(STEPS):
        if step == STEPS - 1:
            before = state.checkpoint(eager=True)
    run.edges.release()
    top = ranking.top_k_pages(state, inputs.titles, 100)
    return ranking.top_page_rank_sources(inputs.graph, before, top, inputs.titles)


def rank_change_between_runs(
    spark: SparkSession, folder: str, earlier: str = "2026-02-01", later: str = "2026-03-01"
) -> DataFrame:
    saved = read_saved_rankings(spark, folder).select("run", F.col("value").alias("line"))
    ranks = parse_ranking_lines(saved)
    return ranking.rank_change_between_runs(
        ranks.where(F.col("run") == earlier), ranks.where(F.col("run") == later)
    )


# --- links that name their targets by title ------------------------------------------


def title_link_resolution(spark: SparkSession, folder: str) -> DataFrame:
    return title_links.title_link_resolution(
        read_title_links(spark, folder), Inputs(spark, folder).titles
    )


def misspelled_title_links(spark: SparkSession, folder: str) -> DataFrame:
    return near_titles.misspelled_title_links(title_link_resolution(spark, folder), Inputs(spark, folder).titles)


def wanted_pages(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return title_links.wanted_pages(title_link_resolution(spark, folder), inputs.taxed, inputs.n)


def link_file_from_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the link file to a new folder and returns its lines with their source."""
    out = scratch_path(spark, "title-links")
    title_links.write_link_file(title_link_resolution(spark, folder), out)
    return spark.read.text(f"{out}/{title_links.LINK_FILE}").select(
        F.substring_index("value", ":", 1).cast("bigint").alias("src"), "value"
    )


# --- per-step traces -------------------------------------------------------------


def _step_figures(inputs: Inputs) -> DataFrame:
    return trace.step_figures(inputs.graph, inputs.n, {v: VARIANT_DAMPING[v] for v in (UNTAXED, TAXED)}, STEPS)


def live_set_sizes(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return trace.live_set_sizes(inputs.graph, inputs.n, STEPS)


def removed_pages(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return trace.removed_pages(inputs.graph, inputs.n, inputs.titles, STEPS)


def rank_mass_by_step(spark: SparkSession, folder: str) -> DataFrame:
    return trace.rank_mass_by_step(_step_figures(Inputs(spark, folder)))


def convergence_report(spark: SparkSession, folder: str) -> DataFrame:
    return trace.convergence_report(_step_figures(Inputs(spark, folder)))


# --- saved states and restarts ----------------------------------------------------


def rank_state_latest(spark: SparkSession, folder: str) -> DataFrame:
    return _rank_state_latest(Inputs(spark, folder).rank_state)


def pagerank_state_snapshot(spark: SparkSession, folder: str, step: int = 12) -> DataFrame:
    inputs = Inputs(spark, folder)
    path = scratch_path(spark, "state")
    snapshot_states(inputs.graph, inputs.n, step, path)
    return spark.read.parquet(path)


def pagerank_job_restart(spark: SparkSession, folder: str) -> DataFrame:
    inputs = Inputs(spark, folder)
    return restart_lines(
        inputs.title_lines, inputs.link_lines, inputs.rank_state, scratch_path(spark, "restart")
    )
