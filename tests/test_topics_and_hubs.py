"""Topic PageRank, hubs and authorities, title index and rank senders against plain Python."""

from __future__ import annotations

import math

import numpy as np

from linkrank.operators import pagerank as pr
from linkrank.operators.graph import edge_list
from linkrank.operators.pages import titles_with_ids
from linkrank.operators.ranking import title_search_index, top_k_pages, top_page_rank_sources
from tests.graphs import line_table, small_graph

LINKS = "1: 2 3 3 9; 2: 3 1; 3: 1 2 5; 5: 5 1; 6: 1 6"
TARGETS = {1: [2, 3, 3, 9], 2: [3, 1], 3: [1, 2, 5], 5: [5, 1], 6: [1, 6]}


def test_search_index_lists_the_best_pages_of_each_word(spark):
    titles = titles_with_ids(line_table(spark, ["Été_été_(Film)", "film!2", "", "FILM"]))
    state = spark.createDataFrame([(1, 0.1), (2, 0.3), (3, 0.4), (4, 0.1)], "id bigint, rank double")
    got = {(r["word"], r["position"]): r["id"] for r in title_search_index(state, titles, k=2).collect()}
    assert got == {("été", 1): 1, ("film", 1): 2, ("film", 2): 1, ("2", 1): 2}


def test_senders_explain_the_final_rank(spark):
    titles, graph, n = small_graph(spark, 6, LINKS)
    pages = titles_with_ids(titles)
    before, after = (pr.run_pagerank(graph, n, 0.85, steps) for steps in (3, 4))
    top = top_k_pages(after, pages, 3)
    ranks = {r["id"]: r["rank"] for r in top.collect()}
    got = top_page_rank_sources(graph, before, top, pages, k=2).collect()
    assert {r["id"] for r in got} == set(ranks)
    for r in got:
        assert r["source_title"] == f"T{r['source_id']}" and r["source_position"] <= 2
        assert math.isclose(0.85 * r["sent"] / r["share"] + 0.15 / n, ranks[r["id"]], rel_tol=1e-9)
