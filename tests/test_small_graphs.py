"""Small graphs with exact answers, worked out in fractions and printed to 12 digits.

The first four are the example graphs of Mining of Massive Datasets, ch. 5.
An id not listed must be absent from the result.
"""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from linkrank.operators import pagerank as pr
from linkrank.operators.graph import graph_join
from linkrank.operators.links import adjacency_read
from linkrank.operators.pages import titles_with_ids
from linkrank.operators.ranking import ranking_sorted, title_ranks
from tests.graphs import line_table, small_graph

CASES = {
    "cycle": (3, "1: 2; 2: 3; 3: 1",
              {1: 0.333333333333, 2: 0.333333333333, 3: 0.333333333333},
              {1: 0.333333333333, 2: 0.333333333333, 3: 0.333333333333}),
    "four_pages": (4, "1: 2 3 4; 2: 1 4; 3: 1; 4: 2 3",
                   {1: 0.333333332092, 2: 0.222222222636, 3: 0.222222222636, 4: 0.222222222636},
                   {1: 0.324561403493, 2: 0.225146198836, 3: 0.225146198836, 4: 0.225146198836}),
    "spider_trap": (4, "1: 2 3 4; 2: 1 4; 3: 3; 4: 2 3",
                    {1: 5.08006381526e-05, 2: 7.40382271349e-05, 3: 0.999801122908, 4: 7.40382271349e-05},
                    {1: 0.0824935755049, 2: 0.105866833562, 3: 0.705772757372, 4: 0.105866833562}),
    "dead_end": (4, "1: 2 3 4; 2: 1 4; 4: 2 3",
                 {1: 5.08006381526e-05, 2: 7.40382271349e-05, 4: 7.40382271349e-05},
                 {1: 0.0824935755049, 2: 0.105866833562, 4: 0.105866833562}),
    "oscillator": (3, "1: 2; 2: 3; 3: 2",
                   {2: 0.333333333333, 3: 0.666666666667},
                   {2: 0.333333333333, 3: 0.338206046125}),
    "chain": (29, "; ".join(f"{i}: {i + 1}" for i in range(1, 29)),
              {27: 0.0344827586207, 28: 0.0344827586207},
              {27: 0.0344827586207, 28: 0.0344827586207}),
    "multi_edge": (2, "1: 1 2 2; 2: 1",
                   {1: 0.599997359858, 2: 0.400002640142},
                   {1: 0.590425497016, 2: 0.409574502984}),
    "unknown_ids": (1, "1: 1 9; 9: 1",
                    {1: 1.49011611938e-08},
                    {1: 0.260869565378}),
    "repeated_source": (2, "1: 2; 1: 2; 2: 1",
                        {1: 4096.0, 2: 4096.0},
                        {1: 96.9024359092, 2: 113.914630481}),
}


def _as_dict(state):
    return {r["id"]: r["rank"] for r in state.collect()}


def _check(actual: dict, expected: dict):
    assert set(actual) == set(expected)
    for key, value in expected.items():
        assert math.isclose(actual[key], value, rel_tol=1e-10), (key, actual[key], value)


@pytest.mark.parametrize("name", sorted(CASES))
def test_untaxed(spark, name):
    n, links, untaxed, _ = CASES[name]
    _, graph, count = small_graph(spark, n, links)
    _check(_as_dict(pr.pagerank_untaxed(graph, count)), untaxed)


@pytest.mark.parametrize("name", sorted(CASES))
def test_taxed(spark, name):
    n, links, _, taxed = CASES[name]
    _, graph, count = small_graph(spark, n, links)
    _check(_as_dict(pr.pagerank_taxed(graph, count)), taxed)


@pytest.mark.parametrize("name", ["four_pages", "multi_edge", "spider_trap"])
def test_hot_sources_give_the_same_ranks(spark, name):
    """Spreading every source's edges (the skew path) changes nothing."""
    n, links, untaxed, taxed = CASES[name]
    _, graph, count = small_graph(spark, n, links)
    _check(_as_dict(pr.pagerank_untaxed(graph, count, hot_threshold=0)), untaxed)
    _check(_as_dict(pr.pagerank_taxed(graph, count, hot_threshold=0)), taxed)


def test_25_steps_differ(spark):
    _, graph, count = small_graph(spark, 3, CASES["oscillator"][1])
    state = _as_dict(pr.run_pagerank(graph, count, 1.0, 25))
    assert math.isclose(state[2], 0.666666666667, rel_tol=1e-10)
    assert math.isclose(state[3], 0.333333333333, rel_tol=1e-10)
    _, chain, count = small_graph(spark, 29, CASES["chain"][1])
    assert set(_as_dict(pr.run_pagerank(chain, count, 1.0, 25))) == {26, 27, 28}


def test_first_step_of_four_pages(spark):
    _, graph, count = small_graph(spark, 4, CASES["four_pages"][1])
    init = pr.rank_init(graph, count)
    inbound = pr.inbound_rank_sum(pr.rank_contributions(graph, init))
    untaxed = _as_dict(pr.rank_update(pr.rank_taxation(inbound, count, 1.0), init))
    taxed = _as_dict(pr.rank_update(pr.rank_taxation(inbound, count, 0.85), init))
    _check(untaxed, {1: 3 / 8, 2: 5 / 24, 3: 5 / 24, 4: 5 / 24})
    _check(taxed, {1: 57 / 160, 2: 103 / 480, 3: 103 / 480, 4: 103 / 480})


def test_one_step_operator_matches_the_loop(spark):
    _, graph, count = small_graph(spark, 4, CASES["spider_trap"][1])
    state = pr.rank_init(graph, count)
    for _ in range(26):
        state = pr.pagerank_step(graph, state, count, 0.85).checkpoint()
    _check(_as_dict(state), CASES["spider_trap"][3])


def test_repeated_source_gives_a_ranking_row_per_line(spark):
    titles_lines = line_table(spark, ["A", "B"], "titles.txt")
    links = line_table(spark, ["1: 2", "1: 2", "2: 1"], "links.txt")
    titles = titles_with_ids(titles_lines)
    graph = graph_join(titles, adjacency_read(links), 2)
    state = pr.pagerank_untaxed(graph.select("id", "targets", "file", "line_no"), 2)
    ranking = ranking_sorted(title_ranks(state, graph)).orderBy("position").collect()
    assert [r["id"] for r in ranking] == [1, 1, 2]
    assert [r["position"] for r in ranking] == [1, 2, 3]
    assert all(r["rank"] == 4096.0 for r in ranking)


def test_damping_parameters(spark):
    """beta = 1 gives the untaxed run, k = 0 the starting state."""
    _, graph, count = small_graph(spark, 4, CASES["four_pages"][1])
    _check(_as_dict(pr.run_pagerank(graph, count, 1.0, 26)), CASES["four_pages"][2])
    _check(_as_dict(pr.run_pagerank(graph, count, 0.85, 0)), {i: 0.25 for i in range(1, 5)})


def test_live_set_never_grows_and_ranks_stay_above_teleport(spark):
    _, graph, count = small_graph(spark, 29, CASES["chain"][1] + "; 28: 1 5 28")
    run = pr.start_run(graph, count, 0.85, checkpoint_every=1)
    previous = None
    for _, state in run.states(26):
        ids = {r["id"] for r in state.collect()}
        if previous is not None:
            assert ids <= previous
            low = state.agg(F.min("rank")).first()[0]
            assert low is None or low >= (1 - 0.85) / count
        previous = ids
    run.edges.release()


def test_no_titles_gives_empty_state(spark):
    _, graph, count = small_graph(spark, 0, "1: 2")
    assert count == 0
    assert pr.pagerank_taxed(graph, count).count() == 0
