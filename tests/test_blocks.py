"""Links in blocks: what a step sends, and what it counts on the way."""

from __future__ import annotations

from linkrank.operators import blocks, trace
from linkrank.operators.pages import titles_with_ids
from linkrank.operators.pagerank import start_run
from tests.graphs import small_graph

CHAIN = "; ".join(f"{i}: {i + 1}" for i in range(1, 6)) + "; 6: 5 6; 6: 7 99"


def test_a_step_sends_a_row_per_pair_of_blocks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "LEAST_PAGES", 20)
    links = "; ".join(f"{i}: {' '.join(str((i * k) % 60 + 1) for k in range(1, 30))}" for i in range(1, 61))
    _, graph, n = small_graph(spark, 60, links)
    run = start_run(graph, n)
    _, mail, _ = next(state for state in run.sent() if state[0] == 1)
    assert len(run.edges.tasks) == 3
    assert mail.count() <= 9
    run.edges.release()


def test_pages_without_lines_are_sent_nothing(spark, monkeypatch):
    monkeypatch.setattr(blocks, "LEAST_PAGES", 20)
    everywhere = " ".join(map(str, range(1, 61)))
    _, graph, n = small_graph(spark, 60, "; ".join(f"{i}: {everywhere}" for i in range(1, 61, 2)))
    run = start_run(graph, n)
    mail = next(mail for k, mail, _ in run.sent() if k == 2)
    # Each of three blocks sends a number of eight bytes to each of the 30 pages with lines.
    assert sum(len(row["numbers"]) for row in mail.collect()) == 3 * 30 * 8
    run.edges.release()


def test_live_pages_and_lines_are_counted_at_each_step(spark):
    titles, graph, n = small_graph(spark, 7, CHAIN)
    sizes = {r["step"]: (r["live_pages"], r["live_lines"]) for r in trace.live_set_sizes(graph, n, 5).collect()}
    assert sizes == {0: (6, 7), 1: (5, 6), 2: (4, 5), 3: (3, 4), 4: (2, 3), 5: (2, 3)}
    left = {r["id"]: r["left_at"] for r in trace.removed_pages(graph, n, titles_with_ids(titles), 5).collect()}
    assert left == {1: 1, 2: 2, 3: 3, 4: 4}


def test_figures_of_each_step(spark):
    _, graph, n = small_graph(spark, 2, "1: 2; 1: 2; 2: 1")
    rows = trace.step_figures(graph, n, {"untaxed": 1.0}, 2).orderBy("step").collect()
    assert [(r["total_rank"], r["line_rank"]) for r in rows] == [(1.0, 1.5), (1.5, 2.0), (2.0, 3.0)]
    assert [(r["max_change"], r["total_change"]) for r in rows[1:]] == [(0.5, 0.5), (0.5, 0.5)]
