"""Links received per page."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from linkrank.operators import degrees
from tests.graphs import small_graph


def test_links_are_counted_across_lines_ranges_and_rounds_of_counting(spark):
    draw = random.Random(5)
    lines = [(draw.randint(1, 12), [draw.randint(0, 45) for _ in range(draw.randint(1, 9))]) for _ in range(60)]
    _, graph, n = small_graph(spark, 40, "; ".join(f"{src}: {' '.join(map(str, to))}" for src, to in lines))
    sources = defaultdict(list)
    for src, to in lines:
        for dst in to:
            if 1 <= dst <= 40:
                sources[dst].append(src)
    rows = degrees.in_degree(graph, n, span=16, at_once=10).collect()
    assert sorted(map(tuple, rows)) == sorted((dst, len(found), len(set(found))) for dst, found in sources.items())


def test_no_row_per_link_is_shuffled(spark):
    _, graph, n = small_graph(spark, 300, "; ".join(f"{i}: {' '.join(map(str, range(1, 301)))}" for i in range(1, 301)))
    plan = degrees.in_degree(graph, n)._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan
    assert degrees.in_degree(graph, n).count() == 300


def test_pages_without_links_have_no_row(spark):
    _, graph, n = small_graph(spark, 3, "1: 9")
    assert degrees.in_degree(graph, n).collect() == []


def test_more_pages_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(degrees, "PAGES_OF_TASK", 10)
    _, graph, n = small_graph(spark, 300, "1: 9; 2: 9 300")
    counted = degrees.in_degree(graph, n)
    plan = counted._jdf.queryExecution().optimizedPlan().toString()
    assert re.findall(r"RepartitionByExpression \[\w+#\d+L?\], (\d+)", plan) == ["30", "30"]
    assert sorted(map(tuple, counted.collect())) == [(9, 2, 2), (300, 1, 1)]
