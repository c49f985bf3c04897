"""The distributed iteration against a plain-Python run of the same rules on a random graph.

The graph has dead ends, a source with two lines, self-links, repeated
targets, ids that are no page, and one line long enough to span several
cached target arrays.
"""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from linkrank.operators import pagerank as pr
from tests.graphs import small_graph

N = 60
STEPS = 26


def _random_lines(seed: int) -> list[tuple[int, list[int]]]:
    rng = random.Random(seed)
    unknown = [0, -3, 99, 10**12]
    lines = []
    for u in range(1, N + 1):
        if u % 7 == 0:
            continue  # a dead end: no line at all
        targets = [rng.randint(1, N) for _ in range(rng.randint(1, 6))]
        if u % 5 == 0:
            targets.append(u)  # self-link
        if u % 6 == 0:
            targets.append(rng.choice(unknown))
        if u % 4 == 0:
            targets.append(targets[0])  # the same target twice
        lines.append((u, targets))
    lines.append((3, [1, 2, 2]))  # a second line of source 3
    lines.append((N + 5, [1, 2]))  # a source that is no page
    long_line = [rng.randint(1, N) for _ in range(9_000)] + unknown
    lines.append((11, long_line))
    return lines


def _brute_force(lines: list[tuple[int, list[int]]], beta: float) -> dict[int, float]:
    graph = [(u, t) for u, t in lines if 1 <= u <= N]
    live = {u for u, _ in graph}
    rank = {u: 1.0 / N for u in live}
    for _ in range(STEPS):
        received: dict[int, float] = defaultdict(float)
        for u, targets in graph:
            if u in live:
                for v in targets:
                    received[v] += rank[u] / len(targets)
        live = {v for v in live if v in received}
        rank = {v: beta * received[v] + (1.0 - beta) / N for v in live}
    return rank


def _spark_ranks(spark, lines, beta: float, **kw) -> dict[int, float]:
    text = "; ".join(f"{u}: {' '.join(map(str, t))}" for u, t in lines)
    _, graph, count = small_graph(spark, N, text)
    state = pr.run_pagerank(graph, count, beta, STEPS, **kw)
    return {r["id"]: r["rank"] for r in state.collect()}


def _assert_close(actual: dict, expected: dict, rel: float):
    assert set(actual) == set(expected)
    for key, value in expected.items():
        assert math.isclose(actual[key], value, rel_tol=rel), (key, actual[key], value)


@pytest.mark.parametrize("seed", [1, 2])
def test_both_variants_match_the_rules(spark, seed):
    lines = _random_lines(seed)
    untaxed = _spark_ranks(spark, lines, 1.0)
    taxed = _spark_ranks(spark, lines, 0.85)
    _assert_close(untaxed, _brute_force(lines, 1.0), 1e-9)
    _assert_close(taxed, _brute_force(lines, 0.85), 1e-9)
    assert set(untaxed) == set(taxed)


def test_hot_path_and_partition_count_change_only_rounding(spark):
    lines = _random_lines(3)
    expected = _brute_force(lines, 0.85)
    _assert_close(_spark_ranks(spark, lines, 0.85, hot_threshold=100), expected, 1e-9)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        three = _spark_ranks(spark, lines, 0.85)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    _assert_close(three, expected, 1e-9)
