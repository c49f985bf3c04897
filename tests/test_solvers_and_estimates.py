"""Queries without a SQL statement, checked against brute force or stated bounds."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkrank.operators import pagerank as pr
from linkrank.operators.graph import distinct_targets_approx, edge_list
from linkrank.operators.ranking import rank_quantiles_approx, RANK_QUANTILES
from linkrank.plans import catalog
from tests.graphs import small_graph


def _random_links(pages: int, seed: int) -> str:
    """A made-up graph with dead ends, repeats, self-links, unknown ids and repeated sources."""
    rng = random.Random(seed)
    lines = []
    for src in range(1, pages + 1):
        if rng.random() < 0.15:
            continue
        for _ in range(2 if rng.random() < 0.05 else 1):
            targets = [rng.choice([rng.randint(1, pages), 1, 2, src, pages + 5, 0])
                       for _ in range(rng.randint(1, 6))]
            lines.append(f"{src}: " + " ".join(map(str, targets)))
    return "; ".join(lines)


def _textbook_exact(n: int, links: str, beta: float = 0.85) -> np.ndarray:
    m = np.zeros((n, n))
    for line in links.split(";"):
        src, targets = line.split(":")
        for t in targets.split():
            if 1 <= int(t) <= n:
                m[int(t) - 1, int(src) - 1] += 1.0
    degree = m.sum(axis=0)
    dangling = degree == 0
    a = np.divide(m, degree, out=np.zeros_like(m), where=degree > 0)
    a[:, dangling] = 1.0 / n
    return np.linalg.solve(np.eye(n) - beta * a, np.full(n, (1 - beta) / n))


def test_converged_run_is_the_fixed_run_at_its_step_count(spark):
    n = 50
    _, graph, count = small_graph(spark, n, _random_links(n, 4))
    converged = pr.pagerank_converged(graph, count)
    steps = converged.first()["steps"]
    assert 1 <= steps <= 500
    fixed = {r["id"]: r["rank"] for r in pr.run_pagerank(graph, count, 0.85, steps).collect()}
    got = {r["id"]: r["rank"] for r in converged.collect()}
    assert set(got) == set(fixed)
    for key in fixed:
        assert math.isclose(got[key], fixed[key], rel_tol=1e-12)
    after = {r["id"]: r["rank"] for r in pr.run_pagerank(graph, count, 0.85, steps + 1).collect()}
    assert set(after) == set(fixed)
    assert all(abs(after[k] - fixed[k]) <= 1e-9 * fixed[k] * 1.0001 for k in fixed)


def test_distinct_targets_within_two_percent(spark, data_dir):
    inputs = catalog.Inputs(spark, str(data_dir / "sf0.01"))
    edges = edge_list(inputs.graph)
    estimate = distinct_targets_approx(edges, inputs.n).first()
    exact_all = edges.select("dst").distinct().count()
    exact_pages = edges.filter(F.col("dst").between(1, inputs.n)).select("dst").distinct().count()
    assert abs(estimate["targets"] - exact_all) <= 0.02 * exact_all
    assert abs(estimate["pages_targeted"] - exact_pages) <= 0.02 * exact_pages


def test_rank_quantiles_within_stated_error(spark, data_dir):
    inputs = catalog.Inputs(spark, str(data_dir / "sf0.01"))
    state = inputs.taxed
    ranks = sorted(r["rank"] for r in state.collect())
    n = len(ranks)
    rows = {r["p"]: r["rank"] for r in rank_quantiles_approx(state).collect()}
    assert sorted(rows) == sorted(RANK_QUANTILES)
    for p, value in rows.items():
        below = sum(1 for r in ranks if r < value)
        assert abs(below - p * n) <= 0.001 * n + 1
        assert value in ranks


def test_quantiles_of_an_empty_state_are_empty(spark):
    empty = spark.createDataFrame([], "id bigint, rank double")
    assert rank_quantiles_approx(empty).count() == 0


def _textbook_power(n: int, links: list[tuple[int, list[int]]], beta: float = 0.85) -> np.ndarray:
    """Sparse power iteration of the textbook equations, run until it no longer moves."""
    pairs: dict[tuple[int, int], int] = {}
    for src, targets in links:
        for t in targets:
            if 1 <= t <= n:
                pairs[(src, t)] = pairs.get((src, t), 0) + 1
    src = np.array([s - 1 for s, _ in pairs])
    dst = np.array([t - 1 for _, t in pairs])
    count = np.array(list(pairs.values()), dtype=float)
    degree = np.zeros(n)
    np.add.at(degree, src, count)
    weight = count / degree[src]
    dangling = degree == 0
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        new = np.zeros(n)
        np.add.at(new, dst, weight * r[src])
        new = beta * (new + r[dangling].sum() / n) + (1 - beta) / n
        if np.max(np.abs(new - r)) <= 1e-16:
            return new
        r = new
    return r
