"""The PageRank iteration with the engine's live-set rules.

Semantics (N = number of title lines, graph lines as in ``graph_lines``):

* The live set V0 holds the sources of graph lines; each starts at 1/N.
* In a step every graph line (u, T) of a live u sends r(u)/|T| to each token
  of T, once per occurrence; |T| counts every token.
* V(k+1) holds the ids of V(k) that receive something; the others leave for
  good. r(k+1)(v) = beta * received(v) + (1 - beta)/N for those ids only.
* Rank sent elsewhere is lost; nothing is renormalised. There is no
  convergence test: the step count is fixed (26 by default).

Physical plan of the loop. The links are laid out once in blocks (see
:mod:`linkrank.operators.blocks`) and cached. A step is one stage: each task
adds up what its pages received and sends packed sums to the tasks of the
targets, so it has one shuffle, of a bit or a number per page and block. An id
outside the start set may receive but has nothing to send, so such ids are
dropped where they arrive. What was sent is saved every few steps to cut the
lineage. Solvers that work on rows (:func:`propagate`) use cached slices of
target arrays instead, partitioned by source, with the few sources that have
very many links spread over all partitions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank import DAMPING, STEPS
from linkrank.operators.blocks import Blocks, Step, as_mail, figures, lay_out, no_mail, read, run_steps
from linkrank.session import checkpoint_dir, shuffle_partitions

# A source is "hot" when its edges exceed this share of an average partition.
HOT_SHARE = 0.25
# ... and in any case more than this many edges.
HOT_MIN_EDGES = 10_000
# The cached edges hold the targets of a line in arrays of at most this many ids.
CHUNK = 4096


def teleport_share(damping: float, n: int) -> float:
    """(1 - beta)/N in double arithmetic (1 - 0.85 is 0.15000000000000002)."""
    return (1.0 - damping) / n if n else 0.0


def start_rank(n: int) -> float:
    return 1.0 / n if n else float("inf")


# ----------------------------------------------------------------------------
# The first step spelled out operator by operator (used for inspection).


def rank_init(graph: DataFrame, n: int) -> DataFrame:
    """Live set of step 0: ``id`` (each source once) and ``rank`` = 1/N."""
    return graph.select("id").distinct().select("id", F.lit(start_rank(n)).alias("rank"))


def rank_contributions(graph: DataFrame, state: DataFrame) -> DataFrame:
    """Rank sent along each link: ``file``, ``line_no``, ``pos``, ``src``, ``dst``, ``contribution``.

    contribution = rank(src) * (1 / out-degree of the line); every line of a
    source sends the whole rank.
    """
    links = graph.join(state, "id").select(
        F.col("id").alias("src"),
        "rank",
        "file",
        "line_no",
        F.size("targets").alias("_degree"),
        F.posexplode("targets").alias("_pos", "dst"),
    )
    return links.select(
        "file",
        "line_no",
        (F.col("_pos") + 1).alias("pos"),
        "src",
        "dst",
        (F.col("rank") * (F.lit(1.0) / F.col("_degree"))).alias("contribution"),
    )


def inbound_rank_sum(contributions: DataFrame) -> DataFrame:
    """What each id receives: ``id``, ``inbound``; ids receiving nothing are absent."""
    return contributions.groupBy(F.col("dst").alias("id")).agg(
        F.sum("contribution").alias("inbound")
    )


def rank_taxation(inbound: DataFrame, n: int, damping: float = DAMPING) -> DataFrame:
    """Damped rank of each receiving id: beta * inbound + (1 - beta)/N."""
    return inbound.select(
        "id",
        (F.lit(damping) * F.col("inbound") + F.lit(teleport_share(damping, n))).alias("rank"),
    )


def rank_update(new_ranks: DataFrame, state: DataFrame) -> DataFrame:
    """New ranks of ids live on both sides; ids that received nothing leave."""
    return new_ranks.join(state.select("id"), "id", "left_semi")


def pagerank_step(graph: DataFrame, state: DataFrame, n: int, damping: float) -> DataFrame:
    """One step applied to any saved state (``id``, ``rank``).

    State ids that are the source of no graph line are dropped first; the
    result holds the state ids that receive something.
    """
    sent = graph.join(state, "id").select(
        F.explode("targets").alias("dst"), (F.col("rank") * (F.lit(1.0) / F.size("targets"))).alias("sent")
    )
    inbound = sent.groupBy(F.col("dst").alias("id")).agg(F.sum("sent").alias("inbound"))
    return rank_update(rank_update(rank_taxation(inbound, n, damping), state), graph)


# ----------------------------------------------------------------------------
# The loop.


@dataclass
class PreparedEdges:
    """Loop-invariant edges of one run, laid out for the per-step join."""

    cold: DataFrame
    hot: DataFrame | None
    hot_sources: list[int]

    def release(self) -> None:
        self.cold.unpersist()
        if self.hot is not None:
            self.hot.unpersist()


def target_slices(lines: DataFrame, weight: Column) -> DataFrame:
    """``src``, ``weight``, ``dsts``: the targets of each line, at most CHUNK a row, never exploded."""
    starts = F.sequence(F.lit(1), F.size("targets"), F.lit(CHUNK))
    slices = F.transform(starts, lambda start: F.slice("targets", start, CHUNK))
    return lines.where(F.size("targets") > 0).select(
        F.col("id").alias("src"), weight.alias("weight"), F.explode(slices).alias("dsts")
    )


def find_hot_sources(lines: DataFrame, hot_threshold: int | None = None) -> list[int]:
    """Sources with more target tokens than ``hot_threshold``.

    By default the threshold is a quarter of an average partition's tokens,
    and at least HOT_MIN_EDGES. At most total/threshold sources can exceed
    it, so the list is bounded by a small multiple of the partition count.
    """
    parts = shuffle_partitions(lines.sparkSession)
    threshold = hot_threshold
    if threshold is None:
        total = lines.agg(F.sum(F.size("targets"))).first()[0] or 0
        threshold = max(HOT_MIN_EDGES, int(HOT_SHARE * total / max(parts, 1)))
    return [
        row["id"]
        for row in lines.groupBy("id")
        .agg(F.sum(F.size("targets")).alias("_n"))
        .filter(F.col("_n") > threshold)
        .select("id")
        .collect()
    ]


def layout_edges(slices: DataFrame, hot_sources: list[int]) -> PreparedEdges:
    """Cache :func:`target_slices` rows for the per-step join.

    Slices of ordinary sources are hash partitioned by source, like the state
    they meet in each step, and sorted, so a sort-merge join sorts only the
    state side. Slices of hot sources are spread round-robin over all
    partitions, so no task holds a whole hot source.
    """
    parts = shuffle_partitions(slices.sparkSession)
    hot = None
    cold = slices
    if hot_sources:
        is_hot = F.col("src").isin(hot_sources)
        hot = slices.where(is_hot).repartition(parts).persist(StorageLevel.MEMORY_AND_DISK)
        cold = slices.where(~is_hot)
    cold = cold.repartition(parts, "src").sortWithinPartitions("src")
    return PreparedEdges(cold.persist(StorageLevel.MEMORY_AND_DISK), hot, hot_sources)


def propagate(edges: PreparedEdges, state: DataFrame) -> DataFrame:
    """Sum of rank received per id (``id``, ``inbound``) for one step."""
    sending = state.withColumnRenamed("id", "src")
    contribution = (F.col("rank") * F.col("weight")).alias("c")
    flows = edges.cold.join(sending, "src").select(F.explode("dsts").alias("id"), contribution)
    if edges.hot is not None:
        hot_state = F.broadcast(sending.filter(F.col("src").isin(edges.hot_sources)))
        flows = flows.unionByName(
            edges.hot.join(hot_state, "src").select(F.explode("dsts").alias("id"), contribution)
        )
    return flows.groupBy("id").agg(F.sum("c").alias("inbound"))


@dataclass
class RankRun:
    """A run of the iteration from a start state over links in blocks."""

    edges: Blocks
    n: int
    damping: float
    start: DataFrame
    start_step: int = 0
    checkpoint_every: int = 10
    uniform: bool = True

    def sent(self, every: int | None = None, **kept) -> Iterator[tuple[int, DataFrame, Step]]:
        """:func:`run_steps` from the start state; ``kept`` says what to keep of all steps (see :class:`Step`)."""
        mail = no_mail(self.edges) if self.uniform else as_mail(self.edges, self.start)
        first = Step(first=True, start=start_rank(self.n) if self.uniform else None, **kept)
        later = Step(self.damping, teleport_share(self.damping, self.n), **kept)
        return run_steps(self.edges, mail, first, later, self.start_step, every or self.checkpoint_every)

    def after(self, steps: int, **kept) -> tuple[DataFrame, Step]:
        """What arrives for the state of step ``steps``, and its rule."""
        return next((mail, step) for k, mail, step in self.sent(**kept) if k == steps)

    def states(self, steps: int, every: int | None = None) -> Iterator[tuple[int, DataFrame]]:
        """Yield ``(k, state)`` from the start step up to ``steps``; the last state is saved."""
        yield self.start_step, self.start
        if steps <= self.start_step:
            return
        for k, mail, step in islice(self.sent(every), 1, steps - self.start_step + 1):
            state = read(self.edges, mail, step)
            yield k, state.checkpoint(eager=True) if k == steps else state

    def final(self, steps: int) -> DataFrame:
        state = self.start
        for _, state in self.states(steps):
            pass
        return state


def start_run(
    graph: DataFrame,
    n: int,
    damping: float = DAMPING,
    start: DataFrame | None = None,
    start_step: int = 0,
    checkpoint_every: int = 10,
    hot_threshold: int | None = None,
    edges: Blocks | None = None,
) -> RankRun:
    """Prepare a run: the uniform start over all graph sources, or a saved ``start``.

    A saved start state (``id``, ``rank``) keeps only ids that are the source
    of a graph line. ``edges`` may pass the links laid out for an earlier run
    from the same start set (both variants of a job start from the uniform
    state), so they are laid out and cached once. Pages near each other with
    more than ``hot_threshold`` links together are dealt to several tasks.
    """
    checkpoint_dir(graph.sparkSession)
    uniform = start is None
    if uniform:
        state, lines = rank_init(graph, n), graph
    else:
        state = start.select("id", "rank").join(graph.select("id"), "id", "left_semi").checkpoint(eager=True)
        lines = rank_update(graph, state)
    if edges is None:
        weight = F.lit(1.0) / F.size("targets")
        edges = lay_out(lines.select("id", "targets", weight.alias("weight"), F.lit(1.0).alias("share")), n, hot_threshold)
    return RankRun(edges, n, damping, state, start_step, checkpoint_every, uniform)


def run_pagerank(
    graph: DataFrame,
    n: int,
    damping: float = DAMPING,
    steps: int = STEPS,
    start: DataFrame | None = None,
    start_step: int = 0,
    checkpoint_every: int = 10,
    hot_threshold: int | None = None,
) -> DataFrame:
    """Final state ``id``, ``rank`` after ``steps`` steps (materialised)."""
    run = start_run(graph, n, damping, start, start_step, checkpoint_every, hot_threshold)
    state = run.final(steps) if steps > start_step else run.start
    run.edges.release()
    return state


def pagerank_taxed(graph: DataFrame, n: int, **kw) -> DataFrame:
    """26 damped (0.85) steps from the uniform start."""
    return run_pagerank(graph, n, DAMPING, STEPS, **kw)


def pagerank_untaxed(graph: DataFrame, n: int, **kw) -> DataFrame:
    """26 undamped steps from the uniform start."""
    return run_pagerank(graph, n, 1.0, STEPS, **kw)


def pagerank_converged(
    graph: DataFrame,
    n: int,
    damping: float = DAMPING,
    tolerance: float = 1e-9,
    max_steps: int = 500,
    hot_threshold: int | None = None,
) -> DataFrame:
    """Repeat the damped step until it settles: ``id``, ``rank``, ``steps``.

    Stops after the first step k at which the live set is unchanged and every
    live rank moved by at most ``tolerance`` of its previous value, or after
    ``max_steps``. The figures of all steps travel with the ranks and are looked
    at whenever these are saved; the state of step k is then read from what arrived for it.
    """
    run = start_run(graph, n, damping, hot_threshold=hot_threshold)
    since = []
    for k, mail, step in run.sent(figures=True):
        since.append((k, mail, step))
        if k == max_steps or (k and k % run.checkpoint_every == 0):
            seen = figures(run.edges, mail, step).select("step", "live_pages", "relative_change").orderBy("step").collect()
            pairs = zip(seen, seen[1:])
            settled = [b["step"] for a, b in pairs if a["live_pages"] == b["live_pages"] and b["relative_change"] <= tolerance]
            if settled or k == max_steps or not seen:
                break
            since = since[-1:]
    last = min(settled, default=k)
    mail, step = next((mail, step) for k, mail, step in since if k == last)
    state = read(run.edges, mail, step).checkpoint(eager=True)
    run.edges.release()
    return state.select("id", "rank", F.lit(last).alias("steps"))
