"""Mixing overlapping sources to target sizes, as a flow from documents to source quotas.

Documents are summed up by the set of sources they belong to. The amounts of these few sets
flow to the quotas of the sources; using text again costs more each time, so the flow repeats as
little as possible. Which documents of a set are then taken once more is drawn by a seeded hash of
the id. Only sums leave the executors, and no text is moved between machines.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window

from linkrank.llm.storage import saved

#: More distinct sets of sources than this are refused: the flow is solved on the driver.
MAX_SETS = 100_000
#: Marks where a path of the flow begins; None is a source.
START = object()
#: Single documents that fill what the draw leaves open.
FILLERS = 3
WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: Mapping[str | None, int], weights: Sequence[float], *, share: float, most: int) -> dict[str | None, float]:
    """Split ``share`` times all sizes by weight, none above ``most`` times its source's size.

    Sources take the weights in turn, by code point, None last. What a source cannot take is
    shared among the others by weight until nothing is left over or all are full.
    """
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [s for s in sizes if s is None]
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    out, left, open_ = {}, share * sum(sizes.values()), set(names)
    while open_:
        total = sum(weight[s] for s in names if s in open_)
        full = [s for s in names if s in open_ and left * weight[s] / total > most * sizes[s]]
        if not full:
            return out | {s: left * weight[s] / total for s in names if s in open_}
        for s in full:
            out[s] = float(most * sizes[s])
            open_.remove(s)
        left -= sum(out[s] for s in full)
    return out


def route(amounts: Mapping[frozenset, int], quotas: Mapping[str | None, float], most: int) -> dict[frozenset, int]:
    """How much to take from each set of sources to fill the quotas at the least cost of repetition.

    The n-th use of an amount costs n - 1. Uses are therefore opened one after the other, and each
    time as much as possible is sent along paths that may reroute what was sent before.
    """
    need = {s: round(q) for s, q in quotas.items()}
    sent: dict[frozenset, dict] = {p: dict.fromkeys(p, 0) for p in amounts}
    members: dict = {}
    for p in amounts:
        for s in p:
            members.setdefault(s, []).append(p)
    spare = dict.fromkeys(amounts, 0)
    for _ in range(most):
        for p, amount in amounts.items():
            spare[p] += amount
        for start in amounts:
            while spare[start] > 0:
                came, queue, end = {start: START}, deque([start]), START
                while queue and end is START:
                    p = queue.popleft()
                    for s in p:
                        if ("source", s) in came:
                            continue
                        came["source", s] = p
                        if need.get(s, 0) > 0:
                            end = s
                            break
                        for q in members[s]:
                            if q not in came and sent[q][s] > 0:
                                came[q] = s
                                queue.append(q)
                if end is START:
                    break
                path, s = [], end
                while s is not START:
                    p = came["source", s]
                    path.append((p, s, came[p]))
                    s = came[p]
                amount = min([spare[start], need[end], *(sent[p][back] for p, _, back in path if back is not START)])
                for p, s, back in path:
                    sent[p][s] += amount
                    if back is not START:
                        sent[p][back] -= amount
                spare[start] -= amount
                need[end] -= amount
    return {p: sum(x.values()) for p, x in sent.items()}


def _order(seed: int, id_col: str) -> Column:
    return F.xxhash64(F.lit(seed), F.col(id_col))


def plan(sized: DataFrame, quotas: Mapping[str | None, float], *, most: int, seed: int = 0) -> DataFrame:
    """For each set of sources: how often all its documents are taken, and which ones once more.

    ``sized`` has id, size and sources (array). Documents are taken once more in the order of a seeded hash, up
    to ``last``; then a few single ones, in ``extra``, fill what is missing.
    """
    sized = sized.select("id", "size", "sources", _order(seed, "id").alias("draw"))
    sums = sized.groupBy("sources").agg(F.sum("size").alias("size")).limit(MAX_SETS + 1).collect()
    if len(sums) > MAX_SETS:
        raise ValueError(f"documents belong to more than {MAX_SETS} distinct sets of sources")
    amounts = {frozenset(r["sources"]): r["size"] for r in sums if r["size"]}
    flow = route(amounts, quotas, most)
    rows = []
    for r in sums:
        times, rest = divmod(flow.get(frozenset(r["sources"]), 0), r["size"]) if r["size"] else (1, 0)
        rows.append((r["sources"], times, rest))
    schema = T.StructType([sized.schema["sources"], T.StructField("times", T.LongType()), T.StructField("rest", T.LongType())])
    sets = F.broadcast(sized.sparkSession.createDataFrame(rows, schema))

    # First in 4096 equal ranges of the hash, then only inside the range where the sum is reached.
    part = F.shiftright("draw", 52)
    running = Window.partitionBy("sources").orderBy("part")
    ranges = sized.groupBy("sources", part.alias("part")).agg(F.sum("size").alias("size")).withColumn("upto", F.sum("size").over(running))
    edge = (
        ranges.join(sets, "sources")
        .where("upto - size <= rest and upto > rest")
        .groupBy("sources")
        .agg(F.min("part").alias("part"), F.min("times").alias("times"), F.min_by(F.expr("rest - (upto - size)"), "part").alias("rest"))
    )
    edge = saved(edge.coalesce(1))
    inside = sized.withColumn("part", part).join(F.broadcast(edge), ["sources", "part"])
    inside = inside.withColumn("upto", F.sum("size").over(Window.partitionBy("sources").orderBy("draw")))
    cut = inside.where("upto <= rest").groupBy("sources").agg(F.max("draw").alias("last"), F.max("upto").alias("taken"))
    edge = edge.select("sources", F.shiftleft(F.col("part").cast("long"), 52).alias("first"), F.col("rest").alias("inside"))
    cut = sets.join(edge, "sources", "left").join(cut, "sources", "left").select(
        "sources",
        "times",
        F.coalesce("last", "first", F.lit(-(2**63))).alias("last"),
        (F.coalesce("inside", F.lit(0)) - F.coalesce("taken", F.lit(0))).alias("missing"),
        F.array().cast(T.ArrayType(sized.schema["id"].dataType)).alias("extra"),
    )
    cut = saved(cut.coalesce(1))
    for k in range(FILLERS):
        # The largest one that fits; at the end the one that comes closest, even if it is a little too large.
        last = k == FILLERS - 1
        fits = F.col("size") < 2 * F.col("missing") if last else F.col("size") <= F.col("missing")
        fits &= (F.col("draw") > F.col("last")) & (F.col("size") > 0) & ~F.array_contains("extra", F.col("id"))
        value = -F.abs(F.col("size") - F.col("missing")) if last else F.col("size")
        best = sized.join(F.broadcast(cut), "sources").where(fits).groupBy("sources").agg(F.max(F.struct(value.alias("value"), "draw", "id", "size")).alias("best"))
        extra = F.when(F.col("best").isNull(), F.col("extra")).otherwise(F.array_append("extra", F.col("best.id")))
        missing = F.col("missing") - F.coalesce("best.size", F.lit(0))
        cut = saved(cut.join(best, "sources", "left").select("sources", "times", "last", missing.alias("missing"), extra.alias("extra")).coalesce(1))
    return cut.select("sources", "times", "last", "extra")


def copies(docs: DataFrame, plan: DataFrame, sources: Column, *, seed: int = 0, id_col: str = "doc_id", name: str = "copies") -> DataFrame:
    """Add how often the mix takes each row of ``docs``; ``plan`` is small and goes to every executor."""
    chosen = plan.select(F.struct("*").alias(f"{name}_plan"))
    of = lambda field: F.col(f"{name}_plan")[field]
    again = (_order(seed, id_col) <= of("last")) | F.coalesce(F.array_contains(of("extra"), F.col(id_col)), F.lit(False))
    return docs.join(F.broadcast(chosen), sources == of("sources")).withColumn(name, of("times") + again.cast("int")).drop(f"{name}_plan")


def mixed(
    docs: DataFrame,
    *,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: int = 2,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, at most ``most`` times.

    Sizes are words. A null source is a source of its own, null texts have no words, and documents of
    sources without any word are taken once. Rows that repeat an id are taken alike. Extra columns are kept.
    """
    sources = F.array(source_col)
    sized = saved(docs.select(F.col(id_col).alias("id"), n_words(F.col(text_col)).alias("size"), sources.alias("sources")))
    sizes = {r[0][0]: r[1] for r in sized.groupBy("sources").agg(F.sum("size")).collect()}
    chosen = plan(sized, targets(sizes, weights, share=share, most=most), most=most, seed=seed)
    name = "copies"
    while name in docs.columns:
        name += "_"
    taken = copies(docs, chosen, sources, seed=seed, id_col=id_col, name=name).where(F.col(name) > 0)
    return taken.withColumn(name, F.explode(F.sequence(F.lit(1).cast("long"), F.col(name)))).select(docs.columns)
