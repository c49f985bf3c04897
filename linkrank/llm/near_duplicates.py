"""Near-duplicate documents by SetSketch registers over word shingles.

A document's sketch has REGISTERS registers. Each is the smallest of its shingles' hashes,
taken as an exponential variable and rounded to a power of BASE, so the sketch of a union is
the register-wise maximum of the sketches, and two sketches agree in a register about as often
as the sets overlap (O. Ertl, SetSketch: Filling the Gap between MinHash and HyperLogLog, 2021).

1. Documents with equal shingle sets become one class.
2. Classes that agree in all registers of a band become candidates; candidates of candidates
   form a cluster. A pair at the threshold of 0.8 misses all 32 bands of 5 registers with a
   probability of 3e-6, one at 0.85 with 7e-9.
3. Inside a cluster the similarity of each pair is first judged from both sketches and set sizes
   together, by likelihood; pairs that may reach the threshold are then verified on full sets.
4. Verified links are joined to components. Per cluster and task only links that merge two
   components are returned, never all pairs.

A large cluster is cut into blocks. Each block is first compared in itself and with a small sample of
the cluster, which joins the copies of one text at a cost that grows with their number, not its
square. Documents already joined need no further comparison, so only blocks that hold different
components are then compared with each other, and no link between components is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.components import components
from linkrank.llm.shingles import mix, shingle_sets
from linkrank.llm.storage import saved

BANDS, ROWS = 32, 5
REGISTERS = BANDS * ROWS
BASE, RATE = 1.001, 20.0
#: A pair is verified unless its sketches speak against the threshold by more than this log-likelihood.
DOUBT = 14.0
#: A block of a cluster holds about this many shingles, each document counting DOCUMENT_COST more.
BLOCK_SHINGLES, DOCUMENT_COST = 1_200_000, 1_000
#: The sample that all blocks of a cluster are compared with has about this share of a block.
SAMPLE = 0.25

_FACTORS = np.random.Generator(np.random.PCG64(7)).integers(1, 2**64, REGISTERS, dtype=np.uint64) | np.uint64(1)


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """Sketches of non-empty sets of hashes, one row of REGISTERS values for each."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    least = np.empty((len(sets), REGISTERS), np.uint64)
    for k, factor in enumerate(_FACTORS):
        least[:, k] = np.minimum.reduceat(values * factor, starts)
    uniform = (least.astype(np.float64) + 1) / 2.0**64
    exponential = np.maximum(-np.log1p(-np.minimum(uniform, 1 - 1e-16)), 1e-300) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 65535).astype(np.uint16)


def _sketches(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, sketches, waiting, at = [], [], [], [], 0

            def flush():
                sketches.extend(row.tobytes() for row in registers(waiting))
                waiting.clear()

            for one in shingle_sets(batch.column("text"), words):
                sizes.append(len(one))
                keys.append(hashlib.blake2b(one, digest_size=16).digest())
                if len(one):
                    waiting.append(one)
                    at += len(one)
                    if at > 500_000:
                        flush()
                        at = 0
                else:
                    if waiting:
                        flush()
                    sketches.append(None)
            if waiting:
                flush()
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(sketches, pa.binary())],
                ["id", "n_shingles", "set_key", "sketch"],
            )

    return run


def may_reach(threshold: float, sketches: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether each pair's similarity may be ``threshold`` or more, judged from sketches and set sizes."""
    n = len(sizes)
    more, equal = np.zeros((n, n), np.uint8), np.zeros((n, n), np.uint8)
    for column in sketches.T:
        more += column[:, None] > column[None, :]
        equal += column[:, None] == column[None, :]
    share = sizes[:, None] / (sizes[:, None] + sizes[None, :])

    def differ(x):
        return -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)

    out = np.zeros((n, n), bool)
    first, second = np.nonzero(np.triu(equal > 0, 1) & (np.minimum(sizes[:, None], sizes) >= threshold * np.maximum(sizes[:, None], sizes)))
    for at in range(0, len(first), 500_000):
        i, j = first[at : at + 500_000], second[at : at + 500_000]
        u, up, same = share[i, j], more[i, j].astype(float), equal[i, j].astype(float)
        down = REGISTERS - up - same

        def likelihood(similarity):
            p, q = differ(u - (1 - u) * similarity), differ(1 - u - u * similarity)
            return up * np.log(p) + down * np.log(q) + same * np.log(np.clip(1 - p - q, 1e-9, 1))

        best = np.max([likelihood(threshold * part) for part in (0.9, 0.8, 0.7, 0.55, 0.4, 0.2, 0.05)], axis=0)
        out[i, j] = best - likelihood(threshold) < DOUBT
    return out | out.T


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets."""
    n = len(sets)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.concatenate(([True], values[1:] != values[:-1]))
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    column, owner = column[shared], owner[shared]
    if len(column) == 0:
        return np.zeros((n, n))
    column = np.cumsum(np.concatenate(([0], column[1:] != column[:-1])))
    out, width = np.zeros((n, n), np.float32), max(1, 8_000_000 // n)
    for at in range(0, int(column[-1]) + 1, width):
        a, b = np.searchsorted(column, (at, at + width))
        holds = np.zeros((n, min(width, int(column[-1]) + 1 - at)), np.float32)
        holds[owner[a:b], column[a:b] - at] = 1
        out += holds @ holds.T
    return out


def forest(linked: np.ndarray) -> np.ndarray:
    """For a symmetric matrix of links, the smallest index that each index reaches."""
    n = len(linked)
    label = np.arange(n)
    while True:
        new = np.minimum(label, np.where(linked, label[None, :], n).min(axis=1))
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _verified(words: int, percent: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(table: pa.Table) -> pa.Table:
        # Sampled documents first: links then lead to one of these, which all blocks of a cluster share.
        table = table.sort_by([("cluster", "ascending"), ("sampled", "descending"), ("id", "ascending")]).combine_chunks()
        ids, clusters = table["id"].to_numpy(), table["cluster"].to_numpy()
        cuts = np.flatnonzero(np.concatenate(([True], clusters[1:] != clusters[:-1], [True])))
        a, b = [], []
        for at, to in zip(cuts[:-1], cuts[1:]):
            part = table.slice(at, to - at)
            sketches = np.frombuffer(b"".join(part["sketch"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
            maybe = may_reach(percent / 100, sketches, part["n_shingles"].to_numpy().astype(float))
            rows = np.flatnonzero(maybe.any(axis=1))
            if len(rows) == 0:
                continue
            sets = list(shingle_sets(part["text"].take(pa.array(rows)).combine_chunks(), words))
            size, both = np.array([len(s) for s in sets], float), overlaps(sets).astype(float)
            label = forest(100 * both >= percent * (size[:, None] + size - both))
            moved = label != np.arange(len(rows))
            a.append(ids[at + rows[moved]])
            b.append(ids[at + rows[label[moved]]])
        return pa.table([np.concatenate(a), np.concatenate(b)] if a else [[], []], schema=schema)

    return run


def _weight() -> Column:
    return F.sum(F.col("n_shingles") + DOCUMENT_COST)


def _task(of: Column | str, x: Column | int, y: Column | int) -> Column:
    whole = lambda value: (F.lit(value) if isinstance(value, int) else value).cast("long")
    return F.struct(F.col(of).alias("of") if isinstance(of, str) else of.alias("of"), whole(x).alias("x"), whole(y).alias("y"))


def _first_tasks(texts: DataFrame, sizes: DataFrame, block_shingles: int) -> DataFrame:
    """Deal small clusters out whole, several to a task, and large ones in blocks, each with the cluster's sample."""
    bins = max(1, int((texts.agg(_weight()).first()[0] or 0) / block_shingles))
    draw = F.xxhash64("id", "set_key")
    every = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda k: _task("cluster", k, k))
    block = F.pmod(draw, F.col("blocks"))
    sampled = (F.col("blocks") > 1) & (F.pmod(F.xxhash64(draw), F.ceil(F.col("blocks") / SAMPLE)) == 0)
    alone = F.array(_task(F.pmod(F.xxhash64("cluster"), F.lit(bins)), -1, -1))
    tasks = F.when(F.col("blocks") == 1, alone).when(F.col("sampled"), every).otherwise(F.array(_task("cluster", block, block)))
    return texts.join(sizes, "cluster").withColumn("sampled", sampled).withColumn("task", F.explode(tasks))


def _remaining_tasks(large: DataFrame, block_shingles: int) -> DataFrame:
    """Pairs of blocks for documents of large clusters in which not all are known to be connected.

    Those that are have the same ``part``. A part of an eighth of a block or more has blocks of its
    own, which are not compared with each other. Smaller ones share blocks, which are compared with all.
    """
    parts = large.groupBy("cluster", "part").agg(_weight().alias("weight"))
    parts = parts.withColumn("own", F.when(F.col("weight") >= block_shingles / 8, F.ceil(F.col("weight") / block_shingles)).otherwise(0))
    small = F.sum(F.when(F.col("own") == 0, F.col("weight")).otherwise(0))
    totals = parts.groupBy("cluster").agg(F.ceil(small / block_shingles).alias("shared"), F.sum("own").alias("owned"), F.count("*").alias("parts"))
    owners = parts.where("own > 0").withColumn("upto", F.sum("own").over(Window.partitionBy("cluster").orderBy("part")))
    owners = owners.select("cluster", "part", "own", (F.col("upto") - F.col("own")).alias("before"))
    rows = large.join(totals.where("parts > 1"), "cluster").join(owners, ["cluster", "part"], "left")
    owned = F.col("own").isNotNull()
    rows = rows.withColumn("total", F.col("shared") + F.col("owned"))
    rows = rows.withColumn("from", F.when(owned, F.col("shared") + F.col("before")).otherwise(F.pmod(F.xxhash64("part"), F.col("shared"))))
    rows = rows.withColumn("to", F.when(owned, F.col("from") + F.col("own")).when(F.col("total") > 1, F.col("from") + 1).otherwise(F.col("from")))
    rows = rows.withColumn("block", F.when(owned, F.col("from") + F.pmod(F.xxhash64("id", "set_key"), F.col("own"))).otherwise(F.col("from")))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("total") - 1), lambda k: (k < F.col("from")) | (k >= F.col("to")))
    return rows.withColumn("sampled", F.lit(False)).withColumn("task", F.explode(F.transform(others, lambda k: _task("cluster", F.least(k, "block"), F.greatest(k, "block")))))


def near_duplicates(
    docs: DataFrame,
    *,
    words: int = 5,
    percent: int = 80,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` or more.

    Returns one row per row of ``docs``: the id, n_shingles, component_id (the smallest id that
    links reach) and kept (the id is its component's). Only the id and the text are read, so other
    columns may have any names. Null and empty texts and texts without words have no shingle and
    are linked with nothing. Rows that share an id are one document: a link of one is a link of
    all. Rows without an id are linked with nothing and kept, with a null component.
    ``block_shingles`` sets how much one task compares at a time; it doesn't change the result.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketched = saved(docs.mapInArrow(_sketches(words), "id long, n_shingles long, set_key binary, sketch binary"))
    known = sketched.where("id is not null and n_shingles > 0")
    classes = saved(known.groupBy("set_key").agg(F.min("id").alias("rep"), F.first("sketch").alias("sketch"), F.first("n_shingles").alias("n_shingles")))

    width = 2 * ROWS
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda k: F.xxhash64(F.substring(F.col("sketch"), k * width + 1, F.lit(width)), k))
    banded = classes.select("rep", F.explode(bands).alias("band"))
    shared = banded.groupBy("band").agg(F.min("rep").alias("low"), F.max("rep").alias("high")).where("low < high").select("band", "low")
    clusters = components(banded.join(shared, "band").select(F.col("rep").alias("a"), F.col("low").alias("b")))
    clusters = clusters.unionByName(clusters.select(F.col("component").alias("node"), "component").distinct())

    members = saved(clusters.join(classes, F.col("node") == F.col("rep")).select("rep", F.col("component").alias("cluster"), "set_key", "sketch", "n_shingles"))
    sizes = saved(members.groupBy("cluster").agg(F.ceil(_weight() / block_shingles).alias("blocks")))
    texts = saved(docs.join(members.withColumnRenamed("rep", "id"), "id"))

    def verified(tasks: DataFrame) -> DataFrame:
        tasks = tasks.select("task", "id", "cluster", "sampled", "n_shingles", "sketch", "text")
        return tasks.groupBy("task").applyInArrow(_verified(words, percent), "a long, b long")

    links = verified(_first_tasks(texts, sizes, block_shingles))
    if not sizes.where("blocks > 1").isEmpty():
        links = saved(links)
        known = links.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("part"))
        large = texts.join(sizes.where("blocks > 1").select("cluster"), "cluster").join(known, "id", "left")
        large = large.withColumn("part", F.coalesce("part", "id"))
        links = links.unionByName(verified(_remaining_tasks(large, block_shingles)))
    merged = components(links)

    of_class = classes.join(merged, F.col("rep") == F.col("node"), "left").select("set_key", F.coalesce("component", "rep").alias("component"))
    return (
        sketched.join(of_class, "set_key", "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )
