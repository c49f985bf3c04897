"""Packing pieces of text into as few sequences of a fixed length as possible.

Only the histogram of lengths matters. Patterns of up to three lengths that fill a sequence are
enumerated, and how often to use each is fitted to the histogram by non-negative least squares
(M. Krell et al., Efficient Sequence Packing without Cross-contamination, 2021). The counts are
rounded down, and what is left is packed best-fit, longest first, also into the gaps that the
patterns leave. The histogram and the packing have at most a few rows per length, whatever the
size of the corpus; the pieces then look up their places.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.storage import saved

#: Lengths are rounded up to this many classes for the patterns.
CLASSES = 256


def fit_counts(patterns: np.ndarray, histogram: np.ndarray, *, rounds: int = 2000) -> np.ndarray:
    """Non-negative x that minimises |patterns x - histogram|, by the active-set method of Lawson and Hanson."""
    n = patterns.shape[1]
    x, used = np.zeros(n), np.zeros(n, bool)
    limit = 1e-9 * max(1.0, float(np.abs(patterns.T @ histogram).max(initial=0)))
    for _ in range(rounds):
        slope = np.where(used, -np.inf, patterns.T @ (histogram - patterns @ x))
        best = int(np.argmax(slope))
        if slope[best] <= limit:
            break
        used[best] = True
        while True:
            at = np.flatnonzero(used)
            trial = np.linalg.lstsq(patterns[:, at], histogram, rcond=1e-12)[0]
            if (trial > 0).all():
                x[:] = 0
                x[at] = trial
                break
            down = trial <= 0
            step = np.min(x[at][down] / np.maximum(x[at][down] - trial[down], 1e-300))
            x[at] += step * (trial - x[at])
            used[at[x[at] <= 1e-12]] = False
            x[~used] = 0
            if not used.any():
                break
    return x


def pack_histogram(counts: np.ndarray, length: int) -> list[tuple[int, list[int]]]:
    """Sequences as (how many, lengths in each) that hold ``counts[n]`` pieces of each length n."""
    left = np.asarray(counts, np.int64).copy()
    width = -(-length // CLASSES)
    top = length // width
    of_class: dict[int, list[int]] = {}
    for n in np.flatnonzero(left[1:]) + 1:
        if -(-n // width) <= top:
            of_class.setdefault(-(-int(n) // width), []).append(int(n))
    present = sorted(of_class)
    patterns = [(top,)] if top in of_class else []
    patterns += [(a, top - a) for a in present if a <= top - a and top - a in of_class]
    patterns += [(a, b, top - a - b) for a in present for b in present if a <= b <= top - a - b and top - a - b in of_class]
    groups: list[tuple[int, list[int]]] = []
    if patterns:
        row = {c: k for k, c in enumerate(present)}
        matrix = np.zeros((len(present), len(patterns)))
        for k, pattern in enumerate(patterns):
            for c in pattern:
                matrix[row[c], k] += 1
        sums = np.array([sum(left[n] for n in of_class[c]) for c in present], float)
        for k in np.argsort(-(x := fit_counts(matrix, sums)), kind="stable"):
            times = int(x[k] + 1e-6)
            while times > 0:
                chosen: list[int] = []
                for c in patterns[k]:
                    n = next((n for n in reversed(of_class[c]) if left[n] > chosen.count(n)), None)
                    if n is None:
                        break
                    chosen.append(n)
                if len(chosen) < len(patterns[k]):
                    break
                times_now = min(times, *(int(left[n]) // chosen.count(n) for n in chosen))
                for n in chosen:
                    left[n] -= times_now
                groups.append((times_now, chosen))
                times -= times_now

    open_: list[list[tuple[int, list[int]]]] = [[] for _ in range(length + 1)]
    for times, chosen in groups:
        open_[length - sum(chosen)].append((times, chosen))
    for n in range(length, 0, -1):
        space = n
        while left[n] > 0:
            while space <= length and not open_[space]:
                space += 1
            if space <= length:
                times, chosen = open_[space].pop()
                now = min(times, int(left[n]))
                if times > now:
                    open_[space].append((times - now, chosen))
                open_[space - n].append((now, [*chosen, n]))
                left[n] -= now
                space = n if space - n >= n else space
            else:
                each = min(length // n, int(left[n]))
                now = int(left[n]) // each
                open_[length - n * each].append((now, [n] * each))
                left[n] -= now * each
                space = n
    return [group for groups in open_ for group in groups]


def packed(pieces: DataFrame, *, length: int) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, which has id, piece and length (1 to ``length``).

    ``pieces`` is read several times and should be a saved table. Pieces of one length are
    numbered in parts by a hash of the id, so a frequent length is never sorted in one task.
    """
    spark = pieces.sparkSession
    part = F.pmod(F.xxhash64("id", "piece"), F.lit(max(64, spark.sparkContext.defaultParallelism)))
    by_part = saved(pieces.groupBy("length", part.alias("part")).agg(F.count("*").alias("n")))
    counts = np.zeros(length + 1, np.int64)
    for n, total in by_part.groupBy("length").agg(F.sum("n")).collect():
        counts[n] = total
    slots, sequence, used = [], 0, np.zeros(length + 1, np.int64)
    for times, chosen in pack_histogram(counts, length):
        offset = 0
        for n in chosen:
            slots.append((n, int(used[n]), int(used[n]) + times, sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    slots = spark.createDataFrame(slots, "length long, from long, to long, first long, offset long")
    before = by_part.withColumn("before", F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")).drop("n")
    numbered = pieces.withColumn("part", part)
    numbered = numbered.withColumn("number", F.row_number().over(Window.partitionBy("length", "part").orderBy("id", "piece")) - 1)
    numbered = numbered.join(before, ["length", "part"]).withColumn("number", F.col("number") + F.col("before"))
    place = (F.col("number") >= F.col("from")) & (F.col("number") < F.col("to"))
    return (
        numbered.join(F.broadcast(slots.withColumnRenamed("length", "of")), (F.col("length") == F.col("of")) & place)
        .withColumn("sequence_id", F.col("first") + F.col("number") - F.col("from"))
        .select(*pieces.columns, "sequence_id", "offset")
    )
