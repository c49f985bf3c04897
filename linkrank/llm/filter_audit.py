"""How filters interact: what each one removes in every order in which they could run.

A document's failures form a bit mask, and a mask decides what happens to it at each step of each order.
These outcomes are packed into one wide integer per mask, with a 64-bit field for every step of every order.
Adding up the integers of a part's documents then counts all outcomes at once. No field can overflow into
the next one, as no part has 2 to the power of 64 documents.
"""

from __future__ import annotations

from functools import cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELD_BYTES = 8
KEPT, REMOVED, REDUNDANT = range(3)

_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
SCHEMA = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in _COUNTS)


@cache
def packed_outcomes(n_filters: int) -> dict[int, tuple[int, int, int]]:
    """For each mask of failed filters, three wide integers: where it is kept, removed and redundant.

    Their fields are the steps of all orders, one order after the other; a field holds 1 or 0.
    """
    orders = np.array(list(permutations(range(n_filters))))
    packed = {}
    for mask in range(2**n_filters):
        fails = (mask >> orders) & 1 == 1
        failed_by_now = np.maximum.accumulate(fails, axis=1)
        failed_before = np.concatenate((np.zeros((len(orders), 1), bool), failed_by_now[:, :-1]), axis=1)
        outcomes = (~failed_by_now, fails & ~failed_before, fails & failed_before)
        packed[mask] = tuple(int.from_bytes(one.astype("<u8").tobytes(), "little") for one in outcomes)
    return packed


def unpacked(total: int, n_fields: int) -> np.ndarray:
    """The fields of a wide integer."""
    return np.frombuffer(total.to_bytes(n_fields * FIELD_BYTES, "little"), "<u8").astype(np.int64)


def _audited_part(names: str):
    orders = list(permutations(range(len(names))))
    n_fields = len(orders) * len(names)
    filters = np.array(orders).ravel()

    def run(counts: pa.Table) -> pa.Table:
        outcomes = packed_outcomes(len(names))
        totals, good, toxic = [0, 0, 0], 0, 0
        alone = np.zeros(len(names), np.int64)
        for row in counts.to_pylist():
            mask, n = row["mask"], row["n"]
            for k in (KEPT, REMOVED, REDUNDANT):
                totals[k] += n * outcomes[mask][k]
            good += row["n_good"] * outcomes[mask][REMOVED]
            toxic += row["n_toxic"] * outcomes[mask][REMOVED]
            if mask.bit_count() == 1:
                alone[mask.bit_length() - 1] += n
        kept, removed, redundant, good_lost, toxic_lost = (unpacked(x, n_fields) for x in (*totals, good, toxic))
        by_filter = np.array([removed[filters == k].sum() for k in range(len(names))], np.int64)
        columns = {
            "part": [counts["part"][0].as_py()] * n_fields,
            "filter_order": ["".join(names[k] for k in order) for order in orders for _ in order],
            "step": pa.array(list(range(1, len(names) + 1)) * len(orders), pa.int32()),
        }
        return pa.table(columns | dict(zip(_COUNTS, (kept, removed, redundant, alone[filters], good_lost, toxic_lost, by_filter[filters]))))

    return run


def audited(docs: DataFrame, failed: dict[str, Column], *, part: Column, good: Column, toxic: Column) -> DataFrame:
    """Count what each filter does to the documents of each part, for every order of the filters.

    ``failed`` gives for each filter, named by one letter, whether a document fails it. Returns one row per
    part, filter_order and step (from 1), zeros included:

    - kept: documents left after this step; removed: those that it takes out
    - redundant: those that fail its filter but were removed earlier
    - unique_fails: those that fail its filter and no other
    - good_lost, toxic_lost: removed ones that are ``good`` or ``toxic``
    - shapley: what its filter removes, summed over all orders

    A null part counts as the empty string, a null condition as false. Repeated rows count each. An empty
    table gives no row. Documents are counted by part and mask before anything is shuffled, so a part of any
    size costs the same. The number of orders is the factorial of that of the filters: keep it to six or so.
    """
    names = "".join(failed)
    true = lambda condition: F.coalesce(condition, F.lit(False)).cast("int")
    mask = sum((true(condition) * 2**k for k, condition in enumerate(failed.values())), F.lit(0))
    rows = docs.select(F.coalesce(part, F.lit("")).alias("part"), mask.alias("mask"), true(good).alias("good"), true(toxic).alias("toxic"))
    counts = rows.groupBy("part", "mask").agg(F.count("*").alias("n"), F.sum("good").alias("n_good"), F.sum("toxic").alias("n_toxic"))
    return counts.groupBy("part").applyInArrow(_audited_part(names), SCHEMA)


def first_of_equal_texts(docs: DataFrame, *, id_col: str, digest_col: str) -> DataFrame:
    """The smallest id of each text, once: ``id_col`` and ``digest_col``.

    To find the other copies, join this by both columns. A group of copies of any size then meets one row,
    and each document looks for its own id, so no key is hot.
    """
    return docs.groupBy(digest_col).agg(F.min(id_col).alias(id_col))
