"""The audit of filters in all orders against running the filters one after the other."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import permutations

from pyspark.sql import functions as F

from linkrank.llm import queries
from linkrank.llm.filter_audit import audited, packed_outcomes, unpacked
from tests.llm.tables import ODD_TEXTS, prose, write_documents, write_labels

NAMES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def plain_audit(documents: list[tuple], failed: dict[str, set], good: set, toxic: set) -> dict:
    """(part, order, step) with all counts, by removing documents from a set step by step."""
    parts = defaultdict(set)
    for key, part in documents:
        parts[part or ""].add(key)
    rows = {}
    for part, members in parts.items():
        removed_by = dict.fromkeys(failed, 0)
        for order in permutations(sorted(failed)):
            left = set(members)
            for step, name in enumerate(order, 1):
                out = left & failed[name]
                elsewhere = set().union(*(failed[other] for other in failed if other != name))
                fails = members & failed[name]
                rows[part, "".join(order), step] = [len(left - out), len(out), len(fails - left), len(fails - elsewhere), len(out & good), len(out & toxic)]
                left -= out
                removed_by[name] += len(out)
        for (of, order, step), row in rows.items():
            if of == part:
                row.append(removed_by[order[step - 1]])
    return rows


def test_audit_of_documents_equals_running_the_filters(spark, tmp_out):
    texts = [*ODD_TEXTS, prose(120, 1), prose(120, 2), prose(30, 3) + " #", prose(120, 1), prose(100, 4).upper(), prose(2_000, 5) + " |", *[prose(99, 6)] * 5]
    rows = write_documents(spark, tmp_out, texts)
    # Labels of documents that are missing, and missing labels.
    write_labels(spark, tmp_out, [(0, 1, 0), (2, 0, 1), (16, 1, None), (17, None, 1), (18, 1, 1), (19, 1, 1), (21, 1, 0), (900, 1, 1)])
    failed, seen = {name: set() for name in "ABCDE"}, set()
    for key, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        conditions = (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), re.search(r"[#$%&*|]", text), text in seen)
        seen.add(text)
        for name, fails in zip("ABCDE", conditions):
            if fails:
                failed[name].add(key)
    expected = plain_audit([(r[0], r[2]) for r in rows], failed, {0, 16, 18, 19, 21}, {2, 17, 18, 19})
    got = {(r["part"], r["filter_order"], r["step"]): [r[name] for name in NAMES] for r in queries.audited_filters(spark, str(tmp_out)).collect()}
    assert len(got) == 3 * 600
    assert got == expected


def test_fields_of_large_counts_stay_apart():
    packed = packed_outcomes(3)
    n = 2**61 + 1
    assert set(unpacked(n * packed[0][0], 18)) == {n}
    assert unpacked(3 * packed[7][1] + n * packed[1][1], 18).reshape(6, 3).sum(axis=1).tolist() == [n + 3] * 6


def test_audit_with_nulls_repeated_rows_and_without_rows(spark):
    rows = spark.createDataFrame([(None, True, None), ("x", None, None), ("x", None, None)], "part string, mask boolean, n boolean")
    run = lambda table: audited(table, {"P": F.col("mask"), "Q": F.lit(False)}, part=F.col("part"), good=F.col("n"), toxic=F.lit(True))
    got = {(r["part"], r["filter_order"], r["step"]): (r["kept"], r["removed"], r["toxic_lost"]) for r in run(rows).collect()}
    assert got["", "PQ", 1] == (0, 1, 1) and got["x", "QP", 2] == (2, 0, 0) and len(got) == 8
    assert run(rows.limit(0)).count() == 0
