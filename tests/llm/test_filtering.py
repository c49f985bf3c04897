"""Quality rules, exact and near duplicates against plain-Python versions, on small rows with odd ones among them."""

from __future__ import annotations

import random
import re
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import linkrank.llm
from linkrank.llm import queries, quality
from linkrank.llm.components import components
from linkrank.llm.exact_duplicates import exact_duplicates
from linkrank.llm.near_duplicates import near_duplicates
from linkrank.llm.shingles import shingle_sets

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string"


def prose(n: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return [draw.choice(["ore", "tin", "lead", "Zinc", "öl", "iron"]) + str(draw.randrange(400)) for _ in range(n)]


def test_measures_equal_a_plain_count(spark):
    base = prose(30, 1)
    texts = [None, "", " \t\n", "one", " ".join(base), " ".join(base * 3), "a a a a a a a", "A\nA\n \nB\nA", "x# y* <z> |", "é\u2028è \u00a0", " ".join(prose(30_000, 2))]
    table = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    for row in quality.measured(table, "m").collect():
        text = row["text"] or ""
        words = WORD.findall(text)
        windows = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        covered = {at for k in range(len(words) - 4) if windows[tuple(words[k : k + 5])] > 1 for at in range(k, k + 5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        m = row["m"]
        assert (m["n_words"], m["word_chars"], m["n_repeat_words"]) == (len(words), sum(map(len, words)), len(covered))
        assert (m["n_symbols"], m["n_dup_lines"]) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))


def test_votes_separate_junk_and_keep_other_columns(spark):
    clean = [" ".join(prose(80, k)) for k in range(60)]
    # Junk made up for the test: shouting, symbols, one word over and over.
    junk = ["!! ".join(clean[0].upper().split()), "*** ".join(clean[1].split()), "tin " * 90, "!! ".join(clean[3].upper().split())]
    rows = [(k, text, "x") for k, text in enumerate(clean + junk)] + [(None, clean[5], None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, measures string")
    kept = quality.good_documents(table)
    assert kept.columns == table.columns
    assert sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect()) == list(range(60))
    assert kept.where("doc_id is null").count() == 1
    assert quality.good_documents(table.limit(0)).count() == 0


def test_clean_text_stays_where_one_rule_misfires(spark):
    # All texts are made up for the test.
    draw = random.Random(4)
    unspaced = ["".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(400)) + "。" for _ in range(150)]
    code = ["".join(f"std::vector<int> {w} = *{w}->next(&{w});\n" for w in prose(30, k)) for k in range(150)]
    priced = [" ".join(f"{w} $" if at % 3 else w for at, w in enumerate(prose(80, k))) for k in range(200, 350)]
    mixed = [" ".join(prose(80, k)) for k in range(400, 800)]
    junk = [" ".join(f"{w}###" for w in prose(80, k)) for k in range(800, 840)]
    groups = {"unspaced": (unspaced, None), "code": (code, None), "priced": (priced, "shop"), "mixed": (mixed, "web"), "junk": (junk, "web")}
    rows = [(group, text, source) for group, (texts, source) in groups.items() for text in texts]
    kept = quality.good_documents(spark.createDataFrame(rows, "kind string, text string, source string"), source_col="source")
    assert Counter(r["kind"] for r in kept.collect()) == {"unspaced": 150, "code": 150, "priced": 150, "mixed": 400}


def test_exact_duplicates_equal_the_sql(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    got = queries.exact_duplicate_documents(spark, folder)
    con = duckdb.connect()
    con.execute(f"create view documents as select * from '{folder}/documents.parquet'")
    sql = (Path(linkrank.llm.__file__).parent / "exact_duplicates.sql").read_text()
    assert sorted(map(tuple, got.collect())) == sorted(con.execute(sql).fetchall())


@pytest.mark.parametrize("clash", [False, True])
def test_exact_duplicates_of_odd_rows(spark, clash):
    rows = [(3, "Tin"), (5, "tin"), (7, "TIN "), (1, None), (2, ""), (9, "É"), (8, "é"), (None, "tin"), (6, "lead"), (6, "lead"), (4, "lea")]
    weak = {"digest": lambda text: F.substring(text.cast("binary"), 1, 1)} if clash else {}
    found = exact_duplicates(spark.createDataFrame(rows, SCHEMA), **weak).collect()
    got = sorted((r["doc_id"] or 0, r["keep_id"], r["group_size"], r["kept"]) for r in found)
    assert got == sorted(
        [(0, 3, 3, False), (3, 3, 3, True), (5, 3, 3, False), (7, 7, 1, True), (1, 1, 2, True), (2, 1, 2, False)]
        + [(9, 9, 1, True), (8, 8, 1, True), (6, 6, 2, True), (6, 6, 2, True), (4, 4, 1, True)]
    )
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def grouped(links, nodes):
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_components_equal_a_plain_search(spark):
    draw = random.Random(5)
    links = [(draw.randrange(120), draw.randrange(120)) for _ in range(90)] + [(k, k + 1) for k in range(200, 230)]
    want = grouped(links, {n for link in links for n in link})
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: c for n, c in want.items() if n != c}


@pytest.mark.parametrize("block_shingles", [1_200_000, 12_000])
def test_near_duplicates_equal_brute_force(spark, block_shingles):
    draw, rows = random.Random(11), []
    for group in range(12):
        base = prose(draw.choice([6, 60, 200]), group)
        for copy in range(draw.choice([1, 4, 25])):
            words = list(base)
            for _ in range(draw.randrange(0, 1 + len(base) // 25)):
                words[draw.randrange(len(words))] = f"new{draw.random()}"
            rows.append((len(rows) * 3, " ".join(words)))
    rows += [(1000, None), (1001, ""), (1002, "one two"), (1003, "One  two"), (1004, "two one"), (None, rows[0][1])]
    sets = {i: set() for i, _ in rows if i is not None}
    for i, text in rows:
        words = WORD.findall((text or "").lower())
        if i is not None and words:
            sets[i] = {tuple(words[k : k + 3]) for k in range(len(words) - 2)} if len(words) > 2 else {tuple(words)}
    ids = [i for i in sets if sets[i]]
    links = [(a, b) for a in ids for b in ids if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = grouped(links, sets)
    found = near_duplicates(spark.createDataFrame(rows, SCHEMA), words=3, percent=85, block_shingles=block_shingles).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in found if r["doc_id"] is not None} == {
        i: (len(sets[i]), want[i], want[i] == i) for i in sets
    }
    assert [(r["component_id"], r["kept"]) for r in found if r["doc_id"] is None] == [(None, True)]
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_a_large_cluster_is_grouped_like_by_brute_force(spark):
    """Many near copies of one text, and others that lie on both sides of the threshold: one cluster, several components."""
    draw, base = random.Random(3), prose(150, 77)
    texts = []
    for _ in range(150):
        words = list(base)
        words[draw.randrange(150)] = f"new{draw.random()}"
        texts.append(words)
    for _ in range(60):
        words = list(texts[-1])
        for _ in range(draw.choice([1, 5, 9])):
            words[draw.randrange(150)] = f"new{draw.random()}"
        texts.append(words)
    sets = {i: {tuple(words[k : k + 3]) for k in range(148)} for i, words in enumerate(texts)}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = grouped(links, sets)
    assert 1 < len(set(want.values())) < 60
    table = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], SCHEMA)
    for block_shingles in (5_000, 20_000):
        found = near_duplicates(table, words=3, percent=85, block_shingles=block_shingles).collect()
        assert {r["doc_id"]: r["component_id"] for r in found} == want


def test_shingles_do_not_depend_on_what_lies_beside_a_text():
    import pyarrow as pa

    texts = ["a b c d", None, "", "x", " a  b\tc d\n", "A b C d", "öl ÖL öl"]
    together = list(shingle_sets(pa.array(texts), 3))
    assert all(np.array_equal(one, next(shingle_sets(pa.array([t], pa.string()), 3))) for t, one in zip(texts, together))
    assert np.array_equal(together[0], together[4]) and np.array_equal(together[0], together[5])
    assert [len(s) for s in together] == [2, 0, 0, 1, 2, 2, 1]
