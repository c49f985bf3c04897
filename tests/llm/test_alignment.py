"""Aligned tokens against encoding whole texts and comparing all tokens of both tokenizers."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from linkrank.llm import queries
from linkrank.llm.alignment import Aligner, aligned, common_ends, overlapping
from tests.llm.tables import ODD_TEXTS, prose, write_documents


@pytest.fixture(scope="module")
def aligner():
    return Aligner(queries.vocabulary_path(queries.BYTE_TOKENIZER), queries.vocabulary_path(queries.PIECE_TOKENIZER))


def plain_tokens(aligner: Aligner, text: str | None) -> tuple[list, list] | None:
    """(id, start, end) of all tokens of a whole text by both tokenizers."""
    if not text:
        return None
    out = []
    for ids, spelled in ((aligner.a.encode(" " + text, add_special_tokens=False).ids, aligner.a_bytes), (aligner.b.encode(text), aligner.b_bytes)):
        if b"".join(spelled[k] for k in ids) != (" " + text).encode():
            return None
        at, tokens = 0, []
        for k in ids:
            tokens.append((k, at, at + len(spelled[k])))
            at += len(spelled[k])
        out.append(tokens)
    return tuple(out)


def written(a: list, b: list) -> str:
    cuts = sorted({end for *_, end in a} & {end for *_, end in b})
    groups = []
    for low, high in zip([0, *cuts], cuts):
        groups.append("|".join(",".join(str(k) for k, start, _ in tokens if low <= start < high) for tokens in (a, b)))
    return ";".join(groups)


def test_aligned_documents_equal_all_overlaps_of_whole_texts(spark, tmp_out, aligner):
    draw = random.Random(5)
    noise = ["".join(draw.choice(" \t\nabé,.A1▁漢'́") for _ in range(60)) for _ in range(60)]
    texts = [*ODD_TEXTS, *noise, prose(40, 1), prose(40, 1), prose(5_000, 2), "x" * 5_000]
    rows = write_documents(spark, tmp_out, texts)
    tokens = {key: plain_tokens(aligner, text) for key, text, *_ in rows}
    links = {key: [(x, y) for x, s, e in pair[0] for y, t, f in pair[1] if s < f and t < e] if pair and len(pair[0]) < 900 else None for key, pair in tokens.items() if pair}
    for key, found in links.items():
        if found is None:  # too long for all pairs: walk along both
            a, b = tokens[key]
            i = j = 0
            links[key] = []
            while i < len(a) and j < len(b):
                links[key].append((a[i][0], b[j][0]))
                i, j = i + (a[i][2] <= b[j][2]), j + (b[j][2] <= a[i][2])
    count = Counter(link for found in links.values() for link in found)
    highest = {}
    for (_, y), n in count.items():
        highest[y] = max(n, highest.get(y, 0))
    got = {r["doc_id"]: r for r in queries.aligned_documents(spark, str(tmp_out)).collect()}
    assert len(got) == len(texts)
    for key, pair in tokens.items():
        r = got[key]
        if pair is None:
            assert [r[c] for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")] == [0] * 6 + [""]
            continue
        groups = written(*pair)
        assert (r["n_a"], r["n_b"], r["n_groups"], r["n_links"]) == (len(pair[0]), len(pair[1]), groups.count(";") + 1, len(links[key]))
        assert r["groups_sha256"] == hashlib.sha256(groups.encode()).hexdigest()
        assert r["n_best"] == sum(count[link] == highest[link[1]] for link in links[key])
        assert r["count_sum"] == sum(count[link] for link in links[key])


def test_common_ends_and_overlaps_of_random_cuts():
    draw = random.Random(9)
    for size in (1, 2, 7, 40, 300):
        for _ in range(20):
            a, b = (sorted({*draw.sample(range(1, size + 1), draw.randint(1, size)), size}) for _ in range(2))
            assert common_ends(np.array(a), np.array(b)).tolist() == sorted(set(a) & set(b))
            _, first, second = overlapping(np.array(a), np.array(b))
            spans = [list(zip([0, *ends], ends)) for ends in (a, b)]
            plain = [(i, j) for i, (s, e) in enumerate(spans[0]) for j, (t, f) in enumerate(spans[1]) if s < f and t < e]
            assert list(zip(first.tolist(), second.tolist())) == plain


def test_alignment_of_an_empty_table_and_clashing_columns(spark):
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (queries.BYTE_TOKENIZER, queries.PIECE_TOKENIZER)]
    table = spark.createDataFrame([("k", "one two", "z"), ("k", "one two", None), (None, "one", "z")], "links string, chunk string, count string")
    found, counts = aligned(table, *paths, id_col="links", text_col="chunk")
    assert sorted((r["links"] or "", r["n_a"], r["count_sum"]) for r in found.collect()) == [("", 1, 3), ("k", 2, 5), ("k", 2, 5)]
    assert sorted(r["count"] for r in counts.collect()) == [2, 3]
    found, counts = aligned(table.limit(0), *paths, id_col="links", text_col="chunk")
    assert found.count() == counts.count() == 0
