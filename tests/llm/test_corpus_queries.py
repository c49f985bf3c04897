"""What the queries on a folder of corpus tables return, against plain versions of the same rules."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from hashlib import sha256
from itertools import combinations
from urllib.parse import quote
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from linkrank.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LINES = "one line that comes back\n" * 3
# Made up for the test: texts that are missing, empty, repeated, in other scripts, or hold invented credentials.
ODD = [None, "", " \t\n", "a", "A b", "a B", "\u00a0 \u2028 \u00e9\U0001f600", LINES, LINES.upper(), "<a> & #b $c | %d * " * 5,
       'api_key: "abcdefgh12" TOKEN=short token = AKIAABCDEFGHIJKL12 ' + "0f" * 16, "x" * 5_000, "w " * 3_000]


@pytest.fixture(scope="module")
def corpus(spark, data_dir, tmp_path_factory):
    """A folder with the documents of sf0.001 and the odd ones, and its rows by id."""
    docs = spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet"))
    odd = [(1_000_000 + k, text, None if k % 3 else "en", None if k % 4 else "web", None) for k, text in enumerate(ODD)]
    odd = spark.createDataFrame(odd, "doc_id long, text string, lang string, source string, n_chars long")
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs.select("doc_id", "text", "lang", "source", "n_chars").union(odd).write.parquet(f"{folder}/documents.parquet")
    return folder, {r["doc_id"]: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def by_document(found, docs) -> dict:
    rows = found.collect()
    assert len(rows) == len(docs)
    return {r["doc_id"]: r for r in rows}


def test_quality_measures(spark, corpus):
    folder, docs = corpus
    for key, row in by_document(queries.judged_documents(spark, folder), docs).items():
        text = docs[key]["text"] or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {k + by for k, window in enumerate(windows) if often[window] > 1 for by in range(5)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected
        assert row["base_failed"] == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row["base_failed"] and row["kept"])


def test_shards_hold_all_rows_evenly(spark, corpus):
    folder, docs = corpus
    slots = defaultdict(list)
    for key, row in by_document(queries.shuffled_documents(spark, folder), docs).items():
        data = (docs[key]["text"] or "").encode()
        assert (row["size"], row["text_crc32"], row["law"], row["grown_shard"]) == (len(data) + 1, crc32(data), "rows", None)
        slots[row["shard"]].append(row["slot"])
    assert sorted(slots) == list(range(16))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_packed_pieces_hold_all_tokens(spark, corpus):
    folder, docs = corpus
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found, places = {}, defaultdict(list)
    for row in queries.packed_documents(spark, folder).collect():
        found[row["doc_id"], row["piece"]] = (row["start"], row["length"], row["ids_crc32"])
        places[row["sequence_id"]].append((row["offset"], row["length"]))
    expected = {}
    for key, row in docs.items():
        ids = np.array([*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0], "<u4")
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = ids[start : start + 2048]
            expected[key, piece] = (start, len(part), crc32(part.tobytes()))
    assert found == expected
    for pieces in places.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 2048


def test_secrets_of_known_forms(spark, corpus):
    folder, docs = corpus
    assign = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for key, row in by_document(queries.secrets_in_documents(spark, folder), docs).items():
        text = docs[key]["text"] or ""
        spans = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text) if len(m[1]) >= 8]
        spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        written = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]
        kinds = Counter(kind for _, _, kind, _ in spans)
        assert (row["n_assign"], row["n_access"], row["n_hex"]) == (kinds["assign"], kinds["access"], kinds["hex"])
        assert row["base_sha256"] == sha256(",".join(written).encode()).hexdigest()
        assert set(written) <= set(row["spans"].split(",")) | {""}


def test_near_duplicates_equal_all_pairs(spark, corpus):
    folder, docs = corpus
    sets = {}
    for key, row in docs.items():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), row["text"] or ""))
        sets[key] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    group = {key: key for key in docs}
    for a, b in combinations(sorted(docs), 2):
        x, y = sets[a], sets[b]
        if x and y and 100 * min(len(x), len(y)) >= 85 * max(len(x), len(y)) and 100 * len(x & y) >= 85 * len(x | y):
            low, high = sorted((group[a], group[b]))
            group = {key: low if of == high else of for key, of in group.items()}
    found = by_document(queries.near_duplicate_documents(spark, folder), docs)
    assert {key: (r["n_shingles"], r["component_id"], r["kept"]) for key, r in found.items()} == {key: (len(sets[key]), group[key], group[key] == key) for key in docs}


def test_mix_meets_its_targets(spark, corpus):
    folder, docs = corpus
    sizes, taken, target = Counter(), Counter(), {}
    found = by_document(queries.mixed_documents(spark, folder), docs)
    for key, row in found.items():
        size, source = len(WORD.findall(docs[key]["text"] or "")), docs[key]["source"]
        assert row["size"] == size and row["taken"] in (0, size, 2 * size)
        sizes[source] += size
        taken[source] += row["taken"]
        assert target.setdefault(source, row["target"]) == row["target"]
    assert all(row["source_size"] == sizes[docs[key]["source"]] for key, row in found.items())
    assert sum(target.values()) == pytest.approx(1.5 * sum(sizes.values()))
    order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    # Sources below their limit share by weight; those at it would have got more.
    shares = {s: target[s] / (3, 1, 2)[k % 3] for k, s in enumerate(order)}
    free = [shares[s] for s in order if target[s] < 2 * sizes[s] - 1e-6]
    assert all(share == pytest.approx(free[0]) for share in free)
    assert all(shares[s] <= free[0] + 1e-6 for s in order)
    longest = max(row["size"] for row in found.values())
    assert all(abs(taken[s] - target[s]) <= longest for s in order)


def test_urls_fit_their_longest_rule(spark, tmp_out):
    rules = {("org", "/"): "allow", ("example.org", "/es/"): "block", ("example.org", "/en/1"): "block", ("com", "/fr/"): "allow", ("com", "/de/"): "block"}
    hosts = ("example.org", "WWW.Example.ORG", "notexample.org", "shop.com", "com", "example.net", "org.example", "")
    paths = ("", "/", "/es/", "/es", "/en/12?q=/es/", "/en/2", "/fr/x#y", "/de/" + quote("ü"), "?/de/")
    urls = [None, "", "example.org/es/", "a://b://com/de/", *(f"https://{host}{path}" for host in hosts for path in paths)]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{tmp_out}/pages.parquet")
    rows = queries.judged_pages(spark, str(tmp_out)).collect()
    assert len(rows) == len(urls)
    for row in rows:
        rest = (urls[row["page_id"]] or "").partition("://")[2]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        host = host.lower()
        fits = [(len(h), len(p), h + p) for h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        rule = max(fits)[2] if fits else None
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        if rule:
            assert row["verdict"] == {h + p: verdict for (h, p), verdict in rules.items()}[rule]
