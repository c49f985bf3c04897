"""Which tokens of two tokenizers cover the same text.

Both tokenizers cut a text's bytes into tokens. Where tokens of both end at the same byte, the text can be
cut without splitting a token of either; between two such cuts lies a group of tokens that belong together.
The cuts are found by divide and conquer: a common end near the middle is located by bisection in both lists
of ends in turn, then the parts on both sides are searched. Parts without a common end are groups.

A space before a word is always such a cut if the word follows a word, as neither tokenizer joins the end of a
word with a following space. The different words of a few megabytes of documents, a chunk, are therefore lined
up and aligned together, each once.

Counts over the whole corpus decide which token matches a token best. A chunk stores its linked pairs once,
with their counts, and its documents name them by number. So a pair is shuffled once per chunk, however often
it occurs, and the documents get the totals back by chunk.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.storage import saved
from linkrank.llm.tokens import byte_alphabet

#: A space between two characters that are no white space.
BETWEEN_WORDS = re.compile(r"(?<=[^\s\u180e]) (?=[^\s\u180e])")
OTHER_SPACE = re.compile(r"\s\s|[\u180e]|\A\s|\s\Z")
#: Marks that a byte-level tokenizer splits from the letters before them.
MARKS = ",.!?;:#$%&*|"
#: A chunk ends once it has so many characters; a longer text is a chunk of its own.
CHUNK_CHARACTERS = 4_000_000

DOCUMENT = "chunk long, id {}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links binary"
PAIR = "place int, a int, b int, n long"
COUNTED = "id {}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def common_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The offsets at which tokens of both sequences end, ascending; ``a`` and ``b`` hold all ends of each.

    Both must have the same last end. All parts that are still to be searched are searched at the same time.
    """
    found = []
    low, high = np.zeros(min(len(a), 1), np.int64), np.full(min(len(a), 1), len(a))
    while len(low):
        middle = (low + high) // 2
        at, moving = middle.copy(), np.arange(len(middle))
        while len(moving):
            # From an end in one sequence to the next one in the other, until they meet.
            ends = a[at[moving]]
            others = b[np.searchsorted(b, ends)]
            moving, others = moving[others > ends], others[others > ends]
            at[moving] = np.searchsorted(a, others)
        inside = at < high
        found.append(a[at[inside]])
        low, high = np.concatenate((low, at[inside] + 1)), np.concatenate((middle, high[inside]))
        low, high = low[low < high], high[low < high]
    return np.sort(np.concatenate(found)) if found else np.empty(0, np.int64)


def overlapping(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of tokens whose bytes overlap: where the overlap ends, and positions in both sequences, in order.

    Two tokens overlap in one stretch, and it ends where the first of them does: so each end stands for a pair.
    """
    ends = np.union1d(a, b)
    return ends, np.searchsorted(a, ends), np.searchsorted(b, ends)


class Aligner:
    """Aligns a byte-level tokenizer (``a``, a JSON file) with a piece tokenizer (``b``, a model file).

    Every word is taken with a space before it.
    """

    def __init__(self, a_path: str, b_path: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_file(a_path), SentencePieceProcessor(model_file=b_path)
        self.a.encode_special_tokens = True
        alphabet = byte_alphabet()
        byte = {c: k for k, c in enumerate(alphabet)}
        self.alphabet = dict(enumerate(alphabet))
        self.a_bytes = [b""] * (max(self.a.get_vocab(with_added_tokens=True).values()) + 1)
        for token, k in self.a.get_vocab(with_added_tokens=True).items():
            self.a_bytes[k] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
        pieces = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in spelled]) for spelled in (self.a_bytes, self.b_bytes))
        # Ids in writing, each with what can follow: twice the id of a, and that plus one at the end of a group; then those of b.
        self.written = [f"{k}{mark}" for n, last in ((len(self.a_bytes), "|"), (len(pieces), ";")) for k in range(n) for mark in (",", last)]
        self.by_word = not any(re.search("[^▁]▁", p) for p in pieces)
        self.marks = lru_cache(10_000)(self._tokenized)

    def words(self, text: str) -> list[str]:
        """The stretches of text that can be aligned by themselves, without the space before each."""
        if not self.by_word:
            return [text]
        return BETWEEN_WORDS.split(text) if OTHER_SPACE.search(text) else text.split(" ")

    def _tokenized(self, characters: str) -> list[int]:
        return [token.id for token in self.a.model.tokenize(characters)]

    def a_ids(self, words: list[str]) -> list[list[int]]:
        """Ids of the byte-level tokenizer. Latin letters with marks after them skip its search for words, which takes longer than the rest."""
        found, others, space = [], [], self.alphabet[0x20]
        for word in words:
            letters = word.rstrip(MARKS)
            if letters.isalpha() and max(letters) < "\u0250":
                ids = self._tokenized(space + (letters if letters.isascii() else letters.encode().decode("latin-1").translate(self.alphabet)))
                found.append(ids + self.marks(word[len(letters) :]) if len(letters) < len(word) else ids)
            else:
                others.append(len(found))
                found.append([])
        for at in range(0, len(others), 1_000):
            some = others[at : at + 1_000]
            for k, one in zip(some, self.a.encode_batch_fast([" " + words[k] for k in some], add_special_tokens=False)):
                found[k] = one.ids
        return found

    def align(self, words: list[str]) -> tuple[list[str], list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Align all words that the tokens of both tokenizers give back byte by byte.

        Returns these words; the groups of each in writing, each group with a semicolon after it; the number
        of its tokens in ``a``; its number of links; and the links of all words as 64-bit numbers of both ids.
        """
        a, b = self.a_ids(words), self.b.encode(words, num_threads=1)
        spell = lambda ids, spelled: b"".join(map(spelled.__getitem__, ids))
        usable = [k for k, word in enumerate(words) if spell(a[k], self.a_bytes) == spell(b[k], self.b_bytes) == b" " + word.encode()]
        words, a, b = ([of[k] for k in usable] for of in (words, a, b))
        n_a, n_b = (np.array([len(ids) for ids in of], np.int64) for of in (a, b))
        a, b = (np.fromiter(chain.from_iterable(of), np.int64) for of in (a, b))
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        cuts = common_ends(a_ends, b_ends)
        ends, first, second = overlapping(a_ends, b_ends)
        last_a, last_b = np.searchsorted(a_ends, cuts), np.searchsorted(b_ends, cuts)
        # A group is written with its tokens of a, then those of b: each moves back by the tokens of the other sequence before it.
        codes = np.empty(len(a) + len(b), np.int64)
        group_a, group_b = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        a_codes, b_codes = 2 * a, 2 * (b + len(self.a_bytes))
        a_codes[last_a] += 1
        b_codes[last_b] += 1
        codes[np.arange(len(a)) + np.concatenate(([0], last_b + 1))[group_a]] = a_codes
        codes[np.arange(len(b)) + (last_a + 1)[group_b]] = b_codes
        written = list(map(self.written.__getitem__, codes.tolist()))
        stops = np.cumsum(n_a + n_b).tolist()
        groups = ["".join(written[i:k]) for i, k in zip([0, *stops], stops)]
        n_links = np.diff(np.searchsorted(ends, a_ends[np.cumsum(n_a) - 1], "right"), prepend=0) if len(words) else n_a
        return words, groups, n_a, n_links, (a[first] << 32 | b[second]).astype(np.uint64)


_aligners: dict[tuple[str, str], Aligner] = {}


def _chunk(aligner: Aligner, number: int, ids: pa.Array, texts: list[str | None], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The rows of one chunk: its documents, then its linked pairs."""
    words = [aligner.words(text) if text else [] for text in texts]
    different, written, n_first, n_links, codes = aligner.align(sorted(set().union(*words)))
    pairs, places = np.unique(codes, return_inverse=True)
    place = np.dtype(np.uint16 if len(pairs) <= 2**16 else np.uint32)
    places, ends = places.astype(place).tobytes(), (np.cumsum(n_links) * place.itemsize).tolist()
    links = {word: places[i:k] for word, i, k in zip(different, [0, *ends], ends)}
    written, n_first = dict(zip(different, written)), dict(zip(different, n_first.tolist()))
    rows, total = [], np.zeros(len(pairs), np.int64)
    for of_text in words:
        try:
            groups, linked = "".join(map(written.__getitem__, of_text)), b"".join(map(links.__getitem__, of_text))
        except KeyError:
            groups = ""
        if not groups:
            rows.append((0, 0, 0, 0, "", b""))
            continue
        total += np.bincount(np.frombuffer(linked, place), minlength=len(pairs))
        n_a, n_groups = sum(map(n_first.__getitem__, of_text)), groups.count("|")
        n_b = groups.count(",") + 2 * n_groups - n_a
        rows.append((n_a, n_b, n_groups, len(linked) // place.itemsize, hashlib.sha256(groups[:-1].encode()).hexdigest(), linked))
    documents = [pa.array([number] * len(rows)), ids, *map(pa.array, zip(*rows))]
    yield _batch(schema, dict(zip(schema.names, documents)))
    if len(used := np.flatnonzero(total).astype(np.int32)):
        columns = {"chunk": np.full(len(used), number), "place": used, "a": pairs[used] >> np.uint64(32), "b": pairs[used] & np.uint64(2**32 - 1), "n": total[used]}
        yield _batch(schema, columns)


def _batch(schema: pa.Schema, columns: dict) -> pa.RecordBatch:
    n = len(columns["chunk"])
    arrays = [pa.array(columns[f.name]).cast(f.type) if f.name in columns else pa.nulls(n, f.type) for f in schema]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _counted(documents: pa.Table, totals: pa.Table) -> pa.Table:
    """Sum up the corpus-wide counts of each document's links."""
    places = totals["place"].to_numpy()
    count, best = np.zeros(int(places.max(initial=-1)) + 1, np.int64), np.zeros(int(places.max(initial=-1)) + 1, np.int64)
    count[places], best[places] = totals["count"].to_numpy(), totals["best"].to_numpy(zero_copy_only=False)
    sizes = documents["n_links"].to_pylist()
    links = [np.frombuffer(one, np.uint16 if len(one) == 2 * n else np.uint32) for one, n in zip(documents["links"].to_pylist(), sizes)]
    columns = {name: documents[name] for name in ("id", "n_a", "n_b", "n_groups", "n_links")}
    columns |= {"n_best": pa.array([int(best[one].sum()) for one in links], pa.int64())}
    columns |= {"count_sum": pa.array([int(count[one].sum()) for one in links], pa.int64())}
    return pa.table(columns | {"groups_sha256": documents["groups_sha256"]})


def aligned(docs: DataFrame, a_path: str, b_path: str, *, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Align the tokens of two tokenizers over whole texts, each with a space before it.

    ``a_path`` is the JSON file of a byte-level tokenizer and ``b_path`` the model file of a piece tokenizer,
    both readable on the executors. Returns two tables:

    1. one row per row of ``docs``: the id, n_a and n_b (tokens), n_groups, n_links (pairs of tokens whose
       bytes overlap), n_best (links to the token most often linked with their second token, ties included),
       count_sum (how often each link's pair of ids is linked in the corpus, added up) and groups_sha256 (of
       the groups written as ``a1,a2|b1;a3|b2,b3``)
    2. the pairs of ids that are linked: a, b, count, and best (no other a is linked with this b more often)

    Null and empty texts, and those that the tokens of either tokenizer don't give back byte by byte, have no
    tokens: zeros and an empty groups_sha256. Repeated rows count each. Other columns are not read.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    layout = DOCUMENT.format(kind) + ", " + PAIR

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (a_path, b_path) not in _aligners:
            _aligners[a_path, b_path] = Aligner(a_path, b_path)
        aligner, number, schema = _aligners[a_path, b_path], TaskContext.get().partitionId() << 32, None
        ids, texts, size = [], [], 0
        for batch in batches:
            schema = schema or _schema(batch.schema.field("id").type)
            for key, text in zip(batch.column("id"), batch.column("text").to_pylist()):
                ids.append(key)
                texts.append(text)
                size += len(text or "")
                if size > CHUNK_CHARACTERS:
                    yield from _chunk(aligner, number, pa.array(ids, schema.field("id").type), texts, schema)
                    ids, texts, size, number = [], [], 0, number + 1
        if ids:
            yield from _chunk(aligner, number, pa.array(ids, schema.field("id").type), texts, schema)

    rows = saved(docs.mapInArrow(run, layout))
    pairs = rows.where("place is not null").select("chunk", "place", "a", "b", "n")
    counts = saved(pairs.groupBy("a", "b").agg(F.sum("n").alias("count")))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    counts = saved(counts.join(highest, "b").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best")))
    totals = pairs.join(counts, ["a", "b"]).select(F.col("chunk").alias("of"), "place", "count", "best")
    documents = rows.where("place is null").select("chunk", "id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links")
    found = documents.groupBy("chunk").cogroup(totals.groupBy("of")).applyInArrow(_counted, COUNTED.format(kind))
    return found.withColumnRenamed("id", id_col), counts


def _schema(id_type: pa.DataType) -> pa.Schema:
    whole, small = pa.int64(), pa.int32()
    names = ["chunk", "id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links", "place", "a", "b", "n"]
    return pa.schema(zip(names, [whole, id_type, whole, whole, whole, whole, pa.string(), pa.binary(), small, small, small, whole]))
