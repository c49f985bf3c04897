"""Token ids of whole texts, by a given tokenizer whose words don't depend on each other."""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Chunks between spaces that a Python worker remembers with their ids.
REMEMBERED = 500_000
_known: dict[str, dict[str, bytes]] = {}
_tokenizers: dict[str, object] = {}


def byte_alphabet() -> list[str]:
    """The characters that byte-level tokenizers write for bytes: visible ones of Latin-1 stand for themselves, others are 256 and up."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(byte if byte in visible else next(others)) for byte in range(256)]


_ALPHABET = dict(enumerate(byte_alphabet()))


class Encoder:
    """Encodes texts chunk by chunk between spaces and line breaks, and remembers the chunks.

    This gives the ids of the whole text for tokenizers that drop white space before they split
    a text into words; ``word_bpe_49k.json`` is one. It is about ten times as fast on prose.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        if path not in _tokenizers:
            _tokenizers[path], _known[path] = Tokenizer.from_file(path), {}
        self.tokenizer, self.known = _tokenizers[path], _known[path]

    def __call__(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        chunks = text.replace("\n", " ").split(" ")
        try:
            return b"".join(map(self.known.__getitem__, chunks))
        except KeyError:
            if len(self.known) > REMEMBERED:
                self.known.clear()
            for chunk in set(chunks).difference(self.known):
                self.learn(chunk)
            return b"".join(map(self.known.__getitem__, chunks))

    def learn(self, chunk: str) -> bytes:
        """Ids of one chunk; case and a comma or full stop after a letter are split off, as most chunks differ in these."""
        if not chunk:
            ids = b""
        elif max(chunk) < "\u0100" and (lower := chunk.lower()) != chunk:
            ids = self.known.get(lower) or self.learn(lower)
        elif chunk[-1] in ",." and "a" <= chunk[-2:-1] < "\u0100" and chunk[-2].isalpha():
            ids = (self.known.get(chunk[:-1]) or self.learn(chunk[:-1])) + (self.known.get(chunk[-1]) or self.learn(chunk[-1]))
        elif chunk.isalpha() and max(chunk) < "\u0100":
            spelled = chunk if chunk.isascii() else chunk.encode().decode("latin-1").translate(_ALPHABET)
            ids = array("I", [token.id for token in self.tokenizer.model.tokenize(spelled)]).tobytes()
        else:
            ids = np.array(self.tokenizer.encode(chunk, add_special_tokens=False).ids, "<u4").tobytes()
        self.known[chunk] = ids
        return ids


def pieces(docs: DataFrame, tokenizer: str, *, length: int, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents as token ids with ``end_id`` after each, cut every ``length`` ids.

    Returns id, piece (from 0), start, length and ids (little-endian unsigned 32-bit). A null text
    counts as empty and has the end id alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end, width = Encoder(tokenizer), np.array([end_id], "<u4").tobytes(), 4 * length
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for key, text in zip(batch.column("id"), batch.column("text")):
                ids = encode(text.as_py() or "") + end
                for k, at in enumerate(range(0, len(ids), width)):
                    part = ids[at : at + width]
                    rows.append((key.as_py(), k, at // 4, len(part) // 4, part))
                held += len(ids)
                if held > 32 << 20:
                    yield out(rows)
                    rows, held = [], 0
            if rows:
                yield out(rows)

    def out(rows):
        kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["id", "piece", "start", "length", "ids"])

    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return docs.mapInArrow(run, "id long, piece int, start long, length long, ids binary")
