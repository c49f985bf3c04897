"""Secrets in text: strings of known forms, and strings near sensitive words that nothing around them predicts."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")

#: Beginnings of words beside which a secret may stand, within REACH characters.
SENSITIVE = r"(?i:passw|passphrase|secret|token|credential|api.?key|access.?key|private.?key|auth|bearer|login)"
#: The same without authors, authorities and secretaries.
CONTEXT = re.compile(SENSITIVE.replace("secret", "secret(?!ar)").replace("auth", "auth(?!or(?!i[sz]))"))
SHORTEST = 12
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=.~-]{%d,}" % SHORTEST)
#: File names, versions and addresses: several words or numbers, each in one case, with at most four digits at its end.
PART = r"(?:[A-Za-z]?[a-z]*|[A-Z]+)\d{0,4}"
READABLE = re.compile(rf"=?{PART}(?:[/_.~-]+{PART})+")
REACH, BEFORE = 80, 400
#: Strings follow each other directly if at most so many characters, none a letter or digit, are between them.
GAP = 40
#: Strings of one length, at least this, on lines that follow each other are one wrapped value.
WRAPPED = 32
#: The shorter last line of a wrapped value.
LAST = re.compile(r"[^A-Za-z0-9+/=\n]*\n[^A-Za-z0-9+/=\n]*([A-Za-z0-9+/]+={0,2})(?![^\s\"',;\\])")
#: A candidate is reported if it adds at least this many compressed bytes per character.
NOVELTY = 0.7
#: Identifiers and values that often stand in code near sensitive words and are no secrets.
IDENTIFIERS = b"""
access_token refresh_token token_type expires_in client_id client_secret api_key apikey authorization bearer
username password passwd passphrase login logout session_id csrf_token private_key public_key secret_key
getAccessToken setPassword resetPassword authenticate credentials Authorization Content-Type application/json
os.environ process.env getenv config settings example.com localhost 127.0.0.1 https://www. http:// index.html
your_api_key your-secret-here placeholder changeme xxxxxxxx 00000000 12345678 abcdefgh undefined null none true false
import export default return function class public static final string const self this request response
"""


class Novelty:
    """Compressed bytes that a string adds to the text before it, given a dictionary of identifiers."""

    def __init__(self):
        data = zstandard.ZstdCompressionDict(IDENTIFIERS, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compress = zstandard.ZstdCompressor(level=19, dict_data=data, write_content_size=False).compress

    def __call__(self, before: str, candidate: str) -> int:
        start = before.encode()
        return len(self.compress(start + candidate.encode())) - len(self.compress(start))


def base_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans of the known forms as (start, end, kind)."""
    found = []
    if ":" in text or "=" in text:
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text)]
    return found + [(*m.span(), "hex") for m in HEX.finditer(text)]


def novel_spans(text: str, known: list[tuple[int, int, str]], novelty: Novelty) -> list[tuple[int, int, str]]:
    """Further strings with letters and digits that don't compress and overlap no known span.

    They stand on either side of a sensitive word, or directly beside a string that is reported. A value
    wrapped over several lines is reported to both its ends. No two of the returned spans overlap, and each
    string is tried a few times at most, however many sensitive words it holds.
    """
    known = sorted(known)
    known_starts, furthest = [a for a, _, _ in known], list(accumulate((b for _, b, _ in known), max))
    found: dict[int, tuple[int, int, str]] = {}

    def is_known(start: int, end: int) -> bool:
        before = bisect_left(known_starts, end)
        return before > 0 and furthest[before - 1] > start

    def fits(start: int, end: int) -> bool:
        value = text[start:end]
        if READABLE.fullmatch(value) or value.isalpha() or not re.search(r"\d", value) or not re.search("[A-Za-z]", value):
            return False
        return novelty(text[max(0, start - BEFORE) : start], value) >= NOVELTY * len(value)

    strings = [m.span() for m in CANDIDATE.finditer(text)]
    starts = [a for a, _ in strings]
    reported = set()
    for a, b, _ in known:
        at = max(0, bisect_right(starts, a) - 1)
        while at < len(strings) and starts[at] < b:
            if strings[at][1] > a:
                reported.add(at)
            at += 1
    words = [m.span() for m in CONTEXT.finditer(text)]
    # Where the value starts in strings that hold a sensitive word themselves: after the last that has "=" behind it, or the first.
    values: dict[int, int] = {}
    for _, after in words:
        at = bisect_left(starts, after) - 1
        if at >= 0 and strings[at][1] >= after + SHORTEST and (at not in values or text[after] == "="):
            values[at] = after
    tried, added = set(), set()
    for _, after in words:
        at = max(0, bisect_left(starts, after) - 1)
        while at < len(strings) and starts[at] <= after + REACH - SHORTEST:
            start, end = strings[at]
            if start < after:
                start = values.get(at, end)
            if start < end and start not in tried and at not in added and not is_known(start, end):
                tried.add(start)
                if fits(start, end):
                    found[start] = (start, end, "novel")
                    added.add(at)
            at += 1
    reported |= added
    tried = set()
    for before, _ in words:
        at = bisect_right(starts, before - 1) - 1
        while at >= 0 and strings[at][1] > before - REACH:
            start, end = strings[at][0], min(strings[at][1], before)
            if at not in reported and at not in tried and end - start >= SHORTEST and fits(start, end):
                found[start] = (start, end, "novel")
                reported.add(at)
            tried.add(at)
            at -= 1

    waiting, lines = list(reported), set()
    while waiting:
        at = waiting.pop()
        for other in (at - 1, at + 1):
            if not 0 <= other < len(strings):
                continue
            (_, end), (start, _) = sorted((strings[at], strings[other]))
            if start - end > GAP or any(map(str.isalnum, text[end:start])):
                continue
            size = strings[at][1] - strings[at][0]
            wrapped = size >= WRAPPED and size == strings[other][1] - strings[other][0] and "\n" in text[end:start]
            if wrapped:
                lines |= {at, other}
            if other not in reported and (wrapped or fits(*strings[other])):
                found[strings[other][0]] = (*strings[other], "novel")
                reported.add(other)
                waiting.append(other)
    for at in lines:
        last = LAST.match(text, strings[at][1])
        # Encoded bytes come in groups of four characters.
        if at + 1 not in reported and last and len(last[1]) % 4 == 0 and len(last[1]) < strings[at][1] - strings[at][0]:
            found[last.start(1)] = (*last.span(1), "novel")
    return list(found.values())


def secrets(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All spans of likely secrets in each whole text.

    Returns the id and spans, an array of (kind, start, end) by start, then kind in the order of KINDS.
    Positions are code points, the end is exclusive. Null and empty texts have none. Every row is searched by itself,
    so repeated rows give equal results. Only the id and the text are read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        novelty = Novelty()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            texts = batch.column("text")
            # A fast look for texts that may hold anything; most don't.
            maybe = pc.match_substring_regex(texts, f"[0-9a-f]{{32}}|AKIA|{SENSITIVE}")
            out = []
            for text, look in zip(texts, maybe.to_pylist()):
                spans = []
                if look:
                    value = text.as_py()
                    spans = base_spans(value)
                    spans = sorted(spans + novel_spans(value, spans, novelty), key=lambda s: (s[0], KINDS.index(s[2])))
                out.append([{"kind": k, "start": a, "end": b} for a, b, k in spans])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(out, kind)], ["id", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return found.mapInArrow(run, f"id {kind}, spans array<struct<kind: string, start: long, end: long>>").withColumnRenamed("id", id_col)
