"""Conversations as training text with a loss mask over what the assistant says.

A conversation is rendered whole and encoded once, with the offsets of each token. The tokens of
a turn are then found by binary search of the turn's span among the offsets. The marks around each text are
tokens of their own, so no token reaches over the edge of a text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
_OPEN, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
_TURN = re.compile(r"<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>", re.DOTALL)


def escape(text: str) -> str:
    """Put one more backslash into every ``<|``, so that a text cannot hold a mark. ``unescape`` takes it out."""
    return _OPEN.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def render(turns: Sequence[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one text, and where each turn's text lies in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{MIDDLE}", escape(text)
        spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at = spans[-1][1] + len(END)
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a rendered conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def read_loss(formatted: str, starts: np.ndarray, ends: np.ndarray, loss: np.ndarray) -> str:
    """The text under the loss mask. Tokens may share a character that takes several."""
    parts, at = [], np.flatnonzero(np.diff(np.concatenate(([0], loss.astype(np.int8), [0]))))
    for first, after in zip(at[::2], at[1::2]):
        parts.append(unescape(formatted[starts[first] : ends[after - 1]]))
    return "".join(parts)


def chat_tokenizer(path: str):
    """A byte-level tokenizer in which the marks are tokens of their own."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.add_special_tokens([START, MIDDLE, END])
    return tokenizer


def formatted(conversations: DataFrame, tokenizer: str, *, trained: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, ids, starts, ends (token offsets in code points) and loss.

    ``conversations`` has conv_id, turn, role and text; turns are taken by number, those without one last, and those
    of equal number by role and text. Null roles and texts count as empty. Other columns are not read. ``loss`` marks the tokens of
    the texts of role ``trained``. A conversation is one training text, so it must fit the memory of a task.
    """
    turn = F.struct(F.col("turn").isNull(), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    whole = whole.select("conv_id", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = chat_tokenizer(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 200):
                yield encoded(encoder, batch.slice(at, 200))

    def encoded(encoder, batch: pa.RecordBatch) -> pa.RecordBatch:
        roles, texts = batch.column("roles").to_pylist(), batch.column("texts").to_pylist()
        rendered = [render(list(zip(*turns))) for turns in zip(roles, texts)]
        columns: list[list] = [[], [], [], []]
        for found, of, (_, spans) in zip(encoder.encode_batch([r[0] for r in rendered], add_special_tokens=False), roles, rendered):
            starts, ends = np.array(found.offsets, np.int32).reshape(-1, 2).T
            loss = np.zeros(len(starts), bool)
            for role, (a, b) in zip(of, spans):
                if role == trained and a < b:
                    loss[np.searchsorted(ends, a, "right") : np.searchsorted(starts, b, "left")] = True
            for column, value in zip(columns, (found.ids, starts, ends, loss)):
                column.append(value)
        kinds = (pa.int32(), pa.int32(), pa.int32(), pa.bool_())
        arrays = [batch.column("conv_id"), pa.array([r[0] for r in rendered], pa.string())]
        arrays += [pa.array(c, pa.list_(k)) for c, k in zip(columns, kinds)]
        return pa.RecordBatch.from_arrays(arrays, ["conv_id", "formatted", "ids", "starts", "ends", "loss"])

    kind = conversations.schema["conv_id"].dataType.simpleString()
    return whole.mapInArrow(run, f"conv_id {kind}, formatted string, ids array<int>, starts array<int>, ends array<int>, loss array<boolean>")


def digests(chats: DataFrame) -> DataFrame:
    """What a reader finds in formatted conversations: turns, and the text under the loss mask, as counts and SHA-256."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            rows = []
            for row in range(len(batch)):
                text = batch.column("formatted")[row].as_py()
                tokens = (batch.column(c)[row].values.to_numpy(zero_copy_only=False) for c in ("starts", "ends", "loss"))
                turns, loss = read_turns(text), read_loss(text, *tokens)
                rows.append((len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), sha(loss), len(text)))
            names = ["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 5, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], ["conv_id", *names])

    kind = chats.schema["conv_id"].dataType.simpleString()
    return chats.mapInArrow(run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
