"""Quality of documents, learned from preferences: each good document should score above each bad one.

Documents are described by shares of character kinds, by how often one kind follows another, and by how much
they repeat. A weight per feature is fitted so that the difference of two scores gives the odds that the first
document is the better one (R. Bradley and M. Terry, Rank Analysis of Incomplete Block Designs, 1952). Where
good begins is then set by rank: as many labelled documents lie below that score as are labelled bad.

All labelled documents are learned from. They are dealt to groups, and each document is compared with one of the
other label in its group. Tasks add up what the comparisons say about the weights, so only sums reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.shingles import BLOCK_BYTES, mix, word_hashes
from linkrank.llm.storage import saved
from linkrank.operators.positions import with_positions

#: A document at the border between good and bad has this score.
BORDER = 0.7
#: A group has about so many documents. Those of a rare label are in several groups, so that each has about FEWEST of them.
GROUP, FEWEST = 2_048, 64
#: How strongly weights are held near zero.
PENALTY = 1e-3
#: Words in a row whose repetition is measured.
PASSAGE = 5

_KINDS = np.full(256, 15, np.uint8)
for _kind, _characters in enumerate((" ", "\t\n\v\f\r", "".join(map(chr, range(97, 123))), "".join(map(chr, range(65, 91))), "0123456789", ".", ",", "'\"`", ";:?", "!", "()[]{}", "<>=+/\\^~_-", "#$%&*@|")):
    _KINDS[np.frombuffer(_characters.encode(), np.uint8)] = _kind
_KINDS[0x80:0xC0], _KINDS[0xC0:] = 13, 14  # bytes inside and at the start of longer characters
N_FEATURES = 16 + 256 + 5


def _distinct_share(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """The share of different values among those of each of ``n`` owners; 1 for none."""
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    total = np.bincount(owner, minlength=n)
    return np.where(total > 0, np.bincount(owner[new], minlength=n) / np.maximum(total, 1), 1.0)


def features(texts: pa.Array) -> np.ndarray:
    """One row of N_FEATURES numbers for each whole text; a null text counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    out = np.zeros((len(texts), N_FEATURES))
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + BLOCK_BYTES, "right")) - 1)
        n, bounds = to - at, offsets[at : to + 1] - offsets[at]
        block = data[offsets[at] : offsets[to]]
        sizes = np.diff(bounds)
        owner = np.repeat(np.arange(n), sizes)
        kinds = _KINDS[block].astype(np.int64)
        single = np.bincount(owner * 16 + kinds, minlength=16 * n).reshape(n, 16)
        inside = owner[1:] == owner[:-1]
        pairs = np.bincount((owner[1:] * 256 + kinds[:-1] * 16 + kinds[1:])[inside], minlength=256 * n).reshape(n, 256)
        length = np.maximum(sizes, 1)[:, None]
        words, begins = word_hashes(block, bounds)
        counts = np.diff(begins)
        of_word = np.repeat(np.arange(n), counts)
        passages = np.zeros(max(0, len(words) - PASSAGE + 1), np.uint64)
        for k in range(PASSAGE):
            passages = mix(passages + words[k : k + len(passages)])
        whole = of_word[: len(passages)] == of_word[len(words) - len(passages) :]
        repeats = (
            _distinct_share(words, of_word, n),
            _distinct_share(passages[whole], of_word[: len(passages)][whole], n),
            np.log1p(counts),
            np.log1p(sizes / np.maximum(counts, 1)),
            counts == 0,
        )
        out[at:to] = np.hstack((np.sqrt(single / length), np.sqrt(pairs / length), np.column_stack(repeats)))
        at = to
    return out


@dataclass(frozen=True)
class Model:
    """Weights of the features, and the sum at the border between good and bad."""

    weights: np.ndarray
    border: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        """From 0 to 1; BORDER or more is good."""
        odds = x @ self.weights - self.border + np.log(BORDER / (1 - BORDER))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _matrix(rows: pa.Scalar) -> np.ndarray:
    return np.frombuffer(rows.as_buffer(), "<f4").reshape(-1, N_FEATURES).astype(float)


def _compared(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
    """Differences of a good and a bad document each; every document is in at least one."""
    pairs = np.arange(max(len(good), len(bad))) if len(good) and len(bad) else np.arange(0)
    return good[pairs % max(len(good), 1)] - bad[pairs % max(len(bad), 1)]


def _summed(groups: DataFrame, figures: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Add up a matrix of ``figures`` of the good and bad documents of each group, each of its rows in a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for good, bad in zip(batch.column("good"), batch.column("bad")):
                total = total + figures(_matrix(good), _matrix(bad))
        if np.ndim(total):
            rows, task = [x.tobytes() for x in total], TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pydict({"place": pa.array(range(len(rows)), pa.int32()), "task": pa.array([task] * len(rows), pa.int32()), "figures": pa.array(rows, pa.binary())})

    def add(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("task")
        total = sum(np.frombuffer(x.as_buffer()) for x in parts["figures"])
        return pa.table({"place": parts["place"][:1], "figures": pa.array([total.tobytes()], pa.binary())})

    parts = groups.mapInArrow(run, "place int, task int, figures binary").groupBy("place")
    found = parts.applyInArrow(add, "place int, figures binary").toArrow().sort_by("place")
    return np.vstack([np.frombuffer(x.as_buffer()) for x in found["figures"]])


def _fitted(groups: DataFrame, penalty: float, rounds: int = 30) -> np.ndarray:
    """The weights under which good documents most likely score above the bad ones of their group."""

    def moments(good: np.ndarray, bad: np.ndarray) -> np.ndarray:
        both = np.vstack((good, bad))
        return np.vstack((np.full(N_FEATURES, len(both)), both.sum(axis=0), (both**2).sum(axis=0)))

    count, total, squares = _summed(groups, moments)
    spread = np.sqrt(np.maximum(squares / count - (total / count) ** 2, 0.0))
    scale = np.where(spread > 1e-6, 1 / np.maximum(spread, 1e-6), 0.0)
    weights = np.zeros(N_FEATURES)
    for _ in range(rounds):

        def slopes(good: np.ndarray, bad: np.ndarray, weights: np.ndarray = weights) -> np.ndarray:
            differences = _compared(good, bad) * scale
            wrong = 1 / (1 + np.exp(np.clip(differences @ weights, -500, 500)))
            curve = (differences * (wrong * (1 - wrong))[:, None]).T @ differences
            return np.vstack((np.full(N_FEATURES, len(differences)), differences.T @ wrong, curve))

        (pairs, *_), slope, *curve = _summed(groups, slopes)
        step = np.linalg.solve(np.array(curve) / pairs + penalty * np.eye(N_FEATURES), slope / pairs - penalty * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-6:
            break
    return weights * scale


def learned(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", label_col: str = "quality", text_col: str = "text", penalty: float = PENALTY) -> Model:
    """Learn from all documents whose id is in ``labels`` with the label 1 (good) or 0 (bad).

    Other and null labels, and ids of no document, are left out. Where all labels are the same there is no
    preference to learn from: then all documents score the share of good labels, or BORDER without labels.
    """
    labels = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    counts = dict(docs.select("id").join(labels, "id").groupBy("label").count().collect())
    if len(counts) < 2:
        return Model(np.zeros(N_FEATURES), 0.0 if not counts else -30.0 if 1 in counts else 30.0)
    parts = -(-sum(counts.values()) // GROUP)
    copies = {label: min(parts, -(-FEWEST * parts // count)) for label, count in counts.items()}

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [x.tobytes() for x in features(batch.column("text")).astype("<f4")]
            yield pa.RecordBatch.from_arrays([batch.column("hash"), batch.column("label"), pa.array(rows, pa.binary())], ["hash", "label", "x"])

    def gather(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("hash", "ascending"), ("x", "ascending")])
        label, first = rows["label"].to_numpy(), rows["copy"].to_numpy() == 0
        x = np.frombuffer(b"".join(rows["x"].to_pylist()), "<f4").reshape(-1, N_FEATURES)
        packed = {"good": x[label == 1], "bad": x[label == 0], "once": x[first]}
        return pa.table({name: pa.array([part.tobytes()], pa.binary()) for name, part in packed.items()})

    # There may be as many labels as documents, so they are merged and never sent whole to every task.
    texts = docs.join(labels.hint("merge"), "id").select(F.xxhash64("id").alias("hash"), "label", "text")
    copy = F.explode(F.sequence(F.lit(0), F.when(F.col("label") == 1, copies[1] - 1).otherwise(copies[0] - 1)))
    dealt = texts.mapInArrow(described, "hash long, label int, x binary").select("*", copy.alias("copy"))
    groups = saved(dealt.groupBy(F.pmod(F.col("hash") + F.col("copy"), F.lit(parts))).applyInArrow(gather, "good binary, bad binary, once binary"))
    weights = _fitted(groups, penalty)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batch.column("once"):
                yield pa.RecordBatch.from_arrays([pa.array(_matrix(rows) @ weights)], ["sum"])

    placed = with_positions(groups.select("once").mapInArrow(sums, "sum double"), [F.col("sum")])
    border = placed.where(F.col("position").isin(counts[0], counts[0] + 1)).agg(F.avg("sum")).first()[0]
    return Model(weights, border)


def scored(docs: DataFrame, model: Model, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of each row with the score of its whole text, from 0 to 1; BORDER or more is good.

    Null and empty texts get the score of an empty text. Equal texts have equal scores. Other columns are
    not read, so they may have any names.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(model.scores(features(batch.column("text"))))], ["id", "score"])

    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)
