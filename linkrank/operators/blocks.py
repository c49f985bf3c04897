"""Links laid out in blocks, so that a step of the ranking moves packed numbers instead of one row per link.

Page ids run 1..N without gaps. They are cut into ranges, the blocks, and a task holds the links that leave one
block, sorted by their targets. In a step it adds up what its pages received, and sends each block one bit per
page, saying which of them get something, and one number for each of these. Links to ids that are no page only
count where a line's rank is shared out. A block with very many links is held by several tasks, each with the
lines of some of its pages; what the block receives is then sent to each of them.

The fewer blocks there are, the more links to a page are added up before anything is sent, so a step sends less.
There are therefore only as many as there are cores, unless these would be too large for a task's memory. With the
numbers, blocks tell each other which of their pages are live: the others have nothing to send, so they are sent nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import shuffle_partitions, stored

#: A block has at most so many pages. Otherwise there is a block per core, but of no fewer pages than LEAST_PAGES.
MOST_PAGES, LEAST_PAGES = 5 << 20, 1 << 14
#: A task holds about so many links at most, in 5 to 6 bytes each.
MOST_LINKS = 1 << 26
#: What the rows of a step hold: what pages receive, their ranks before the step, figures of all steps, and when pages left.
RECEIVED, BEFORE, FIGURES, LEFT = range(4)
#: The figures that a run can keep of each step, over the live pages: their number, that of their lines, the sum of
#: their ranks and of those of their lines, the largest and the summed change, and the largest change relative to a rank.
STEP_FIGURES = ("live_pages", "live_lines", "total_rank", "line_rank", "max_change", "total_change", "relative_change")
_LINKS = "task bigint, target int, a binary, b binary, c binary"
_MAIL = "task bigint, kind int, present binary, numbers binary, sender int, live binary"


def _bits(chosen: np.ndarray) -> bytes:
    return np.packbits(chosen).tobytes()


def _chosen(bits: pa.Buffer | bytes, span: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bits, np.uint8), count=span).view(bool)


def _by_byte(numbers: np.ndarray) -> bytes:
    """The first bytes of all numbers, then all second ones and so on: exponents are much alike, so these compress well."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_bytes(data: pa.Buffer) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(float).ravel()


def task_names(spark, count: int) -> list[int]:
    """Numbers for ``count`` tasks that a shuffle deals out evenly."""
    place = F.pmod(F.hash("id"), F.lit(shuffle_partitions(spark)))
    places = {}
    for row in spark.range(0, 32 * count + 256, numPartitions=1).select("id", place.alias("place")).collect():
        places.setdefault(row["place"], []).append(row["id"])
    dealt = sorted((turn, place, name) for place, names in places.items() for turn, name in enumerate(names))
    return [name for _, _, name in dealt[:count]]


@dataclass
class Blocks:
    """Links of all tasks (cached), the pages per block, and the tasks of each block."""

    links: DataFrame
    span: int
    tasks: list[list[int]]

    def release(self) -> None:
        self.links.unpersist()

    def task_of(self, page: str):
        """The task that holds the lines of a page."""
        names = F.array(*(F.array(*(F.lit(name).cast("bigint") for name in names)) for names in self.tasks))
        mine = F.get(names, F.expr(f"cast(({page} - 1) div {self.span} as int)"))
        return F.get(mine, F.pmod(F.xxhash64(page), F.size(mine)).cast("int"))


def lay_out(lines: DataFrame, n: int, most_links: int | None = None) -> Blocks:
    """Lay out ``lines``: ``id``, ``targets``, the ``weight`` that each link carries, and the ``share`` the page gets in each step."""
    spark = lines.sparkSession
    count = max(-(-n // MOST_PAGES), min(spark.sparkContext.defaultParallelism, -(-n // LEAST_PAGES)), 1)
    span = max(-(-n // count), 1)
    most = MOST_LINKS if most_links is None else max(most_links, 1)
    sizes = lines.groupBy(F.expr(f"(id - 1) div {span}").alias("block")).agg(F.sum(F.size("targets")).alias("links")).collect()
    tasks = [1] * count
    for row in sizes:
        tasks[row["block"]] = min(max(-(-row["links"] // most), 1), 2 * shuffle_partitions(spark))
    names = iter(task_names(spark, sum(tasks)))
    blocks = Blocks(lines, span, [[next(names) for _ in range(k)] for k in tasks])

    def pack(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages, weights, shares, links, seen = [], [], [], [[] for _ in range(count)], 0
        for batch in batches:
            ids, targets = batch.column("id").to_numpy(), batch.column("targets")
            sizes, to = np.diff(targets.offsets.to_numpy()), targets.flatten().to_numpy(zero_copy_only=False)
            known = (to >= 1) & (to <= n)
            target, place = np.divmod(to[known] - 1, span)
            order = np.argsort(target, kind="stable")
            coded = (place << 32 | np.repeat(np.arange(seen, seen + len(ids)), sizes)[known])[order]
            for k, part in enumerate(np.split(coded, np.searchsorted(target[order], np.arange(1, count)))):
                if len(part):
                    links[k].append(part)
            pages.append(((ids - 1) % span).astype(np.uint32))
            weights.append(batch.column("weight").to_numpy())
            shares.append(batch.column("share").to_numpy())
            seen += len(ids)

        def row(target: int, *parts: np.ndarray) -> pa.RecordBatch:
            packed = [pa.array([part.tobytes()], pa.binary()) for part in parts]
            return pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int64()), pa.array([target], pa.int32()), *packed], ["task", "target", "a", "b", "c"])

        yield row(-1, np.concatenate(pages), np.concatenate(weights), np.concatenate(shares))
        for target in range(count):
            if links[target]:
                # The lines in the order of the pages they link to, which of these there are, and the number of links to each.
                coded, links[target] = np.sort(np.concatenate(links[target])), []
                places, reached = coded >> 32, np.zeros(span, bool)
                starts = np.flatnonzero(np.diff(places, prepend=-1))
                reached[places[starts]] = True
                sizes = np.diff(starts, append=len(places))
                yield row(target, coded.astype(np.uint32), np.packbits(reached), sizes.astype(np.min_scalar_type(sizes.max())))

    parts = shuffle_partitions(spark)
    dealt = lines.select(blocks.task_of("id").alias("task"), "id", "targets", F.col("weight").cast("double"), F.col("share").cast("double"))
    packed = dealt.groupBy("task").applyInArrow(pack, _LINKS)
    blocks.links = packed.repartition(parts, "task").sortWithinPartitions("task").persist(StorageLevel.MEMORY_AND_DISK)
    return blocks


@dataclass(frozen=True)
class Step:
    """How ranks follow from what pages received: damping * received + teleport * share.

    Without ``everywhere`` only pages that received something are live. A ``first`` step takes what it gets as
    ranks; with ``start`` it gets nothing and all pages with lines have that rank (``everywhere``: times their
    share). Without ``ranks`` a run only follows which pages are live, and sends a bit for each. ``figures`` keeps
    STEP_FIGURES of all steps, and ``left`` (the number of the step) the step at which each page left.
    """

    damping: float = 1.0
    teleport: float = 0.0
    everywhere: bool = False
    first: bool = False
    start: float | None = None
    ranks: bool = True
    figures: bool = False
    left: int | None = None


class _Task:
    """The pages of one task in a step."""

    def __init__(self, links: pa.Table, mail: pa.Table, span: int, step: Step):
        self.rows = list(zip(links["target"].to_pylist(), *([x.as_buffer() for x in links[c]] for c in "abc")))
        own = next((row for row in self.rows if row[0] < 0), None)
        self.pages, self.weights, shares = (np.frombuffer(x, kind) for x, kind in zip(own[1:] if own else (b"",) * 3, (np.uint32, float, float)))
        self.kept, self.told = {}, {}
        found, total = np.zeros(span, bool), np.zeros(span)
        binary = ([x.as_buffer() for x in mail[name]] for name in ("present", "numbers", "live"))
        for kind, sender, present, numbers, live in zip(mail["kind"].to_pylist(), mail["sender"].to_pylist(), *binary):
            if kind != RECEIVED:
                self.kept[kind] = numbers
                continue
            here = _chosen(present, span)
            found |= here
            if step.ranks:
                total[here] += _from_bytes(numbers)
            if live is not None:
                self.told.setdefault(sender, []).append(live)
        # From here on there is one entry for each line.
        self.live = np.ones(len(self.pages), bool) if step.everywhere or step.start is not None else found[self.pages]
        self.ranks = total[self.pages]
        if step.start is not None:
            self.ranks = np.full(len(self.pages), step.start) * (shares if step.everywhere else 1.0)
        elif not step.first:
            self.ranks = step.damping * self.ranks + step.teleport * shares

    @cached_property
    def once(self) -> np.ndarray:
        """The first line of each page."""
        return np.unique(self.pages, return_index=True)[1]

    def states(self, step: Step) -> Iterator[tuple[int, np.ndarray]]:
        """What the task tells itself for the next step."""
        live = self.once[self.live[self.once]]
        if step.figures:
            before = np.frombuffer(self.kept[BEFORE]) if BEFORE in self.kept else None
            moved = np.abs(self.ranks - before)[live] if before is not None else np.zeros(0)
            with np.errstate(divide="ignore"):
                relative = moved[moved > 0] / np.abs(before[live][moved > 0]) if len(moved) else moved
            now = [len(live), self.live.sum(), self.ranks[live].sum(), self.ranks[self.live].sum(), moved.max(initial=0), moved.sum(), relative.max(initial=0)]
            if step.ranks:
                yield BEFORE, self.ranks
            yield FIGURES, np.concatenate((np.frombuffer(self.kept.get(FIGURES, b"")), now))
        if step.left is not None:
            left = np.frombuffer(self.kept[LEFT], np.int32).copy() if LEFT in self.kept else np.zeros(len(self.pages), np.int32)
            left[~self.live & (left == 0)] = step.left
            yield LEFT, left


def send(blocks: Blocks, mail: DataFrame, step: Step, to: Blocks | None = None) -> DataFrame:
    """What all pages send along their links, as rows for the next step, which may use another layout ``to`` of the same pages."""
    span, tasks = blocks.span, (to or blocks).tasks
    block_of = {name: k for k, names in enumerate(blocks.tasks) for name in names}
    # A page that is not live never is again, unless all are, so it need not be sent anything.
    leave = step.ranks and not step.everywhere and to is None

    def run(key: tuple[pa.Scalar, ...], links: pa.Table, mail: pa.Table) -> pa.Table:
        task = _Task(links, mail, span, step)
        out = [(key[0].as_py(), kind, b"", numbers.tobytes(), None, None) for kind, numbers in task.states(step)]
        carried, all_live, live = np.where(task.live, task.ranks * task.weights, 0.0), task.live.all(), None
        if leave:
            live = np.zeros(span, bool)
            live[task.pages[task.live]] = True
            live = _bits(live)
        for target, line, reached, sizes in task.rows:
            if target < 0:
                continue
            line, reached = np.frombuffer(line, np.uint32), _chosen(reached, span)
            count = np.count_nonzero(reached)
            # For each link, which of the reached pages it leads to.
            to = np.repeat(np.arange(count), np.frombuffer(sizes, f"u{len(sizes) // count}"))
            sums, gets = np.bincount(to, carried[line], count) if step.ranks else np.zeros(0), np.ones(count, bool)
            if not all_live:
                gets[:] = False
                gets[to[task.live[line]]] = True
            told = task.told.get(target, [])
            if len(told) == len(tasks[target]):
                gets &= np.any([_chosen(bits, span)[reached] for bits in told], axis=0)
            if not gets.any():
                continue
            reached[reached] = gets
            present, sums = _bits(reached), _by_byte(sums[gets]) if step.ranks else b""
            out.extend((name, RECEIVED, present, sums, block_of[key[0].as_py()], live) for name in tasks[target])
        columns = list(zip(*out)) or [()] * 6
        kinds = (pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int32(), pa.binary())
        return pa.table([pa.array(c, kind) for c, kind in zip(columns, kinds)], ["task", "kind", "present", "numbers", "sender", "live"])

    return blocks.links.groupBy("task").cogroup(mail.groupBy("task")).applyInArrow(run, _MAIL)


def run_steps(blocks: Blocks, mail: DataFrame, first: Step, later: Step, at: int = 0, every: int = 10) -> Iterator[tuple[int, DataFrame, Step]]:
    """Yield step by step, from step ``at`` on, what arrives and the rule that turns it into ranks.

    It is saved every ``every`` steps, so lineage stays short and a lost executor costs at most that many steps.
    """
    k, step = at, first
    while True:
        step = step if step.left is None else replace(step, left=k)
        yield k, mail, step
        k, mail, step = k + 1, send(blocks, mail, step), later
        if (k - at) % every == 0:
            mail = stored(mail, "sent-ranks")


def read(blocks: Blocks, mail: DataFrame, step: Step) -> DataFrame:
    """``id``, ``rank`` of the live pages; with ``step.left``, ``id`` and ``left_at`` of those that have left."""
    span, block_of = blocks.span, {name: k for k, names in enumerate(blocks.tasks) for name in names}

    def run(key: tuple[pa.Scalar, ...], links: pa.Table, mail: pa.Table) -> pa.Table:
        task = _Task(links, mail, span, step)
        first_id = block_of[key[0].as_py()] * span + 1
        values, chosen = task.ranks, task.live[task.once]
        if step.left is not None:
            values = dict(task.states(step))[LEFT]
            chosen = values[task.once] > 0
        rows = task.once[chosen]
        return pa.table([task.pages[rows].astype(np.int64) + first_id, values[rows]], ["id", "value"])

    kind, name = ("double", "rank") if step.left is None else ("int", "left_at")
    found = blocks.links.groupBy("task").cogroup(mail.groupBy("task")).applyInArrow(run, f"id bigint, value {kind}")
    return found.withColumnRenamed("value", name)


def figures(blocks: Blocks, mail: DataFrame, step: Step) -> DataFrame:
    """``step`` and STEP_FIGURES of every step so far, from a run that kept them."""
    span = blocks.span

    def run(links: pa.Table, mail: pa.Table) -> pa.Table:
        found = dict(_Task(links, mail, span, step).states(step))[FIGURES].reshape(-1, len(STEP_FIGURES))
        return pa.table([np.arange(len(found), dtype=np.int32), *found.T], ["step", *STEP_FIGURES])

    schema = ", ".join(["step int", *(f"{name} double" for name in STEP_FIGURES)])
    parts = blocks.links.groupBy("task").cogroup(mail.groupBy("task")).applyInArrow(run, schema)
    merged = [(F.max if name in ("max_change", "relative_change") else F.sum)(name).alias(name) for name in STEP_FIGURES]
    return parts.groupBy("step").agg(*merged)


def no_mail(blocks: Blocks) -> DataFrame:
    columns = (f"cast(null as {kind}) as {name}" for name, kind in (column.split() for column in _MAIL.split(", ")))
    return blocks.links.sparkSession.range(0).selectExpr(*columns)


def as_mail(blocks: Blocks, state: DataFrame) -> DataFrame:
    """A saved state (``id``, ``rank``) as rows for a first step."""
    span = blocks.span

    def run(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        at = (rows["id"].to_numpy() - 1) % span
        here = np.zeros(span, bool)
        here[at] = True
        ranks = np.bincount(at, rows["rank"].to_numpy(), span)[here]
        row = {"task": key[0].as_py(), "kind": RECEIVED, "present": _bits(here), "numbers": _by_byte(ranks), "sender": None, "live": None}
        return pa.Table.from_pylist([row], pa.schema(zip(row, (pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int32(), pa.binary()))))

    return state.select(blocks.task_of("id").alias("task"), "id", "rank").groupBy("task").applyInArrow(run, _MAIL)
