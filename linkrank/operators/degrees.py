"""Links received per page, counted in packed arrays.

A row per link would have to be held and shuffled for most links, as two of them seldom join the same two pages.
Instead the lines of a page are brought together, and each task counts some million links at a time and sends
each range of pages one row with the counts of those that are linked to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import shuffle_partitions

#: Counts are added up by ranges of so many pages.
SPAN = 1 << 20
#: A task counts so many links at once, and at least all links of one page.
LINKS_AT_ONCE = 1 << 22
#: A task sorts the lines of about so many pages, however many there are in all.
PAGES_OF_TASK = 1 << 18


def _starts(values: np.ndarray) -> np.ndarray:
    """Where a new value begins in sorted ``values``."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))[: len(values)])


def _counted(src: np.ndarray, dst: np.ndarray, span: int) -> Iterator[pa.RecordBatch]:
    """Rows for each range of pages, from links sorted by ``src`` that hold all links of their sources."""
    order = np.lexsort((dst, src))
    src, dst = src[order], dst[order]
    pairs = np.flatnonzero(np.concatenate(([True], (src[1:] != src[:-1]) | (dst[1:] != dst[:-1])))[: len(dst)])
    repeats, dst = np.diff(pairs, append=len(dst)), dst[pairs]
    order = np.argsort(dst, kind="stable")
    repeats, dst = repeats[order], dst[order]
    pages = _starts(dst)
    links, sources, dst = np.add.reduceat(repeats, pages), np.diff(pages, append=len(dst)), dst[pages]
    ranges = dst // span
    cuts = [*_starts(ranges), len(dst)]
    for start, end in zip(cuts, cuts[1:]):
        packed = (x[start:end].astype(np.uint32).tobytes() for x in (dst % span, links, sources))
        yield pa.RecordBatch.from_arrays([pa.array([ranges[start]], pa.int64()), *(pa.array([x], pa.binary()) for x in packed)], ["range", "pages", "links", "sources"])


def in_degree(graph: DataFrame, n: int, span: int = SPAN, at_once: int = LINKS_AT_ONCE) -> DataFrame:
    """Links received per page from graph lines: ``id``, ``in_links``, ``in_sources`` (distinct sources)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = [], 0
        for batch in batches:
            ids, targets = batch.column("id").to_numpy(), batch.column("targets")
            src, dst = np.repeat(ids, np.diff(targets.offsets.to_numpy())), targets.flatten().to_numpy(zero_copy_only=False)
            known = (dst >= 1) & (dst <= n)
            held.append((src[known], dst[known] - 1))
            waiting += len(held[-1][0])
            if waiting >= at_once:
                src, dst = (np.concatenate(x) for x in zip(*held))
                # More lines of the last page may follow.
                whole = np.searchsorted(src, src[-1])
                if whole:
                    yield from _counted(src[:whole], dst[:whole], span)
                held, waiting = [(src[whole:], dst[whole:])], 0
        if sum(len(src) for src, _ in held):
            yield from _counted(*(np.concatenate(x) for x in zip(*held)), span)

    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, sources = np.zeros(span, np.int64), np.zeros(span, np.int64)
        for batch in batches:
            for packed in zip(*(batch.column(name) for name in ("pages", "links", "sources"))):
                pages, more_links, more_sources = (np.frombuffer(x.as_buffer(), np.uint32) for x in packed)
                links[pages] += more_links
                sources[pages] += more_sources
        pages = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays([pa.array(pages + key[0].as_py() * span + 1), pa.array(links[pages]), pa.array(sources[pages])], ["id", "in_links", "in_sources"])

    tasks = max(shuffle_partitions(graph.sparkSession), -(-n // PAGES_OF_TASK))
    lines = graph.select("id", "targets").repartition(tasks, "id").sortWithinPartitions("id")
    counts = lines.mapInArrow(count, "range bigint, pages binary, links binary, sources binary")
    return counts.repartition(tasks, "range").groupBy("range").applyInArrow(add, "id bigint, in_links bigint, in_sources bigint")
