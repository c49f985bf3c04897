"""Allow and block rules for urls, joined to pages by one sweep over both in sorted order.

Hosts are written with their labels reversed, so all subdomains of a rule's host follow it directly:
a rule holds for an interval of keys, and intervals are nested or apart. Pages and rules are dealt into
ranges of keys; a rule goes to every range that its interval touches, and a host with very many pages
is spread over several ranges. Each task then walks its rows in order and keeps a stack of the rules
that are open.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.exact_duplicates import lower_ascii
from linkrank.session import shuffle_partitions

#: Ends each label in a key. Labels rarely hold it; hosts are compared in full, so then nothing false is matched.
END = "\x01"
#: Keys sampled for each range to find the bounds between ranges.
SAMPLED = 50


def host_and_path(url: Column) -> tuple[Column, Column]:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased; then what comes before ``?`` or ``#``.

    Both are empty for a null url and one without ``://``.
    """
    rest = F.coalesce(F.get(F.split(url, "://", 2), F.lit(1)), F.lit(""))
    return lower_ascii(F.regexp_extract(rest, r"^[^/?#]*", 0)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, re.escape("."))), END), F.lit(END))


class Open:
    """The rules whose hosts enclose the current key, outermost first."""

    def __init__(self):
        self.stack: list[tuple[str, dict[str, tuple[str, str]]]] = []

    def move(self, key: str) -> None:
        while self.stack and not key.startswith(self.stack[-1][0]):
            self.stack.pop()

    def add(self, key: str, host: str, path: str, verdict: str) -> None:
        if not self.stack or self.stack[-1][0] != key:
            self.stack.append((key, {}))
        rules = self.stack[-1][1]
        if path not in rules or verdict == "block":  # of two equal rules, block wins
            rules[path] = host, verdict

    def best(self, host: str, path: str) -> tuple[str | None, str | None]:
        """The longest rule, host and path together, that fits; of two as long, the one with the longer host."""
        found, length = (None, None), (-1, -1)
        for _, rules in self.stack:
            for n in {len(p) for p in rules}:
                if len(path) >= n and (rule := rules.get(path[:n])):
                    of, verdict = rule
                    if (host == of or host.endswith("." + of)) and (len(of) + n, len(of)) > length:
                        found, length = (of + path[:n], verdict), (len(of) + n, len(of))
        return found


def judged(pages: DataFrame, rules: DataFrame, *, default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """The rule and verdict for each page's url.

    ``rules`` has host, path and verdict (allow or block). A rule fits its host and all subdomains if the
    url's path starts with the rule's. Returns one row per page: the id, host, path, rule (host and path, or
    null) and verdict, which is ``default`` where no rule fits. Urls without a host fit no rule.
    Only the id and the url are read.
    """
    ranges = shuffle_partitions(pages.sparkSession)
    host, path = host_and_path(F.col(url_col))
    pages = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path")).withColumn("key", key(F.col("host")))
    draw = F.xxhash64("id", "path")
    sample = sorted(r[0] for r in pages.select("key", draw.alias("draw")).orderBy("draw").limit(SAMPLED * ranges).select("key").collect())
    bounds = sample[SAMPLED::SAMPLED]

    @F.pandas_udf("int")
    def range_of(keys: pd.Series, draws: pd.Series) -> pd.Series:
        def one(k, d):
            low, high = bisect_left(bounds, k), bisect_right(bounds, k)
            return low + d % (high - low + 1)

        return pd.Series([one(k, d) for k, d in zip(keys, draws)], dtype="int32")

    @F.pandas_udf("array<int>")
    def ranges_of(keys: pd.Series) -> pd.Series:
        return keys.map(lambda k: list(range(bisect_left(bounds, k), bisect_right(bounds, k[:-1] + chr(ord(END) + 1)) + 1)))

    rules = rules.select("host", "path", "verdict").withColumn("key", key(F.col("host")))
    rules = rules.withColumn("range", F.explode(ranges_of("key"))).withColumn("page", F.lit(False))
    rows = pages.withColumn("range", range_of("key", draw)).withColumn("page", F.lit(True)).unionByName(rules, allowMissingColumns=True)
    rows = rows.repartition(ranges, "range").sortWithinPartitions("range", "key", "page")
    kind = pages.schema["id"].dataType.simpleString()

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, open_ = None, Open()
        for batch in batches:
            picked, names, verdicts = [], [], []
            columns = (batch.column(c).to_pylist() for c in ("range", "key", "page", "host", "path", "verdict"))
            for n, (range_, key_, page, host, path, verdict) in enumerate(zip(*columns)):
                if range_ != at:
                    at, open_ = range_, Open()
                open_.move(key_)
                if page:
                    name, found = open_.best(host, path)
                    picked.append(n)
                    names.append(name)
                    verdicts.append(found or default)
                else:
                    open_.add(key_, host, path, verdict)
            kept = batch.select(["id", "host", "path"]).take(pa.array(picked, pa.int64()))
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(names, pa.string()), pa.array(verdicts, pa.string())], ["id", "host", "path", "rule", "verdict"])

    found = rows.mapInArrow(sweep, f"id {kind}, host string, path string, rule string, verdict string")
    return found.withColumnRenamed("id", id_col)
