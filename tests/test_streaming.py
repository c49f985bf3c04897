"""Streaming ingestion: batch-independent results and restarts without loss or repeats."""

from __future__ import annotations

from pathlib import Path

from linkrank.operators.links import adjacency_read, link_line_validation
from linkrank.operators.pages import titles_with_ids
from linkrank.streaming.adjacency import read_link_stream, start_adjacency_ingest
from linkrank.streaming.titles import read_titles_stream, start_titles_ingest
from tests.graphs import LINES_SCHEMA

LINKS = ["1: 2 3", "2: 1", "bad", "3: 1 1 +04", "4:", "5: 6 7 :0", "1: 2 3", "x: 1", "6: 5"]


def _drop_file(spark, folder: Path, name: str, rows):
    spark.createDataFrame(rows, LINES_SCHEMA).coalesce(1).write.parquet(str(folder / name))


def _rows(df, cols):
    return sorted(tuple(r[c] if not isinstance(r[c], list) else tuple(r[c]) for c in cols) for r in df.collect())


def test_adjacency_stream_survives_a_restart(spark, tmp_out: Path):
    source = tmp_out / "incoming"
    source.mkdir()
    rows = [("links-0.txt", i + 1, v) for i, v in enumerate(LINKS)]
    _drop_file(spark, source, "a", rows[:4])
    _drop_file(spark, source, "b", rows[4:6])
    table, quarantine, ckpt = (str(tmp_out / x) for x in ("adj", "bad", "ckpt"))

    def run():
        for q in start_adjacency_ingest(
            read_link_stream(spark, str(source) + "/*", files_per_batch=1), table, quarantine, ckpt
        ):
            q.awaitTermination()

    run()
    _drop_file(spark, source, "c", rows[6:])
    run()
    run()
    everything = spark.createDataFrame(rows, LINES_SCHEMA)
    cols = ["file", "line_no", "src", "targets"]
    assert _rows(spark.read.parquet(table), cols) == _rows(adjacency_read(everything), cols)
    qcols = ["file", "line_no", "value", "reason"]
    assert _rows(spark.read.parquet(quarantine), qcols) == _rows(link_line_validation(everything), qcols)


def test_titles_stream_numbers_files_in_arrival_order(spark, tmp_out: Path):
    source = tmp_out / "incoming"
    source.mkdir()
    first = [("titles-0.txt", i + 1, f"A{i}") for i in range(5)]
    second = [("titles-1.txt", i + 1, f"B{i}") for i in range(3)] + [("titles-2.txt", 1, "")]
    table, ckpt = str(tmp_out / "titles"), str(tmp_out / "ckpt")
    _drop_file(spark, source, "f0", first)
    start_titles_ingest(read_titles_stream(spark, str(source) + "/*"), table, ckpt).awaitTermination()
    _drop_file(spark, source, "f1", second)
    start_titles_ingest(read_titles_stream(spark, str(source) + "/*"), table, ckpt).awaitTermination()
    start_titles_ingest(read_titles_stream(spark, str(source) + "/*"), table, ckpt).awaitTermination()
    got = sorted((r["id"], r["title"]) for r in spark.read.parquet(table).collect())
    expected = titles_with_ids(spark.createDataFrame(first + second, LINES_SCHEMA))
    assert got == sorted((r["id"], r["title"]) for r in expected.collect())
