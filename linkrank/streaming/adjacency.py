"""Streaming ingestion of link lines with a quarantine for malformed lines.

Each line is parsed on its own, so results do not depend on how lines are
batched or ordered. Valid lines go to the adjacency table, malformed lines
with their reason to the quarantine table. Both are Parquet file sinks, and
the file sink commits each micro-batch in its own log together with the
source offsets in the checkpoint: after a stop and restart no line is lost
and none is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkrank.operators.links import classify_link_lines
from linkrank.session import scratch_path

LINK_LINE_SCHEMA = "file string, line_no bigint, value string"


def start_adjacency_ingest(
    lines: DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the two sinks over a streaming DataFrame of ``file``, ``line_no``, ``value``."""
    classified = classify_link_lines(lines)
    valid = classified.filter(F.col("reason").isNull()).select("file", "line_no", "src", "targets")
    malformed = classified.filter(F.col("reason").isNotNull()).select(
        "file", "line_no", "value", "reason"
    )
    queries = []
    for name, frame, path in (
        ("adjacency", valid, table_path),
        ("quarantine", malformed, quarantine_path),
    ):
        writer = (
            frame.writeStream.format("parquet")
            .option("path", path)
            .option("checkpointLocation", f"{checkpoint_path.rstrip('/')}/{name}")
            .outputMode("append")
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start())
    return queries[0], queries[1]


def read_link_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Link-line Parquet files under ``path`` as a stream."""
    reader = spark.readStream.schema(LINK_LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def ingest_link_table(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Stream the ``link_lines`` table of ``folder`` through ingestion; return the adjacency table.

    Tables and progress are kept below ``base``, where a later call goes on; by default in a new folder.
    """
    base = base or scratch_path(spark, "link-stream")
    source = read_link_stream(spark, f"{folder.rstrip('/')}/link_lines*.parquet")
    for query in start_adjacency_ingest(
        source, f"{base}/adjacency", f"{base}/quarantine", f"{base}/checkpoints"
    ):
        query.awaitTermination()
    return spark.read.parquet(f"{base}/adjacency")
