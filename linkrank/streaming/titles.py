"""Streaming ingestion of title lines, assigning page ids as files arrive.

Ids continue from the lines ingested before: the files of a micro-batch are
numbered in byte-wise name order after all earlier batches. When files
arrive in name order (as the parts of a dump do), the ids equal those of a
batch numbering of all titles. Each micro-batch writes its rows and its line
count under its batch id with dynamic partition overwrite, so a batch
replayed after a restart replaces its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkrank.operators.positions import line_positions
from linkrank.session import scratch_path

TITLE_LINE_SCHEMA = "file string, line_no bigint, value string"


def _lines_before(spark: SparkSession, summary_path: str, batch_id: int) -> int:
    try:
        summary = spark.read.parquet(summary_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0  # no batch before this one
    total = summary.filter(F.col("batch_id") < batch_id).agg(F.sum("lines")).first()[0]
    return int(total or 0)


def numbering_batch(table_path: str, summary_path: str):
    """The foreachBatch function that numbers and writes one micro-batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        offset = _lines_before(spark, summary_path, batch_id)
        rows = line_positions(batch, name="_pos").select(
            "file",
            "line_no",
            (F.col("_pos") + F.lit(offset)).cast("bigint").alias("id"),
            F.col("value").alias("title"),
            F.lit(batch_id).cast("bigint").alias("batch_id"),
        ).persist()
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(table_path)
        )
        (
            rows.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("lines"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(summary_path)
        )
        rows.unpersist()

    return write


def start_titles_ingest(
    lines: DataFrame, table_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Start numbering a streaming DataFrame of ``file``, ``line_no``, ``value``."""
    summary_path = f"{table_path.rstrip('/')}_batches"
    writer = (
        lines.writeStream.foreachBatch(numbering_batch(table_path, summary_path))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_titles_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(TITLE_LINE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def ingest_title_table(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    """Stream the ``title_lines`` table of ``folder``; return ``file``, ``line_no``, ``id``, ``title``.

    Table and progress are kept below ``base``, where a later call goes on; by default in a new folder.
    """
    base = base or scratch_path(spark, "title-stream")
    query = start_titles_ingest(
        read_titles_stream(spark, f"{folder.rstrip('/')}/title_lines*.parquet"),
        f"{base}/titles",
        f"{base}/checkpoint",
    )
    query.awaitTermination()
    return spark.read.parquet(f"{base}/titles").select("file", "line_no", "id", "title")
