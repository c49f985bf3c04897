"""Distributed numbering of rows in a total order.

Spark has no scalable ``row_number()`` over a whole table: a window without
``partitionBy`` moves every row into one task. Instead the rows are range
partitioned on the order keys, each partition is numbered locally, and a
running offset per partition (one small row per partition) turns the local
numbers into global positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.session import checkpoint_dir, scratch_path, shuffle_partitions

# monotonically_increasing_id() keeps the record number within a partition in
# its lower 33 bits and the partition index above them.
_ROW_BITS = 33


def with_positions(
    df: DataFrame, order: Sequence[Column], name: str = "position"
) -> DataFrame:
    """Add a 1-based global position following ``order``.

    ``order`` should be a total order (end it with a unique key) so that the
    positions are reproducible. The range-partitioned, locally numbered rows
    are written to the checkpoint folder once, so that counting and numbering
    see the same partitions; the offsets table holds one row per partition and
    is broadcast.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    parts = shuffle_partitions(spark)
    numbered = (
        df.repartitionByRange(parts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    offsets = (
        numbered.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_rows").over(
                    Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select("_part", "_offset")
    )
    local_index = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), _ROW_BITS)
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.col("_offset") + local_index + F.lit(1))
        .drop("_part", "_mono", "_offset")
    )


def line_positions(lines: DataFrame, name: str = "position") -> DataFrame:
    """Number lines (``file``, ``line_no``, ...) by byte-wise file name, then line number.

    When each file's line numbers run 1..count, a line's position is its
    file's offset plus its line number: the only aggregate is a per-file
    count (one small row per file, combined map-side). The counts are saved, so
    Spark knows their size: few files' offsets go to every task, and no line is
    shuffled; a join with very many is split where one file holds most lines.
    Otherwise the lines are numbered in global order by :func:`with_positions`.
    """
    files = lines.groupBy("file").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("line_no").alias("_first"),
        F.max("line_no").alias("_last"),
    )
    path = scratch_path(lines.sparkSession, "file-sizes")
    files.write.parquet(path)
    files = lines.sparkSession.read.schema(files.schema).parquet(path)
    shape = files.agg(
        F.coalesce(
            F.bool_and((F.col("_first") == 1) & (F.col("_last") == F.col("_rows"))),
            F.lit(True),
        ).alias("dense"),
    ).first()
    if shape["dense"]:
        offsets = files.select(
            "file",
            F.coalesce(
                F.sum("_rows").over(
                    Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ).alias("_offset"),
        )
        return (
            lines.join(offsets, "file")
            .withColumn(name, F.col("_offset") + F.col("line_no"))
            .drop("_offset")
        )
    return with_positions(lines, [F.col("file").asc(), F.col("line_no").asc()], name=name)
