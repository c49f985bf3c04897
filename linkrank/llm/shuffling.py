"""A full shuffle of a table too large for memory, in two passes, dealt into equal shards."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A bucket holds about this much text, so that a task can shuffle it in memory.
BUCKET_BYTES = 24 << 20


def shuffled(docs: DataFrame, shards: int, *, seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` in a random order that depends on the seed and the rows alone, cut into ``shards`` shards.

    Adds shard (from 0) and slot (place in the shard, from 0 without gaps); the numbers of rows in
    any two shards differ by one at most. The first pass deals rows into memory-sized buckets by a
    seeded hash of the id and text, the second puts each bucket in order and applies a seeded
    Fisher-Yates shuffle. The buckets one after the other are the new order. Rows equal in id and text
    are exchangeable. Null ids and texts are values like any other. ``docs`` must not have columns
    named shard and slot already.
    """
    taken = {c.lower() for c in docs.columns}
    if taken & {"shard", "slot"}:
        raise ValueError("the table already has a column named shard or slot")
    bytes_, = docs.agg(F.sum(F.coalesce(F.octet_length(text_col), F.lit(0)) + 1)).first()
    buckets = max(1, -(-(bytes_ or 0) // BUCKET_BYTES))
    draw = F.xxhash64(F.lit(seed), id_col, text_col)
    bucket = F.pmod(draw, F.lit(buckets))
    counts = docs.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("n"))
    # One row for each bucket; there are few of them, as each stands for BUCKET_BYTES.
    upto, everything = Window.orderBy("bucket"), Window.partitionBy()
    counts = counts.select("bucket", (F.sum("n").over(upto) - F.col("n")).alias("before"), F.sum("n").over(everything).alias("total"))
    dealt = docs.select(F.struct("*").alias("row"), draw.alias("draw"), bucket.alias("bucket")).join(F.broadcast(counts), "bucket")

    def shuffle(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        order = np.argsort(table["draw"].to_numpy(), kind="stable")
        order = order[np.random.Generator(np.random.PCG64([seed, table["bucket"][0].as_py()])).permutation(len(order))]
        places = pa.array(np.arange(len(order)) + table["before"][0].as_py())
        return pa.table({"row": table["row"].take(pa.array(order)), "place": places, "total": table["total"]})

    schema = T.StructType([T.StructField("row", docs.schema), T.StructField("place", T.LongType()), T.StructField("total", T.LongType())])
    shard = F.expr(f"((place + 1) * {shards} - 1) div total")
    out = dealt.groupBy("bucket").applyInArrow(shuffle, schema).withColumn("shard", shard.cast("int"))
    return out.select("row.*", "shard", F.expr(f"place - shard * total div {shards}").alias("slot"))


def write_shards(rows: DataFrame, path: str) -> None:
    """Write shuffled rows as Parquet, one folder for each shard; each file holds a run of slots in order."""
    rows.write.partitionBy("shard").parquet(path)
