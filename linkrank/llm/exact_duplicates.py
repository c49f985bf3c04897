"""Documents whose whole texts are equal, found with DataFrame operations only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.storage import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is.

    ``lower`` would change other letters too, so only texts without any use it; it is much faster.
    """
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text.cast("binary"), 256))


def exact_duplicates(
    docs: DataFrame,
    *,
    keep: str = "smallest",
    normalize: Callable[[Column], Column] = lower_ascii,
    digest: Callable[[Column], Column] = sha256,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group documents with equal normalized texts; the one with the smallest or ``largest`` id stays.

    Returns one row per row of ``docs``: the id, keep_id, group_size (rows), kept and digest (of the
    normalized text). Only the id and the text are read, so other columns may have any names.
    A null text counts as empty, and all empty texts are equal. Rows that repeat an id with the same
    text count one by one in group_size and stay or go together. A row without an id is kept only
    if no row of its group has one.

    Groups are formed by the first 128 bits of the digest. The texts of groups with several rows are
    then compared byte by byte; should two texts share a digest, its rows are grouped by text instead.
    Counts and smallest ids are summed up before each shuffle, so a group may hold any share of the rows.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    keyed = saved(docs.select("id", digest(normalize(F.col("text"))).alias("digest")).withColumn("key", F.substring("digest", 1, 16)))
    groups = keyed.groupBy("key").agg(best("id").alias("keep_id"), F.count("*").alias("group_size"))

    repeated = keyed.join(groups.where("group_size > 1").select("key"), "key").select("id", "key").distinct()
    members = (
        docs.alias("d")
        .join(repeated.alias("r"), F.col("d.id").eqNullSafe(F.col("r.id")))
        .select("d.id", "key", normalize(F.col("text")).alias("text"))
        .where(F.substring(digest(F.col("text")), 1, 16) == F.col("key"))
    )
    clashes = saved(members.groupBy("key").agg(F.min("text").alias("one"), F.max("text").alias("other")).where("one != other").select("key"))
    if clashes.isEmpty():
        rows = keyed.join(groups, "key")
    else:
        clashing = members.join(clashes, "key")
        by_text = clashing.groupBy("key", "text").agg(best("id").alias("keep_id"), F.count("*").alias("group_size"))
        apart = clashing.join(by_text, ["key", "text"]).select("id", digest(F.col("text")).alias("digest"), "keep_id", "group_size")
        rows = keyed.join(clashes, "key", "left_anti").join(groups, "key").select(apart.columns).unionByName(apart)
    return rows.select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "digest",
    )
