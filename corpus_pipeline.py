"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns what it keeps. All but the last return the columns
of ``docs``; ``run`` saves each stage's rows before the next one starts, so a lost executor or a
stopped driver costs one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.exact_duplicates import exact_duplicates
from linkrank.llm.mixing import mixed
from linkrank.llm.near_duplicates import near_duplicates
from linkrank.llm.packing import packed
from linkrank.llm.quality import good_documents
from linkrank.llm.queries import vocabulary_path
from linkrank.llm.storage import documents, saved
from linkrank.llm.tokens import pieces


def _staying(docs: DataFrame, grouped: Callable[..., DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``grouped`` keeps, each decided by itself.

    Where ids are missing or repeated, rows get keys in the order of their ids, those without an id last.
    The keys are saved with the rows, so they stay the same however often the rows are read.
    """
    key = "doc_id"
    if not docs.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        while key in docs.columns:
            key += "_"
        ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
        docs = saved(ordered.withColumn(key, F.monotonically_increasing_id()))
    kept = grouped(docs, id_col=key).where("kept").select(key)
    rows = docs.join(kept, key, "left_semi")
    return rows if key == "doc_id" else rows.drop(key)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely good than bad by the votes of all quality rules."""
    return good_documents(docs, source_col="source")


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text; texts that differ in the case of A-Z are the same."""
    return _staying(docs, exact_duplicates)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80% of its five-word shingles."""
    return _staying(docs, near_duplicates)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the proportions of the mix; some come twice, some not at all."""
    return mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of at most 2048 tokens."""
    cut = saved(pieces(docs, vocabulary_path(), length=2048, end_id=0))
    return packed(cut, length=2048).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", drop_low_quality),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table of documents in ``folder``."""
    docs = documents(spark, folder)
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
