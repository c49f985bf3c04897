"""Intermediate tables, saved where every executor can read them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from linkrank.session import checkpoint_dir


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it as Parquet below the checkpoint folder and read it back.

    Later steps then start from files: a lost executor costs no recomputation,
    repeated use costs no second run, and only the columns in use are read.
    """
    path = f"{checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The table of documents: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{folder}/documents.parquet")
