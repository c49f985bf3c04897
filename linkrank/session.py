"""Session helpers: partition counts, the shared checkpoint folder, scratch folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shuffle_partitions(spark: SparkSession) -> int:
    """Number of partitions used for keyed layouts (edges, state, rankings)."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def in_partitions(df: DataFrame, setting: str = "spark.linkrank.inputPartitions") -> DataFrame:
    """Deal a batch input out to as many partitions as the session's ``setting`` says; by default leave it as read.

    Useful for a table stored as few large row groups, which few tasks would otherwise parse.
    """
    partitions = df.sparkSession.conf.get(setting, None)
    return df.repartition(int(partitions)) if partitions else df


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's reliable checkpoint folder.

    The folder comes from the SparkContext or, failing that, from the
    ``spark.checkpoint.dir`` setting. Iterative jobs cut their lineage there,
    so on a cluster it must be shared storage that survives executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        raise RuntimeError(
            "linkrank needs a reliable checkpoint folder: set spark.checkpoint.dir "
            "to shared storage before starting the session"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder below the checkpoint folder, for outputs a job reads back."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/linkrank-{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the checkpoint folder and read it back.

    Like a checkpoint this cuts the lineage, but Spark then also knows the true size of the table. The size of
    a checkpoint is estimated from its plan. In a loop of joins the estimates multiply, until numbers with
    millions of digits hold up the planner.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
