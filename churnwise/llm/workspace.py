"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """``spark.checkpoint.dir``, or the folder set on the context, or a new local one (tests)."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder is None:
        folder = tempfile.mkdtemp(prefix="churnwise-shared-")
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet and read it back.

    Cuts the lineage: a lost executor costs at most a re-read, and a result used
    several times is computed once.
    """
    path = f"{shared_folder(df.sparkSession).rstrip('/')}/llm-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/documents.parquet")
