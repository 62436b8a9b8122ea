"""Where jobs write their tables, models and streaming checkpoints.

Written output goes under a shared folder the cluster names: the session
setting ``spark.churnwise.output.dir`` if present, else ``spark.checkpoint.dir``.
Nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.churnwise.output.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            root = root.rstrip("/") + "/churnwise"
    if not root:
        raise RuntimeError(
            "No shared output folder: set spark.checkpoint.dir or spark.churnwise.output.dir"
        )
    return root.rstrip("/")


def dataset_tag(source_dir: str, *parts: object) -> str:
    """A short stable name for a source folder and parameters."""
    text = "|".join([source_dir.rstrip("/"), *map(str, parts)])
    return hashlib.sha1(text.encode()).hexdigest()[:12]


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def run_path(spark: SparkSession, kind: str, tag: str) -> str:
    """A fresh folder for one run's output, never shared with another run."""
    return output_path(spark, kind, tag, uuid.uuid4().hex)


def read_written(spark: SparkSession, schema: str, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
