"""Load the raw domain files as typed tables.

Each file is read, conformed to its declared schema (casts, defaults only for
absent columns) and written, replacing the previous version, as a Parquet table
registered in the session catalog with its description. Nothing is filtered,
repaired or de-duplicated: every input row is written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.sources.schema import TABLES
from churnwise.sources.storage import dataset_tag, output_path
from churnwise.sources.tables import DEFAULT_LOAD_TIME, conform, read_raw, table_path


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_table(
    spark: SparkSession, database: str, name: str, path: str, description: str | None
) -> None:
    """Register ``path`` as table ``database.name`` with its description."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
    comment = f" COMMENT {_quote(description)}" if description else ""
    spark.sql(
        f"CREATE TABLE `{database}`.`{name}` USING parquet LOCATION {_quote(path)}{comment}"
    )


def load_domain_tables(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    database: str = "churnwise",
    load_time: str = DEFAULT_LOAD_TIME,
) -> DataFrame:
    """Write the nine tables under ``target_dir``; return rows read and written."""
    counts = []
    for name, spec in TABLES.items():
        raw = read_raw(spark, source_dir, name)
        path = table_path(target_dir, name)
        conform(raw, spec, load_time).write.mode("overwrite").parquet(path)
        register_table(spark, database, name, path, spec.description)
        counts.append((name, raw.count(), spark.read.parquet(path).count()))
    return spark.createDataFrame(
        counts, "table_name string, rows_read bigint, rows_written bigint"
    )


def run_load_domain_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    target = output_path(spark, "tables", dataset_tag(source_dir))
    return load_domain_tables(spark, source_dir, target)
