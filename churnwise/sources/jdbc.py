"""Land a table from a relational database with parallel key-range reads.

Spark splits ``[lower, upper)`` of a numeric key into ``ranges`` strides and
reads each with its own connection; the first stride also takes keys below
``lower`` and nulls, the last keys at or above ``upper``, so every row arrives
exactly once whatever the bounds. The rows are cast to the declared schema and
written unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.sources.schema import TABLES
from churnwise.sources.tables import conform


def read_by_key_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    key: str,
    lower: int,
    upper: int,
    ranges: int,
    properties: dict[str, str] | None = None,
    declared_as: str | None = None,
) -> DataFrame:
    """Read ``table`` in ``ranges`` parallel key ranges, typed as ``declared_as``."""
    df = spark.read.jdbc(
        url,
        table,
        column=key,
        lowerBound=lower,
        upperBound=max(upper, lower + 1),
        numPartitions=max(1, ranges),
        properties=properties or {},
    )
    df = df.toDF(*[c.lower() for c in df.columns])
    return conform(df, TABLES[declared_as or table])


def land_table(df: DataFrame, path: str) -> DataFrame:
    """Write the landed rows as Parquet at ``path`` and return the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
