"""Typed scans of the nine domain tables.

A table is read from ``<source_dir>/<name>.parquet`` (a file or a folder of
part files) and conformed to its declared schema: declared columns in declared
order, cast to the declared types, and columns absent from the file filled with
their declared defaults. Casts to the type a column already has are removed by
the optimizer, so filters and projections still reach the Parquet scan.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.sources.schema import NOW, TABLES, ColumnSpec, TableSpec

DEFAULT_LOAD_TIME = "2027-01-01 00:00:00"


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def default_value(spec: ColumnSpec, load_time: str | _dt.datetime = DEFAULT_LOAD_TIME) -> Column:
    """The declared default of a column as a typed literal (null if none)."""
    if spec.default is NOW:
        text = load_time.isoformat(sep=" ") if isinstance(load_time, _dt.datetime) else str(load_time)
        return F.lit(text).cast(spec.dtype)
    if spec.default is None:
        return F.lit(None).cast(spec.dtype)
    return F.lit(spec.default).cast(spec.dtype)


def conform(df: DataFrame, spec: TableSpec, load_time: str = DEFAULT_LOAD_TIME) -> DataFrame:
    """Cast present columns to the declared types and add absent ones with defaults.

    A present column keeps its values, nulls included; only a column missing
    from the input takes its default.
    """
    present = set(df.columns)
    cols = []
    for c in spec.columns:
        if c.name in present:
            cols.append(F.col(c.name).cast(c.dtype).alias(c.name))
        else:
            cols.append(default_value(c, load_time).alias(c.name))
    return df.select(*cols)


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def read_table(
    spark: SparkSession, source_dir: str, name: str, load_time: str = DEFAULT_LOAD_TIME
) -> DataFrame:
    """Read one domain table under its declared schema."""
    return conform(read_raw(spark, source_dir, name), TABLES[name], load_time)


class DomainTables:
    """The domain tables of one source folder, read lazily under their schemas.

    With ``database``, a table registered there (for example the bucketed
    layout written by :mod:`churnwise.sources.layout`) is read instead of the
    file, so per-customer aggregations can use its buckets without a shuffle.
    """

    def __init__(self, spark: SparkSession, source_dir: str, database: str | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self.database = database

    def table(self, name: str) -> DataFrame:
        if self.database and self.spark.catalog.tableExists(f"{self.database}.{name}"):
            return conform(self.spark.table(f"`{self.database}`.`{name}`"), TABLES[name])
        return read_table(self.spark, self.source_dir, name)

    @property
    def plans(self) -> DataFrame:
        return self.table("plans")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def subscriptions(self) -> DataFrame:
        return self.table("subscriptions")

    @property
    def subscription_history(self) -> DataFrame:
        return self.table("subscription_history")

    @property
    def transactions(self) -> DataFrame:
        return self.table("billing_transactions")

    @property
    def transaction_items(self) -> DataFrame:
        return self.table("transaction_items")

    @property
    def support_tickets(self) -> DataFrame:
        return self.table("support_tickets")

    @property
    def product_usage(self) -> DataFrame:
        return self.table("product_usage")


def distinct_transactions(transactions: DataFrame, *columns: str) -> DataFrame:
    """Transactions with re-delivered exact copies counted once.

    Re-delivered rows repeat a transaction exactly, so keeping one row per
    transaction_id and the requested columns equals de-duplicating whole rows
    while reading only the columns a job needs.
    """
    keep = ["transaction_id", *[c for c in columns if c != "transaction_id"]]
    return transactions.select(*keep).distinct()
