"""Physical layout of the large tables for access by customer, date and status.

Transactions and usage are written partitioned by calendar month of their date
(so a date filter prunes whole folders), bucketed by ``customer_id`` (so later
joins and aggregations by customer read co-located buckets without a shuffle)
and sorted by date inside each file. A month of one bucket that holds many rows, as
that of a dominant customer does, is spread over several files. Subscriptions are partitioned by
their exact status text. Every input row is written once.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.sources.storage import dataset_tag, output_path
from churnwise.sources.tables import DomainTables

DEFAULT_BUCKETS = 8
ROWS_PER_FILE = 2_000_000


def _write_bucketed(
    df: DataFrame,
    spark: SparkSession,
    database: str,
    name: str,
    path: str,
    partition_col: str,
    buckets: int,
    sort_col: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
    # Rows per month and bucket decide how many files each is dealt to; the table of
    # them has one row per month and bucket.
    dealt = df.withColumn("_bucket", F.pmod(F.hash("customer_id"), F.lit(buckets)))
    cells = dealt.groupBy(F.col(partition_col).alias("_month"), F.col("_bucket").alias("_cell")).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    writers = max(buckets, math.ceil(df.count() / rows_per_file))
    here = F.col(partition_col).eqNullSafe(F.col("_month")) & (F.col("_bucket") == F.col("_cell"))
    piece = F.pmod(F.xxhash64(*df.columns), F.ceil(F.col("_rows") / rows_per_file))
    (
        dealt.join(F.broadcast(cells), here)
        .repartition(writers, partition_col, "_bucket", piece)
        .select(*df.columns)
        .write.mode("overwrite")
        .partitionBy(partition_col)
        .bucketBy(buckets, "customer_id")
        .sortBy(sort_col)
        .option("path", path)
        .saveAsTable(f"`{database}`.`{name}`")
    )


def _partition_counts(spark: SparkSession, table: str, fq_name: str, partition_col: str):
    return (
        spark.table(fq_name)
        .groupBy(F.col(partition_col).cast("string").alias("partition_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table).alias("table_name"), "partition_value", "rows")
    )


def write_layout(
    spark: SparkSession,
    tables: DomainTables,
    target_dir: str,
    database: str = "churnwise_layout",
    buckets: int = DEFAULT_BUCKETS,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Rewrite transactions, usage and subscriptions; return rows per partition."""
    tx = tables.transactions.withColumn(
        "transaction_month", F.date_format("transaction_date", "yyyy-MM")
    )
    usage = tables.product_usage.withColumn("usage_month", F.date_format("usage_date", "yyyy-MM"))
    _write_bucketed(
        tx, spark, database, "billing_transactions", f"{target_dir}/billing_transactions",
        "transaction_month", buckets, "transaction_date", rows_per_file,
    )
    _write_bucketed(
        usage, spark, database, "product_usage", f"{target_dir}/product_usage",
        "usage_month", buckets, "usage_date", rows_per_file,
    )
    spark.sql(f"DROP TABLE IF EXISTS `{database}`.`subscriptions`")
    (
        tables.subscriptions.write.mode("overwrite")
        .partitionBy("status")
        .option("path", f"{target_dir}/subscriptions")
        .saveAsTable(f"`{database}`.`subscriptions`")
    )
    return reduce(
        DataFrame.unionByName,
        [
            _partition_counts(spark, "billing_transactions", f"`{database}`.`billing_transactions`", "transaction_month"),
            _partition_counts(spark, "product_usage", f"`{database}`.`product_usage`", "usage_month"),
            _partition_counts(spark, "subscriptions", f"`{database}`.`subscriptions`", "status"),
        ],
    )


def run_table_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    target = output_path(spark, "layout", dataset_tag(source_dir))
    return write_layout(spark, DomainTables(spark, source_dir), target)
