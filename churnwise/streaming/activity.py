"""Running per-customer activity from a stream of arriving transactions.

Re-delivered copies are dropped by ``transaction_id`` with streaming state that
remembers every id seen (a copy may arrive months later, so no watermark may
expire it); the state lives in RocksDB so it can exceed memory. The per-customer
count, revenue and latest date are aggregated in update mode, and each
micro-batch's updated rows are appended to a changelog. The current table is
the newest changelog row of each customer. Progress and state are
checkpointed: a restarted query resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.sources.schema import TABLES
from churnwise.streaming.sinks import read_batches, write_batch

ACTIVITY_SCHEMA = (
    "customer_id bigint, transaction_count bigint, total_revenue decimal(20,2), "
    "last_transaction_date timestamp_ntz"
)
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Each micro-batch saves its changes, not whole state files.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
PARTITIONS = "spark.sql.shuffle.partitions"


def state_settings(spark: SparkSession) -> dict[str, str]:
    """Settings of a new query. Every micro-batch opens and saves each partition's state, however
    few rows it holds, so there are no more partitions than the cluster runs at once."""
    partitions = min(int(spark.conf.get(PARTITIONS)), max(2, spark.sparkContext.defaultParallelism))
    return STATE_STORE | {PARTITIONS: str(partitions)}


def running_activity(transactions: DataFrame) -> DataFrame:
    """The streaming aggregate: distinct transactions summed per customer."""
    return (
        transactions.select("transaction_id", "customer_id", "amount", "transaction_date")
        .dropDuplicates(["transaction_id"])
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("transaction_count"),
            F.sum("amount").cast("decimal(20,2)").alias("total_revenue"),
            F.max("transaction_date").alias("last_transaction_date"),
        )
    )


def start_activity_stream(
    spark: SparkSession,
    arrivals_dir: str,
    changelog_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int = 1,
    available_now: bool = True,
):
    """Start (or resume) the query over Parquet files landing in ``arrivals_dir``."""
    stream = (
        spark.readStream.schema(TABLES["billing_transactions"].schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(arrivals_dir)
    )
    writer = (
        running_activity(stream)
        .writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch(df, changelog_dir, batch_id))
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    # A query keeps the settings under which it started; the session gets its own back.
    settings = state_settings(spark)
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        return writer.start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def current_activity(spark: SparkSession, changelog_dir: str) -> DataFrame:
    """The newest changelog row of every customer."""
    log = read_batches(spark, changelog_dir, ACTIVITY_SCHEMA)
    latest = log.groupBy("customer_id").agg(
        F.max_by(F.struct("transaction_count", "total_revenue", "last_transaction_date"), "batch_id").alias("r")
    )
    return latest.select("customer_id", "r.transaction_count", "r.total_revenue", "r.last_transaction_date")
