"""Streams resume after a stop without losing or repeating work."""

import uuid

import planted
from churnwise.plans import profiles
from churnwise.sources.tables import DomainTables
from churnwise.streaming import activity


def test_activity_stream_survives_restart(spark, scratch):
    source = planted.write_source(spark, str(scratch / f"planted-{uuid.uuid4().hex[:6]}"))
    tx = DomainTables(spark, source).transactions.orderBy("created_at").collect()
    base = str(scratch / f"activity-{uuid.uuid4().hex[:6]}")
    schema = DomainTables(spark, source).transactions.schema
    spark.createDataFrame(tx[:3], schema).coalesce(1).write.mode("append").parquet(f"{base}/arrivals")
    activity.start_activity_stream(spark, f"{base}/arrivals", f"{base}/log", f"{base}/ckpt").awaitTermination()
    # Later arrivals include a re-delivered copy of an already counted transaction.
    spark.createDataFrame(tx[3:], schema).coalesce(1).write.mode("append").parquet(f"{base}/arrivals")
    activity.start_activity_stream(spark, f"{base}/arrivals", f"{base}/log", f"{base}/ckpt").awaitTermination()
    # A third run with nothing new changes nothing.
    activity.start_activity_stream(spark, f"{base}/arrivals", f"{base}/log", f"{base}/ckpt").awaitTermination()
    got = sorted(map(tuple, activity.current_activity(spark, f"{base}/log").collect()))
    batch = profiles.transaction_summary(DomainTables(spark, source).transactions).select(
        "customer_id", "transaction_count", "total_spent", "last_transaction_date"
    )
    assert got == sorted(map(tuple, batch.collect()))


def test_activity_state_has_no_more_partitions_than_run_at_once(spark, scratch):
    source = planted.write_source(spark, str(scratch / f"planted-{uuid.uuid4().hex[:6]}"))
    base, key = str(scratch / f"activity-{uuid.uuid4().hex[:6]}"), "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, "50")
    try:
        query = activity.start_activity_stream(spark, f"{source}/billing_transactions.parquet", f"{base}/log", f"{base}/ckpt")
        query.awaitTermination()
        assert spark.conf.get(key) == "50"
    finally:
        spark.conf.set(key, before)
    states = query.lastProgress["stateOperators"]
    assert states and all(s["numShufflePartitions"] <= spark.sparkContext.defaultParallelism for s in states)
