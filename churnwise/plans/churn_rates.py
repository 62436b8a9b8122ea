"""Churn shares per plan and per segment, for retention dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import DEFAULT_AS_OF
from churnwise.plans import profiles, segments
from churnwise.sources.tables import DomainTables


def churn_rate_by_plan(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Share of subscriptions with an end date (future dates included) per plan."""
    per_plan = subscriptions.groupBy("plan_id").agg(
        F.count(F.lit(1)).alias("subscriptions"),
        F.count_if(F.col("end_date").isNotNull()).alias("ended"),
    )
    names = plans.groupBy("plan_id").agg(F.min("plan_name").alias("plan_name"))
    return per_plan.join(names, "plan_id", "left").select(
        "plan_id",
        "plan_name",
        "subscriptions",
        "ended",
        (F.col("ended") / F.col("subscriptions")).cast("double").alias("churn_rate"),
    )


def customer_labels(features: DataFrame) -> DataFrame:
    """One label per customer: the largest non-null churn status of its rows."""
    return (
        features.where(F.col("churn_status").isNotNull())
        .groupBy("customer_id")
        .agg(F.max("churn_status").alias("label"))
    )


def churn_rate_by_segment(labels: DataFrame, metrics: DataFrame) -> DataFrame:
    joined = labels.join(metrics.select("customer_id", "customer_segment"), "customer_id")
    return joined.groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("label") == 1).alias("churned"),
        (F.count_if(F.col("label") == 1) / F.count(F.lit(1))).cast("double").alias("churn_rate"),
    )


def run_churn_rate_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    t = DomainTables(spark, source_dir)
    return churn_rate_by_plan(t.subscriptions, t.plans)


def run_churn_rate_by_segment(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF):
    t = DomainTables(spark, source_dir)
    features = profiles.customer_features(*profiles.feature_inputs(spark, source_dir), as_of=as_of)
    metrics = segments.customer_metrics(
        t.customers, t.transactions, t.product_usage, t.support_tickets, as_of
    )
    return churn_rate_by_segment(customer_labels(features), metrics)
