"""Per-customer summaries and the churn feature table.

Four summaries are built one row per key with partial (map-side) aggregation,
so a customer with a huge share of rows costs one row per map task in the
shuffle, then left-joined to the customers that joined at least three months
before ``as_of``. A customer gets one feature row per subscription group.

Nothing is defaulted: a customer without tickets has a null ticket count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import DEFAULT_AS_OF
from churnwise.functions import as_of_timestamp, exact_mean, whole_days
from churnwise.functions.dates import as_of_date
from churnwise.sources.storage import dataset_tag, run_path
from churnwise.sources.tables import DomainTables, distinct_transactions

FEATURE_COLUMNS = [
    "customer_id",
    "age",
    "gender",
    "city",
    "state",
    "country",
    "join_date",
    "customer_tenure_days",
    "transaction_count",
    "total_spent",
    "avg_transaction_value",
    "unique_products_purchased",
    "last_transaction_date",
    "days_since_last_transaction",
    "ticket_count",
    "high_priority_tickets",
    "avg_resolution_time",
    "avg_daily_usage",
    "median_usage",
    "usage_variability",
    "active_months",
    "plan_id",
    "monthly_fee",
    "subscription_tenure_days",
    "plan_changes",
    "churn_status",
    "first_transaction_date",
]

# Order that picks a customer's scoring row among its subscription groups.
SCORING_ROW_ORDER = [
    "churn_status",
    "subscription_tenure_days",
    "plan_id",
    "monthly_fee",
    "plan_changes",
]


def transaction_summary(transactions: DataFrame) -> DataFrame:
    """Spend measures per customer; re-delivered copies count once."""
    tx = distinct_transactions(
        transactions, "customer_id", "amount", "transaction_date", "product_id"
    )
    return tx.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").alias("total_spent"),
        (F.sum("amount").cast("double") / F.count(F.lit(1))).alias("avg_transaction_value"),
        F.min("transaction_date").alias("first_transaction_date"),
        F.max("transaction_date").alias("last_transaction_date"),
        # A set bounded by the product catalog; avoids the extra shuffle of a
        # distinct aggregate.
        F.size(F.collect_set("product_id")).cast("bigint").alias("unique_products_purchased"),
    )


def support_summary(tickets: DataFrame) -> DataFrame:
    """Ticket count, exact-'high' priority count and mean resolution hours."""
    return tickets.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("ticket_count"),
        F.count_if(F.col("priority") == "high").alias("high_priority_tickets"),
        exact_mean("resolution_time_hours").alias("avg_resolution_time"),
    )


def usage_summary(usage: DataFrame, as_of: str = DEFAULT_AS_OF, months: int = 12) -> DataFrame:
    """Usage over the last ``months`` calendar months (no upper bound).

    The median is exact (``percentile`` keeps a count per distinct value, which
    merges map-side); active months use a set of at most ``months + 1`` values.
    """
    since = F.add_months(as_of_date(as_of), -months)
    recent = usage.where(F.col("usage_date") >= since)
    return recent.groupBy("customer_id").agg(
        exact_mean("daily_usage_minutes").alias("avg_daily_usage"),
        F.percentile(F.col("daily_usage_minutes"), F.lit(0.5)).cast("double").alias("median_usage"),
        F.stddev_samp(F.col("daily_usage_minutes").cast("double")).alias("usage_variability"),
        F.size(F.collect_set(F.trunc("usage_date", "month"))).cast("bigint").alias("active_months"),
    )


def subscription_summary(
    subscriptions: DataFrame, history: DataFrame, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Tenure, plan changes and churn label per subscription group.

    A group is one distinct (customer, plan, fee, start, end). Every history row
    of the customer counts as a change of every group, times the group's rows,
    exactly as a join of the two tables on customer counts them.
    """
    today = as_of_timestamp(as_of)
    keys = ["customer_id", "plan_id", "monthly_fee", "start_date", "end_date"]
    groups = subscriptions.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    changes = history.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_changes"))
    return groups.join(changes, "customer_id", "left").select(
        *keys,
        whole_days("start_date", F.coalesce(F.col("end_date"), today)).alias(
            "subscription_tenure_days"
        ),
        (F.col("_rows") * F.coalesce(F.col("_changes"), F.lit(0))).cast("bigint").alias(
            "plan_changes"
        ),
        F.col("end_date").isNotNull().cast("int").alias("churn_status"),
    )


def _feature_rows(
    customers: DataFrame,
    tx: DataFrame,
    support: DataFrame,
    use: DataFrame,
    subs: DataFrame,
    as_of: str,
) -> DataFrame:
    today = as_of_timestamp(as_of)
    joined = (
        customers.select("customer_id", "age", "gender", "city", "state", "country", "join_date")
        .join(tx, "customer_id", "left")
        .join(support, "customer_id", "left")
        .join(use, "customer_id", "left")
        .join(
            subs.select(
                "customer_id",
                "plan_id",
                "monthly_fee",
                "subscription_tenure_days",
                "plan_changes",
                "churn_status",
            ),
            "customer_id",
            "left",
        )
    )
    return joined.withColumns(
        {
            "customer_tenure_days": whole_days("join_date", today),
            "days_since_last_transaction": whole_days("last_transaction_date", today),
        }
    ).select(*FEATURE_COLUMNS)


def customer_features(
    customers: DataFrame,
    transactions: DataFrame,
    tickets: DataFrame,
    usage: DataFrame,
    subscriptions: DataFrame,
    history: DataFrame,
    as_of: str = DEFAULT_AS_OF,
    min_months: int = 3,
) -> DataFrame:
    """The churn feature table for customers that joined ``min_months`` before ``as_of``."""
    cutoff = F.add_months(as_of_date(as_of), -min_months).cast("timestamp_ntz")
    established = customers.where(F.col("join_date") <= cutoff)
    return _feature_rows(
        established,
        transaction_summary(transactions),
        support_summary(tickets),
        usage_summary(usage, as_of),
        subscription_summary(subscriptions, history, as_of),
        as_of,
    )


def scoring_feature_rows(
    customers: DataFrame,
    transactions: DataFrame,
    tickets: DataFrame,
    usage: DataFrame,
    subscriptions: DataFrame,
    history: DataFrame,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """One feature row per customer id, every customer, for scoring.

    Of a customer's subscription groups the first by ``SCORING_ROW_ORDER``
    (ascending, nulls first) is kept. The choice is an aggregate on the
    per-group table, so the joins stay one-to-one.
    """
    subs = subscription_summary(subscriptions, history, as_of)
    # Struct ordering compares fields in turn with nulls first, so the minimum
    # is the first group; as an aggregate it merges map-side.
    first = F.min(F.struct(*[F.col(c) for c in SCORING_ROW_ORDER])).alias("_first")
    subs = subs.groupBy("customer_id").agg(first).select(
        "customer_id", *[F.col(f"_first.{c}").alias(c) for c in SCORING_ROW_ORDER]
    )
    one_per_id = customers.dropDuplicates(["customer_id"])
    return _feature_rows(
        one_per_id,
        transaction_summary(transactions),
        support_summary(tickets),
        usage_summary(usage, as_of),
        subs,
        as_of,
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def feature_inputs(spark: SparkSession, source_dir: str):
    """The six tables the feature table reads, in ``customer_features`` argument order."""
    t = DomainTables(spark, source_dir)
    return (
        t.customers,
        t.transactions,
        t.support_tickets,
        t.product_usage,
        t.subscriptions,
        t.subscription_history,
    )


def run_transaction_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return transaction_summary(DomainTables(spark, source_dir).transactions)


def run_support_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return support_summary(DomainTables(spark, source_dir).support_tickets)


def run_usage_summary(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF):
    return usage_summary(DomainTables(spark, source_dir).product_usage, as_of)


def run_subscription_summary(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF):
    t = DomainTables(spark, source_dir)
    return subscription_summary(t.subscriptions, t.subscription_history, as_of)


def run_customer_features(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF):
    """Build the feature table and write it under the shared output folder."""
    df = customer_features(*feature_inputs(spark, source_dir), as_of=as_of)
    return write_table(df, run_path(spark, "customer_features", dataset_tag(source_dir, as_of)))


def run_scoring_feature_rows(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF):
    return scoring_feature_rows(*feature_inputs(spark, source_dir), as_of=as_of)
