"""Month-to-month movements: recurring revenue, and customers between segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise import DEFAULT_AS_OF
from churnwise.functions import as_of_timestamp, completed_years, whole_days
from churnwise.functions.dates import month_index, month_of, next_month_start
from churnwise.plans.segments import segment_rule
from churnwise.sources.tables import DomainTables, distinct_transactions


def _fee_changes(subscriptions: DataFrame, history: DataFrame, plans: DataFrame, last: F.Column) -> DataFrame:
    """(customer_id, m, change): by how much the customer's revenue differs at month start ``m``.

    The latest plan change before a month start sets the fee from there to the next
    month start with a change; each such stretch adds its fee where it begins and takes
    it off where it ends. Months without a change need no rows.
    """
    changed = history.where("new_plan_id IS NOT NULL").groupBy("subscription_id", next_month_start("change_date").alias("since")).agg(
        F.max_by("new_plan_id", F.struct("change_date", "history_id")).alias("new_plan_id")
    )
    first = subscriptions.select("subscription_id", F.lit(0).alias("since")).distinct()
    following = Window.partitionBy("subscription_id").orderBy("since")
    stretches = first.unionByName(changed, allowMissingColumns=True).withColumn("until", F.lead("since").over(following))
    fees = plans.groupBy(F.col("plan_id").alias("new_plan_id")).agg(F.min("monthly_fee").alias("plan_fee"))
    other_plan = F.col("plan_fee").isNotNull() & (F.col("new_plan_id") != F.col("plan_id"))
    begin = F.greatest("since", next_month_start("start_date"))
    end = F.least(F.col("until"), next_month_start("end_date"), last + 1)
    held = (
        subscriptions.select("subscription_id", "customer_id", "plan_id", "monthly_fee", "start_date", "end_date")
        .join(stretches, "subscription_id")
        .join(fees, "new_plan_id", "left")
        .select("customer_id", begin.alias("a"), end.alias("b"), F.when(other_plan, F.col("plan_fee")).otherwise(F.col("monthly_fee")).alias("fee"))
        .where("a < b")
    )
    ends = F.array(F.struct(F.col("a").alias("m"), F.col("fee").alias("fee")), F.struct(F.col("b").alias("m"), (-F.col("fee")).alias("fee")))
    return (
        held.select("customer_id", F.explode(ends).alias("e"))
        .groupBy("customer_id", F.col("e.m").alias("m"))
        .agg(F.sum("e.fee").alias("change"))
        .where((F.col("change") != 0) & (F.col("m") <= last))
    )


def revenue_movements(
    subscriptions: DataFrame, history: DataFrame, plans: DataFrame, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Opening and closing recurring revenue of each month and the movements between them.

    A customer's revenue at a month start is the running sum of its changes, at most one
    per month, so the windows stay small for customers with any number of subscriptions.
    """
    last = month_index(as_of_timestamp(as_of))
    in_order = Window.partitionBy("customer_id").orderBy("m")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    now, was = F.col("now"), F.col("now") - F.col("change")
    steps = _fee_changes(subscriptions, history, plans, last).withColumn("now", F.sum("change").over(in_order))
    kind = (
        F.when((was == 0) & ~F.coalesce(F.max(now != 0).over(before), F.lit(False)), "new")
        .when(was == 0, "reactivated")
        .when(now == 0, "churned")
        .when(F.col("change") > 0, "expansion")
        .otherwise("contraction")
    )
    kinds = ["new", "reactivated", "expansion", "contraction", "churned"]
    per_month = steps.withColumn("kind", kind).groupBy("m").agg(
        F.sum("change").alias("change"), *[F.sum(F.when(F.col("kind") == k, F.col("change"))).alias(k) for k in kinds]
    )
    starts = subscriptions.agg(F.min(month_index("start_date")).alias("first")).where(F.col("first") < last)
    # Month starts from the first opening to the last closing; a movement closes the month before its start.
    grid = starts.select("first", F.explode(F.sequence("first", last)).alias("m")).join(per_month, "m", "left")
    months = Window.orderBy("m")
    money = "decimal(30,2)"
    closing = F.sum(F.coalesce("change", F.lit(0))).over(months)
    rows = grid.withColumn("closing", closing).withColumn("opening", F.lag("closing").over(months)).where("m > first")
    for k in kinds:
        rows = rows.withColumn(k, F.coalesce(k, F.lit(0)).cast(money))
    kept = (F.col("closing") - F.col("new") - F.col("reactivated")).cast("double")
    return rows.select(
        month_of(F.col("m") - 1).alias("month"),
        F.col("opening").cast(money).alias("opening"),
        *kinds,
        F.col("closing").cast(money).alias("closing"),
        F.try_divide(kept, F.col("opening").cast("double")).alias("net_retention"),
    )


def segment_transitions(customers: DataFrame, transactions: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customers per month and pair of segments at its start and at the next month's start.

    Transactions are summed per customer and month before they meet the month starts, so
    each window holds one row per month. ``from_segment`` is null for new customers.
    """
    last = month_index(as_of_timestamp(as_of))
    paid = distinct_transactions(transactions, "customer_id", "amount", "transaction_date").groupBy(
        "customer_id", (month_index("transaction_date") + 1).alias("m")
    ).agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n"), F.max("transaction_date").alias("latest"))
    joined = month_index("join_date") + 1
    known = customers.where(joined <= last).select("customer_id", "join_date", F.explode(F.sequence(joined, last)).alias("m"))
    so_far = Window.partitionBy("customer_id").orderBy("m")
    at = month_of("m").cast("timestamp_ntz")
    years = completed_years("join_date", at)
    revenue = F.coalesce("revenue", F.lit(0)).cast("double")
    annual = F.coalesce(F.try_divide(revenue, years.cast("double")), F.lit(0.0))
    idle = whole_days(F.coalesce("latest", "join_date"), at)
    segments = (
        known.unionByName(paid, allowMissingColumns=True)
        .groupBy("customer_id", "m")
        .agg(F.max("join_date").alias("join_date"), F.sum("amount").alias("amount"), F.sum("n").alias("n"), F.max("latest").alias("latest"))
        .select(
            "customer_id",
            "m",
            "join_date",
            F.sum("amount").over(so_far).alias("revenue"),
            F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("count"),
            F.max("latest").over(so_far).alias("latest"),
        )
        .where("join_date IS NOT NULL")
        .select("customer_id", "m", segment_rule(idle, F.col("count"), annual).alias("to_segment"))
    )
    return (
        segments.withColumn("from_segment", F.lag("to_segment").over(so_far))
        .groupBy("m", "from_segment", "to_segment")
        .agg(F.count(F.lit(1)).alias("customers"))
        .select(month_of(F.col("m") - 1).alias("month"), "from_segment", "to_segment", "customers")
    )


def run_revenue_movements(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF):
    t = DomainTables(spark, source_dir)
    return revenue_movements(t.subscriptions, t.subscription_history, t.plans, as_of)


def run_segment_transitions(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF):
    t = DomainTables(spark, source_dir)
    return segment_transitions(t.customers, t.transactions, as_of)
