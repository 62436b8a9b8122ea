"""How long subscriptions last, and the revenue to expect from those still open."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise import DEFAULT_AS_OF
from churnwise.functions import as_of_timestamp, whole_days
from churnwise.sources.tables import DomainTables


def _durations(subscriptions: DataFrame, as_of: str) -> DataFrame:
    """Subscriptions begun by ``as_of``, the days they have lasted and whether they ended."""
    today = as_of_timestamp(as_of)
    ended = F.coalesce(F.col("end_date") <= today, F.lit(False))
    until = F.when(ended, F.col("end_date")).otherwise(today)
    return subscriptions.where(F.col("start_date") <= today).select(
        "customer_id",
        "plan_id",
        "monthly_fee",
        F.greatest(whole_days("start_date", until), F.lit(0)).cast("bigint").alias("duration_days"),
        ended.alias("has_ended"),
    )


def subscription_survival(subscriptions: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Kaplan-Meier estimate per plan, one row per duration at which a subscription ended.

    Subscriptions are counted per plan and duration first, so the windows see at most
    one row per plan and day.
    """
    counts = _durations(subscriptions, as_of).groupBy("plan_id", "duration_days").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("has_ended").alias("ended")
    )
    longer = Window.partitionBy("plan_id").orderBy(F.desc("duration_days"))
    shorter = Window.partitionBy("plan_id").orderBy("duration_days")
    rows = counts.withColumn("at_risk", F.sum("n").over(longer)).where("ended > 0")
    stay = 1 - F.col("ended") / F.col("at_risk")
    return rows.select(
        "plan_id", "duration_days", "at_risk", "ended", F.product(stay).over(shorter).alias("survival")
    )


def customer_lifetime_value(
    subscriptions: DataFrame, as_of: str = DEFAULT_AS_OF, months: int = 12
) -> DataFrame:
    """Revenue expected of each current subscriber over ``months`` periods of 30 days.

    A subscription open for ``a`` days pays after ``k`` more periods with probability
    ``S(a + 30k) / S(a)``, where ``S`` is the survival of its plan. That factor is worked
    out once per plan and age, not per subscription.
    """
    open_now = _durations(subscriptions, as_of).where(~F.col("has_ended"))
    ages = open_now.select("plan_id", F.col("duration_days").alias("age")).distinct()
    asked = ages.select(
        "plan_id", "age", F.explode(F.sequence(F.lit(0), F.lit(months))).alias("k")
    ).withColumn("day", F.col("age") + 30 * F.col("k"))
    known = subscription_survival(subscriptions, as_of).select(
        "plan_id", F.col("duration_days").alias("day"), "survival"
    )
    upto = Window.partitionBy("plan_id").orderBy("day").rangeBetween(Window.unboundedPreceding, 0)
    read = (
        asked.unionByName(known, allowMissingColumns=True)
        .withColumn("s", F.coalesce(F.min("survival").over(upto), F.lit(1.0)))
        .where("k IS NOT NULL")
    )
    later = F.sum(F.when(F.col("k") > 0, F.col("s")).otherwise(0.0))
    factors = read.groupBy("plan_id", F.col("age").alias("duration_days")).agg(
        (later / F.max(F.when(F.col("k") == 0, F.col("s")))).alias("factor")
    )
    fees = open_now.groupBy("customer_id", "plan_id", "duration_days").agg(
        F.count(F.lit(1)).alias("n"), F.sum("monthly_fee").alias("fee")
    )
    return fees.join(factors, ["plan_id", "duration_days"]).groupBy("customer_id").agg(
        F.sum("n").alias("open_subscriptions"),
        F.sum("fee").cast("decimal(20,2)").alias("monthly_revenue"),
        F.sum(F.col("fee").cast("double") * F.col("factor")).alias("expected_revenue"),
    )


def run_subscription_survival(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF):
    return subscription_survival(DomainTables(spark, source_dir).subscriptions, as_of)


def run_customer_lifetime_value(
    spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, months: int = 12
):
    return customer_lifetime_value(DomainTables(spark, source_dir).subscriptions, as_of, months)
