"""Rolling usage trends over each customer's most recent distinct usage rows.

Usage rows on or after ``as_of - days`` are reduced to distinct
(customer, date, minutes). Per customer they are ordered newest first (date,
then minutes, descending); frames count rows, not days. For the row at position
``i``: the mean of rows ``i..i+6`` and of ``i+7..i+13``, their percentage
change, the sample deviation of ``i..i+29`` and the ratio of weekend to weekday
minutes over ``i..i+29``.

All measures share one window, so Spark sorts each customer's rows once. Means are
exact decimal sums over counts. One task sorts a customer's rows, whose number is
bounded however often the customer reports: minutes have two decimals, so a day has
at most as many distinct rows as it has hundredths of a minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise import DEFAULT_AS_OF
from churnwise.functions import as_of_timestamp, is_weekend, safe_ratio
from churnwise.functions.dates import as_of_date
from churnwise.plans.segments import customer_metrics
from churnwise.sources.tables import DomainTables

TREND_COLUMNS = [
    "customer_id",
    "usage_date",
    "daily_usage_minutes",
    "recent_7day_avg_usage",
    "prev_7day_avg_usage",
    "usage_percent_change",
    "recent_usage_variability",
    "weekend_weekday_ratio",
]


def recent_distinct_usage(usage: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 30):
    since = F.date_sub(as_of_date(as_of), days)
    return (
        usage.where(F.col("usage_date") >= since)
        .select("customer_id", "usage_date", "daily_usage_minutes")
        .distinct()
    )


def _frame_mean(x, frame):
    return safe_ratio(F.sum(x).over(frame), F.count(x).over(frame))


def _positioned_trends(usage: DataFrame, as_of: str, days: int) -> DataFrame:
    x = F.col("daily_usage_minutes")
    w = Window.partitionBy("customer_id").orderBy(F.desc("usage_date"), F.desc("daily_usage_minutes"))
    w30 = w.rowsBetween(0, 29)
    weekend = F.sum(F.when(is_weekend("usage_date"), x).otherwise(F.lit(0))).over(w30)
    weekday = F.sum(F.when(~is_weekend("usage_date"), x).otherwise(F.lit(0))).over(w30)
    out = recent_distinct_usage(usage, as_of, days).select(
        "*",
        F.row_number().over(w).alias("_row"),
        _frame_mean(x, w.rowsBetween(0, 6)).alias("recent_7day_avg_usage"),
        _frame_mean(x, w.rowsBetween(7, 13)).alias("prev_7day_avg_usage"),
        F.stddev_samp(x.cast("double")).over(w30).alias("recent_usage_variability"),
        safe_ratio(weekend, weekday).alias("weekend_weekday_ratio"),
    )
    change = F.try_divide(
        F.col("recent_7day_avg_usage") - F.col("prev_7day_avg_usage"), F.col("prev_7day_avg_usage")
    ) * F.lit(100.0)
    return out.withColumn("usage_percent_change", change)


def usage_trends(usage: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """One row per distinct recent (customer, date, minutes) with rolling measures."""
    return _positioned_trends(usage, as_of, days).select(*TREND_COLUMNS)


def usage_trend_snapshot(usage: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Each customer's newest trend row."""
    return _positioned_trends(usage, as_of, days).where("_row = 1").select(*TREND_COLUMNS)


def run_usage_trends(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 30):
    return usage_trends(DomainTables(spark, source_dir).product_usage, as_of, days)


def run_usage_trend_snapshot(
    spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, days: int = 30
):
    return usage_trend_snapshot(DomainTables(spark, source_dir).product_usage, as_of, days)


def usage_decline_alerts(
    usage: DataFrame,
    segments_metrics: DataFrame,
    subscriptions: DataFrame,
    as_of: str = DEFAULT_AS_OF,
    days: int = 30,
    drop_percent: float = 50.0,
) -> DataFrame:
    """Customers whose newest 7-row usage average fell by ``drop_percent`` or more.

    Each alert carries the customer's segment and the monthly fees of its
    subscriptions open at ``as_of`` (0 when none), so a retention team can
    rank by value at stake.
    """
    today = as_of_timestamp(as_of)
    newest = usage_trend_snapshot(usage, as_of, days).where(
        F.col("usage_percent_change") <= F.lit(-drop_percent)
    )
    fees = (
        subscriptions.where(
            (F.col("start_date") <= today) & (F.col("end_date").isNull() | (F.col("end_date") > today))
        )
        .groupBy("customer_id")
        .agg(F.sum("monthly_fee").alias("open_monthly_fees"))
    )
    return (
        newest.join(segments_metrics.select("customer_id", "customer_segment"), "customer_id", "left")
        .join(fees, "customer_id", "left")
        .select(
            "customer_id",
            "usage_date",
            "recent_7day_avg_usage",
            "prev_7day_avg_usage",
            "usage_percent_change",
            "customer_segment",
            F.coalesce(F.col("open_monthly_fees"), F.lit(0)).cast("decimal(20,2)").alias("open_monthly_fees"),
        )
    )


def run_usage_decline_alerts(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF):
    t = DomainTables(spark, source_dir)
    metrics = customer_metrics(t.customers, t.transactions, t.product_usage, t.support_tickets, as_of)
    return usage_decline_alerts(t.product_usage, metrics, t.subscriptions, as_of)


def run_usage_trends_14d(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF):
    """Rolling trends over a two-week look-back instead of thirty days."""
    return run_usage_trends(spark, source_dir, as_of, days=14)
