"""Monthly history of every subscriber's measures as they were known at the time.

Two clocks decide what a snapshot shows: when something happened and when its row
arrived (``created_at``). Both are turned into the number of the first snapshot that may
count the row, and for usage also of the first that no longer does. Rows are summed per
customer and snapshot number, and running sums over those few rows give the measures at
every snapshot. No table is joined with the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise import DEFAULT_AS_OF
from churnwise.functions import as_of_timestamp, whole_days
from churnwise.functions.dates import month_index, month_of, next_month_start
from churnwise.operators.ranking import distributed_prefix_sum
from churnwise.plans.profiles import write_table
from churnwise.sources.storage import dataset_tag, run_path
from churnwise.sources.tables import DomainTables

HORIZON_DAYS = 90
USAGE_MONTHS = 12

MEASURES = [
    "open_subscriptions",
    "monthly_fee",
    "tenure_days",
    "transaction_count",
    "total_spent",
    "days_since_last_transaction",
    "ticket_count",
    "avg_daily_usage",
    "plan_changes",
]


class Calendar:
    """Snapshots are numbered by month; one at ``as_of`` follows unless that is a month's start."""

    def __init__(self, as_of: str) -> None:
        self.end = as_of_timestamp(as_of)
        self.last = next_month_start(self.end)

    def at(self, number: Column | str) -> Column:
        """The moment of a snapshot."""
        return F.least(month_of(number).cast("timestamp_ntz"), self.end)

    def from_(self, moment: Column) -> Column:
        """Number of the first snapshot at or after ``moment``; beyond the last if there is none."""
        return F.when(moment > self.end, self.last + 1).otherwise(next_month_start(moment))

    def after(self, *moments: str) -> Column:
        """Number of the first snapshot after all ``moments``; null ones don't count."""
        latest = F.greatest(*(F.col(m).cast("timestamp_ntz") for m in moments)) if len(moments) > 1 else F.col(moments[0])
        return F.when(latest >= self.end, self.last + 1).otherwise(month_index(latest) + 1)


def _subscribed(subscriptions: DataFrame, calendar: Calendar, horizon: int) -> DataFrame:
    """One row per customer and snapshot with an open subscription, and whether one is open ``horizon`` days later."""
    ahead = F.make_dt_interval(F.lit(horizon))
    start, end = F.col("start_date"), F.col("end_date")

    def until(moment: Column) -> Column:
        return F.coalesce(calendar.from_(moment), calendar.last + 1)

    spans = subscriptions.where(start <= calendar.end).select(
        "customer_id",
        "monthly_fee",
        "start_date",
        calendar.from_(start).alias("a"),
        until(end).alias("b"),
        calendar.from_(start - ahead).alias("later_a"),
        until(end - ahead).alias("later_b"),
    )
    months = spans.where("later_a < b").withColumn("k", F.explode(F.sequence("later_a", F.col("b") - 1)))
    is_open = (F.col("k") >= F.col("a")) & (F.col("k") < F.col("b"))
    return (
        months.groupBy("customer_id", "k")
        .agg(
            F.count_if(is_open).alias("open_subscriptions"),
            F.sum(F.when(is_open, F.col("monthly_fee"))).cast("decimal(20,2)").alias("monthly_fee"),
            F.min(F.when(is_open, F.col("start_date"))).alias("since"),
            F.max(F.col("k") < F.col("later_b")).alias("stays"),
        )
        .where("open_subscriptions > 0")
    )


def _usage_changes(usage: DataFrame, calendar: Calendar) -> DataFrame:
    """(customer_id, k, minutes, usage_rows): what snapshot ``k`` counts more, or less, than the one before."""
    oldest = calendar.end - F.make_ym_interval(F.lit(0), F.lit(USAGE_MONTHS))
    gone = F.when(F.col("usage_date") >= oldest, calendar.last + 1).otherwise(
        F.least(month_index("usage_date") + USAGE_MONTHS + 1, calendar.last)
    )
    spans = (
        usage.select("customer_id", "daily_usage_minutes", calendar.after("usage_date", "created_at").alias("a"), gone.alias("b"))
        .where("a < b")
        .groupBy("customer_id", "a", "b")
        .agg(F.sum("daily_usage_minutes").alias("minutes"), F.count("daily_usage_minutes").alias("n"))
    )
    ends = F.array(
        F.struct(F.col("a").alias("k"), F.col("minutes").alias("minutes"), F.col("n").alias("usage_rows")),
        F.struct(F.col("b").alias("k"), (-F.col("minutes")).alias("minutes"), (-F.col("n")).alias("usage_rows")),
    )
    changes = spans.select("customer_id", F.inline(ends)).where(F.col("k") <= calendar.last)
    return changes.groupBy("customer_id", "k").agg(F.sum("minutes").alias("minutes"), F.sum("usage_rows").alias("usage_rows"))


def churn_snapshots(
    subscriptions: DataFrame,
    transactions: DataFrame,
    tickets: DataFrame,
    usage: DataFrame,
    history: DataFrame,
    as_of: str = DEFAULT_AS_OF,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Measures of every customer with an open subscription, at each month's start and at ``as_of``.

    ``churned`` is 1 if no subscription of the customer is open ``horizon`` days later, and
    null where that lies after ``as_of``.
    """
    calendar = Calendar(as_of)

    def counted(rows: DataFrame, *moments: str) -> DataFrame:
        """``rows`` with ``k``, the first snapshot that knows them."""
        return rows.withColumn("k", calendar.after(*moments)).where(F.col("k") <= calendar.last)

    # Copies of one transaction arrive with equal values, and one of them is counted.
    once = transactions.select("transaction_id", "customer_id", "amount", "transaction_date", "created_at").distinct()
    paid = counted(once, "transaction_date", "created_at").groupBy("customer_id", "k").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("amount").alias("spent"), F.max("transaction_date").alias("latest")
    )
    asked = counted(tickets.where("created_at IS NOT NULL"), "created_at").groupBy("customer_id", "k").agg(
        F.count(F.lit(1)).alias("tickets")
    )
    changed = counted(history, "change_date", "created_at").groupBy("customer_id", "k").agg(F.count(F.lit(1)).alias("changes"))
    rows = _subscribed(subscriptions, calendar, horizon)
    for part in (paid, asked, changed, _usage_changes(usage, calendar)):
        rows = rows.unionByName(part, allowMissingColumns=True)

    # Rows of one snapshot are peers in this order, so each sees all that its snapshot counts.
    so_far = Window.partitionBy("customer_id").orderBy("k")
    at = calendar.at("k")

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column).over(so_far), F.lit(0))

    known = rows.select(
        "customer_id",
        "k",
        at.alias("at"),
        "open_subscriptions",
        "monthly_fee",
        whole_days("since", at).alias("tenure_days"),
        total("transactions").alias("transaction_count"),
        total("spent").cast("decimal(20,2)").alias("total_spent"),
        whole_days(F.max("latest").over(so_far), at).alias("days_since_last_transaction"),
        total("tickets").alias("ticket_count"),
        F.try_divide(F.sum("minutes").over(so_far).cast("double"), F.sum("usage_rows").over(so_far).cast("double")).alias("avg_daily_usage"),
        total("changes").alias("plan_changes"),
        "stays",
    ).where("open_subscriptions IS NOT NULL")
    seen = F.col("at") + F.make_dt_interval(F.lit(horizon)) <= calendar.end
    return known.select(
        F.col("at").cast("date").alias("snapshot_date"),
        "customer_id",
        *MEASURES,
        F.when(seen, (~F.col("stays")).cast("int")).alias("churned"),
    )


def feature_drift(snapshots: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """How far the customers of ``as_of`` differ from those with a known outcome, measure by measure.

    ``distance`` is the largest gap between the two cumulative distributions. Each value
    moves the gap by its share among the scored less its share among the learned. Taken
    as whole numbers, the steps of one measure add up to nothing, so one running sum over
    all measures and values, computed range by range, gives the gap at every value.
    """
    scored = F.col("snapshot_date") == F.lit(as_of[:10]).cast("date")
    sets = {"learned": F.col("churned").isNotNull(), "scored": scored}
    values = F.array(*(F.struct(F.lit(m).alias("feature"), F.col(m).cast("double").alias("value")) for m in MEASURES))
    counts = (
        snapshots.where(sets["learned"] | sets["scored"])
        .select(*(c.alias(name) for name, c in sets.items()), F.inline(values))
        .groupBy("feature", "value")
        .agg(*(F.count_if(name).alias(name) for name in sets))
    )
    has_value = F.col("value").isNotNull()
    totals = counts.groupBy("feature").agg(
        *(F.sum(name).alias(f"{name}_rows") for name in sets),
        *(F.coalesce(F.sum(F.when(has_value, F.col(name))), F.lit(0)).alias(f"{name}_n") for name in sets),
        *(F.sum(F.col("value") * F.col(name)).alias(f"{name}_sum") for name in sets),
    )
    whole = "decimal(38,0)"
    step = F.col("learned") * F.col("scored_n").cast("decimal(19,0)") - F.col("scored") * F.col("learned_n").cast("decimal(19,0)")
    steps = counts.where(has_value).join(totals, "feature").select("feature", "value", step.cast(whole).alias("step"))
    gaps = distributed_prefix_sum(steps, [("feature", True), ("value", True)], "step", "before")
    largest = gaps.groupBy("feature").agg(F.max(F.abs(F.col("before") + F.col("step"))).cast("double").alias("largest"))

    def missing(name: str) -> Column:
        return F.try_divide((F.col(f"{name}_rows") - F.col(f"{name}_n")).cast("double"), F.col(f"{name}_rows").cast("double"))

    pairs = F.col("learned_n").cast("double") * F.col("scored_n").cast("double")
    return totals.join(largest, "feature", "left").select(
        "feature",
        *(missing(name).alias(f"{name}_missing") for name in sets),
        *(F.try_divide(F.col(f"{name}_sum"), F.col(f"{name}_n").cast("double")).alias(f"{name}_mean") for name in sets),
        F.try_divide("largest", pairs).alias("distance"),
    )


def run_churn_snapshots(
    spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Build the snapshot table and write it under the shared output folder."""
    t = DomainTables(spark, source_dir)
    rows = churn_snapshots(
        t.subscriptions, t.transactions, t.support_tickets, t.product_usage, t.subscription_history, as_of, horizon
    )
    return write_table(rows, run_path(spark, "churn_snapshots", dataset_tag(source_dir, as_of, horizon)))


def run_feature_drift(
    spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, horizon: int = HORIZON_DAYS
) -> DataFrame:
    return feature_drift(run_churn_snapshots(spark, source_dir, as_of, horizon), as_of)
