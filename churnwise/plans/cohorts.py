"""Monthly cohort retention and plan-change flows.

Cohort retention: customers are grouped by the calendar month they joined. For
month offset ``k`` the check time is the start of the month after cohort month
``k`` (its end, at midnight); a customer is retained at ``k`` when one of its
subscriptions is active then (started on or before it, ended after it or not
ended). Offsets run until the check time passes ``as_of``.

To keep the work proportional to subscriptions rather than customer-months,
and safe when one customer holds a huge share of them, each subscription
becomes a bitmask of the offsets it is active at, masks are OR-ed per customer
(an aggregate that merges map-side), customers are counted per (cohort, mask),
and only those distinct masks are expanded into offsets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import DEFAULT_AS_OF
from churnwise.functions.dates import as_of_date, month_index
from churnwise.sources.tables import DomainTables


def cohort_retention(
    customers: DataFrame, subscriptions: DataFrame, as_of: str = DEFAULT_AS_OF
) -> DataFrame:
    """Per join-month cohort and month offset: cohort size, retained customers and rate."""
    today = as_of_date(as_of).cast("timestamp_ntz")
    people = customers.where(F.col("join_date").isNotNull()).select(
        "customer_id", month_index(F.col("join_date")).alias("_cohort")
    ).dropDuplicates(["customer_id"])
    last_offset = month_index(today) - F.col("_cohort") - 1
    sizes = people.groupBy("_cohort").agg(F.count(F.lit(1)).alias("cohort_customers"))
    grid = sizes.where(last_offset >= 0).select(
        "_cohort", "cohort_customers", F.explode(F.sequence(F.lit(0), last_offset)).alias("k")
    )
    longest = sizes.agg(F.max(last_offset)).first()[0]
    words = max(1, ((longest or 0) + 64) // 64)
    # Offset k is checked at the start of month cohort + k + 1.
    subs = subscriptions.select("customer_id", "start_date", "end_date").join(people, "customer_id")
    start_idx = month_index(F.col("start_date"))
    starts_on_month = F.col("start_date") == F.date_trunc("month", F.col("start_date"))
    first = F.when(starts_on_month, start_idx - 1).otherwise(start_idx) - F.col("_cohort")
    end_idx = month_index(F.col("end_date"))
    ends_on_month = F.col("end_date") == F.date_trunc("month", F.col("end_date"))
    last = F.when(F.col("end_date").isNull(), last_offset).otherwise(
        F.when(ends_on_month, end_idx - 2).otherwise(end_idx - 1) - F.col("_cohort")
    )
    ranges = subs.where(F.col("start_date").isNotNull()).select(
        "customer_id",
        "_cohort",
        F.greatest(first, F.lit(0)).alias("_a"),
        F.least(last, last_offset).alias("_b"),
    ).where(F.col("_a") <= F.col("_b"))
    masks = [_word_mask(F.col("_a"), F.col("_b"), w).alias(f"_m{w}") for w in range(words)]
    per_customer = ranges.select("customer_id", "_cohort", *masks).groupBy("customer_id", "_cohort").agg(
        *[F.bit_or(f"_m{w}").alias(f"_m{w}") for w in range(words)]
    )
    mask_cols = [f"_m{w}" for w in range(words)]
    per_mask = per_customer.groupBy("_cohort", *mask_cols).agg(F.count(F.lit(1)).alias("_n"))
    k = F.col("k")
    bit = _shift(
        "shiftright", F.element_at(F.array(*mask_cols), (k / 64).cast("int") + 1), (k % 64).cast("int")
    )
    retained = (
        per_mask.select("_cohort", "_n", *mask_cols, F.explode(F.sequence(F.lit(0), F.lit(64 * words - 1))).alias("k"))
        .where((bit % 2) != 0)
        .groupBy("_cohort", "k")
        .agg(F.sum("_n").alias("retained_customers"))
    )
    cohort = F.format_string(
        "%04d-%02d", F.floor(F.col("_cohort") / 12).cast("int"), (F.col("_cohort") % 12 + 1).cast("int")
    )
    return grid.join(retained, ["_cohort", "k"], "left").select(
        cohort.alias("cohort_month"),
        F.col("k").cast("int").alias("months_since_join"),
        F.col("cohort_customers").cast("bigint"),
        F.coalesce(F.col("retained_customers"), F.lit(0)).cast("bigint").alias("retained_customers"),
        (F.coalesce(F.col("retained_customers"), F.lit(0)) / F.col("cohort_customers"))
        .cast("double")
        .alias("retention_rate"),
    )


def _word_mask(a, b, word: int):
    """Bits ``a..b`` that fall in 64-bit word ``word``, as a long."""
    lo = F.greatest(a, F.lit(64 * word)) - 64 * word
    hi = F.least(b, F.lit(64 * word + 63)) - 64 * word
    width = F.least(F.greatest(hi - lo + 1, F.lit(1)), F.lit(64))
    # ``width`` low bits set: all ones shifted right without sign.
    ones = _shift("shiftrightunsigned", F.lit(-1).cast("bigint"), (64 - width).cast("int"))
    return F.when(hi < lo, F.lit(0).cast("bigint")).otherwise(_shift("shiftleft", ones, lo.cast("int")))


def _shift(name: str, value, bits):
    """A SQL bit shift (``shiftleft``, ``shiftright``, ...) with a per-row shift."""
    return F.call_function(name, value, bits)


def plan_change_flows(history: DataFrame, plans: DataFrame) -> DataFrame:
    """Changes per (type, old plan, new plan), with plan names and customers affected.

    Change types are compared case- and space-insensitively (``' UPGRADE'`` is an
    upgrade).
    """
    names = plans.groupBy("plan_id").agg(F.min("plan_name").alias("plan_name"))
    flows = history.groupBy(
        F.lower(F.trim("change_type")).alias("change_type"), "old_plan_id", "new_plan_id"
    ).agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_distinct("customer_id").alias("customers"),
    )
    old = names.select(F.col("plan_id").alias("old_plan_id"), F.col("plan_name").alias("old_plan_name"))
    new = names.select(F.col("plan_id").alias("new_plan_id"), F.col("plan_name").alias("new_plan_name"))
    return (
        flows.join(old, "old_plan_id", "left")
        .join(new, "new_plan_id", "left")
        .select(
            "change_type", "old_plan_id", "old_plan_name", "new_plan_id", "new_plan_name", "changes", "customers"
        )
    )


def run_cohort_retention(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF):
    t = DomainTables(spark, source_dir)
    return cohort_retention(t.customers, t.subscriptions, as_of)


def run_plan_change_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    t = DomainTables(spark, source_dir)
    return plan_change_flows(t.subscription_history, t.plans)
