"""Time and ratio features derived from the churn feature table.

Day counts are floored (minus six hours is -1 day). Divisors are at least one, and
nulls stay null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise import DEFAULT_AS_OF
from churnwise.functions import as_of_timestamp, floor1, floored_days, is_weekend
from churnwise.plans import profiles

TIME_FEATURE_COLUMNS = [
    "customer_tenure_days",
    "customer_tenure_months",
    "customer_tenure_years",
    "join_month",
    "join_quarter",
    "join_year",
    "join_day_of_week",
    "join_is_weekend",
    "days_since_last_transaction",
    "months_since_last_transaction",
    "transaction_frequency",
    "subscription_tenure_months",
    "subscription_tenure_years",
]

RATIO_FEATURE_COLUMNS = [
    "avg_transaction_amount",
    "daily_spend",
    "monthly_spend",
    "annual_spend",
    "usage_skew_ratio",
    "tickets_per_month",
    "high_priority_ticket_ratio",
]

TRAINING_COLUMNS = [
    "customer_id",
    "age",
    "gender",
    "city",
    "state",
    "country",
    "customer_tenure_days",
    "transaction_count",
    "total_spent",
    "avg_transaction_value",
    "unique_products_purchased",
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
    "customer_tenure_months",
    "customer_tenure_years",
    "join_month",
    "join_quarter",
    "join_year",
    "join_day_of_week",
    "join_is_weekend",
    "months_since_last_transaction",
    "transaction_frequency",
    "subscription_tenure_months",
    "subscription_tenure_years",
    *RATIO_FEATURE_COLUMNS,
]


def _per(amount: str, divisor: Column | str) -> Column:
    """``amount`` for each unit of ``divisor``, of which there is at least one; null if either is."""
    return F.col(amount).cast("double") / floor1(divisor).cast("double")


def add_time_features(df: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Feature-table rows with tenure, calendar parts of the join date, recency and frequency."""
    today = as_of_timestamp(as_of)
    tenure, idle = floored_days("join_date", today), floored_days("last_transaction_date", today)
    paying = floored_days("first_transaction_date", "last_transaction_date")
    return df.withColumns(
        {
            "customer_tenure_days": tenure,
            "customer_tenure_months": tenure / 30.0,
            "customer_tenure_years": tenure / 365.0,
            "subscription_tenure_months": F.col("subscription_tenure_days") / 30.0,
            "subscription_tenure_years": F.col("subscription_tenure_days") / 365.0,
            "days_since_last_transaction": idle,
            "months_since_last_transaction": idle / 30.0,
            "transaction_frequency": _per("transaction_count", paying),
            "join_year": F.year("join_date"),
            "join_quarter": F.quarter("join_date"),
            "join_month": F.month("join_date"),
            "join_day_of_week": F.weekday("join_date"),
            "join_is_weekend": F.coalesce(is_weekend("join_date"), F.lit(False)).cast("int"),
        }
    )


def add_ratio_features(df: DataFrame) -> DataFrame:
    """Rows of :func:`add_time_features` with spend, usage and support ratios."""
    daily = _per("total_spent", "customer_tenure_days")
    return df.withColumns(
        {
            "high_priority_ticket_ratio": _per("high_priority_tickets", "ticket_count"),
            "tickets_per_month": _per("ticket_count", "customer_tenure_months"),
            "usage_skew_ratio": _per("avg_daily_usage", "median_usage"),
            "avg_transaction_amount": _per("total_spent", "transaction_count"),
            "daily_spend": daily,
            "monthly_spend": daily * 30.0,
            "annual_spend": daily * 365.0,
        }
    )


def with_model_features(features: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Feature-table rows with every time and ratio feature added."""
    return add_ratio_features(add_time_features(features, as_of))


def training_frame(features: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Labelled model input rows: features plus derived features, label not null."""
    return (
        with_model_features(features.where(F.col("churn_status").isNotNull()), as_of)
        .select(*TRAINING_COLUMNS)
    )


def run_time_features(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF):
    f = profiles.customer_features(*profiles.feature_inputs(spark, source_dir), as_of=as_of)
    return add_time_features(f, as_of).select(
        "customer_id", "plan_id", "churn_status", *TIME_FEATURE_COLUMNS
    )


def run_ratio_features(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF):
    f = profiles.customer_features(*profiles.feature_inputs(spark, source_dir), as_of=as_of)
    return with_model_features(f, as_of).select(
        "customer_id", "plan_id", "churn_status", *RATIO_FEATURE_COLUMNS
    )


def run_training_frame(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF):
    f = profiles.customer_features(*profiles.feature_inputs(spark, source_dir), as_of=as_of)
    return training_frame(f, as_of)
