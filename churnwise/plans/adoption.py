"""Which product features customers take up each month and keep using the month after."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.dates import month_index, month_of
from churnwise.plans.quality import is_json
from churnwise.sources.tables import DomainTables


def feature_retention(usage: DataFrame) -> DataFrame:
    """Customers per month and feature, and those who used it the next month too.

    ``feature_usage`` counts when it is one JSON object; a feature is used when its value
    is a number above 0. Each use is also entered under the month before, as "used the
    month after", so one grouping finds both without joining the uses to themselves.
    The latest month has no next one: there ``retained`` and its rate are null.
    """
    months = usage.select("customer_id", "feature_usage", month_index("usage_date").alias("m"))
    active = months.groupBy("m").agg(F.count_distinct("customer_id").alias("active_customers"))
    features = F.from_json(F.when(is_json(F.col("feature_usage")), F.col("feature_usage")), "map<string,variant>")
    used = (
        months.select("customer_id", "m", F.explode(features).alias("feature", "value"))
        .where(F.schema_of_variant("value").rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)"))
        .where(F.try_variant_get("value", "$", "double") > 0)
    )
    kept = (
        used.select("customer_id", "feature", "m", F.explode(F.array(F.lit(0), F.lit(1))).alias("back"))
        .groupBy("customer_id", "feature", (F.col("m") - F.col("back")).alias("m"))
        .agg(F.min("back").alias("first"), F.max("back").alias("again"))
        .where("first = 0")
        .groupBy("m", "feature")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("again").alias("again"))
    )
    latest = usage.select(month_index("usage_date").alias("m")).agg(F.max("m")).scalar()
    retained = F.when(F.col("m") < latest, F.col("again"))
    return kept.join(active, "m").select(
        month_of("m").alias("month"),
        "feature",
        "active_customers",
        "customers",
        retained.alias("retained"),
        (retained / F.col("customers")).alias("retention_rate"),
    )


def run_feature_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return feature_retention(DomainTables(spark, source_dir).product_usage)
