"""Forecast of which current subscribers will leave, learned from monthly snapshots.

The model is a scorecard: each measure is cut at its quantiles, a missing value has a
class of its own, and a logistic regression weighs the classes. Because its intercept
bears no penalty, the mean forecast over the rows learned from equals the share that
left. It is trained by distributed passes over sparse rows of about 100 columns, and
nothing but the cuts and weights reaches the driver.
"""

from __future__ import annotations

import datetime as dt
import functools
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, QuantileDiscretizer, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnwise import DEFAULT_AS_OF
from churnwise.operators.ranking import distributed_prefix_sum, distributed_rank
from churnwise.plans.profiles import write_table
from churnwise.plans.snapshots import HORIZON_DAYS, MEASURES, run_churn_snapshots
from churnwise.sources.storage import dataset_tag, output_path, read_written, run_path

CLASSES = 12
TEST_DATES = ("2026-01-01", "2026-04-01", "2026-07-01", "2026-10-01")
SAVED_SCHEMA = "path string, created_at string"


def learned(snapshots: DataFrame) -> DataFrame:
    return snapshots.where("churned IS NOT NULL")


def train(rows: DataFrame) -> PipelineModel:
    """Fit the scorecard, cuts included, on snapshot rows whose outcome is known."""
    rows = rows.select(*MEASURES, "churned").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        n, left = rows.agg(F.count(F.lit(1)), F.sum("churned")).first()
        if not n:
            raise ValueError("No snapshot has a known outcome, so there is nothing to learn from")
        # Missing values are NaN to the stages below, which give them a class of their own.
        numbers = ", ".join(f"coalesce(double({m}), double('NaN')) AS {m}_number" for m in MEASURES)
        kinds = [f"{m}_class" for m in MEASURES]
        columns = [f"{m}_column" for m in MEASURES]
        cut = QuantileDiscretizer(
            numBuckets=CLASSES, inputCols=[f"{m}_number" for m in MEASURES], outputCols=kinds, handleInvalid="keep", relativeError=0.001
        )
        weigh = LogisticRegression(labelCol="churned", regParam=1.0 / n, standardization=False, maxIter=500, tol=1e-9)
        stages = [
            SQLTransformer(statement=f"SELECT *, {numbers} FROM __THIS__"),
            cut,
            OneHotEncoder(inputCols=kinds, outputCols=columns, handleInvalid="keep"),
            VectorAssembler(inputCols=columns, outputCol="features"),
            weigh,
        ]
        return Pipeline(stages=stages).fit(rows)
    finally:
        rows.unpersist()


def score(model: PipelineModel, snapshots: DataFrame) -> DataFrame:
    """``snapshots`` with ``churn_probability``."""
    probability = vector_to_array("probability")[1].alias("churn_probability")
    return model.transform(snapshots).select(*snapshots.columns, probability)


def _content(rows: DataFrame) -> str:
    """A short text that changes with any value of ``rows``, but not with their order."""
    n, total = rows.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
    return f"{n}:{total}"


def saved_model(spark: SparkSession, source_dir: str, snapshots: DataFrame) -> PipelineModel:
    """The model saved for exactly these rows with a known outcome; trained and saved first if there is none."""
    rows = learned(snapshots)
    tag = dataset_tag(source_dir, _content(rows), CLASSES)
    register = output_path(spark, "churn_forecast_models", tag, "saved")
    saved = read_written(spark, SAVED_SCHEMA, register)
    if saved is None:
        path = run_path(spark, "churn_forecast_models", tag)
        train(rows).save(path)
        # Registered last, so that a model is found only when whole.
        entry = [(path, dt.datetime.now(dt.timezone.utc).isoformat())]
        spark.createDataFrame(entry, SAVED_SCHEMA).write.mode("append").parquet(register)
        saved = read_written(spark, SAVED_SCHEMA, register)
    return PipelineModel.load(saved.orderBy("created_at").first().path)


def forecast(model: PipelineModel, snapshots: DataFrame, as_of: str) -> DataFrame:
    """Probability that each subscriber of ``as_of`` leaves, and the monthly fee at stake."""
    current = snapshots.where(F.col("snapshot_date") == F.lit(as_of[:10]).cast("date"))
    loss = F.col("churn_probability") * F.col("monthly_fee").cast("double")
    return score(model, current).select("customer_id", "churn_probability", "monthly_fee", loss.alias("expected_loss"))


def evaluate(scored: DataFrame) -> DataFrame:
    """Size, mean score, exact AUC and top-decile recall per date of ``scored``.

    ``scored`` holds test_date, customer_id, churned and churn_probability. All dates are
    evaluated together: one order by date and score gives the ranks and running counts
    of each, less what the dates before it add up to.
    """
    sizes = scored.groupBy("test_date").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count_if(F.col("churned") == 1).alias("churned"),
        F.avg("churn_probability").alias("mean_probability"),
    )
    # One row per date, so the window is small.
    before = Window.orderBy("test_date").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "test_date",
        "test_rows",
        F.coalesce(F.sum("test_rows").over(before), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum(F.col("test_rows") - F.col("churned")).over(before), F.lit(0)).alias("stayed_before"),
    )
    per_score = scored.groupBy("test_date", "churn_probability").agg(
        F.count_if(F.col("churned") == 1).alias("left"), F.count_if(F.col("churned") == 0).alias("stayed")
    )
    lower = distributed_prefix_sum(per_score, [("test_date", True), ("churn_probability", True)], "stayed", "lower")
    beaten = F.col("lower") - F.col("stayed_before") + F.col("stayed") / 2
    pairs = lower.join(offsets, "test_date").groupBy("test_date").agg(F.sum(F.col("left") * beaten).alias("ordered"))
    ranked = distributed_rank(scored, [("test_date", True), ("churn_probability", False), ("customer_id", True)])
    first = F.col("rank") - F.col("rows_before") < F.ceil(F.col("test_rows") / 10)
    found = ranked.join(offsets, "test_date").groupBy("test_date").agg(F.count_if(first & (F.col("churned") == 1)).alias("found"))
    left, stayed = F.col("churned").cast("double"), (F.col("test_rows") - F.col("churned")).cast("double")
    return sizes.join(pairs, "test_date").join(found, "test_date").select(
        "test_date",
        "test_rows",
        "churned",
        "mean_probability",
        F.try_divide(F.col("ordered").cast("double"), left * stayed).alias("auc"),
        F.try_divide(F.col("found").cast("double"), left).alias("top_decile_recall"),
    )


def backtest(snapshots: DataFrame, dates: Sequence[str] = TEST_DATES, horizon: int = HORIZON_DAYS) -> DataFrame:
    """How a model trained on each date, with what was known then, ranked the subscribers of that date."""
    spark, day = snapshots.sparkSession, F.col("snapshot_date")
    trained, scored = [], []
    for date in dates:
        today = F.lit(date).cast("date")
        known = learned(snapshots).where(F.date_add(day, horizon) <= today)
        trained.append((dt.date.fromisoformat(date), known.count()))
        test = score(train(known), snapshots.where(day == today))
        scored.append(test.select(day.alias("test_date"), "customer_id", "churned", "churn_probability"))
    written = write_table(functools.reduce(DataFrame.unionByName, scored), run_path(spark, "churn_backtests", "scored"))
    figures = spark.createDataFrame(trained, "test_date date, train_rows bigint").join(evaluate(written), "test_date", "left")
    return figures.fillna(0, ["test_rows", "churned"])


def run_forecast_churn(
    spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Score every current subscriber and write the forecast under the shared output folder."""
    snapshots = run_churn_snapshots(spark, source_dir, as_of, horizon)
    rows = forecast(saved_model(spark, source_dir, snapshots), snapshots, as_of)
    return write_table(rows, run_path(spark, "churn_forecasts", dataset_tag(source_dir, as_of, horizon)))


def run_backtest_churn_forecast(
    spark: SparkSession,
    source_dir: str,
    as_of: str = DEFAULT_AS_OF,
    horizon: int = HORIZON_DAYS,
    dates: Sequence[str] = TEST_DATES,
) -> DataFrame:
    return backtest(run_churn_snapshots(spark, source_dir, as_of, horizon), dates, horizon)
