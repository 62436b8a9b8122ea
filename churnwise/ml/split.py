"""Stratified train/validation/test split, cross-validation folds and class weights.

A customer's label is the largest churn status among its rows. Within each
label, customers are ordered by the hex MD5 of ``"<seed>:<customer_id>"`` (ties
by id), a key any engine can reproduce. The first ``ceil(0.2 n)`` are test, the
next ``ceil(0.25 (n - test))`` validation and the rest train; all rows of a
customer share its split. Positions come from the range-partitioned rank, so
no label's customers are gathered in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.operators.ranking import distributed_rank

SEED = 42


def customer_labels(rows: DataFrame) -> DataFrame:
    return rows.groupBy("customer_id").agg(F.max("churn_status").cast("int").alias("label"))


def _positions(labels: DataFrame, seed: int) -> DataFrame:
    """Add ``pos``, the 0-based rank within the label, and ``n``, the label's size."""
    keyed = labels.withColumn(
        "_h", F.md5(F.concat(F.lit(f"{seed}:"), F.col("customer_id").cast("string")))
    )
    ranked = distributed_rank(keyed, [("label", True), ("_h", True), ("customer_id", True)], "_r")
    sizes = keyed.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    # One row per label: the running count of customers with smaller labels.
    before = Window.orderBy("label").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    return (
        ranked.join(F.broadcast(offsets), "label")
        .withColumn("pos", F.col("_r") - F.col("_before"))
        .drop("_r", "_before", "_h")
    )


def split_sizes(n, test_size: str = "0.2", val_size: str = "0.25"):
    """Test and validation counts for a label of ``n`` customers, in exact decimals."""
    n_test = F.ceil(n * F.lit(Decimal(test_size)))
    n_val = F.ceil((n - n_test) * F.lit(Decimal(val_size)))
    return n_test, n_val


def stratified_split(
    rows: DataFrame, seed: int = SEED, test_size: str = "0.2", val_size: str = "0.25"
) -> DataFrame:
    """One row per labelled customer: ``customer_id, label, split``."""
    pos = _positions(customer_labels(rows.where(F.col("churn_status").isNotNull())), seed)
    n_test, n_val = split_sizes(F.col("n"), test_size, val_size)
    split = (
        F.when(F.col("pos") < n_test, "test")
        .when(F.col("pos") < n_test + n_val, "validation")
        .otherwise("train")
    )
    return pos.select("customer_id", "label", split.alias("split"))


def stratified_folds(
    rows: DataFrame,
    folds: int = 5,
    seed: int = SEED,
    test_size: str = "0.2",
    val_size: str = "0.25",
) -> DataFrame:
    """Training customers with a class-balanced fold number ``0 .. folds-1``.

    Training customers are the last positions of each label's order, so the
    rank among them is the position less the test and validation counts.
    """
    pos = _positions(customer_labels(rows.where(F.col("churn_status").isNotNull())), seed)
    n_test, n_val = split_sizes(F.col("n"), test_size, val_size)
    train_rank = F.col("pos") - n_test - n_val
    return pos.where(train_rank >= 0).select(
        "customer_id", "label", (train_rank % folds).cast("int").alias("fold")
    )


def class_weights(rows: DataFrame, label_col: str = "churn_status") -> DataFrame:
    """Balanced weights ``n / (2 n_k)`` over the given rows, one row per label."""
    per_label = rows.groupBy(F.col(label_col).cast("int").alias("label")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    total = F.sum("rows").over(Window.partitionBy())
    return per_label.select(
        "label", "rows", (total / (F.lit(2.0) * F.col("rows"))).alias("weight")
    )
