"""Fitted statistics of the model inputs, computed as distributed aggregates.

Exact medians avoid ``percentile``, whose final merge holds every distinct value of
a column in one task. Values are counted instead, all columns together, and a running
sum over the ordered counts, taken range by range, shows which value holds each
middle place. Only those values, two per column at most, reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.operators.ranking import DEFAULT_ROWS_PER_RANGE, distributed_prefix_sum

APPROX_ACCURACY = 10_000


def approx_medians(df: DataFrame, cols: list[str], accuracy: int = APPROX_ACCURACY) -> dict:
    """``percentile_approx`` medians; rank error at most ``m / accuracy``."""
    if not cols:
        return {}
    row = df.agg(
        *[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c) for c in cols]
    ).first()
    return {c: row[c] for c in cols}


def non_null_counts(df: DataFrame, cols: list[str]) -> dict[str, int]:
    if not cols:
        return {}
    row = df.agg(*[F.count(c).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def middle_values(df: DataFrame, cols: list[str], rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """(column number, value, rows in the middle places): one or two rows per column with values."""
    column = [F.struct(F.lit(i).alias("c"), F.col(c).cast("double").alias("x")) for i, c in enumerate(cols)]
    values = df.select(F.inline(F.array(*column))).where("x IS NOT NULL")
    counts = values.groupBy("c", "x").agg(F.count(F.lit(1)).alias("n"))
    present = dict(enumerate(non_null_counts(df, cols).values()))
    places, before = [], 0
    for m in present.values():
        places += [before + (m - 1) // 2, before + m // 2] if m else []
        before += m
    ranked = distributed_prefix_sum(counts, [("c", True), ("x", True)], "n", "first", rows_per_range)
    held = F.filter(
        F.array(*map(F.lit, places)).cast("array<bigint>"),
        lambda k: (k >= F.col("first")) & (k < F.col("first") + F.col("n")),
    )
    return ranked.select("c", "x", F.size(held).alias("places")).where("places > 0")


def exact_medians(
    df: DataFrame, cols: list[str], rows_per_range: int = DEFAULT_ROWS_PER_RANGE
) -> dict[str, float | None]:
    """Interpolated medians (mean of the two middle values for an even count)."""
    sums = dict.fromkeys(range(len(cols)))
    for r in middle_values(df, cols, rows_per_range).collect() if cols else []:
        sums[r.c] = (sums[r.c] or 0.0) + r.x * r.places
    return {c: None if sums[i] is None else sums[i] / 2.0 for i, c in enumerate(cols)}


def means_and_scales(df: DataFrame, fills: dict[str, float]) -> dict[str, tuple[float, float]]:
    """Mean and population deviation after filling nulls; a 0 deviation becomes 1."""
    if not fills:
        return {}
    exprs = []
    for i, (c, v) in enumerate(fills.items()):
        x = F.coalesce(F.col(c).cast("double"), F.lit(float(v)))
        exprs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = df.agg(*exprs).first()
    out = {}
    for i, c in enumerate(fills):
        mean, sd = row[f"m{i}"], row[f"s{i}"]
        out[c] = (mean, 1.0 if sd is None or sd == 0 else sd)
    return out


def _stacked(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                    for c in cols
                ]
            )
        ).alias("s")
    ).select("s.column_name", "s.value")


def modes(df: DataFrame, cols: list[str]) -> DataFrame:
    """Most frequent non-null value per column; ties to the smallest value.

    Counts per (column, value) merge map-side; the pick per column is an
    aggregate of ``min(struct(-count, value))``.
    """
    counts = (
        _stacked(df, cols)
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    best = counts.groupBy("column_name").agg(F.min(F.struct(-F.col("_n"), F.col("value"))).alias("b"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(best, "column_name", "left").select(
        "column_name", F.col("b.value").alias("fill_value")
    )


def categories(df: DataFrame, fills: dict[str, str | None]) -> DataFrame:
    """Distinct filled values per column, sorted in binary order, with 0-based slots."""
    filled = df.select(
        *[F.coalesce(F.col(c), F.lit(v).cast("string")).alias(c) for c, v in fills.items()]
    )
    distinct = _stacked(filled, list(fills)).where(F.col("value").isNotNull()).distinct()
    order = Window.partitionBy("column_name").orderBy("value")
    return distinct.select(
        "column_name",
        F.col("value").alias("category"),
        (F.row_number().over(order) - 1).cast("int").alias("slot"),
    )
