"""Exact global ranks and tiles without a single-partition window.

``ntile`` and ``row_number`` over a window with no partition key move every row
into one task. Here the order is cut into contiguous ranges instead: boundaries
are read from a small seeded sample, each row finds its range with a binary
search written as nested ``CASE`` expressions, rows are counted per range, and
the running offsets of the ranges (one row per range, broadcast) are added to a
``row_number`` computed inside each range. The result is exact whatever the
boundaries are; the sample only decides how evenly the ranges are filled.

Sort keys must be non-null and of numeric, date or string type. Descending keys
are supported; ties must be broken by the caller with a unique last key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows one range (one task) sorts; beyond this the order is cut into more ranges.
DEFAULT_ROWS_PER_RANGE = 2_000_000
# Sampled rows per range used to place the boundaries.
_SAMPLES_PER_RANGE = 64
# Upper bound on ranges, which bounds the broadcast offsets table.
MAX_RANGES = 4096


def _after_or_equal(keys: Sequence[tuple[str, bool]], bound: Sequence[Column]) -> Column:
    """Lexicographic ``row >= bound`` under the given directions."""
    result: Column | None = None
    for (name, ascending), b in reversed(list(zip(keys, bound))):
        k = F.col(name)
        after = (k > b) if ascending else (k < b)
        if result is None:
            result = after | (k == b)
        else:
            result = after | ((k == b) & result)
    return result


def _bucket_expr(keys, bounds: list[list[Column]], lo: int, hi: int) -> Column:
    """Range index in [lo, hi] by binary search over ``bounds[lo:hi]``."""
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi + 1) // 2  # bounds[mid - 1] opens range ``mid``
    return F.when(
        _after_or_equal(keys, bounds[mid - 1]), _bucket_expr(keys, bounds, mid, hi)
    ).otherwise(_bucket_expr(keys, bounds, lo, mid - 1))


def range_boundaries(
    df: DataFrame,
    keys: Sequence[tuple[str, bool]],
    ranges: int,
    seed: int = 17,
    total: int | None = None,
) -> list[list[Column]]:
    """``ranges - 1`` boundary rows, as typed literals, from a seeded sample."""
    if ranges <= 1:
        return []
    total = df.count() if total is None else total
    fraction = min(1.0, ranges * _SAMPLES_PER_RANGE / max(total, 1))
    order = [F.col(k).asc() if asc else F.col(k).desc() for k, asc in keys]
    names = [k for k, _ in keys]
    sample = df.select(*names).sample(fraction=fraction, seed=seed).orderBy(*order).collect()
    if len(sample) < 2:
        return []
    types = {f.name: f.dataType for f in df.schema.fields}
    picks = []
    for i in range(1, ranges):
        row = sample[min(len(sample) - 1, (i * len(sample)) // ranges)]
        picks.append(tuple(row))
    distinct = sorted(set(picks), key=picks.index)
    return [[F.lit(v).cast(types[n]) for n, v in zip(names, row)] for row in distinct]


def distributed_rank(
    df: DataFrame,
    keys: Sequence[tuple[str, bool]],
    rank_col: str = "rank",
    total_col: str | None = None,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
    seed: int = 17,
    total: int | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add the 0-based position of each row in the order ``keys``.

    ``keys`` is a list of ``(column, ascending)``; the order must be total.
    With ``total_col`` the row count is added as well; pass ``total`` when the
    row count is already known. The order is measured on ``source``, a frame with
    the same rows that is cheaper to read than ``df``.
    """
    source = df if source is None else source
    total = source.count() if total is None else total
    ranges = max(1, min(MAX_RANGES, math.ceil(total / rows_per_range)))
    bounds = range_boundaries(source, keys, ranges, seed=seed, total=total)
    bucket = _bucket_expr(keys, bounds, 0, len(bounds)) if bounds else F.lit(0)
    ranged = df.withColumn("_range", bucket)
    counts = source.groupBy(bucket.alias("_range")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")
    )
    order = [F.col(k).asc() if asc else F.col(k).desc() for k, asc in keys]
    within = Window.partitionBy("_range").orderBy(*order)
    out = ranged.join(F.broadcast(offsets), "_range").withColumn(
        rank_col, (F.col("_offset") + F.row_number().over(within) - 1).cast("bigint")
    )
    if total_col:
        out = out.withColumn(total_col, F.lit(total).cast("bigint"))
    return out.drop("_range", "_offset")


def tile_of_rank(rank: Column, total: Column | int, tiles: int) -> Column:
    """SQL ``NTILE(tiles)`` from a 0-based rank among ``total`` rows.

    The first ``total % tiles`` tiles hold one row more than the rest.
    """
    n = total if isinstance(total, Column) else F.lit(total)
    q = F.floor(n / tiles).cast("bigint")
    r = (n % tiles).cast("bigint")
    cut = r * (q + 1)
    big = F.floor(rank / (q + 1)) + 1
    small = r + F.floor((rank - cut) / F.when(q == 0, 1).otherwise(q)) + 1
    return F.when(rank < cut, big).otherwise(small).cast("int")


def distributed_ntile(
    df: DataFrame,
    keys: Sequence[tuple[str, bool]],
    tiles: int,
    out_col: str,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
    total: int | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add ``NTILE(tiles) OVER (ORDER BY keys)`` computed range by range."""
    ranked = distributed_rank(
        df, keys, rank_col="_pos", total_col="_n", rows_per_range=rows_per_range, total=total, source=source
    )
    return ranked.withColumn(out_col, tile_of_rank(F.col("_pos"), F.col("_n"), tiles)).drop(
        "_pos", "_n"
    )


def distributed_prefix_sum(
    df: DataFrame,
    keys: Sequence[tuple[str, bool]],
    value_col: str,
    out_col: str,
    rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
    seed: int = 17,
) -> DataFrame:
    """Add the sum of ``value_col`` over all rows strictly before each row.

    Same range cut as :func:`distributed_rank`: per-range totals become
    broadcast offsets, and a running sum inside each range completes them.
    """
    total = df.count()
    ranges = max(1, min(MAX_RANGES, math.ceil(total / rows_per_range)))
    bounds = range_boundaries(df, keys, ranges, seed=seed, total=total)
    bucket = _bucket_expr(keys, bounds, 0, len(bounds)) if bounds else F.lit(0)
    ranged = df.withColumn("_range", bucket)
    totals = ranged.groupBy("_range").agg(F.sum(value_col).alias("_total"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset")
    )
    order = [F.col(k).asc() if asc else F.col(k).desc() for k, asc in keys]
    running = Window.partitionBy("_range").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn(
            out_col,
            F.col("_offset") + F.coalesce(F.sum(value_col).over(running), F.lit(0)),
        )
        .drop("_range", "_offset")
    )
