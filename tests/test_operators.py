"""Distributed rank, tiles, prefix sums and exact medians against brute force."""

import random

import numpy as np
import pytest

from churnwise.ml import stats
from churnwise.operators.ranking import (
    distributed_ntile,
    distributed_prefix_sum,
    distributed_rank,
)


def sql_ntile(n: int, tiles: int) -> list[int]:
    q, r = divmod(n, tiles)
    out = []
    for t in range(tiles):
        out += [t + 1] * (q + (1 if t < r else 0))
    return out


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 9, 10, 11, 39])
def test_ntile_matches_sql_definition(spark, n):
    df = spark.createDataFrame([(i, float(i % 3)) for i in range(n)], "id bigint, v double")
    got = distributed_ntile(df, [("v", False), ("id", True)], 4, "q", rows_per_range=4)
    order = sorted(range(n), key=lambda i: (-(i % 3), i))
    expected = dict(zip(order, sql_ntile(n, 4)))
    assert {r.id: r.q for r in got.collect()} == expected


def test_rank_with_many_ranges_and_heavy_ties(spark):
    rng = random.Random(3)
    # A third of the rows share one value, as a hot key would.
    vals = [0.0 if i % 3 == 0 else float(rng.randint(1, 50)) for i in range(600)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id bigint, v double")
    got = distributed_rank(df, [("v", True), ("id", False)], "r", rows_per_range=37)
    order = sorted(range(600), key=lambda i: (vals[i], -i))
    assert {r.id: r.r for r in got.collect()} == {i: k for k, i in enumerate(order)}


def test_prefix_sum(spark):
    rows = [(i, float(i % 7), i % 5) for i in range(300)]
    df = spark.createDataFrame(rows, "id bigint, k double, w bigint")
    got = distributed_prefix_sum(df, [("k", True), ("id", True)], "w", "before", rows_per_range=23)
    order = sorted(rows, key=lambda r: (r[1], r[0]))
    running, expected = 0, {}
    for rid, _, w in order:
        expected[rid] = running
        running += w
    assert {r.id: r.before for r in got.collect()} == expected


def test_exact_medians(spark):
    rng = np.random.default_rng(5)
    a = [float(v) for v in rng.integers(0, 5, 1001)]  # many ties, odd count
    b = [float(v) for v in rng.normal(size=1000)]  # even count
    rows = [(a[i], b[i] if i < 1000 else None, None) for i in range(1001)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = stats.exact_medians(df, ["a", "b", "c"], rows_per_range=64)
    assert got["a"] == pytest.approx(float(np.median(a)))
    assert got["b"] == pytest.approx(float(np.median(b)))
    assert got["c"] is None


@pytest.mark.parametrize("n", [10, 5_000])
def test_medians_bring_two_values_a_column_to_the_driver(spark, n):
    df = spark.range(n).selectExpr("id AS a", "id * 7 % 1009 AS b", "CAST(NULL AS INT) AS c")
    rows = stats.middle_values(df, ["a", "b", "c"], rows_per_range=500).collect()
    assert len(rows) <= 4 and {r.c for r in rows} == {0, 1}


def test_fill_and_scale_small_case(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    fill = stats.exact_medians(df, ["x"])["x"]
    assert fill == 2.5
    mean, scale = stats.means_and_scales(df, {"x": fill})["x"]
    assert mean == pytest.approx(3.7)
    assert scale == pytest.approx(3.218695, abs=1e-6)


def test_modes_and_categories(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), ("c",), (None,)], "g string")
    modes = {r.column_name: r.fill_value for r in stats.modes(df, ["g"]).collect()}
    assert modes == {"g": "a"}
    cats = sorted((r.slot, r.category) for r in stats.categories(df, modes).collect())
    assert cats == [(0, "a"), (1, "b"), (2, "c")]
