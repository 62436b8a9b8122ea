"""Hard negatives against plain Python."""

import random

import numpy as np
import pytest

from churnwise.llm import hard_negatives as hard

SCHEMA = "id long, label string, vector array<long>, anchor boolean"


def plain(rows, positives, negatives, least, most):
    width = max((len(r[2]) for r in rows if r[2]), default=0)
    rows = [(i, label, v + [0] * (width - len(v)), a) for i, label, v, a in rows if label is not None and v and None not in v]
    for i, label, v, anchor in rows:
        if not anchor:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), j, other == label) for j, other, w, _ in rows if j != i)
        for p, j, _ in [s for s in scored if s[2]][:positives]:
            fits = [s for s in scored if not s[2] and least * -p <= 100 * -s[0] <= most * -p][:negatives]
            yield from ((i, j, rank, k, -p, -n) for rank, (n, k, _) in enumerate(fits, 1))


@pytest.mark.parametrize("size, width", [(3, 2), (200, 8), (2_000_000_000, 2)])
def test_all_anchors(spark, monkeypatch, size, width):
    """Made-up vectors, many of them equal, some short or incomplete; several bundles and blocks."""
    monkeypatch.setattr(hard, "BUNDLE", 40)
    monkeypatch.setattr(hard, "TOGETHER", 7)
    draw = random.Random(5)
    rows = [(i, draw.choice("aab"), [draw.randint(-size, size) for _ in range(width)], i % 5 == 0) for i in range(300)]
    rows += [(i, "b", [size] * width, i % 50 == 0) for i in range(300, 500)]
    rows += [(500, None, [1] * width, True), (505, "a", None, True), (510, "a", [1, None], True), (515, "a", [], True), (520, "a", [size], True)]
    found = hard.mine(spark.createDataFrame(rows, SCHEMA), 3, 4, 20, 95).collect()
    assert sorted(map(tuple, found)) == sorted(plain(rows, 3, 4, 20, 95))


def test_no_rows(spark):
    assert hard.mine(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("width, largest", [(64, 200), (3000, 90), (5, 10**9)])
def test_scores_from_remainders(width, largest):
    draw = np.random.default_rng(1)
    left, right = (draw.integers(-largest, largest, (20, width), endpoint=True) for _ in range(2))
    left[0] = right[0] = largest
    moduli = hard.primes(width, largest)
    found = hard.scores(hard.remainders(left, moduli), hard.remainders(right, moduli), moduli)
    assert (found == left @ right.T).all()


def test_whole_numbers(spark):
    values = [0.5, -0.001, float("nan"), float("inf"), 1e300, None]
    row = spark.createDataFrame([(values,)], "v array<double>").select(hard.whole_numbers("v", 256)).first()[0]
    assert row == [128, -1, None, None, None, None]
