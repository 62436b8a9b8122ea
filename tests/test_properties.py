"""Properties that must hold whatever the data: closed forms, isolation, partitioning."""

from pyspark.sql import functions as F

from churnwise.plans import features, modeling
from churnwise.ml import preprocess


def test_fitted_statistics_ignore_validation_and_test_rows(spark, sf001):
    data = modeling.ModelingData(spark, sf001)
    fit = data.fit
    # Same training rows, with every validation and test row removed.
    train_only = data.labelled.where(F.col("split") == "train").drop("split")
    again = preprocess.fit_preprocessing(train_only.select(*features.TRAINING_COLUMNS))
    assert again.fill_values == fit.fill_values
    assert again.scaling == fit.scaling
    assert again.modes == fit.modes
    assert again.categories == fit.categories


def _rank_ok(values, value, q, tol):
    n = len(values)
    below = sum(1 for v in values if v < value)
    at_or_below = sum(1 for v in values if v <= value)
    target = q * n
    # Some rank of ``value`` among its ties lies within the tolerance.
    return below - tol * n <= target <= at_or_below + tol * n


def test_approximate_medians_are_within_one_percent(spark, sf001):
    from churnwise.ml import stats

    data = modeling.ModelingData(spark, sf001)
    train = data.train_rows.select(*features.TRAINING_COLUMNS)
    cols = preprocess.numeric_columns(train)
    approx = stats.approx_medians(train, cols)
    rows = train.collect()
    for c in cols:
        values = [float(r[c]) for r in rows if r[c] is not None]
        if not values:
            assert approx[c] is None
            continue
        assert approx[c] in values
        assert _rank_ok(values, approx[c], 0.5, 0.01)
