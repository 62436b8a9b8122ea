"""Splits, weights, preprocessing, metrics, bands and the logistic optimum."""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array

from churnwise.ml import  preprocess, split


@pytest.fixture(scope="module")
def hundred(spark):
    # 100 invented customers, 25 of them churned; customer 7 has two rows.
    rows = [(i, 1 if i < 25 else 0) for i in range(100)] + [(7, 1)]
    return spark.createDataFrame(rows, "customer_id bigint, churn_status int")


def test_split_sizes_and_laws(hundred):
    s = split.stratified_split(hundred).collect()
    assert len(s) == 100 and len({r.customer_id for r in s}) == 100
    sizes = {}
    for r in s:
        sizes[(r.split, r.label)] = sizes.get((r.split, r.label), 0) + 1
    assert sizes == {
        ("test", 1): 5, ("validation", 1): 5, ("train", 1): 15,
        ("test", 0): 15, ("validation", 0): 15, ("train", 0): 45,
    }


def test_split_follows_the_hash_order(hundred):
    import hashlib

    s = {r.customer_id: r.split for r in split.stratified_split(hundred).collect()}
    positives = sorted(range(25), key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))
    assert [s[i] for i in positives] == ["test"] * 5 + ["validation"] * 5 + ["train"] * 15


def test_folds_are_balanced(hundred):
    f = split.stratified_folds(hundred, folds=5).collect()
    assert len(f) == 60
    for label in (0, 1):
        counts = [sum(1 for r in f if r.label == label and r.fold == k) for k in range(5)]
        assert max(counts) - min(counts) <= 1


def test_class_weights(spark):
    rows = spark.createDataFrame([(1,)] * 15 + [(0,)] * 45, "churn_status int")
    w = {r.label: r.weight for r in split.class_weights(rows).collect()}
    assert w[1] == pytest.approx(2.0) and w[0] == pytest.approx(2 / 3)


def test_pipeline_encodes_unseen_as_zeros_and_round_trips(spark, scratch):
    train = spark.createDataFrame(
        [(1.0, "b"), (2.0, "a"), (3.0, "b"), (10.0, "a"), (None, "c"), (4.0, None)], "x double, g string"
    )
    fit = preprocess.fit_preprocessing(train, numeric=["x"], categorical=["g"])
    assert fit.modes == {"g": "a"} and fit.categories == {"g": ["a", "b", "c"]}
    model = fit.to_pipeline_model(train)
    test = spark.createDataFrame([(None, "a"), (2.5, "c"), (2.5, "zzz")], "x double, g string")
    vecs = [list(r.v) for r in model.transform(test).select(vector_to_array("features").alias("v")).collect()]
    mean, scale = fit.scaling["x"]
    assert vecs[0] == pytest.approx([(fit.fill_values["x"] - mean) / scale, 1, 0, 0])
    assert vecs[1][1:] == [0, 0, 1]
    assert vecs[2][1:] == [0, 0, 0]
    path = str(scratch / "pipeline")
    model.write().overwrite().save(path)
    again = PipelineModel.load(path).transform(test).select(vector_to_array("features").alias("v")).collect()
    assert [list(r.v) for r in again] == vecs
