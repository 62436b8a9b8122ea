"""Churn rates and plan changes over a few made-up rows, worked out by hand."""

from churnwise.plans import churn_rates, cohorts

PLANS = [(1, "basic"), (2, "plus")]


def test_churn_rate_by_plan(spark):
    subs = spark.sql("SELECT * FROM VALUES (1, DATE'2030-01-01'), (1, NULL), (1, NULL), (1, NULL), (9, NULL) AS t(plan_id, end_date)")
    plans = spark.createDataFrame(PLANS, "plan_id int, plan_name string")
    rows = {tuple(r) for r in churn_rates.churn_rate_by_plan(subs, plans).collect()}
    assert rows == {(1, "basic", 4, 1, 0.25), (9, None, 1, 0, 0.0)}


def test_churn_rate_by_segment(spark):
    # Customer 1 has a row of each status and counts as churned; customer 4 has no label.
    features = spark.createDataFrame([(1, 0), (1, 1), (2, 0), (3, 0), (4, None)], "customer_id int, churn_status int")
    metrics = spark.createDataFrame([(1, "Active"), (2, "Active"), (3, "New"), (4, "New")], "customer_id int, customer_segment string")
    found = churn_rates.churn_rate_by_segment(churn_rates.customer_labels(features), metrics)
    assert {tuple(r) for r in found.collect()} == {("Active", 2, 1, 0.5), ("New", 1, 0, 0.0)}


def test_plan_change_flows(spark):
    history = spark.createDataFrame(
        [(7, " UPGRADE", 1, 2), (7, "upgrade", 1, 2), (8, "upgrade", 1, 2), (8, "cancel", 2, None)],
        "customer_id int, change_type string, old_plan_id int, new_plan_id int",
    )
    plans = spark.createDataFrame(PLANS, "plan_id int, plan_name string")
    rows = {tuple(r) for r in cohorts.plan_change_flows(history, plans).collect()}
    assert rows == {("upgrade", 1, "basic", 2, "plus", 3, 2), ("cancel", 2, "plus", None, None, 1, 1)}
