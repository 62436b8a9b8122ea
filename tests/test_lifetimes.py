"""Lifetimes, payment runs and revenue movements over made-up rows, worked out by hand."""

import pytest

from churnwise.plans import adoption, lifetimes, movements


def test_expected_revenue_follows_survival(spark):
    # Ended after 10 and 40 days; open for 20 and 100 days. Survival is 3/4 from day 10 and 3/8 from day 40.
    subs = spark.sql(
        """SELECT c AS customer_id, 1L AS plan_id, CAST(fee AS DECIMAL(10,2)) AS monthly_fee,
                  CAST(a AS TIMESTAMP_NTZ) AS start_date, CAST(b AS TIMESTAMP_NTZ) AS end_date
           FROM VALUES (1, 5, '2030-01-01', '2030-01-11'), (2, 5, '2030-01-01', '2030-02-10'),
                       (3, 10, '2030-05-12', NULL), (3, 20, '2030-02-21', '2031-01-01') AS t(c, fee, a, b)"""
    )
    survival = {r.duration_days: (r.at_risk, r.survival) for r in lifetimes.subscription_survival(subs, "2030-06-01").collect()}
    assert survival == {10: (4, 0.75), 40: (2, 0.375)}
    (row,) = lifetimes.customer_lifetime_value(subs, "2030-06-01", months=2).collect()
    # 10 * (1/2 + 1/2) and 20 * (1 + 1).
    assert (row.customer_id, row.open_subscriptions, float(row.monthly_revenue)) == (3, 2, 30.0)
    assert row.expected_revenue == pytest.approx(50.0)


def test_feature_use_counts_positive_numbers_only(spark):
    usage = spark.sql(
        """SELECT c AS customer_id, CAST(d AS DATE) AS usage_date, f AS feature_usage
           FROM VALUES (1, '2030-01-05', '{"a": 1, "b": "2", "c": 0}'), (1, '2030-02-05', '{"a": 0.5}'),
                       (2, '2030-01-05', '{"a": 3}'), (3, '2030-01-09', '{"a": 3} x'), (3, '2030-01-09', NULL) AS t(c, d, f)"""
    )
    rows = {(str(r[0]), *r[1:]) for r in adoption.feature_retention(usage).collect()}
    assert rows == {("2030-01-01", "a", 3, 2, 1, 0.5), ("2030-02-01", "a", 1, 1, None, None)}


def test_revenue_movements(spark):
    # Customer 1 starts at 10, moves to a plan of 15 in February, leaves in March and returns in April.
    subs = spark.sql(
        """SELECT id AS subscription_id, 1 AS customer_id, 1 AS plan_id, CAST(10 AS DECIMAL(10,2)) AS monthly_fee,
                  CAST(a AS TIMESTAMP_NTZ) AS start_date, CAST(b AS TIMESTAMP_NTZ) AS end_date
           FROM VALUES (1, '2030-01-15', '2030-03-20'), (2, '2030-04-02', NULL) AS t(id, a, b)"""
    )
    history = spark.sql("SELECT 1 AS history_id, 1 AS subscription_id, TIMESTAMP_NTZ'2030-02-10' AS change_date, 2 AS new_plan_id")
    plans = spark.sql("SELECT 2 AS plan_id, CAST(15 AS DECIMAL(10,2)) AS monthly_fee")
    rows = movements.revenue_movements(subs, history, plans, "2030-05-01").orderBy("month").collect()
    assert [[float(x) for x in r[1:8]] for r in rows] == [
        [0, 10, 0, 0, 0, 0, 10],
        [10, 0, 0, 5, 0, 0, 15],
        [15, 0, 0, 0, 0, -15, 0],
        [0, 0, 10, 0, 0, 0, 10],
    ]
    assert [r.net_retention for r in rows] == [None, 1.5, 0.0, None]
