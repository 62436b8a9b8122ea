"""Segments, features and trends of six hand-made customers with known answers."""

import pytest

import golden
from churnwise.plans import features, profiles, trends

AS_OF = golden.AS_OF


@pytest.fixture(scope="module")
def g(spark):
    return {
        "customers": golden.customers(spark),
        "transactions": golden.transactions(spark),
        "usage": golden.usage(spark),
        "tickets": golden.tickets(spark),
        "subscriptions": golden.subscriptions(spark),
        "history": golden.history(spark),
    }


def _features(g):
    return profiles.customer_features(
        g["customers"], g["transactions"], g["tickets"], g["usage"], g["subscriptions"], g["history"], as_of=AS_OF
    )


def test_feature_table(g):
    rows = sorted(_features(g).collect(), key=lambda r: (r.customer_id, r.subscription_tenure_days or 0))
    assert [r.customer_id for r in rows] == [1, 2, 2, 3, 5, 6]
    c1 = rows[0]
    assert c1.customer_tenure_days == 896
    assert (c1.transaction_count, float(c1.total_spent), c1.unique_products_purchased) == (11, 1100, 0)
    assert (c1.ticket_count, c1.high_priority_tickets, c1.avg_resolution_time) == (2, 1, 4)
    assert c1.avg_daily_usage == pytest.approx(75)
    assert c1.median_usage == pytest.approx(75)
    assert c1.usage_variability == pytest.approx(41.833001, abs=1e-6)
    assert c1.active_months == 1
    assert (c1.subscription_tenure_days, c1.plan_changes, c1.churn_status) == (896, 0, 0)
    two = sorted((r.subscription_tenure_days, r.plan_changes, r.churn_status) for r in rows[1:3])
    assert two == [(90, 3, 0), (275, 3, 1)]
    assert rows[1].ticket_count is None and rows[1].avg_daily_usage is None
    c3 = rows[3]
    assert c3.customer_tenure_days == 92 and c3.transaction_count is None and c3.plan_id is None
    c5 = rows[4]
    assert (c5.customer_tenure_days, c5.transaction_count, float(c5.total_spent)) == (121, 1, 40)
    c6 = rows[5]
    assert c6.customer_tenure_days == 531
    assert (c6.avg_daily_usage, c6.median_usage, c6.usage_variability, c6.active_months) == (5, 5, None, 1)


def test_time_and_ratio_features(g):
    rows = {
        (r.customer_id, r.subscription_tenure_days): r
        for r in features.with_model_features(_features(g), AS_OF).collect()
    }
    c2 = rows[(2, 275)]
    # 2 transactions over 141 whole days.
    assert c2.transaction_frequency == pytest.approx(2 / 141)
    assert rows[(5, None)].transaction_frequency == pytest.approx(1.0)
    c1 = rows[(1, 896)]
    assert (c1.join_day_of_week, c1.join_is_weekend) == (5, 1)
    assert c1.high_priority_ticket_ratio == pytest.approx(0.5)
    assert c1.usage_skew_ratio == pytest.approx(1.0)
    assert rows[(3, None)].join_is_weekend == 1
    assert rows[(3, None)].tickets_per_month is None


def test_scoring_rows_pick_the_first_subscription_group(g):
    rows = profiles.scoring_feature_rows(
        g["customers"], g["transactions"], g["tickets"], g["usage"], g["subscriptions"], g["history"], as_of=AS_OF
    ).collect()
    by_id = {r.customer_id: r for r in rows}
    assert sorted(by_id) == [1, 2, 3, 4, 5, 6]
    assert (by_id[2].churn_status, by_id[2].subscription_tenure_days) == (0, 90)


def test_usage_trends(g):
    rows = {r.usage_date.isoformat(): r for r in trends.usage_trends(g["usage"], AS_OF).collect()}
    assert len(rows) == 14
    r = rows["2024-06-30"]
    assert (r.recent_7day_avg_usage, r.prev_7day_avg_usage) == (110, 40)
    assert r.usage_percent_change == pytest.approx(175)
    assert r.recent_usage_variability == pytest.approx(41.833001, abs=1e-6)
    assert r.weekend_weekday_ratio == pytest.approx(400 / 650)
    r = rows["2024-06-24"]
    assert (r.recent_7day_avg_usage, r.prev_7day_avg_usage, r.usage_percent_change) == (50, 10, 400)
    assert r.weekend_weekday_ratio == pytest.approx(130 / 230)
    r = rows["2024-06-23"]
    assert (r.recent_7day_avg_usage, r.prev_7day_avg_usage, r.usage_percent_change) == (40, None, None)
    assert r.recent_usage_variability == pytest.approx(21.602469, abs=1e-6)
    r = rows["2024-06-17"]
    assert (r.recent_7day_avg_usage, r.recent_usage_variability, r.weekend_weekday_ratio) == (10, None, 0)


def test_repeated_usage_row_changes_no_trend(g, spark):
    base = trends.usage_trends(g["usage"], AS_OF)
    # A repeat of an existing row under a new id.
    extra = g["usage"].where("usage_id = 14").selectExpr("CAST(999 AS BIGINT) AS usage_id", *[c for c in g["usage"].columns if c != "usage_id"])
    again = trends.usage_trends(g["usage"].unionByName(extra), AS_OF)
    assert sorted(map(tuple, base.collect())) == sorted(map(tuple, again.collect()))


def test_trend_snapshot_is_the_newest_row(g):
    snap = trends.usage_trend_snapshot(g["usage"], AS_OF).collect()
    assert [(r.customer_id, r.usage_date.isoformat()) for r in snap] == [(1, "2024-06-30")]


def test_cohort_retention_counts_overlapping_subscriptions_once(spark):
    from churnwise.plans.cohorts import cohort_retention

    people = golden._frame(
        spark,
        "customers",
        ["customer_id", "first_name", "email", "join_date"],
        [(8, "H", "h@example.test", golden.ts("2024-01-01 00:00")), (9, "I", "i@example.test", golden.ts("2024-01-20 00:00"))],
    )
    subs = golden._frame(
        spark,
        "subscriptions",
        ["subscription_id", "customer_id", "plan_id", "start_date", "end_date", "status", "monthly_fee"],
        [
            (1, 9, 1, golden.ts("2024-01-15 00:00"), golden.ts("2024-03-01 00:00"), "x", None),
            (2, 9, 1, golden.ts("2024-02-10 00:00"), None, "x", None),
            (3, 8, 1, golden.ts("2024-01-01 00:00"), golden.ts("2024-02-01 00:00"), "x", None),
            (4, 8, 1, golden.ts("2024-03-01 00:00"), golden.ts("2024-04-01 00:00"), "x", None),
        ],
    )
    rows = {r.months_since_join: r for r in cohort_retention(people, subs, "2024-06-15").collect()}
    # Checks at Feb 1, Mar 1, Apr 1, May 1, Jun 1.
    assert sorted(rows) == [0, 1, 2, 3, 4]
    assert [rows[k].retained_customers for k in range(5)] == [1, 2, 1, 1, 1]
    assert all(r.cohort_customers == 2 and r.cohort_month == "2024-01" for r in rows.values())
