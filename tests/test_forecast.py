"""Snapshots without hindsight, and the churn forecast learned from them."""

import math
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from churnwise.plans import forecast, snapshots
from churnwise.sources.tables import DomainTables
from compare import assert_same, duck

SQL = Path(snapshots.__file__).with_name("churn_snapshots.sql").read_text()


def _tables(spark, source):
    t = DomainTables(spark, source)
    return [t.subscriptions, t.transactions, t.support_tickets, t.product_usage, t.subscription_history]


@pytest.fixture(scope="module")
def table(spark, sf001):
    return snapshots.run_churn_snapshots(spark, sf001)


@pytest.mark.parametrize("as_of", ["2026-10-17", "2024-02-29"])
def test_a_day_within_a_month(spark, odd, as_of):
    """The last snapshot is that day, not a month's start."""
    months = SQL[SQL.index("    SELECT unnest(") : SQL.index("\n), subscribed")]
    sql = SQL.replace(months, f"SELECT TIMESTAMP '{as_of}' AS t").replace("2027-01-01", as_of)
    rows = snapshots.churn_snapshots(*_tables(spark, odd), as_of=as_of)
    assert_same(rows.where(F.col("snapshot_date") == F.lit(as_of).cast("date")), duck(odd), sql)


def test_later_rows_change_no_earlier_snapshot(spark, sf001, table):
    day = F.lit("2025-06-01").cast("timestamp_ntz")
    dates = [None, "transaction_date", "created_at", "usage_date", "change_date"]
    subscriptions, *others = _tables(spark, sf001)
    before = [t.where((F.col(d) < day) & (F.col("created_at") < day)) for t, d in zip(others, dates[1:])]
    # Nobody knew yet which subscriptions would end.
    subscriptions = subscriptions.where(F.col("start_date") <= day).withColumn(
        "end_date", F.when(F.col("end_date") <= day, F.col("end_date"))
    )
    rows = snapshots.churn_snapshots(subscriptions, *before, as_of="2025-06-01")
    then = [r.drop("churned").where("snapshot_date <= '2025-06-01'") for r in (rows, table)]
    assert then[0].count() > 500 and then[0].exceptAll(then[1]).isEmpty() and then[1].exceptAll(then[0]).isEmpty()


def test_distance_of_made_up_measures(spark, table):
    """All measures alike: 0, 0, 1, 2 and null among the learned, 0, 5 and null among the scored."""
    rows = [("2026-01-01", v, 1) for v in (0, 0, 1, 2, None)] + [("2027-01-01", v, None) for v in (0, 5, None)]
    made = spark.createDataFrame(rows, "d string, v int, churned int").select(
        F.col("d").cast("date").alias("snapshot_date"), *(F.col("v").alias(m) for m in snapshots.MEASURES), "churned"
    )
    found = snapshots.feature_drift(made).collect()
    assert {r.feature for r in found} == set(snapshots.MEASURES)
    for r in found:
        assert tuple(r)[1:] == pytest.approx((0.2, 1 / 3, 0.75, 2.5, 0.5))
    alone = snapshots.feature_drift(made.where("churned = 1")).first()
    assert (alone.scored_missing, alone.scored_mean, alone.distance) == (None, None, None)


def test_forecast_is_a_probability_and_the_saved_model_gives_it_again(spark, sf001, table):
    rows = forecast.learned(table)
    trained, saved = forecast.train(rows), forecast.saved_model(spark, sf001, table)
    mean, share = forecast.score(saved, rows).agg(F.avg("churn_probability"), F.avg("churned")).first()
    assert mean == pytest.approx(share, rel=0.01)
    first, again = (
        {r.customer_id: r.churn_probability for r in forecast.forecast(m, table, "2027-01-01").collect()}
        for m in (saved, forecast.saved_model(spark, sf001, table))
    )
    assert first == again and all(0 <= p <= 1 for p in first.values())
    other = {r.customer_id: r.churn_probability for r in forecast.forecast(trained, table, "2027-01-01").collect()}
    assert other == pytest.approx(first)


def test_changed_rows_get_a_new_model(spark, sf001, table):
    turned = table.withColumn("churned", 1 - F.col("churned"))
    share = forecast.learned(turned).agg(F.avg("churned")).first()[0]
    found = forecast.score(forecast.saved_model(spark, sf001, turned), forecast.learned(turned)).agg(F.avg("churn_probability")).first()[0]
    assert found == pytest.approx(share, rel=0.01)


def test_missing_measures_have_a_forecast(spark, table):
    blank = table.limit(1).select("customer_id", *(F.lit(None).cast(table.schema[m].dataType).alias(m) for m in snapshots.MEASURES))
    assert 0 <= forecast.score(forecast.train(forecast.learned(table)), blank).first().churn_probability <= 1


def test_figures_of_made_up_scores(spark):
    draw = random.Random(3)
    rows = [(d, i, int(draw.random() < 0.3), draw.randint(0, 9) / 10) for d in ("2030-01-01", "2030-02-01") for i in range(57)]
    rows += [("2030-03-01", i, 0, 0.5) for i in range(5)]
    scored = spark.createDataFrame(rows, "d string, customer_id long, churned int, churn_probability double")
    found = {str(r.test_date): r for r in forecast.evaluate(scored.withColumn("test_date", F.col("d").cast("date"))).collect()}
    for day in ("2030-01-01", "2030-02-01"):
        own = sorted((-p, i, left) for d, i, left, p in rows if d == day)
        left, stayed = [-p for p, _, x in own if x], [-p for p, _, x in own if not x]
        auc = sum((a > b) + (a == b) / 2 for a in left for b in stayed) / len(left) / len(stayed)
        top = sum(x for _, _, x in own[: math.ceil(len(own) / 10)]) / len(left)
        assert (found[day].auc, found[day].top_decile_recall) == pytest.approx((auc, top))
    assert (found["2030-03-01"].test_rows, found["2030-03-01"].auc, found["2030-03-01"].top_decile_recall) == (5, None, None)


def test_models_of_past_dates_rank_leavers_first(spark):
    """Made-up history in which customers who stop paying leave."""
    rows = [(m, c, 400 if c % 4 == 0 else 3, int(c % 4 == 0 and c % 3 > 0)) for m in range(1, 13) for c in range(200)]
    made = spark.createDataFrame(rows, "m int, customer_id long, idle long, churned int").select(
        F.make_date(F.lit(2030), "m", F.lit(1)).alias("snapshot_date"),
        "customer_id",
        *(F.col("idle").alias(m) if m == "days_since_last_transaction" else F.lit(1).alias(m) for m in snapshots.MEASURES),
        "churned",
    )
    found = {str(r.test_date): r for r in forecast.backtest(made, ["2030-06-01", "2030-09-15"]).collect()}
    # The snapshots of January to March were known on the first of June.
    assert found["2030-06-01"].train_rows == 600 and found["2030-06-01"].auc > 0.9
    assert (found["2030-09-15"].train_rows, found["2030-09-15"].test_rows, found["2030-09-15"].auc) == (1200, 0, None)
