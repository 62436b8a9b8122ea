"""Physical plans stay JVM-side, never pair rows, and read only needed columns."""

import pytest

from churnwise.plans import features, profiles, quality, trends
from churnwise.sources.tables import DomainTables

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def _plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "build",
    [
        lambda s, d: profiles.customer_features(*profiles.feature_inputs(s, d)),
        lambda s, d: features.run_training_frame(s, d),
        lambda s, d: trends.run_usage_trends(s, d),
        lambda s, d: quality.constraint_audit(DomainTables(s, d)),
    ],
)
def test_no_python_or_pairwise_operators(spark, sf001, capsys, build):
    plan = _plan(build(spark, sf001), capsys)
    for op in FORBIDDEN:
        assert op not in plan


def test_scans_are_pruned_and_filtered(spark, sf001, capsys):
    plan = _plan(profiles.run_usage_summary(spark, sf001), capsys)
    assert "ReadSchema: struct<customer_id:bigint,usage_date:date,daily_usage_minutes:decimal(10,2)>" in plan
    assert "GreaterThanOrEqual(usage_date,2026-01-01)" in plan
    plan = _plan(profiles.customer_features(*profiles.feature_inputs(spark, sf001)), capsys)
    assert "LessThanOrEqual(join_date,2026-10-01T00:00)" in plan
    assert "feature_usage" not in plan


def test_trends_sort_once(spark, sf001, capsys):
    plan = _plan(trends.run_usage_trends(spark, sf001), capsys)
    assert plan.count("- Window (") == plan.count("- Sort (") == 1
