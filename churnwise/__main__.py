"""Run one retention job from the command line and write its result as Parquet.

    python -m churnwise customer_segments --source /data/retention --output /data/out/segments
    python -m churnwise usage_trends --source /data/retention --as-of 2026-12-31 --show 20
"""

from __future__ import annotations

import argparse
import inspect

from churnwise.plans import (
    adhoc,
    adoption,
    churn_models,
    churn_rates,
    cohorts,
    features,
    forecast,
    lifetimes,
    modeling,
    movements,
    payments,
    profiles,
    quality,
    scoring,
    segments,
    snapshots,
    trends,
)
from churnwise.session import build_session
from churnwise.sources import layout, loader

JOBS = {
    "customer_segments": segments.run_customer_segments,
    "customer_segments_fanout": segments.run_customer_segments_fanout,
    "customer_quartiles": segments.run_customer_quartiles,
    "approx_quartile_bounds": segments.run_approx_quartile_bounds,
    "segment_summary": segments.run_segment_summary,
    "segment_fanout_impact": segments.run_segment_fanout_impact,
    "transaction_summary": profiles.run_transaction_summary,
    "support_summary": profiles.run_support_summary,
    "usage_summary": profiles.run_usage_summary,
    "subscription_summary": profiles.run_subscription_summary,
    "customer_features": profiles.run_customer_features,
    "scoring_feature_rows": profiles.run_scoring_feature_rows,
    "time_features": features.run_time_features,
    "ratio_features": features.run_ratio_features,
    "training_frame": features.run_training_frame,
    "usage_trends": trends.run_usage_trends,
    "usage_trends_14d": trends.run_usage_trends_14d,
    "usage_trend_snapshot": trends.run_usage_trend_snapshot,
    "usage_decline_alerts": trends.run_usage_decline_alerts,
    "churn_rate_by_plan": churn_rates.run_churn_rate_by_plan,
    "churn_rate_by_segment": churn_rates.run_churn_rate_by_segment,
    "cohort_retention": cohorts.run_cohort_retention,
    "plan_change_flows": cohorts.run_plan_change_flows,
    "subscription_survival": lifetimes.run_subscription_survival,
    "customer_lifetime_value": lifetimes.run_customer_lifetime_value,
    "payment_failure_episodes": payments.run_payment_failure_episodes,
    "feature_retention": adoption.run_feature_retention,
    "revenue_movements": movements.run_revenue_movements,
    "segment_transitions": movements.run_segment_transitions,
    "churn_snapshots": snapshots.run_churn_snapshots,
    "feature_drift": snapshots.run_feature_drift,
    "forecast_churn": forecast.run_forecast_churn,
    "backtest_churn_forecast": forecast.run_backtest_churn_forecast,
    "constraint_audit": quality.run_constraint_audit,
    "quarantine_invalid_rows": quality.run_quarantine_invalid_rows,
    "load_domain_tables": loader.run_load_domain_tables,
    "table_layout": layout.run_table_layout,
    "revenue_by_country": adhoc.run_parameterized_query,
    "stratified_split": modeling.run_stratified_split,
    "design_matrix": modeling.run_design_matrix,
    "train_churn_models": churn_models.run_train_churn_models,
    "score_customers": scoring.run_score_customers,
    "revenue_at_risk": scoring.run_revenue_at_risk,
    "retention_targets": scoring.run_retention_targets,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="churnwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--source", required=True, help="folder holding <table>.parquet files")
    parser.add_argument("--as-of", help="date standing in for today (YYYY-MM-DD)")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--master", help="Spark master (default: from the environment)")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    job = JOBS[args.job]
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(job).parameters:
        kwargs["as_of"] = args.as_of
    result = job(spark, args.source, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
