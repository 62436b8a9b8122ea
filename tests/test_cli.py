"""The command-line runner writes a job's result as Parquet."""

from churnwise.__main__ import main


def test_runner_writes_the_result(spark, sf001, scratch):
    out = str(scratch / "cli-plan-flows")
    main(["plan_change_flows", "--source", sf001, "--output", out])
    written = spark.read.parquet(out)
    assert written.columns[:3] == ["change_type", "old_plan_id", "old_plan_name"]
    assert written.count() > 0
