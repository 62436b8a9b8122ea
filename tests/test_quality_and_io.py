"""Audits find each planted break once; loads, layouts and merges keep every row."""

import pytest
from pyspark.sql import functions as F

import planted
from churnwise.plans import adhoc, quality
from churnwise.sources import defaults, layout, loader
from churnwise.sources.tables import DomainTables, read_raw


@pytest.fixture(scope="module")
def source(spark, scratch):
    return planted.write_source(spark, str(scratch / "planted"))


@pytest.fixture(scope="module")
def report(spark, source):
    rows = quality.constraint_audit(DomainTables(spark, source)).collect()
    return {(r.table_name, r.column_name, r.rule): r.violations for r in rows}


def test_each_planted_break_is_reported_once(report):
    assert report[("customers", "last_name", "not_null")] == 1
    assert report[("customers", "email", "unique")] == 1
    assert report[("support_tickets", "customer_id", "foreign_key")] == 1
    assert report[("customers", "gender", "max_length")] == 1
    assert report[("product_usage", "feature_usage", "json")] == 1
    assert report[("billing_transactions", "payment_status", "not_null")] == 1
    assert report[("billing_transactions", "customer_id", "foreign_key")] == 1
    assert report[("billing_transactions", "currency", "max_length")] == 1
    assert report[("billing_transactions", "transaction_id", "primary_key")] == 1
    planted_keys = {
        ("customers", "last_name", "not_null"), ("customers", "email", "unique"),
        ("support_tickets", "customer_id", "foreign_key"), ("customers", "gender", "max_length"),
        ("product_usage", "feature_usage", "json"), ("billing_transactions", "payment_status", "not_null"),
        ("billing_transactions", "customer_id", "foreign_key"), ("billing_transactions", "currency", "max_length"),
        ("billing_transactions", "transaction_id", "primary_key"),
    }
    assert all(v == 0 for k, v in report.items() if k not in planted_keys)


def test_report_shape(report):
    assert len(report) == 43 + 10 + 14 + 28
    assert sum(1 for k in report if k[2] == "foreign_key") == 14


def test_quarantine(spark, source):
    t = DomainTables(spark, source)
    # A second valid row under id 2000, and one that names a product nobody sells.
    good = t.transactions.where("transaction_id = 1000").limit(1).withColumn("transaction_id", F.lit(2000).cast("bigint"))
    other = good.withColumn("amount", F.lit("11.00").cast("decimal(10,2)"))
    unsold = good.withColumns({"transaction_id": F.lit(2001).cast("bigint"), "product_id": F.lit(5).cast("bigint")})
    rows = t.transactions.unionByName(good).unionByName(other).unionByName(unsold)
    checked = quality.check_transactions(rows, t.customers, t.subscriptions, t.products)
    accepted, rejected = quality.split_checked(checked)
    assert sorted(r.transaction_id for r in accepted.collect()) == [1000]
    reasons = sorted((r.transaction_id, *r.reasons) for r in rejected.collect())
    assert reasons == [
        (1001, "not_null"), (1002, "foreign_key"), (1003, "max_length"),
        (2000, "primary_key"), (2000, "primary_key"), (2001, "foreign_key"),
    ]


def test_load_keeps_every_row(spark, source, scratch):
    counts = loader.load_domain_tables(spark, source, str(scratch / "loaded"), database="planted_db").collect()
    assert all(r.rows_read == r.rows_written for r in counts) and len(counts) == 9
    assert {r.table_name: r.rows_read for r in counts}["billing_transactions"] == 5
    desc = spark.sql("DESCRIBE TABLE EXTENDED planted_db.customers").where("col_name = 'Comment'").first()
    assert desc.data_type == "Stores customer account information"


def test_defaults_fill_only_absent_columns(spark, source):
    raw = read_raw(spark, source, "subscriptions").withColumn("auto_renew", F.lit(None).cast("boolean"))
    filled = defaults.apply_declared_defaults(raw.drop("status", "billing_cycle", "created_at"), "subscriptions").first()
    assert (filled.status, filled.billing_cycle, filled.auto_renew) == ("active", 1, None)
    assert str(filled.created_at) == "2027-01-01 00:00:00"


def test_layout_counts_sum_to_rows(spark, source, scratch):
    rows = layout.write_layout(spark, DomainTables(spark, source), str(scratch / "layout"), "planted_layout", 2).collect()
    per_table = {}
    for r in rows:
        per_table[r.table_name] = per_table.get(r.table_name, 0) + r.rows
    assert per_table == {"billing_transactions": 5, "product_usage": 3, "subscriptions": 1}
    assert {r.partition_value for r in rows if r.table_name == "billing_transactions"} == {"2021-01", "2021-02", "2021-03"}


def test_parameterized_query_binds_values(spark, source):
    df = adhoc.run_query(
        spark, source, "SELECT COUNT(*) AS n FROM customers WHERE email = :email", {"email": "b@x.test"}
    )
    assert df.first().n == 2


def test_bucketed_layout_serves_per_customer_aggregation_without_shuffle(spark, source, scratch, capsys):
    layout.write_layout(spark, DomainTables(spark, source), str(scratch / "layout2"), "planted_layout2", 2).collect()
    tables = DomainTables(spark, source, database="planted_layout2")
    per_customer = tables.table("product_usage").groupBy("customer_id").agg(F.sum("daily_usage_minutes"))
    per_customer.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
    assert sorted(r.customer_id for r in per_customer.collect()) == [1, 2]


def test_layout_splits_a_hot_customer_and_sorts_files_by_date(spark, source, scratch, monkeypatch):
    tables = DomainTables(spark, source)
    one = tables.product_usage.where("usage_id = 1")
    days = F.expr("date_add(DATE'2021-01-01', CAST(pmod(hash(id), 28) AS INT))")
    hot = spark.range(2000).crossJoin(one).withColumns({"usage_id": F.col("id"), "usage_date": days}).drop("id")
    monkeypatch.setattr(DomainTables, "product_usage", hot)
    folder = str(scratch / "layout3")
    layout.write_layout(spark, tables, folder, "planted_layout3", 2, rows_per_file=100).collect()
    files = {}
    # One task reads each file whole, so rows come in the order in which they lie there.
    for r in spark.read.parquet(f"{folder}/product_usage").select(F.input_file_name().alias("f"), "usage_date").collect():
        files.setdefault(r.f, []).append(r.usage_date)
    assert len(files) > 5 and sum(map(len, files.values())) == 2000
    assert all(dates == sorted(dates) for dates in files.values())


def test_long_json_strings(spark):
    """Made-up documents with strings of many characters and escapes."""
    texts = ['{"a": "' + "x" * 100_000 + '"}', '{"a": "' + '\\"' * 50_000 + '"}', '{"a": "' + "x" * 100_000 + "'}"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(quality.is_json(F.col("t")).alias("ok")).collect()
    assert [r.ok for r in rows] == [True, True, False]
