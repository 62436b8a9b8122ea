"""Caller-supplied SQL with named parameters over the domain tables.

The nine tables are registered as temporary views under their own names and the
statement runs through ``spark.sql`` with ``:name`` parameter markers bound by
value, so callers never splice values into SQL text.
"""

from __future__ import annotations

import decimal
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from churnwise.sources.schema import TABLES
from churnwise.sources.tables import DomainTables

# A sample report: revenue and transactions per customer country since a date.
REVENUE_BY_COUNTRY_SQL = """
SELECT c.country,
       COUNT(DISTINCT t.customer_id) AS customers,
       COUNT(*) AS transactions,
       SUM(t.amount) AS revenue
FROM (SELECT DISTINCT * FROM billing_transactions) t
JOIN customers c ON c.customer_id = t.customer_id
WHERE t.transaction_date >= CAST(:since AS TIMESTAMP_NTZ) AND t.amount >= :min_amount
GROUP BY c.country
"""


def register_views(spark: SparkSession, source_dir: str) -> None:
    tables = DomainTables(spark, source_dir)
    for name in TABLES:
        tables.table(name).createOrReplaceTempView(name)


def run_query(
    spark: SparkSession, source_dir: str, sql: str, params: dict[str, Any] | None = None
) -> DataFrame:
    """Run ``sql`` with named ``params`` over the domain tables of ``source_dir``."""
    register_views(spark, source_dir)
    return spark.sql(sql, args=params or {})


def run_parameterized_query(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_query(
        spark,
        source_dir,
        REVENUE_BY_COUNTRY_SQL,
        {"since": "2024-01-01 00:00:00", "min_amount": decimal.Decimal("0.00")},
    )
