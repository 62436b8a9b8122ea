"""A tiny source folder with one planted break per rule (all rows invented)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from churnwise.sources.schema import TABLES
from churnwise.sources.tables import conform


def ts(text):
    return dt.datetime.fromisoformat(text)


def write_source(spark, folder: str) -> str:
    def put(table, cols, rows):
        spec = TABLES[table]
        schema = ", ".join(f"{c} {spec.column(c).dtype.simpleString()}" for c in cols)
        conform(spark.createDataFrame(rows, schema), spec).write.mode("overwrite").parquet(
            f"{folder}/{table}.parquet"
        )

    put("plans", ["plan_id", "plan_name", "monthly_fee", "billing_cycle"], [(1, "basic", Decimal("10.00"), 1)])
    put("products", ["product_id", "product_name", "price"], [(1, "Widget", Decimal("5.00"))])
    put(
        "customers",
        ["customer_id", "first_name", "last_name", "email", "gender", "join_date"],
        [
            (1, "Ann", None, "a@x.test", "F", ts("2020-01-01 00:00")),
            (2, "Bo", "Berg", "b@x.test", "M", ts("2020-01-01 00:00")),
            (3, "Cy", "Chu", "b@x.test", "x" * 21, ts("2020-01-01 00:00")),
            (4, "Di", "Dee", "B@x.test", None, ts("2020-01-01 00:00")),
        ],
    )
    put(
        "subscriptions",
        ["subscription_id", "customer_id", "plan_id", "start_date", "status", "monthly_fee", "billing_cycle"],
        [(10, 1, 1, ts("2020-01-01 00:00"), "active", Decimal("10.00"), 1)],
    )
    put(
        "subscription_history",
        ["history_id", "subscription_id", "customer_id", "change_date", "change_type"],
        [(100, 10, 1, ts("2020-01-01 00:00"), "new")],
    )
    tx_cols = ["transaction_id", "customer_id", "subscription_id", "transaction_date", "amount",
               "payment_status", "transaction_type", "currency", "created_at", "product_id"]
    tx = [
        (1000, 1, 10, ts("2021-01-05 00:00"), Decimal("10.00"), "completed", "subscription", "USD", ts("2021-01-06 00:00"), None),
        (1001, 2, None, ts("2021-02-05 00:00"), Decimal("5.00"), None, "one-time", "USD", ts("2021-02-06 00:00"), 1),
        (1002, 77, None, ts("2021-03-05 00:00"), Decimal("5.00"), "completed", "one-time", "USD", ts("2021-03-06 00:00"), 1),
        (1003, 2, None, ts("2021-03-05 00:00"), Decimal("5.00"), "completed", "one-time", "a legacy currency", ts("2021-03-06 00:00"), 1),
    ]
    # 1000 is re-delivered as an exact copy a month later.
    put("billing_transactions", tx_cols, tx + [tx[0]])
    put(
        "transaction_items",
        ["item_id", "transaction_id", "product_id", "quantity", "unit_price", "total_price"],
        [(1, 1001, 1, 1, Decimal("5.00"), Decimal("5.00"))],
    )
    put(
        "support_tickets",
        ["ticket_id", "customer_id", "subject", "priority"],
        [(1, 1, "Login", "high"), (2, 99, "Orphan", "low")],
    )
    put(
        "product_usage",
        ["usage_id", "customer_id", "usage_date", "daily_usage_minutes", "feature_usage"],
        [
            (1, 1, dt.date(2021, 1, 1), Decimal("3.00"), '{"dashboard": 2}'),
            (2, 1, dt.date(2021, 1, 2), Decimal("4.00"), "{x"),
            (3, 2, dt.date(2021, 1, 2), Decimal("4.00"), None),
        ],
    )
    return folder
