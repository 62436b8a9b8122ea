"""Six hand-made customers whose measures are known, as of 2024-06-30 (a Sunday).

All rows are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from churnwise.sources.schema import TABLES
from churnwise.sources.tables import conform

AS_OF = "2024-06-30"


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def _frame(spark, table: str, columns: list[str], rows: list[tuple]):
    spec = TABLES[table]
    schema = ", ".join(f"{c} {spec.column(c).dtype.simpleString()}" for c in columns)
    return conform(spark.createDataFrame(rows, schema), spec)


def customers(spark):
    rows = [
        (1, "A", "One", "a@example.test", ts("2022-01-15 12:00"), 30, "F", "Lyon", "R", "FR"),
        (2, "B", "Two", "b@example.test", ts("2023-06-30 12:00"), 40, "M", "Oslo", "O", "NO"),
        (3, "C", "Three", "c@example.test", ts("2024-03-30 00:00"), None, None, None, None, None),
        (4, "D", "Four", "d@example.test", ts("2024-06-20 00:00"), 22, "X", "Kyiv", "K", "UA"),
        (5, "E", "Five", "e@example.test", ts("2024-03-01 00:00"), 50, "F", "Lyon", "R", "FR"),
        (6, "F", "Six", "f@example.test", ts("2023-01-15 12:00"), 61, "M", "Oslo", "O", "NO"),
    ]
    cols = ["customer_id", "first_name", "last_name", "email", "join_date", "age", "gender", "city", "state", "country"]
    return _frame(spark, "customers", cols, rows)


def transactions(spark):
    rows = []
    tid = 1
    for day in range(10, 21):
        rows.append((tid, 1, ts(f"2024-06-{day:02d} 00:00"), Decimal("100.00"), None, "completed", "subscription"))
        tid += 1
    rows.append((tid, 2, ts("2024-01-10 00:00"), Decimal("50.00"), 1, "completed", "one-time"))
    rows.append((tid + 1, 2, ts("2024-05-30 12:00"), Decimal("-20.00"), 1, "refunded", "refund"))
    rows.append((tid + 2, 5, ts("2024-05-30 00:00"), Decimal("40.00"), 2, "failed", "one-time"))
    # A re-delivered exact copy must count once.
    rows.append(rows[0])
    cols = ["transaction_id", "customer_id", "transaction_date", "amount", "product_id", "payment_status", "transaction_type"]
    return _frame(spark, "billing_transactions", cols, rows)


def usage(spark):
    rows = []
    uid = 1
    for i, day in enumerate(range(17, 31)):
        rows.append((uid, 1, dt.date(2024, 6, day), Decimal(10 * (i + 1))))
        uid += 1
    rows.append((uid, 6, dt.date(2023, 6, 29), Decimal("99")))
    rows.append((uid + 1, 6, dt.date(2023, 6, 30), Decimal("5")))
    return _frame(spark, "product_usage", ["usage_id", "customer_id", "usage_date", "daily_usage_minutes"], rows)


def tickets(spark):
    rows = [
        (1, 1, "Login", "high", Decimal("4.00")),
        (2, 1, "Billing", "High", None),
    ]
    return _frame(spark, "support_tickets", ["ticket_id", "customer_id", "subject", "priority", "resolution_time_hours"], rows)


def subscriptions(spark):
    rows = [
        (10, 1, 1, ts("2022-01-15 12:00"), None, "active", Decimal("10.00")),
        (20, 2, 1, ts("2023-06-30 12:00"), ts("2024-04-01 00:00"), "cancelled", Decimal("10.00")),
        (21, 2, 2, ts("2024-04-01 00:00"), None, "active", Decimal("20.00")),
    ]
    cols = ["subscription_id", "customer_id", "plan_id", "start_date", "end_date", "status", "monthly_fee"]
    return _frame(spark, "subscriptions", cols, rows)


def history(spark):
    rows = [
        (1, 20, 2, None, 1, ts("2023-06-30 12:00"), "new"),
        (2, 20, 2, 1, None, ts("2024-04-01 00:00"), "cancel"),
        (3, 21, 2, None, 2, ts("2024-04-01 00:00"), "new"),
    ]
    cols = ["history_id", "subscription_id", "customer_id", "old_plan_id", "new_plan_id", "change_date", "change_type"]
    return _frame(spark, "subscription_history", cols, rows)
