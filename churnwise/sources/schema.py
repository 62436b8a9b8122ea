"""The declared source schema of the nine domain tables.

Each table lists its columns in declared order with the Spark type, whether the
source declares it NOT NULL, its maximum text length and its load default.
Keys are widened to ``bigint``; money is ``decimal(10,2)``; timestamps carry no
time zone; the JSON column is kept as text. The declarations are audited, not
enforced: files may break any of them, and the quality jobs report where.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

NOW = object()  # default marker: the load time


@dataclass(frozen=True)
class ColumnSpec:
    name: str
    dtype: T.DataType
    not_null: bool = False
    max_length: int | None = None
    default: object = None  # None means no default (null)
    is_json: bool = False


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent_table: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[ColumnSpec, ...]
    primary_key: str
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    description: str | None = None
    extra: dict = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(f"{self.name} has no column {name}")


BIGINT = T.LongType()
INT = T.IntegerType()
MONEY = T.DecimalType(10, 2)
TS = T.TimestampNTZType()
DATE = T.DateType()
BOOL = T.BooleanType()
TEXT = T.StringType()


def _c(name, dtype, not_null=False, max_length=None, default=None, is_json=False):
    return ColumnSpec(name, dtype, not_null, max_length, default, is_json)


PLANS = TableSpec(
    "plans",
    (
        _c("plan_id", BIGINT, True),
        _c("plan_name", TEXT, True, 100),
        _c("plan_description", TEXT),
        _c("monthly_fee", MONEY, True),
        _c("billing_cycle", INT, True, default=1),
        _c("has_trial", BOOL, default=False),
        _c("trial_days", INT, default=0),
        _c("created_at", TS, default=NOW),
    ),
    primary_key="plan_id",
)

PRODUCTS = TableSpec(
    "products",
    (
        _c("product_id", BIGINT, True),
        _c("product_name", TEXT, True, 255),
        _c("product_description", TEXT),
        _c("product_category", TEXT, max_length=100),
        _c("price", MONEY, True),
        _c("created_at", TS, default=NOW),
    ),
    primary_key="product_id",
)

CUSTOMERS = TableSpec(
    "customers",
    (
        _c("customer_id", BIGINT, True),
        _c("first_name", TEXT, True, 100),
        _c("last_name", TEXT, True, 100),
        _c("email", TEXT, True, 255),
        _c("phone", TEXT, max_length=50),
        _c("age", INT),
        _c("gender", TEXT, max_length=20),
        _c("address", TEXT),
        _c("city", TEXT, max_length=100),
        _c("state", TEXT, max_length=100),
        _c("country", TEXT, max_length=100),
        _c("postal_code", TEXT, max_length=20),
        _c("join_date", TS, True, default=NOW),
        _c("referral_source", TEXT, max_length=100),
        _c("marketing_consent", BOOL, default=True),
        _c("created_at", TS, default=NOW),
        _c("updated_at", TS, default=NOW),
    ),
    primary_key="customer_id",
    unique=("email",),
    description="Stores customer account information",
)

SUBSCRIPTIONS = TableSpec(
    "subscriptions",
    (
        _c("subscription_id", BIGINT, True),
        _c("customer_id", BIGINT, True),
        _c("plan_id", BIGINT, True),
        _c("start_date", TS, True, default=NOW),
        _c("end_date", TS),
        _c("status", TEXT, True, 50, default="active"),
        _c("monthly_fee", MONEY, True),
        _c("billing_cycle", INT, True, default=1),
        _c("next_billing_date", TS),
        _c("payment_method", TEXT, max_length=50),
        _c("auto_renew", BOOL, default=True),
        _c("created_at", TS, default=NOW),
        _c("updated_at", TS, default=NOW),
    ),
    primary_key="subscription_id",
    foreign_keys=(
        ForeignKey("customer_id", "customers", "customer_id"),
        ForeignKey("plan_id", "plans", "plan_id"),
    ),
    description="Tracks customer subscription plans",
)

SUBSCRIPTION_HISTORY = TableSpec(
    "subscription_history",
    (
        _c("history_id", BIGINT, True),
        _c("subscription_id", BIGINT, True),
        _c("customer_id", BIGINT, True),
        _c("old_plan_id", BIGINT),
        _c("new_plan_id", BIGINT),
        _c("change_date", TS, True, default=NOW),
        _c("change_type", TEXT, True, 50),
        _c("reason", TEXT),
        _c("created_at", TS, default=NOW),
    ),
    primary_key="history_id",
    foreign_keys=(
        ForeignKey("subscription_id", "subscriptions", "subscription_id"),
        ForeignKey("customer_id", "customers", "customer_id"),
        ForeignKey("old_plan_id", "plans", "plan_id"),
        ForeignKey("new_plan_id", "plans", "plan_id"),
    ),
    description="Records changes to customer subscriptions",
)

BILLING_TRANSACTIONS = TableSpec(
    "billing_transactions",
    (
        _c("transaction_id", BIGINT, True),
        _c("customer_id", BIGINT, True),
        _c("subscription_id", BIGINT),
        _c("transaction_date", TS, True, default=NOW),
        _c("amount", MONEY, True),
        _c("payment_method", TEXT, max_length=50),
        _c("payment_status", TEXT, True, 50),
        _c("transaction_type", TEXT, True, 50),
        _c("currency", TEXT, max_length=10, default="USD"),
        _c("created_at", TS, default=NOW),
        _c("product_id", BIGINT),
    ),
    primary_key="transaction_id",
    foreign_keys=(
        ForeignKey("customer_id", "customers", "customer_id"),
        ForeignKey("subscription_id", "subscriptions", "subscription_id"),
        ForeignKey("product_id", "products", "product_id"),
    ),
    description="Records all financial transactions",
)

TRANSACTION_ITEMS = TableSpec(
    "transaction_items",
    (
        _c("item_id", BIGINT, True),
        _c("transaction_id", BIGINT, True),
        _c("product_id", BIGINT, True),
        _c("quantity", INT, True, default=1),
        _c("unit_price", MONEY, True),
        _c("discount", MONEY, default=0),
        _c("total_price", MONEY, True),
        _c("created_at", TS, default=NOW),
    ),
    primary_key="item_id",
    foreign_keys=(
        ForeignKey("transaction_id", "billing_transactions", "transaction_id"),
        ForeignKey("product_id", "products", "product_id"),
    ),
)

SUPPORT_TICKETS = TableSpec(
    "support_tickets",
    (
        _c("ticket_id", BIGINT, True),
        _c("customer_id", BIGINT, True),
        _c("subject", TEXT, True, 255),
        _c("description", TEXT),
        _c("category", TEXT, max_length=100),
        _c("priority", TEXT, max_length=50, default="medium"),
        _c("status", TEXT, max_length=50, default="open"),
        _c("created_at", TS, default=NOW),
        _c("resolved_at", TS),
        _c("resolution_time_hours", MONEY),
        _c("agent_id", INT),
        _c("satisfaction_rating", INT),
    ),
    primary_key="ticket_id",
    foreign_keys=(ForeignKey("customer_id", "customers", "customer_id"),),
    description="Tracks customer support interactions",
)

PRODUCT_USAGE = TableSpec(
    "product_usage",
    (
        _c("usage_id", BIGINT, True),
        _c("customer_id", BIGINT, True),
        _c("subscription_id", BIGINT),
        _c("usage_date", DATE, True),
        _c("daily_usage_minutes", MONEY, True),
        _c("feature_usage", TEXT, is_json=True),
        _c("device_type", TEXT, max_length=100),
        _c("os_type", TEXT, max_length=100),
        _c("browser_type", TEXT, max_length=100),
        _c("created_at", TS, default=NOW),
    ),
    primary_key="usage_id",
    foreign_keys=(
        ForeignKey("customer_id", "customers", "customer_id"),
        ForeignKey("subscription_id", "subscriptions", "subscription_id"),
    ),
    description="Records customer product usage patterns",
)

# In declared order: parents before children.
TABLES: dict[str, TableSpec] = {
    t.name: t
    for t in (
        PLANS,
        PRODUCTS,
        CUSTOMERS,
        SUBSCRIPTIONS,
        SUBSCRIPTION_HISTORY,
        BILLING_TRANSACTIONS,
        TRANSACTION_ITEMS,
        SUPPORT_TICKETS,
        PRODUCT_USAGE,
    )
}
