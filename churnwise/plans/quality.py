"""Data-quality audits of the declared constraints, and a quarantining load.

The source declares NOT NULL, primary keys, one unique email, fourteen foreign
keys, maximum text lengths and a JSON column, but the files do not enforce
them. Every audit returns rows of ``table_name, column_name, rule, violations``
including zero counts, so reports from different days line up.

Cost: not-null, length and JSON checks of a table run in one aggregate over a
single scan. All key checks share one grouped shuffle with map-side partial
counts. Reference checks first reduce each child to distinct keys with row
counts, so a hot key costs one row per map task, and all references to one
parent share a single anti-join against the parent's distinct keys.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.sources.schema import TABLES, TableSpec
from churnwise.sources.storage import dataset_tag, run_path
from churnwise.sources.tables import DomainTables

AUDIT_SCHEMA = "table_name string, column_name string, rule string, violations bigint"


def _stack(table: str, checks: list[tuple[str, str, Column]], source: DataFrame) -> DataFrame:
    """One aggregate over ``source``; one output row per (column, rule)."""
    if not checks:
        return source.sparkSession.createDataFrame([], AUDIT_SCHEMA)
    agg = source.agg(*[expr.alias(f"_v{i}") for i, (_, _, expr) in enumerate(checks)])
    rows = F.array(
        *[
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(col).alias("column_name"),
                F.lit(rule).alias("rule"),
                F.col(f"_v{i}").cast("bigint").alias("violations"),
            )
            for i, (col, rule, _) in enumerate(checks)
        ]
    )
    return agg.select(F.inline(rows))


def not_null_checks(spec: TableSpec) -> list[tuple[str, str, Column]]:
    return [
        (c.name, "not_null", F.count_if(F.col(c.name).isNull()))
        for c in spec.columns
        if c.not_null
    ]


def is_json(value: Column) -> Column:
    """Whether a text is exactly one JSON document; repeated names in an object are allowed.

    The parsers stop after the first document, so the text is also read as the content
    of an array and of an object: only a single document fits both. They take single
    quotes as well, which may stand inside strings only.
    """
    one = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    member = F.size(F.json_object_keys(F.concat(F.lit('{"a":'), value, F.lit("}")))) == 1
    bare = F.regexp_replace(value, r'"[^"\\]*+(?:\\.[^"\\]*+)*+"', "")
    return F.coalesce(one & member & ~bare.contains("'"), F.lit(False))


def type_fit_checks(spec: TableSpec) -> list[tuple[str, str, Column]]:
    checks = [
        (c.name, "max_length", F.count_if(F.char_length(c.name) > c.max_length))
        for c in spec.columns
        if c.max_length is not None
    ]
    checks += [
        (c.name, "json", F.count_if(F.col(c.name).isNotNull() & ~is_json(F.col(c.name))))
        for c in spec.columns
        if c.is_json
    ]
    return checks


def not_null_audit(tables: DomainTables) -> DataFrame:
    parts = [_stack(n, not_null_checks(s), tables.table(n)) for n, s in TABLES.items()]
    return reduce(DataFrame.unionByName, parts)


def type_fit_audit(tables: DomainTables) -> DataFrame:
    parts = [_stack(n, type_fit_checks(s), tables.table(n)) for n, s in TABLES.items()]
    return reduce(DataFrame.unionByName, parts)


def row_checks_audit(tables: DomainTables) -> DataFrame:
    """Not-null and type-fit rows of every table from one scan per table."""
    parts = [
        _stack(n, not_null_checks(s) + type_fit_checks(s), tables.table(n))
        for n, s in TABLES.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def key_uniqueness_audit(tables: DomainTables) -> DataFrame:
    """Distinct non-null values occurring in two or more rows, per checked column.

    Every checked column's values, tagged with table and column and compared as
    their exact text, go through one grouped shuffle with map-side counts.
    """
    checks = [
        (name, col, rule)
        for name, spec in TABLES.items()
        for col, rule in [(spec.primary_key, "primary_key")] + [(u, "unique") for u in spec.unique]
    ]
    values = reduce(
        DataFrame.unionByName,
        [
            tables.table(name).select(
                F.lit(name).alias("table_name"),
                F.lit(col).alias("column_name"),
                F.col(col).cast("string").alias("value"),
            ).where(F.col("value").isNotNull())
            for name, col, _ in checks
        ],
    )
    repeated = (
        values.groupBy("table_name", "column_name", "value")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("table_name", "column_name")
        .agg(F.count_if(F.col("_n") > 1).alias("_v"))
    )
    names = tables.spark.createDataFrame(checks, "table_name string, column_name string, rule string")
    return names.join(repeated, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", "rule", F.coalesce(F.col("_v"), F.lit(0)).cast("bigint").alias("violations")
    )


def orphan_key_audit(tables: DomainTables) -> DataFrame:
    """Child rows whose non-null foreign key matches no parent key.

    Child keys are first reduced to (key, rows) per reference; all references
    to the same parent key share one anti-join against its distinct keys.
    """
    refs: dict[tuple[str, str], list[tuple[str, str]]] = {}
    for name, spec in TABLES.items():
        for fk in spec.foreign_keys:
            refs.setdefault((fk.parent_table, fk.parent_column), []).append((name, fk.column))
    parts = []
    for (parent_table, parent_col), children in refs.items():
        keys = reduce(
            DataFrame.unionByName,
            [
                tables.table(child)
                .where(F.col(col).isNotNull())
                .groupBy(F.col(col).alias("_key"))
                .agg(F.count(F.lit(1)).alias("_n"))
                .select(F.lit(child).alias("table_name"), F.lit(col).alias("column_name"), "_key", "_n")
                for child, col in children
            ],
        )
        parent = tables.table(parent_table).select(F.col(parent_col).alias("_key")).distinct()
        parts.append(
            keys.join(parent, "_key", "left_anti")
            .groupBy("table_name", "column_name")
            .agg(F.sum("_n").alias("_v"))
        )
    orphans = reduce(DataFrame.unionByName, parts)
    names = tables.spark.createDataFrame(
        [(child, col, "foreign_key") for children in refs.values() for child, col in children],
        "table_name string, column_name string, rule string",
    )
    return names.join(orphans, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", "rule", F.coalesce(F.col("_v"), F.lit(0)).cast("bigint").alias("violations")
    )


def constraint_audit(tables: DomainTables) -> DataFrame:
    """The union of all four audits, one row per (table, column, rule)."""
    return reduce(
        DataFrame.unionByName,
        [row_checks_audit(tables), key_uniqueness_audit(tables), orphan_key_audit(tables)],
    )


def run_not_null_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return not_null_audit(DomainTables(spark, source_dir))


def run_key_uniqueness_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return key_uniqueness_audit(DomainTables(spark, source_dir))


def run_orphan_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return orphan_key_audit(DomainTables(spark, source_dir))


def run_type_fit_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return type_fit_audit(DomainTables(spark, source_dir))


def run_constraint_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit all nine tables and write the report as a table."""
    report = constraint_audit(DomainTables(spark, source_dir))
    path = run_path(spark, "constraint_audit", dataset_tag(source_dir))
    report.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Columns of a transaction the database requires, and text limits it checks.
_TX_REQUIRED = [
    "transaction_id",
    "customer_id",
    "transaction_date",
    "amount",
    "payment_status",
    "transaction_type",
]


def check_transactions(
    transactions: DataFrame,
    customers: DataFrame,
    subscriptions: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Distinct transaction rows with ``reasons``, the array of row rules each breaks.

    Each foreign key is first reduced to its values without a parent, of which there
    are few. Rows without a key are spread over all tasks instead of meeting in one.
    """
    spec = TABLES["billing_transactions"]
    flagged = transactions.distinct()
    orphan = F.lit(False)
    for parent, key in ((customers, "customer_id"), (subscriptions, "subscription_id"), (products, "product_id")):
        missing = (
            transactions.select(key).where(F.col(key).isNotNull()).distinct().join(parent.select(key), key, "left_anti")
        )
        no_key = F.concat(F.lit("none "), F.xxhash64(*spec.column_names).cast("string"))
        flagged = flagged.withColumn("_key", F.coalesce(F.col(key).cast("string"), no_key)).join(
            missing.select(F.col(key).cast("string").alias("_key"), F.lit(True).alias(f"_no_{key}")), "_key", "left"
        ).drop("_key")
        orphan = orphan | F.col(f"_no_{key}").isNotNull()
    not_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in _TX_REQUIRED])
    too_long = reduce(
        lambda a, b: a | b,
        [
            F.coalesce(F.char_length(c.name) > c.max_length, F.lit(False))
            for c in spec.columns
            if c.max_length is not None
        ],
    )
    reasons = F.filter(
        F.array(
            F.when(not_null, F.lit("not_null")),
            F.when(orphan, F.lit("foreign_key")),
            F.when(too_long, F.lit("max_length")),
        ),
        lambda r: r.isNotNull(),
    )
    return flagged.withColumn("reasons", reasons).select(*spec.column_names, "reasons")


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)`` rows of :func:`check_transactions`.

    ``rejected`` keeps ``reasons``. A transaction id with two different valid rows is
    rejected under ``primary_key``.
    """
    valid = checked.where(F.size("reasons") == 0)
    repeated = valid.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("transaction_id")
    accepted = valid.join(repeated, "transaction_id", "left_anti").drop("reasons")
    copies = valid.join(repeated, "transaction_id", "left_semi").withColumn("reasons", F.array(F.lit("primary_key")))
    return accepted, checked.where(F.size("reasons") > 0).unionByName(copies)


def run_quarantine_invalid_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write accepted and quarantined transactions; return (transaction_id, rule)."""
    t = DomainTables(spark, source_dir)
    checked = check_transactions(t.transactions, t.customers, t.subscriptions, t.products)
    base = run_path(spark, "transactions_load", dataset_tag(source_dir))
    checked.write.mode("overwrite").parquet(f"{base}/checked")
    accepted, rejected = split_checked(spark.read.parquet(f"{base}/checked"))
    accepted.write.mode("overwrite").parquet(f"{base}/accepted")
    rejected.write.mode("overwrite").parquet(f"{base}/quarantine")
    return (
        spark.read.parquet(f"{base}/quarantine")
        .select("transaction_id", F.explode("reasons").alias("rule"))
        .distinct()
    )
