"""Data-quality checks of the raw tables against the lender's schema rules.

Every delivered row is checked, so a repeated row repeats its violations. The per-row rules
(not_null, range, domain, length) are evaluated in one pass per table: each row emits an
array of the rules it breaks, exploded into violation rows. Primary keys need a grouped count
and foreign keys an anti join against the parent's distinct keys.

Violations have the columns (table_name, rule, column_name, key), key being the row's first
column. Rows with any violation can be quarantined; passing rows stay unchanged.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.schema import (
    APPROVAL_STATUSES,
    DEFAULT_STATUSES,
    KEYS,
    PAYMENT_STATUSES,
    RAW_SCHEMAS,
)

CHECKED_TABLES = ("borrowers", "branches", "loans", "payments")

# Columns that may be NULL without breaking a rule.
OPTIONAL = {"payments": ("Received_At",)}

# Inclusive value ranges; a bound of None is open.
RANGES = {
    "borrowers": {"Age": (18, 75), "Credit_Score": (300, 900), "Annual_Income": (0, None)},
    "loans": {"Loan_Term": (6, 360), "Interest_Rate": (0, 40)},
    "payments": {"Payment_Amount": (0, None)},
}
# Strictly positive columns.
POSITIVE = {"loans": ("Loan_Amount",)}

DOMAINS = {
    "loans": {"Approval_Status": APPROVAL_STATUSES, "Default_Status": DEFAULT_STATUSES},
    "payments": {"Payment_Status": PAYMENT_STATUSES},
}

# Longest allowed value in Unicode code points.
MAX_LENGTHS = {
    "borrowers": {
        "Name": 100,
        "Gender": 20,
        "Marital_Status": 20,
        "Education": 50,
        "Occupation": 50,
        "City": 80,
        "State": 80,
    },
    "branches": {"Branch_Name": 120, "City": 80, "State": 80},
    "loans": {"Loan_Type": 30},
}

# (child table, column, parent table)
FOREIGN_KEYS = (
    ("loans", "Customer_ID", "borrowers"),
    ("loans", "Branch_ID", "branches"),
    ("payments", "Loan_ID", "loans"),
)

VIOLATION_SCHEMA = "table_name string, rule string, column_name string, key bigint"


def _row_checks(table: str) -> list[tuple[str, str, Column]]:
    """(rule, column, broken?) for every per-row rule of ``table``."""
    checks = []
    optional = OPTIONAL.get(table, ())
    for field in RAW_SCHEMAS[table].fields:
        if field.name not in optional:
            checks.append(("not_null", field.name, F.col(field.name).isNull()))
    for col, (low, high) in RANGES.get(table, {}).items():
        c = F.col(col)
        broken = F.lit(False)
        if low is not None:
            broken = broken | (c < F.lit(low))
        if high is not None:
            broken = broken | (c > F.lit(high))
        checks.append(("range", col, c.isNotNull() & broken))
    for col in POSITIVE.get(table, ()):
        checks.append(("range", col, F.col(col).isNotNull() & (F.col(col) <= 0)))
    for col, allowed in DOMAINS.get(table, {}).items():
        checks.append(("domain", col, F.col(col).isNotNull() & ~F.col(col).isin(*allowed)))
    for col, limit in MAX_LENGTHS.get(table, {}).items():
        checks.append(("length", col, F.length(F.col(col)) > F.lit(limit)))
    return checks


def row_violations(table: str, df: DataFrame) -> DataFrame:
    """not_null, range, domain and length violations of every row of ``table``."""
    key = KEYS[table]
    entries = [
        F.when(broken, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name")))
        for rule, col, broken in _row_checks(table)
    ]
    flagged = df.select(F.col(key).alias("key"), F.array_compact(F.array(*entries)).alias("_v"))
    return flagged.select(
        F.lit(table).alias("table_name"), F.inline("_v"), F.col("key").cast("bigint").alias("key")
    ).select("table_name", "rule", "column_name", "key")


def primary_key_violations(table: str, df: DataFrame) -> DataFrame:
    """One row per key value delivered more than once."""
    key = KEYS[table]
    dup = df.groupBy(key).count().filter(F.col("count") > 1)
    return dup.select(
        F.lit(table).alias("table_name"),
        F.lit("primary_key").alias("rule"),
        F.lit(key).alias("column_name"),
        F.col(key).cast("bigint").alias("key"),
    )


def foreign_key_violations(
    tables: Mapping[str, DataFrame], children: Collection[str] = CHECKED_TABLES
) -> DataFrame:
    """Rows of ``children`` whose non-NULL reference is absent from the parent table."""
    out = next(iter(tables.values())).sparkSession.createDataFrame([], VIOLATION_SCHEMA)
    for child, col, parent in FOREIGN_KEYS:
        if child not in children:
            continue
        parent_keys = tables[parent].select(F.col(KEYS[parent]).alias(col)).distinct()
        orphans = (
            tables[child]
            .filter(F.col(col).isNotNull())
            .join(parent_keys, col, "left_anti")
            .select(
                F.lit(child).alias("table_name"),
                F.lit("foreign_key").alias("rule"),
                F.lit(col).alias("column_name"),
                F.col(KEYS[child]).cast("bigint").alias("key"),
            )
        )
        out = out.unionByName(orphans)
    return out


def data_quality_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Every constraint violation in the raw borrowers, branches, loans and payments."""
    parts = []
    for t in CHECKED_TABLES:
        parts.append(row_violations(t, tables[t]))
        parts.append(primary_key_violations(t, tables[t]))
    parts.append(foreign_key_violations(tables))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine(table: str, df: DataFrame, violations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (passing rows, rejected rows) by the violation report.

    A row is rejected when its own per-row rules fail, its key is duplicated, or one of its
    references is an orphan; its rejection reasons are listed in ``Violations``.
    """
    return split_marked(mark_violations(table, df, violations))


def mark_violations(table: str, df: DataFrame, violations: DataFrame) -> DataFrame:
    """``df`` with ``Violations``: the rules each row breaks (empty when it passes)."""
    key = KEYS[table]
    checks = _row_checks(table)
    own = F.array_compact(
        F.array(*[F.when(broken, F.lit(f"{rule}:{col}")) for rule, col, broken in checks])
    )
    keyed = (
        violations.filter(
            (F.col("table_name") == table) & F.col("rule").isin("primary_key", "foreign_key")
        )
        .groupBy(F.col("key").alias(key))
        .agg(F.collect_set(F.concat_ws(":", "rule", "column_name")).alias("_keyed"))
    )
    marked = df.withColumn("_own", own).join(keyed, key, "left")
    reasons = F.array_union(F.col("_own"), F.coalesce(F.col("_keyed"), F.array().cast("array<string>")))
    return marked.withColumn("Violations", reasons).drop("_own", "_keyed")


def split_marked(marked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing rows unchanged, rejected rows with their Violations)."""
    passing = marked.filter(F.size("Violations") == 0).drop("Violations")
    rejected = marked.filter(F.size("Violations") > 0)
    return passing, rejected


def type_violations(table: str, text: DataFrame) -> DataFrame:
    """Values of a text extract (every column a string, as read from CSV) that do not fit the
    declared type: a non-empty value whose cast yields NULL (bad number, date, timestamp, or a
    decimal beyond its precision). One row per broken value, rule ``type``."""
    key = KEYS[table]
    entries = []
    for field in RAW_SCHEMAS[table].fields:
        if field.dataType.simpleString() == "string":
            continue
        raw = F.col(field.name)
        fits = F.trim(raw).try_cast(field.dataType)
        broken = raw.isNotNull() & (F.trim(raw) != "") & fits.isNull()
        entries.append(F.when(broken, F.struct(F.lit("type").alias("rule"), F.lit(field.name).alias("column_name"))))
    flagged = text.select(
        F.trim(F.col(key)).try_cast("bigint").alias("key"),
        F.array_compact(F.array(*entries)).alias("_v"),
    )
    return flagged.select(F.lit(table).alias("table_name"), F.inline("_v"), "key").select(
        "table_name", "rule", "column_name", "key"
    )
