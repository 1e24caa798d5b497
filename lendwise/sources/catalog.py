"""Catalog tables for the five raw sources, typed CSV loads and validated appends.

The source system defined its tables with constraints and loaded CSV files into them; here the
tables are Parquet tables in the Spark catalog with the declared schemas, loads read CSV with
that schema (columns by position, header skipped), and appends pass through the data-quality
rules first so only conforming rows enter.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendwise.operators import quality as q
from lendwise.schema import MASTER, RAW_SCHEMAS
from lendwise.sources.files import CSV_OPTIONS, path_exists, read_csv

AUDIT_SCHEMA = (
    "Audit_ID bigint, Loan_ID bigint, Old_Default_Status string, New_Default_Status string, "
    "Changed_At timestamp, Note string"
)


def create_tables(spark: SparkSession, database: str, replace: bool = False) -> list[str]:
    """Create ``database`` and empty Parquet tables for the five sources and the loan audit.

    Existing tables are kept unless ``replace`` is set (the source system always dropped them).
    Returns the qualified table names.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    names = []
    schemas = dict(RAW_SCHEMAS)
    for name, schema in list(schemas.items()) + [("loan_audit", None)]:
        qualified = f"`{database}`.`{name}`"
        if replace:
            spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        if not spark.catalog.tableExists(f"{database}.{name}"):
            ddl = schema.simpleString()[len("struct<"):-1].replace(":", " ") if schema else AUDIT_SCHEMA
            spark.sql(f"CREATE TABLE {qualified} ({ddl}) USING parquet")
        names.append(f"{database}.{name}")
    return names


def load_csv(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read a source CSV with the table's declared schema: comma-separated, ``"``-quoted with
    doubled inner quotes, ``\\N`` for NULL, blanks kept, header skipped, columns by position."""
    return read_csv(spark, path, RAW_SCHEMAS[table])


MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null", "None", "#N/A", "-NaN", "n/a", "\\N")

#: Types tried for a column of text, the narrowest first.
INFERRED_TYPES = ("bigint", "double", "date", "timestamp", "boolean")


def read_csv_inferred(spark: SparkSession, path: str, date_cols: Iterable[str] = ()) -> DataFrame:
    """Read a headed CSV by column name with inferred types.

    Missing-value tokens become NULL before types are inferred, so ``NA`` among numbers leaves a column
    of numbers. A column gets the narrowest type that holds all its values, and ``date_cols`` are dates.
    """
    text = spark.read.options(header="true", escape='"', multiLine="true").csv(path)
    names = {f"c{i}": name for i, name in enumerate(text.columns)}
    text = text.toDF(*names)
    text = text.select(*[F.when(~F.trim(c).isin(*MISSING_TOKENS), F.col(c)).alias(c) for c in names])
    fits = [
        (F.count(F.col(c).try_cast(kind)) == F.count(c)).alias(f"{c} {kind}") for c in names for kind in INFERRED_TYPES
    ]
    fit = text.agg(*fits, *[F.count(c).alias(c) for c in names]).first()

    def kind_of(column: str) -> str:
        if names[column] in set(date_cols):
            return "date"
        return next((kind for kind in INFERRED_TYPES if fit[column] and fit[f"{column} {kind}"]), "string")

    return text.select(*[F.col(c).try_cast(kind_of(c)).alias(name) for c, name in names.items()])


def load_master(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a stored or exported master table with its declared types; fail clearly when the file holds
    other columns (a raw loans file is not a master table)."""
    schema = StructType.fromDDL(MASTER)
    found = spark.read.parquet(path) if fmt == "parquet" else spark.read.options(**CSV_OPTIONS).csv(path)
    missing = [c for c in schema.names if c not in found.columns]
    if missing:
        raise ValueError(f"{path} is not a master table: missing {missing}")
    return found if fmt == "parquet" else read_csv(spark, path, schema)


def append_rows(
    spark: SparkSession, table: str, rows: DataFrame, target: str, parents: Mapping[str, DataFrame] | None = None
) -> tuple[int, int]:
    """Append ``rows`` of source ``table`` to the Parquet table at ``target`` (columns matched by
    name), keeping out rows that break a per-row rule, reuse a key already present or repeated in
    ``rows``, or refer to a record that is not in its table of ``parents``. Loans need the parents
    borrowers and branches, payments need loans. Returns (appended, refused)."""
    parents = parents or {}
    missing = {parent for child, _, parent in q.FOREIGN_KEYS if child == table} - set(parents)
    if missing:
        raise ValueError(f"appending to {table} needs the tables it refers to: {sorted(missing)}")
    schema = RAW_SCHEMAS[table]
    rows = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    key = q.KEYS[table]
    if path_exists(spark, target):
        existing = spark.read.schema(schema).parquet(target).select(key).distinct()
    else:
        existing = spark.createDataFrame([], f"{key} bigint")
    report = q.row_violations(table, rows).unionByName(q.primary_key_violations(table, rows))
    clashes = rows.join(existing, key, "left_semi").select(
        F.lit(table).alias("table_name"),
        F.lit("primary_key").alias("rule"),
        F.lit(key).alias("column_name"),
        F.col(key).cast("bigint").alias("key"),
    )
    orphans = q.foreign_key_violations({**parents, table: rows}, children=[table])
    report = report.unionByName(clashes).unionByName(orphans)
    passing, rejected = q.quarantine(table, rows, report)
    passing = passing.join(existing, key, "left_anti").cache()
    appended = passing.count()
    passing.write.mode("append").parquet(target)
    passing.unpersist()
    return appended, rows.count() - appended
