"""Read the raw lending tables with their declared schemas.

A table lives at ``<data_dir>/<name>.parquet``, a single file or a folder of part files. Rows
keep their delivery order through ``POSITION``: the file path and the row's index inside that
file, taken from Parquet's hidden ``_metadata`` column at the scan, so "first in file order"
holds however Spark splits the files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.schema import LATER_SCHEMAS, RAW_SCHEMAS

POSITION = "_position"


class SchemaMismatch(ValueError):
    """A source's columns or types differ from the declared schema."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _same_type(found: T.DataType, declared: T.DataType) -> bool:
    return found.simpleString() == declared.simpleString()


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Fail when names, order or types differ; nullability is not part of the check."""
    got = [(f.name, f.dataType.simpleString()) for f in found.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        raise SchemaMismatch(f"{name}: expected columns {want}, found {got}")


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    *,
    position: bool = False,
    validate: bool = True,
) -> DataFrame:
    """Read raw table ``name`` from ``data_dir`` with its declared schema.

    ``validate`` compares the files' own schema (a footer read) with the declaration and
    raises :class:`SchemaMismatch` instead of reading columns by position. ``position`` adds
    the ``_position`` struct (file path, row index) that orders rows as delivered.
    """
    declared = RAW_SCHEMAS[name] if name in RAW_SCHEMAS else LATER_SCHEMAS[name]
    path = table_path(data_dir, name)
    if validate:
        check_schema(spark.read.parquet(path).schema, declared, name)
    df = spark.read.schema(declared).parquet(path)
    if position:
        df = df.withColumn(POSITION, file_position())
    return df


def file_position() -> Column:
    """(file path, row index in file): sorts rows in the order they were delivered."""
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    )


@dataclass(frozen=True)
class RawTables:
    """The raw tables of one delivery, read lazily."""

    borrowers: DataFrame
    branches: DataFrame
    loans: DataFrame
    payments: DataFrame
    loan_updates: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str, *, position: bool = False) -> RawTables:
        return cls(
            **{
                name: read_table(spark, data_dir, name, position=position)
                for name in RAW_SCHEMAS
            }
        )
