"""Where the raw, cleaned and reporting layers live, and how a table is written to one.

A layer table is a Parquet folder. Writing replaces the folder's contents (a rerun never
appends twice) and the job continues from the written files, which also cuts the lineage.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from lendwise.session import output_root

LAYERS = ("raw", "cleaned", "reporting", "quality", "operational", "exports", "models")


def source_tag(data_dir: str) -> str:
    """A short stable name for a source folder, so outputs of different sources never mix."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]


def layer_path(
    spark: SparkSession, layer: str, table: str, data_dir: str, root: str | None = None
) -> str:
    """``<root>/<layer>/<source tag>/<table>``; ``root`` defaults to the session's output root."""
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}")
    base = (root or output_root(spark)).rstrip("/")
    return f"{base}/{layer}/{source_tag(data_dir)}/{table}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and return the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
