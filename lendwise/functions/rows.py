"""Combining one-row results without joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def combine_one_row(*frames: DataFrame) -> DataFrame:
    """One row holding the columns of several one-row frames (distinct column names).

    The frames are stacked with missing columns as NULL and collapsed with ``first`` ignoring
    NULLs: a union and a global aggregate over a handful of rows, no join.
    """
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    columns = [c for f in frames for c in f.columns]
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns])


def scalar(df: DataFrame, column: str):
    """The value of ``column`` in a one-row frame (a bounded statistic brought to the driver)."""
    rows = df.select(column).collect()
    return rows[0][0] if rows else None
