"""Early warnings on hand-worked rows, and input drift against its definition."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from lendwise.functions.ordering import total_before
from tests.records import  table

EARLIER = (dt.date(2024, 7, 1), dt.date(2024, 12, 31))
RECENT = (dt.date(2025, 1, 1), dt.date(2025, 6, 30))


def test_running_total_of_a_key_that_spans_partitions(spark):
    rows = spark.range(1000).select(F.lit("hot").alias("k"), F.col("id").alias("at"), F.lit(2).alias("n"))
    rows = rows.unionByName(spark.sql("SELECT 'cold' AS k, 5L AS at, 7 AS n"))
    totals = {(r.k, r.at): r.before for r in total_before(rows, "k", "at", "n", "before").collect()}
    assert totals == {("hot", i): 2 * i for i in range(1000)} | {("cold", 5): 0}
