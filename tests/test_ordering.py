"""Distributed row numbering, NTILE tiles and keep-first against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from lendwise.functions.ordering import global_row_number, keep_first, ntile_from_position


def test_global_row_number_is_a_total_order(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 50) if i % 9 else None, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "score int, id int")
    numbered, total = global_row_number(df, [F.desc_nulls_last("score"), F.asc("id")], partitions=5)
    got = [(r.score, r.id) for r in numbered.orderBy("_row_number").collect()]
    want = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    assert got == want
    assert {r._total for r in numbered.select("_total").distinct().collect()} == {3000}


def test_ntile_matches_the_sql_definition(spark):
    for n_rows in (0, 1, 7, 10, 23, 101):
        df = spark.range(n_rows).withColumnRenamed("id", "p")
        tiles = df.select(
            "p", ntile_from_position(F.col("p"), F.lit(n_rows).cast("long"), 10).alias("t")
        ).orderBy("p")
        got = [r.t for r in tiles.collect()]
        q, r = divmod(n_rows, 10)
        want = []
        for tile in range(1, 11):
            want += [tile] * (q + (1 if tile <= r else 0))
        assert got == want


def test_keep_first_takes_the_earliest_position(spark):
    rows = [(1, "late", 5), (1, "early", 2), (2, None, 9), (None, "nullkey", 1), (None, "x", 0)]
    df = spark.createDataFrame(rows, "k long, v string, _position long")
    got = {(r.k, r.v) for r in keep_first(df, "k").collect()}
    assert got == {(1, "early"), (2, None), (None, "x")}


def test_previous_in_key_matches_lag_with_a_hot_key(spark):
    from pyspark.sql import Window

    from lendwise.functions.ordering import previous_in_key

    rnd = random.Random(5)
    # Key 1 holds most rows, so it spans several range partitions.
    rows = [(1 if i % 3 else rnd.randint(2, 40), rnd.randint(0, 500), i, rnd.choice("abc")) for i in range(4000)]
    df = spark.createDataFrame(rows, "k int, t int, pos int, v string")
    got = previous_in_key(df, ["k"], ["t", "pos"], "v", "prev", partitions=7)
    want = df.withColumn("prev", F.lag("v").over(Window.partitionBy("k").orderBy("t", "pos")))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
