"""Grouped exact quantiles and the approximate cleaning fences against pandas."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lendwise.functions import quantiles
from lendwise.functions.quantiles import exact_quantiles, grouped_exact_quantiles
from lendwise.plans import cleaning
from tests.compare import raw_frame


def test_grouped_exact_quantiles_match_pandas(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(6000):
        g = rnd.choice(["a", "b", None]) if i % 50 else "solo"
        v = float(rnd.randint(0, 300)) if i % 7 else 42.0
        rows.append((g, v if i % 31 else None))
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r.g, r.p): r.quantile for r in grouped_exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75]).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v"])
    for g, part in pdf.groupby("g", dropna=False):
        key = None if (isinstance(g, float) and pd.isna(g)) else g
        for p in (0.25, 0.5, 0.75):
            assert got[(key, p)] == pytest.approx(part["v"].dropna().quantile(p))


@pytest.mark.parametrize("rows", [1, 2, 99_999, 100_001])
def test_quantiles_of_columns_and_groups_of_any_size(spark, rows):
    # The values 0, 2, 4, … in mixed order; a second column is constant, a third has no value.
    shuffled = (F.col("id") * 7919) % rows
    df = spark.range(rows).select(
        (shuffled * 2).alias("even"), F.lit(5).alias("same"), F.lit(None).cast("double").alias("none"), F.lit("g").alias("g")
    )
    got = exact_quantiles(df, ["even", "same", "none"], [0.25, 0.5])
    expected = {p: pytest.approx(2 * p * (rows - 1)) for p in (0.25, 0.5)}
    assert got == {"even": expected, "same": {0.25: 5.0, 0.5: 5.0}, "none": {0.25: None, 0.5: None}}
    grouped = grouped_exact_quantiles(df, ["g"], "even", [0.25, 0.5]).collect()
    assert {r.p: r.quantile for r in grouped} == expected


@pytest.mark.parametrize("misled", [False, True])
def test_only_values_near_a_quantile_are_moved(spark, monkeypatch, misled):
    """Few values are searched; if the approximate quantiles were far off, the result is still exact."""
    searched, search = [], quantiles._interpolated

    def counted(values, probabilities):
        searched.append(values.distinct().count())
        return search(values, probabilities)

    monkeypatch.setattr(quantiles, "_interpolated", counted)
    if misled:
        monkeypatch.setattr(quantiles, "approximate_quantiles", lambda df, columns, points, accuracy: {c: {p: 7.0 for p in points} for c in columns})
    df = spark.range(50_001).select(((F.col("id") * 7919) % 50_001).cast("double").alias("v"))
    assert exact_quantiles(df, ["v"], [0.25, 0.5, 0.75]) == {"v": {0.25: 12_500.0, 0.5: 25_000.0, 0.75: 37_500.0}}
    assert searched[0] < 500 and len(searched) == (2 if misled else 1)


def test_approximate_fences_within_rank_error(spark, odd_dir):
    rows = {(r.Table_Name, r.Column_Name): r for r in cleaning.cleaning_fences_approx(spark, odd_dir).collect()}
    assert len(rows) == 7
    raw_fill = {
        "borrowers": raw_frame(odd_dir, "borrowers").drop_duplicates(subset=["Customer_ID"]),
        "loans": raw_frame(odd_dir, "loans").drop_duplicates(subset=["Loan_ID"]),
        "payments": raw_frame(odd_dir, "payments").drop_duplicates(subset=["Payment_ID"]),
    }
    for (table, col), r in rows.items():
        s = raw_fill[table][col].astype("float64")
        if table == "payments":
            s = s.fillna(0.0)
        elif col != "Age" and col != "Loan_Term":
            s = s.fillna(s.median())
        s = s.dropna().sort_values().to_numpy()
        n = len(s)
        for p, q in ((0.25, r.Q1), (0.75, r.Q3)):
            # With tied values the quartile's rank is an interval: some rank of q lies within
            # (p ± 0.01)·n.
            assert (s < q).sum() <= (p + 0.01) * n
            assert (s <= q).sum() >= (p - 0.01) * n
        iqr = r.Q3 - r.Q1
        assert r.Lower_Fence == pytest.approx(r.Q1 - 1.5 * iqr)
        assert r.Upper_Fence == pytest.approx(r.Q3 + 1.5 * iqr)
