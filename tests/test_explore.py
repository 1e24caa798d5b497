"""Exploratory statistics of the master table against pandas and NumPy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lendwise.operators import explore
from lendwise.plans import cleaning


def test_correlation_matrix_matches_pandas(spark, odd_dir):
    master = cleaning.master_table(spark, odd_dir)
    got = {(r.x, r.y): r.corr for r in explore.correlation_matrix(master).collect()}
    pdf = master.toPandas()
    pdf["Default_Flag"] = pdf["Default_Target"]
    cols = list(explore.CORRELATION_VARIABLES)
    want = pdf[cols].astype("float64").corr()
    assert len(got) == 49
    for x in cols:
        for y in cols:
            w = want.loc[x, y]
            if math.isnan(w):
                assert got[(x, y)] is None
            else:
                assert got[(x, y)] == pytest.approx(w, abs=1e-9)


def test_constant_column_gives_null_not_error(spark):
    df = spark.createDataFrame(
        [(30.0, 1.0, 700.0, 5.0, 10.0, 0.5, 0, 1) for _ in range(5)],
        "Age double, Annual_Income double, Credit_Score double, Loan_Amount double, "
        "Interest_Rate double, Debt_to_Income_Ratio double, Default_Target int, Approval_Target int",
    )
    rows = explore.correlation_matrix(df).collect()
    assert all(r.corr is None for r in rows)


def test_histogram_matches_numpy(spark, odd_dir):
    master = cleaning.master_table(spark, odd_dir)
    got = sorted(explore.credit_score_histogram(master).collect())
    scores = master.toPandas()["Credit_Score"].dropna().to_numpy()
    counts, edges = np.histogram(scores, bins=30)
    assert [r.Applications for r in got] == list(counts)
    assert [r.Bin for r in got] == list(range(1, 31))
    for r, lo, hi in zip(got, edges[:-1], edges[1:]):
        assert r.Bin_Start == pytest.approx(lo) and r.Bin_End == pytest.approx(hi)


def test_histogram_of_a_constant_column(spark):
    df = spark.createDataFrame([(700.0,)] * 4, "Credit_Score double")
    got = sorted(explore.credit_score_histogram(df).collect())
    counts, _ = np.histogram(np.array([700.0] * 4), bins=30)
    assert [r.Applications for r in got] == list(counts)
