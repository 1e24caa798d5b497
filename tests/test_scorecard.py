"""Scorecard bins against trying every set of limits, on made-up loans."""

from __future__ import annotations

from itertools import combinations
from math import ceil, log
from random import Random

import pytest

from lendwise.operators.scorecard import best_bins, scorecard_bins


def _value(counts, ends):
    """Information value of a set of bins, or None if it isn't allowed."""
    total = [sum(n[k] for n in counts) for k in (0, 1)]
    bins = [[sum(n[k] for n in counts[a:b]) for k in (0, 1)] for a, b in zip((0, *ends), ends, strict=False)]
    if not all(good and bad for good, bad in bins):
        return None
    shares = [bad / (good + bad) for good, bad in bins]
    pairs = list(zip(shares, shares[1:], strict=False))
    if not (all(a < b for a, b in pairs) or all(a > b for a, b in pairs)):
        return None
    return sum((g / total[0] - b / total[1]) * log(g / total[0] / (b / total[1])) for g, b in bins)


def _exhaustive(counts):
    n = len(counts)
    tried = [(*inner, n) for k in range(n) for inner in combinations(range(1, n), k)]
    allowed = [(-round(value, 9), len(ends), list(ends)) for ends in tried if (value := _value(counts, ends)) is not None]
    return min(allowed)[2] if allowed else None


def test_bins_equal_trying_every_set():
    pick = Random(2)
    for _ in range(300):
        counts = [(pick.randrange(9), pick.randrange(5)) for _ in range(pick.randrange(1, 8))]
        assert best_bins(counts) == _exhaustive(counts)


def test_limits_and_bins_of_loans(spark):
    pick = Random(7)
    rows = [(pick.choice([None, *range(40)]), i % 3 / 7, None) for i in range(500)]
    rows = [(x, y, z, int(pick.random() < (0.1 if (x or 0) < 20 else 0.4))) for x, y, z in rows]
    found = scorecard_bins(spark.createDataFrame(rows, "x int, y double, z double, bad int"), ["x", "y", "z"], "bad").collect()
    for column, name in enumerate("xyz"):
        known = sorted((row[column], row[3]) for row in rows if row[column] is not None)
        values = [value for value, _ in known]
        limits = sorted({values[ceil(i * len(values) / 20) - 1] for i in range(1, 20)}) if values else []
        edges = [float("-inf"), *limits, float("inf")]
        counts = [[sum(a < v <= b and bad == k for v, bad in known) for k in (0, 1)] for a, b in zip(edges, edges[1:], strict=False)]
        counts = counts[:-1] if not sum(counts[-1]) else counts
        got = [r for r in found if r.Input == name]
        if not known:
            assert not got
            continue
        ends = best_bins(counts)
        assert [r.Upper_Limit for r in got] == [float(limits[e - 1]) for e in ends[:-1]] + [None]
        assert sum(r.Loans for r in got) == len(known) and got[0].Information_Value == pytest.approx(_value(counts, ends))
