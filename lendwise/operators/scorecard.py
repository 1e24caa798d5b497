"""Credit scorecard: cut numeric inputs into the bins that best separate bad loans from good ones.

A column's possible limits are its twentieths, found by the distributed quantile search. Spark counts good and bad
loans between neighbouring limits; from there on a column is at most twenty pairs of counts, however many
loans there are, and dynamic programming over them finds the best bins.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, log

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions.quantiles import exact_quantiles

PARTS = 20
BINS_SCHEMA = (
    "Input string, Bin int, Upper_Limit double, Loans bigint, Defaults bigint, Weight double, Information_Value double"
)


def possible_limits(loans: DataFrame, columns: Sequence[str], parts: int = PARTS) -> dict[str, list[float]]:
    """Per column, the smallest values with at least 1, 2, ... parts of the non-NULL rows at or below them."""
    sizes = loans.agg(*[F.count(c).alias(c) for c in columns]).first().asDict()
    near: dict[str, list[float]] = {}
    for size in {*sizes.values()} - {0}:
        # A little beyond the wanted row, so that rounding never leads to the row before it.
        places = [min(1.0, (ceil(i * size / parts) - 0.75) / max(size - 1, 1)) for i in range(1, parts)]
        own = [c for c in columns if sizes[c] == size]
        near |= {c: sorted({*values.values()}) for c, values in exact_quantiles(loans, own, sorted({*places})).items()}
    if not near:
        return {}
    below = [F.max(F.when(F.col(c) <= value, F.col(c))).alias(f"{c} {i}") for c, values in near.items() for i, value in enumerate(values)]
    exact = loans.agg(*below).first()
    return {c: sorted({float(exact[f"{c} {i}"]) for i in range(len(values))}) for c, values in near.items()}


def best_bins(counts: Sequence[tuple[int, int]]) -> list[int] | None:
    """Ends of the bins with the greatest information value; ``counts`` has (good, bad) rows per segment.

    Every bin holds good and bad rows, and the bad share strictly rises or strictly falls from bin to bin. Of
    equal values the one with fewer bins wins, then the one with the lower first differing end. None if
    one of the classes is empty.
    """
    sums = [(0, 0)]
    for good, bad in counts:
        sums.append((sums[-1][0] + good, sums[-1][1] + bad))
    all_good, all_bad = sums[-1]
    found = []
    for rising in (True, False):
        # The best way to end with the bin of the segments from start to end, by (start, end).
        best: dict[tuple[int, int], tuple[float, int, list[int]]] = {}
        for end in range(1, len(sums)):
            for start in range(end):
                good, bad = (sums[end][k] - sums[start][k] for k in (0, 1))
                if not good or not bad:
                    continue
                g, b = good / all_good, bad / all_bad
                before = [(0.0, 0, [])] if not start else []
                for earlier in range(start):
                    if (earlier, start) in best:
                        past_good, past_bad = (sums[start][k] - sums[earlier][k] for k in (0, 1))
                        change = bad * past_good - past_bad * good
                        if change > 0 if rising else change < 0:
                            before.append(best[earlier, start])
                if before:
                    value, bins, ends = min(before)
                    best[start, end] = (round(value - (g - b) * log(g / b), 12), bins + 1, [*ends, end])
        found += [way for (_, end), way in best.items() if end == len(sums) - 1]
    return min(found)[2] if found else None


def scorecard_bins(loans: DataFrame, columns: Sequence[str], bad: str) -> DataFrame:
    """The best bins of each of ``columns``, where the column ``bad`` is 1 for bad loans and 0 for good ones.

    A limit belongs to the bin below it, and the last bin has none. ``Weight`` is the log of the bin's share of all good
    loans over its share of all bad ones.
    """
    limits = possible_limits(loans, columns)
    rows = []
    if limits:
        segments = [
            F.struct(
                F.lit(c).alias("column"),
                sum(((F.col(c) > end).cast("int") for end in ends), F.lit(0)).alias("segment"),
                F.col(c).isNotNull().alias("known"),
            )
            for c, ends in limits.items()
        ]
        counted = loans.select(bad, F.inline(F.array(*segments))).filter("known").groupBy("column", "segment")
        found = {(r["column"], r["segment"]): (r["good"], r["bad"]) for r in counted.agg(F.count_if(F.col(bad) == 0).alias("good"), F.count_if(F.col(bad) == 1).alias("bad")).collect()}
        for c, ends in limits.items():
            counts = [found.get((c, i), (0, 0)) for i in range(len(ends) + 1)]
            counts = counts[: max(i for i, n in enumerate(counts) if sum(n)) + 1]
            rows += _described(c, ends, counts)
    return loans.sparkSession.createDataFrame(rows, BINS_SCHEMA)


def _described(column: str, limits: list[float], counts: list[tuple[int, int]]) -> list[tuple]:
    ends = best_bins(counts)
    if ends is None:
        return []
    all_good, all_bad = (sum(n[k] for n in counts) for k in (0, 1))
    bins = [tuple(sum(n[k] for n in counts[start:end]) for k in (0, 1)) for start, end in zip([0, *ends], ends, strict=False)]
    weights = [log(good / all_good / (bad / all_bad)) for good, bad in bins]
    total = sum((good / all_good - bad / all_bad) * w for (good, bad), w in zip(bins, weights, strict=True))
    return [
        (column, i + 1, limits[end - 1] if i + 1 < len(ends) else None, good + bad, bad, weight, total)
        for i, (end, (good, bad), weight) in enumerate(zip(ends, bins, weights, strict=True))
    ]
