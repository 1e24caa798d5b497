"""Quantiles of numeric columns: exact with linear interpolation, or approximate.

Exact quantiles (the p·(n−1)-th value of the sorted non-NULL values, interpolated between its
neighbours) must not funnel a column into one task: Spark's exact ``percentile`` keeps every
distinct value of the column in one aggregation buffer, which breaks on money columns at scale.
Here rows are counted per distinct value, so a value that many rows share is one row afterwards.
The counts are range-partitioned by value, and the sums per partition tell which partitions hold
the wanted positions. Only those are sorted and summed up value by value. Columns and groups of
every size take this same path; for whole columns, approximate quantiles first narrow down the values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.session import materialize


def _interpolated(values: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Exact quantiles of ``_value`` per ``_key`` (a struct, whose NULL fields count as equal).

    Returns ``_key``, ``p``, ``quantile`` and its neighbours ``a`` and ``b``; keys without a non-NULL value have no row.
    """
    counted = values.filter(F.col("_value").isNotNull()).groupBy("_key", "_value").agg(F.count(F.lit(1)).alias("_rows"))
    # Written once: range bounds are sampled anew whenever the partitioning is computed.
    ranged = materialize(counted.repartitionByRange("_key", "_value").withColumn("_part", F.spark_partition_id()))

    # One row per partition and key from here on.
    of_key = Window.partitionBy("_key")
    parts = (
        ranged.groupBy("_part", "_key")
        .agg(F.sum("_rows").alias("_held"))
        .withColumn("_upto", F.sum("_held").over(of_key.orderBy("_part")))
        .withColumn("_last", F.sum("_held").over(of_key) - 1)
        .withColumn("_before", F.col("_upto") - F.col("_held"))
    )
    targets = []
    for p in probabilities:
        place = F.lit(float(p)) * F.col("_last")
        low = F.floor(place)
        targets.append(
            F.struct(
                F.lit(float(p)).alias("p"),
                low.alias("low"),
                F.least(low + 1, F.col("_last")).alias("high"),
                (place - low).alias("t"),
            )
        )
    sought = parts.select(
        "_part",
        "_key",
        "_before",
        F.filter(
            F.array(*targets), lambda at: (at["high"] >= F.col("_before")) & (at["low"] < F.col("_upto"))
        ).alias("_targets"),
    ).filter(F.size("_targets") > 0)

    running = F.sum("_rows").over(Window.partitionBy("_part", "_key").orderBy("_value"))
    placed = (
        ranged.join(sought, ["_part", "_key"])
        .withColumn("_end", F.col("_before") + running)
        .select("_key", "_value", "_end", (F.col("_end") - F.col("_rows")).alias("_start"), F.inline("_targets"))
    )

    def value_at(place: str) -> Column:
        return F.max(F.when((F.col("_start") <= F.col(place)) & (F.col(place) < F.col("_end")), F.col("_value")))

    found = placed.groupBy("_key", "p", "t").agg(value_at("low").alias("a"), value_at("high").alias("b"))
    # Interpolated from the nearer neighbour, as NumPy does, for identical results.
    gap, t = F.col("b") - F.col("a"), F.col("t")
    quantile = F.when(t >= 0.5, F.col("b") - gap * (1 - t)).otherwise(F.col("a") + gap * t)
    return found.select("_key", "p", quantile.alias("quantile"), "a", "b")


def _between(value: Column, ranges: Sequence[tuple[float, float]]) -> Column:
    """``value`` where it lies in one of the ascending ``ranges``; all values of each gap become one value of that gap."""
    kept, end = F.when(value.isNull(), None), None
    for low, high in ranges:
        gap = float("-inf") if end is None else end / 2 + low / 2
        kept, end = kept.when(value < low, gap).when(value <= high, value), high
    return kept.otherwise(float("inf"))


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float], accuracy: int = 10_000
) -> dict[str, dict[float, float | None]]:
    """Exact, linearly interpolated quantiles: ``{column: {p: value}}`` (None for no values).

    Approximate quantiles a little below and above each wanted one tell where it lies. The values between these
    ranges only count as many, so few rows are left to move. Should a quantile not lie in its range, its column is
    searched in full.
    """
    result: dict[str, dict[float, float | None]] = {c: dict.fromkeys(probabilities) for c in columns}
    if not columns or not probabilities:
        return result
    margin = 4 / accuracy
    around = {p: (max(p - margin, 0.0), min(p + margin, 1.0)) for p in sorted(probabilities)}
    near = approximate_quantiles(df, columns, sorted({at for pair in around.values() for at in pair}), accuracy)
    ranges = {c: {p: (near[c][low], near[c][high]) for p, (low, high) in around.items()} for c in columns}

    def search(names: Sequence[str], narrowed: bool) -> set[str]:
        """Fill in the quantiles of the columns ``names``; returns those with one outside its range."""
        entries, outside = [], set()
        for c in names:
            value = F.col(c).cast("double")
            value = _between(value, list(ranges[c].values())) if narrowed else value
            entries.append(F.struct(F.struct(F.lit(c).alias("column")).alias("_key"), value.alias("_value")))
        for row in _interpolated(df.select(F.inline(F.array(*entries))), probabilities).collect():
            c, p = row["_key"]["column"], row["p"]
            result[c][p] = row["quantile"]
            if not ranges[c][p][0] <= row["a"] <= row["b"] <= ranges[c][p][1]:
                outside.add(c)
        return outside

    filled = [c for c in columns if None not in near[c].values()]
    if filled and (outside := search(filled, narrowed=True)):
        search(sorted(outside), narrowed=False)
    return result


def grouped_exact_quantiles(
    df: DataFrame, groups: Sequence[str], value: str, probabilities: Sequence[float]
) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group, as rows ``(groups…, p, quantile)``.

    NULL group keys form a group; a group without a value has no row.
    """
    keyed = df.select(F.struct(*groups).alias("_key"), F.col(value).cast("double").alias("_value"))
    return _interpolated(keyed, probabilities).select("_key.*", "p", "quantile")


def approximate_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float], accuracy: int = 10_000
) -> dict[str, dict[float, float | None]]:
    """``percentile_approx`` quantiles: each within a rank error of n/accuracy, one pass."""
    if not columns:
        return {}
    row = df.agg(
        *[
            F.percentile_approx(F.col(c).cast("double"), list(probabilities), accuracy).alias(c)
            for c in columns
        ]
    ).collect()[0]
    return {
        c: {p: (None if row[c] is None else row[c][k]) for k, p in enumerate(probabilities)}
        for c in columns
    }


def iqr_fences(q1: float | None, q3: float | None, k: float = 1.5) -> tuple[float | None, float | None]:
    """[q1 − k·IQR, q3 + k·IQR], computed in the same order as the cleaning rules state."""
    if q1 is None or q3 is None:
        return None, None
    iqr = q3 - q1
    return q1 - k * iqr, q3 + k * iqr
