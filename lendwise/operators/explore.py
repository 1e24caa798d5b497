"""Exploratory statistics over the master table: the tables behind the analysis charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CORRELATION_VARIABLES = (
    "Age",
    "Annual_Income",
    "Credit_Score",
    "Loan_Amount",
    "Interest_Rate",
    "Debt_to_Income_Ratio",
    "Default_Flag",
)


def correlation_matrix(master: DataFrame, variables: Sequence[str] = CORRELATION_VARIABLES) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are non-NULL.

    One aggregation computes the co-moment sums of all pairs; NULL where fewer than two rows
    remain or either side is constant (instead of an error or infinity). Long form (x, y, corr).
    """
    df = master.withColumn("Default_Flag", F.col("Default_Target")).select(
        *[F.col(v).cast("double").alias(v) for v in variables]
    )
    aggs = []
    pairs = []
    for i, x in enumerate(variables):
        for y in variables[i:]:
            tag = f"{x}__{y}"
            pairs.append((x, y, tag))
            aggs += [
                F.regr_count(F.col(y), F.col(x)).alias(f"n__{tag}"),
                F.regr_sxy(F.col(y), F.col(x)).alias(f"sxy__{tag}"),
                F.regr_sxx(F.col(y), F.col(x)).alias(f"sxx__{tag}"),
                F.regr_syy(F.col(y), F.col(x)).alias(f"syy__{tag}"),
            ]
    sums = df.agg(*aggs)
    entries = []
    for x, y, tag in pairs:
        n, sxy, sxx, syy = (F.col(f"{p}__{tag}") for p in ("n", "sxy", "sxx", "syy"))
        corr = F.when(
            (n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy)
        ).otherwise(F.lit(None).cast("double"))
        if x == y:
            corr = F.when(corr.isNotNull(), F.lit(1.0))
        entries.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), corr.alias("corr")))
        if x != y:
            entries.append(F.struct(F.lit(y).alias("x"), F.lit(x).alias("y"), corr.alias("corr")))
    return sums.select(F.inline(F.array(*entries)))


def income_vs_loan_amount(master: DataFrame) -> DataFrame:
    """Income and amount of every approved loan."""
    return master.filter(F.col("Approval_Target") == 1).select(
        "Loan_ID", "Annual_Income", "Loan_Amount"
    )


def credit_score_histogram(master: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width histogram of the credit score over all applications; empty bins kept.

    Bins span the smallest to largest score (widened by ±0.5 when they are equal), are closed
    on the left, and the last bin also holds the maximum. The range is one small aggregate
    brought to the driver; binning and counting stay distributed.
    """
    scores = master.select(F.col("Credit_Score").cast("double").alias("s")).filter(
        F.col("s").isNotNull()
    )
    span = scores.agg(F.min("s").alias("lo"), F.max("s").alias("hi")).collect()[0]
    spark = master.sparkSession
    empty_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("Bin"))
    if span["lo"] is None:
        return empty_bins.select(
            "Bin",
            F.lit(None).cast("double").alias("Bin_Start"),
            F.lit(None).cast("double").alias("Bin_End"),
            F.lit(0).cast("bigint").alias("Applications"),
        )
    lo, hi = float(span["lo"]), float(span["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins

    def edge(i):
        return F.lit(lo) + i * F.lit(width)

    raw = F.floor((F.col("s") - F.lit(lo)) * F.lit(bins / (hi - lo)))
    idx = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1))
    idx = F.when(F.col("s") < edge(idx), idx - 1).otherwise(idx)
    idx = F.when((F.col("s") >= edge(idx + 1)) & (idx != bins - 1), idx + 1).otherwise(idx)
    counts = (
        scores.select((F.least(F.greatest(idx, F.lit(0)), F.lit(bins - 1)) + 1).cast("int").alias("Bin"))
        .groupBy("Bin")
        .agg(F.count(F.lit(1)).alias("Applications"))
    )
    return empty_bins.join(counts, "Bin", "left").select(
        "Bin",
        (F.lit(lo) + (F.col("Bin") - 1) * F.lit(width)).alias("Bin_Start"),
        F.when(F.col("Bin") == bins, F.lit(hi)).otherwise(F.lit(lo) + F.col("Bin") * F.lit(width)).alias("Bin_End"),
        F.coalesce("Applications", F.lit(0)).cast("bigint").alias("Applications"),
    )


def monthly_default_trend(master: DataFrame) -> DataFrame:
    """Default rate (mean of the 0/1 target) of approved loans per application month."""
    return (
        master.filter((F.col("Approval_Target") == 1) & F.col("Application_Date").isNotNull())
        .groupBy(F.date_format("Application_Date", "yyyy-MM").alias("Loan_Month"))
        .agg(F.avg("Default_Target").alias("Default_Rate"))
        .orderBy("Loan_Month")
    )


def top_default_states(master: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` borrower states with the highest default rate among approved loans."""
    return (
        master.filter((F.col("Approval_Target") == 1) & F.col("State").isNotNull())
        .groupBy("State")
        .agg(F.avg("Default_Target").alias("Default_Rate"))
        .orderBy(F.desc("Default_Rate"), F.asc("State"))
        .limit(k)
    )


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: its type, non-NULL and distinct values and, for numbers, minimum, maximum and mean.

    Values are counted per column and value first, with partial counts in every task, so the exact number
    of distinct values takes no buffer that holds them all, and a frequent value no more room than a rare one.
    """
    kinds = dict(df.dtypes)
    numeric = [c for c, kind in kinds.items() if kind in ("bigint", "int", "double")]
    cells = F.array(*[F.struct(F.lit(c).alias("Column_Name"), F.col(f"`{c}`").cast("string").alias("_value")) for c in kinds])
    number = F.when(F.col("Column_Name").isin(numeric), F.col("_value")).try_cast("double")
    counted = df.select(F.inline(cells)).groupBy("Column_Name", "_value").agg(F.count("_value").alias("_rows"))
    found = counted.groupBy("Column_Name").agg(
        F.sum("_rows").alias("Filled"),
        F.count("_value").alias("Distinct_Values"),
        F.min(number).alias("Minimum"),
        F.max(number).alias("Maximum"),
        (F.sum(number * F.col("_rows")) / F.sum(F.when(number.isNotNull(), F.col("_rows")))).alias("Mean"),
    )
    types = F.create_map(*[F.lit(x) for pair in kinds.items() for x in pair])
    return found.select("Column_Name", types[F.col("Column_Name")].alias("Column_Type"), *found.columns[1:])
