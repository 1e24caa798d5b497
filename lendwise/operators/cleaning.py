"""Cleaning: keep the first delivered row per key, impute, and cap outliers.

Order matters and follows the lender's cleaning rules: deduplicate, take medians of what is
left, fill, then take quartiles of the filled columns and clip each capped column to
[q1 − 1.5·IQR, q3 + 1.5·IQR]. NULLs stay NULL when capping and no row is dropped. Labels keep
their spelling; no trimming, case folding or Unicode normalisation happens here.

The deduplicated table feeds several statistics passes and the final projection, so it is
materialised once (checkpointed to the shared checkpoint folder when one is configured) rather
than recomputed per pass. Statistics come from :mod:`lendwise.functions.quantiles`: exact by
default, or approximate with ``exact=False`` for very large tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.functions.ordering import keep_first
from lendwise.functions.quantiles import approximate_quantiles, exact_quantiles, iqr_fences
from lendwise.schema import NOT_APPLICABLE, PENDING
from lendwise.session import materialize

IQR_MULTIPLIER = 1.5


@dataclass(frozen=True)
class CleaningRules:
    key: str
    median_fill: tuple[str, ...] = ()
    constant_fill: tuple[tuple[str, object], ...] = ()
    capped: tuple[str, ...] = ()


BORROWER_RULES = CleaningRules(
    key="Customer_ID",
    median_fill=("Annual_Income", "Credit_Score"),
    constant_fill=(("Marital_Status", "Single"),),
    capped=("Age", "Annual_Income", "Credit_Score"),
)
LOAN_RULES = CleaningRules(
    key="Loan_ID",
    median_fill=("Loan_Amount", "Interest_Rate"),
    constant_fill=(("Approval_Status", PENDING), ("Default_Status", NOT_APPLICABLE)),
    capped=("Loan_Amount", "Loan_Term", "Interest_Rate"),
)
PAYMENT_RULES = CleaningRules(
    key="Payment_ID",
    constant_fill=(("Payment_Amount", 0.0), ("Payment_Status", "Missed")),
    capped=("Payment_Amount",),
)
BRANCH_RULES = CleaningRules(key="Branch_ID")


def _quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], exact: bool):
    if exact:
        return exact_quantiles(df, cols, probs)
    return approximate_quantiles(df, cols, probs)


def clip(c: Column, low: float | None, high: float | None) -> Column:
    """Clip to [low, high]; NULL stays NULL (``least``/``greatest`` would turn it into a bound)."""
    out = c
    if low is not None:
        out = F.when(c < F.lit(low), F.lit(low)).otherwise(out)
    if high is not None:
        out = F.when(c > F.lit(high), F.lit(high)).otherwise(out)
    return out


@dataclass
class CleaningReport:
    """The statistics one cleaning run used: medians and fences per column."""

    medians: dict[str, float | None]
    fences: dict[str, tuple[float | None, float | None]]
    quartiles: dict[str, tuple[float | None, float | None]]


def fill_step(deduped: DataFrame, rules: CleaningRules, exact: bool = True):
    """Fill NULLs (medians and constants) on deduplicated rows; capped columns become doubles."""
    medians = {}
    if rules.median_fill:
        q = _quantiles(deduped, rules.median_fill, [0.5], exact)
        medians = {c: q[c][0.5] for c in rules.median_fill}
    columns = []
    constants = dict(rules.constant_fill)
    for name in deduped.columns:
        c = F.col(name)
        if name in rules.capped or name in medians or isinstance(constants.get(name), float):
            c = c.cast("double")
        if name in medians and medians[name] is not None:
            c = F.coalesce(c, F.lit(medians[name]))
        if name in constants:
            c = F.coalesce(c, F.lit(constants[name]))
        columns.append(c.alias(name))
    return deduped.select(*columns), medians


def clean_table(
    raw: DataFrame, rules: CleaningRules, *, exact: bool = True
) -> tuple[DataFrame, CleaningReport]:
    """Deduplicate (first delivered row per key), fill and cap ``raw`` by ``rules``.

    ``raw`` must carry the delivery position (read with ``position=True``).
    """
    deduped = keep_first(raw, rules.key)
    if rules.median_fill or rules.capped:
        deduped = materialize(deduped)
    filled, medians = fill_step(deduped, rules, exact)
    fences: dict[str, tuple[float | None, float | None]] = {}
    quartiles: dict[str, tuple[float | None, float | None]] = {}
    if rules.capped:
        q = _quantiles(filled, rules.capped, [0.25, 0.75], exact)
        for c in rules.capped:
            quartiles[c] = (q[c][0.25], q[c][0.75])
            fences[c] = iqr_fences(q[c][0.25], q[c][0.75], IQR_MULTIPLIER)
    out = filled.select(
        *[
            clip(F.col(c), *fences[c]).alias(c) if c in fences else F.col(c)
            for c in filled.columns
        ]
    )
    return out, CleaningReport(medians=medians, fences=fences, quartiles=quartiles)


def clean_borrowers(raw: DataFrame, *, exact: bool = True) -> DataFrame:
    """First row per Customer_ID; median income and score; 'Single' for missing marital status;
    Age, Annual_Income and Credit_Score capped (Age is never filled)."""
    return clean_table(raw, BORROWER_RULES, exact=exact)[0]


def clean_loans(raw: DataFrame, *, exact: bool = True) -> DataFrame:
    """First row per Loan_ID; median amount and rate; 'Pending' and 'Not Applicable' for missing
    statuses; Loan_Amount, Loan_Term and Interest_Rate capped across all loan types."""
    return clean_table(raw, LOAN_RULES, exact=exact)[0]


def clean_payments(raw: DataFrame, *, exact: bool = True) -> DataFrame:
    """First row per Payment_ID; missing amount 0 and status 'Missed'; Payment_Amount capped
    (a negative reversal may be lifted to the lower fence)."""
    return clean_table(raw, PAYMENT_RULES, exact=exact)[0]


def clean_branches(raw: DataFrame) -> DataFrame:
    """First row per Branch_ID, everything else unchanged."""
    return keep_first(raw, BRANCH_RULES.key)


CAPPED_COLUMNS = (
    ("borrowers", BORROWER_RULES),
    ("loans", LOAN_RULES),
    ("payments", PAYMENT_RULES),
)


def cleaning_fences_approx(raw_tables: dict[str, DataFrame], accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles and IQR fences of the seven capped columns.

    Works on the same deduplicated, filled values the cleaning jobs cap (filled with the exact
    medians), with one ``percentile_approx`` pass per table instead of the exact quartile search
    (rank error ≤ n/accuracy).
    """
    spark = next(iter(raw_tables.values())).sparkSession
    rows = []
    for table, rules in CAPPED_COLUMNS:
        deduped = materialize(keep_first(raw_tables[table], rules.key))
        filled, _ = fill_step(deduped, rules, exact=True)
        q = approximate_quantiles(filled, rules.capped, [0.25, 0.75], accuracy)
        for c in rules.capped:
            q1, q3 = q[c][0.25], q[c][0.75]
            low, high = iqr_fences(q1, q3, IQR_MULTIPLIER)
            rows.append((table, c, q1, q3, low, high))
    schema = (
        "Table_Name string, Column_Name string, Q1 double, Q3 double, "
        "Lower_Fence double, Upper_Fence double"
    )
    return spark.createDataFrame(rows, schema)
