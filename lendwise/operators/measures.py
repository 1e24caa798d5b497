"""The fifteen dashboard measures, grouped and filtered by any combination of slicers.

Filters follow the star's one-way relationships: customer and branch dimensions filter the
facts, loans filter their payments, and nothing flows back. So a loan-type slicer does not
change the customer count or the mean credit score (customer grain), and a State slicer
means the borrower's state. Three measures replace a slicer on their own column, as the
dashboard defines them: approved loans (Approval_Status), defaulted loans (Default_Status)
and the high-risk customer count (Risk_Category); a group key on that column is ignored too.

Measures of one grain that the same slicers reach are aggregated together; these few results are
joined on the group keys (NULL-safe), so no figure is repeated per joined row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.operators.dashboard import approved, defaulted, high_risk, ratio_or_zero
from lendwise.operators.warehouse import Star

DATE_PARTS = ("Year", "Quarter", "Month", "Year_Month")
CUSTOMER_SLICERS = ("State", "City")
LOAN_SLICERS = ("Branch_ID", "Loan_Type", "Approval_Status", "Default_Status", "Risk_Category")
SLICERS = CUSTOMER_SLICERS + LOAN_SLICERS + DATE_PARTS

MEASURES = (
    "total_customers",
    "total_loans",
    "approved_loans",
    "approval_rate",
    "defaulted_loans",
    "default_rate",
    "revenue",
    "avg_credit_score",
    "avg_risk_score",
    "avg_loan_amount",
    "approval_rate_dynamic",
    "high_risk_customer_count",
    "compliance_score",
    "revenue_per_branch",
    "yoy_loan_growth",
)


def _date_parts(date_col: str) -> list[Column]:
    d = F.col(date_col)
    return [
        F.year(d).alias("Year"),
        F.quarter(d).alias("Quarter"),
        F.month(d).alias("Month"),
        F.date_format(d, "yyyy-MM").alias("Year_Month"),
    ]


def grains(star: Star) -> dict[str, DataFrame]:
    """Loan, payment, customer and branch grain tables carrying the slicers that reach them."""
    customers = star.dim_customers.select("Customer_ID", *CUSTOMER_SLICERS)
    loans = star.fact_loans.join(customers, "Customer_ID", "left").select(
        "*", *_date_parts("Application_Date")
    )
    loan_attrs = star.fact_loans.select(
        "Loan_ID", "Loan_Type", "Approval_Status", "Default_Status", "Risk_Category"
    )
    payments = (
        star.fact_payments.join(loan_attrs, "Loan_ID", "left")
        .join(customers, "Customer_ID", "left")
        .select("*", *_date_parts("Payment_Date"))
    )
    return {
        "loan": loans,
        "payment": payments,
        "customer": star.dim_customers.select("Customer_ID", "Credit_Score", *CUSTOMER_SLICERS),
        "branch": star.dim_branches.select("Branch_ID"),
    }


@dataclass(frozen=True)
class Base:
    grain: str
    expr: Column
    replaces: str | None = None


def _bases() -> dict[str, Base]:
    return {
        "total_customers": Base("customer", F.count_distinct("Customer_ID")),
        "total_loans": Base("loan", F.count(F.lit(1))),
        "approved_loans": Base("loan", F.count_if(approved()), "Approval_Status"),
        "defaulted_loans": Base("loan", F.count_if(defaulted()), "Default_Status"),
        "revenue": Base("payment", F.sum("Payment_Amount").cast("double")),
        "avg_credit_score": Base("customer", F.avg("Credit_Score")),
        "avg_risk_score": Base("loan", F.avg("Customer_Risk_Score")),
        "avg_loan_amount": Base("loan", F.avg("Loan_Amount")),
        "high_risk_customer_count": Base(
            "loan", F.count_distinct(F.when(high_risk(), F.col("Customer_ID"))), "Risk_Category"
        ),
        "compliance_score": Base("loan", F.avg("Payment_Compliance_Score")),
        "branches": Base("branch", F.count_distinct("Branch_ID")),
    }


def _apply_filters(df: DataFrame, filters: Mapping[str, Sequence], skip: str | None) -> DataFrame:
    for col, values in filters.items():
        if col == skip or col not in df.columns:
            continue
        wanted = [v for v in values if v is not None]
        cond = F.col(col).isin(*wanted) if wanted else F.lit(False)
        if any(v is None for v in values):
            cond = cond | F.col(col).isNull()
        df = df.filter(cond)
    return df


def _aggregate(
    df: DataFrame, figures: Mapping[str, Column], replaced: str | None, by: Sequence[str], filters
) -> tuple[DataFrame, list[str]]:
    """The ``figures`` per group key that reaches ``df``, and those keys."""
    df = _apply_filters(df, filters, replaced)
    keys = [k for k in by if k in df.columns and k != replaced]
    return df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in figures.items()]), keys


def _join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    if not keys:
        # A measure no group key reaches is one bounded value, the same on every row.
        row = right.collect()[0]
        return left.select("*", *[F.lit(row[c]).alias(c) for c in right.columns])
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])


def evaluate_measures(
    star: Star,
    measures: Sequence[str] | None = None,
    by: Sequence[str] = (),
    filters: Mapping[str, Sequence] | None = None,
) -> DataFrame:
    """One row per combination of ``by`` keys present in the filtered facts, one column per
    measure. ``filters`` maps a slicer to the values it keeps (None keeps NULL). By default all
    measures are evaluated; year-over-year growth only when ``Year`` is a group key."""
    if measures is None:
        measures = [m for m in MEASURES if m != "yoy_loan_growth" or "Year" in by]
    unknown = [k for k in list(by) + list(filters or {}) if k not in SLICERS]
    if unknown:
        raise ValueError(f"unknown slicers {unknown}; choose from {SLICERS}")
    bad = [m for m in measures if m not in MEASURES]
    if bad:
        raise ValueError(f"unknown measures {bad}")
    if "yoy_loan_growth" in measures and "Year" not in by:
        raise ValueError("yoy_loan_growth needs 'Year' among the group keys")
    filters = dict(filters or {})
    tables = grains(star)
    bases = _bases()
    needed = set()
    for m in measures:
        needed |= {
            "approval_rate": {"approved_loans", "total_loans"},
            "approval_rate_dynamic": {"approved_loans", "total_loans"},
            "default_rate": {"defaulted_loans", "approved_loans"},
            "revenue_per_branch": {"revenue", "branches"},
            "yoy_loan_growth": {"approved_loans"},
        }.get(m, {m})
    key_sets = []
    for grain in ("loan", "payment"):
        df = _apply_filters(tables[grain], filters, None)
        key_sets.append(df.select(*by).distinct() if by else None)
    frame = key_sets[0].unionByName(key_sets[1]).distinct() if by else None
    if frame is None:
        frame = tables["loan"].sparkSession.range(1).select()
    # A replaced slicer sets a measure apart only where it is in use.
    together: dict[tuple[str, str | None], dict[str, Column]] = {}
    for name in sorted(needed):
        base = bases[name]
        replaced = base.replaces if base.replaces in {*by, *filters} else None
        together.setdefault((base.grain, replaced), {})[name] = base.expr
    for (grain, replaced), figures in together.items():
        frame = _join(frame, *_aggregate(tables[grain], figures, replaced, by, filters))
    if "yoy_loan_growth" in measures:
        # The same dates a year earlier: loans count one year later, under the same filters and keys.
        later = F.col("Year") + 1
        shifted = tables["loan"].withColumns(
            {"Year": later, "Year_Month": F.concat(later.cast("string"), F.substring("Year_Month", 5, 3))}
        )
        base = bases["approved_loans"]
        frame = _join(frame, *_aggregate(shifted, {"_prior": base.expr}, base.replaces, by, filters))
    out = []
    for m in measures:
        if m in ("total_customers", "total_loans", "approved_loans", "defaulted_loans", "high_risk_customer_count"):
            out.append(F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m))
        elif m in ("approval_rate", "approval_rate_dynamic"):
            out.append(ratio_or_zero(F.coalesce("approved_loans", F.lit(0)), F.col("total_loans")).alias(m))
        elif m == "default_rate":
            out.append(ratio_or_zero(F.coalesce("defaulted_loans", F.lit(0)), F.col("approved_loans")).alias(m))
        elif m == "revenue_per_branch":
            out.append(ratio_or_zero("revenue", "branches").alias(m))
        elif m == "yoy_loan_growth":
            a = F.coalesce("approved_loans", F.lit(0))
            p = F.coalesce("_prior", F.lit(0))
            out.append(F.when(p == 0, F.lit(0.0)).otherwise((a - p) / p).alias(m))
        else:
            out.append(F.col(m))
    return frame.select(*by, *out)
