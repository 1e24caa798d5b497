"""The reporting star: loan and payment facts with customer, branch, date and loan-type
dimensions, built from the cleaned layer, and the reconciliation of its headline KPIs.

Fact_Loans carries the master table's risk features (which the dashboard measures read) plus
the dashboard's own segment and funnel stage; dimensions are the cleaned tables, a gap-free
calendar and a loan-type list with surrogate keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions import features as feat
from lendwise.functions.rows import combine_one_row
from lendwise.schema import APPROVED, DEFAULTED
from lendwise.session import materialize

FACT_LOAN_COLUMNS = (
    "Loan_ID",
    "Customer_ID",
    "Branch_ID",
    "Loan_Type",
    "Loan_Type_Key",
    "Application_Date",
    "Approval_Status",
    "Default_Status",
    "Loan_Amount",
    "Loan_Term",
    "Interest_Rate",
    "Debt_to_Income_Ratio",
    "Payment_Compliance_Score",
    "Risk_Category",
    "Customer_Risk_Score",
    "Risk_Segment",
    "Approval_Funnel_Stage",
    "Default_Target",
    "Approval_Target",
)


def dim_loan_type(clean_loans: DataFrame) -> DataFrame:
    """Distinct non-NULL loan types as spelled, keyed 1, 2, … in code-point order.

    Numbered after ``distinct``: one row per label, so the single ordered window is small.
    """
    types = clean_loans.select("Loan_Type").filter(F.col("Loan_Type").isNotNull()).distinct()
    return types.select(
        F.row_number().over(Window.orderBy("Loan_Type")).cast("int").alias("Loan_Type_Key"),
        "Loan_Type",
    )


def dim_date(clean_loans: DataFrame, clean_payments: DataFrame) -> DataFrame:
    """One row per day from 1 January of the earliest to 31 December of the latest application
    or payment date: Date, Year, Quarter, Month, Year_Month ('yyyy-MM').

    The span is two aggregates; the calendar itself is generated from it, so its size depends
    on the years covered, not on the number of rows.
    """
    dates = clean_loans.select(F.col("Application_Date").alias("d")).unionByName(
        clean_payments.select(F.col("Payment_Date").alias("d"))
    )
    span = dates.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).filter(
        F.col("lo").isNotNull()
    )
    days = span.select(
        F.explode(
            F.sequence(
                F.make_date(F.year("lo"), F.lit(1), F.lit(1)),
                F.make_date(F.year("hi"), F.lit(12), F.lit(31)),
                F.expr("INTERVAL 1 DAY"),
            )
        ).alias("Date")
    )
    return days.select(
        "Date",
        F.year("Date").alias("Year"),
        F.quarter("Date").alias("Quarter"),
        F.month("Date").alias("Month"),
        F.date_format("Date", "yyyy-MM").alias("Year_Month"),
    )


def fact_loans(master: DataFrame, loan_types: DataFrame) -> DataFrame:
    """One row per master row with the risk segment, funnel stage and loan-type key."""
    keyed = master.join(loan_types, "Loan_Type", "left")
    return keyed.withColumn("Risk_Segment", feat.risk_segment()).withColumn(
        "Approval_Funnel_Stage", feat.funnel_stage()
    ).select(*FACT_LOAN_COLUMNS)


def fact_payments(clean_payments: DataFrame, clean_loans: DataFrame) -> DataFrame:
    """One row per cleaned payment with its loan's Customer_ID and Branch_ID (NULL for orphans)."""
    loans = clean_loans.select("Loan_ID", "Customer_ID", "Branch_ID")
    return clean_payments.join(loans, "Loan_ID", "left").select(
        "Payment_ID",
        "Loan_ID",
        "Customer_ID",
        "Branch_ID",
        "Payment_Date",
        "Payment_Amount",
        "Payment_Status",
    )


@dataclass(frozen=True)
class Star:
    """The reporting star's tables."""

    fact_loans: DataFrame
    fact_payments: DataFrame
    dim_customers: DataFrame
    dim_branches: DataFrame
    dim_date: DataFrame
    dim_loan_type: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "fact_loans": self.fact_loans,
            "fact_payments": self.fact_payments,
            "dim_customers": self.dim_customers,
            "dim_branches": self.dim_branches,
            "dim_date": self.dim_date,
            "dim_loan_type": self.dim_loan_type,
        }


def build_star(cleaned: dict[str, DataFrame], master: DataFrame) -> Star:
    """The star from the cleaned tables (borrowers, branches, loans, payments) and the master."""
    # Written, so that Spark knows the size and can send the few types to the loans.
    loan_types = materialize(dim_loan_type(cleaned["loans"]))
    return Star(
        fact_loans=fact_loans(master, loan_types),
        fact_payments=fact_payments(cleaned["payments"], cleaned["loans"]),
        dim_customers=cleaned["borrowers"],
        dim_branches=cleaned["branches"],
        dim_date=dim_date(cleaned["loans"], cleaned["payments"]),
        dim_loan_type=loan_types,
    )


def _headline(customers: DataFrame, loans: DataFrame, payments: DataFrame) -> DataFrame:
    """customers, loans, approved_loans, defaulted_loans and revenue as one row."""
    c = customers.agg(F.count(F.lit(1)).cast("double").alias("customers"))
    l_ = loans.agg(
        F.count(F.lit(1)).cast("double").alias("loans"),
        F.count_if(F.col("Approval_Status") == APPROVED).cast("double").alias("approved_loans"),
        F.count_if(F.col("Default_Status") == DEFAULTED).cast("double").alias("defaulted_loans"),
    )
    # Summed as fixed-point decimals, so the total does not depend on summation order.
    p = payments.agg(
        F.sum(F.col("Payment_Amount").cast("decimal(30,8)")).cast("double").alias("revenue")
    )
    return combine_one_row(c, l_, p)


KPI_NAMES = ("customers", "loans", "approved_loans", "defaulted_loans", "revenue")
_STACKED = "stack(5, " + ", ".join(f"'{k}', {k}" for k in KPI_NAMES) + ") as (KPI, v)"


def compare_kpis(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Headline KPIs of two versions of the cleaned tables and the change from one to the other."""
    old, new = [
        _headline(t["borrowers"], t["loans"], t["payments"]).selectExpr(_STACKED).select("KPI", F.coalesce("v", F.lit(0.0)).alias(name))
        for t, name in ((before, "Value_Before"), (after, "Value_After"))
    ]
    return old.join(new, "KPI").withColumn("Change", F.col("Value_After") - F.col("Value_Before"))


def reconcile_kpis(cleaned: dict[str, DataFrame], star: Star) -> DataFrame:
    """Headline KPIs of the cleaned layer next to the star's; Difference 0 when faithful."""
    left = _headline(cleaned["borrowers"], cleaned["loans"], cleaned["payments"])
    right = _headline(star.dim_customers, star.fact_loans, star.fact_payments)
    lv = left.selectExpr(_STACKED).withColumnRenamed("v", "Cleaned_Value")
    rv = right.selectExpr(_STACKED).withColumnRenamed("v", "Reporting_Value")
    return lv.join(rv, "KPI").select(
        "KPI",
        "Cleaned_Value",
        "Reporting_Value",
        (F.coalesce("Reporting_Value", F.lit(0.0)) - F.coalesce("Cleaned_Value", F.lit(0.0))).alias(
            "Difference"
        ),
    )
