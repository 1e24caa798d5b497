"""Risk features and bands, as column expressions over the master table.

Three risk scales share labels but not meanings; keep them apart:

* :func:`risk_category` (model input) bands the credit score (0,580], (580,680], (680,750],
  (750,900], closed on the right, NULL outside;
* the exposure report's bucket (≥ 750 Low) lives in :mod:`lendwise.operators.reports`;
* :func:`risk_segment` bands the composite :func:`customer_risk_score`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendwise.functions.numeric import round_half_even
from lendwise.schema import APPROVED, DEFAULTED, PENDING, REJECTED

# Credit-score bands of the model's risk category, upper bounds inclusive.
RISK_CATEGORY_BANDS = (
    (0, 580, "Very High Risk"),
    (580, 680, "High Risk"),
    (680, 750, "Moderate Risk"),
    (750, 900, "Low Risk"),
)


def debt_to_income() -> Column:
    """This loan's amount over annual income, unrounded; NULL for a zero or missing income."""
    income = F.col("Annual_Income")
    return F.when(income != 0, F.col("Loan_Amount") / income)


def payment_compliance() -> Column:
    """Percentage of a loan's payments marked exactly 'Paid'; 0 for a loan with no payments."""
    n = F.col("payment_count")
    return F.when(n > 0, F.col("paid_payments") / n * F.lit(100.0)).otherwise(F.lit(0.0))


def risk_category(score: str = "Credit_Score") -> Column:
    """Risk band of the credit score; NULL when missing or outside (0, 900]."""
    s = F.col(score)
    out = None
    for low, high, label in RISK_CATEGORY_BANDS:
        cond = (s > low) & (s <= high)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out


def customer_risk_score(
    score: str = "Credit_Score", ratio: str = "Debt_to_Income_Ratio", compliance: str = "Payment_Compliance_Score"
) -> Column:
    """(1 − score/900)·45 + clip(ratio or 0, 0, 2)·25 + (1 − clip(compliance/100, 0, 1))·30,
    rounded half to even at 2 places; NULL when the score is NULL. Computed per loan."""
    s = F.col(score)
    r = F.coalesce(F.col(ratio), F.lit(0.0))
    r = F.when(r < 0, F.lit(0.0)).when(r > 2, F.lit(2.0)).otherwise(r)
    c = F.col(compliance) / F.lit(100.0)
    c = F.when(c < 0, F.lit(0.0)).when(c > 1, F.lit(1.0)).otherwise(c)
    raw = (F.lit(1.0) - s / F.lit(900.0)) * F.lit(45.0) + r * F.lit(25.0) + (F.lit(1.0) - c) * F.lit(30.0)
    return round_half_even(raw, 2)


def default_target() -> Column:
    """1 when Default_Status is exactly 'Default', else 0 (NULL too)."""
    return F.when(F.col("Default_Status") == DEFAULTED, 1).otherwise(0).cast("int")


def approval_target() -> Column:
    """1 when Approval_Status is exactly 'Approved', else 0 (NULL too)."""
    return F.when(F.col("Approval_Status") == APPROVED, 1).otherwise(0).cast("int")


def risk_segment(score: str = "Customer_Risk_Score") -> Column:
    """Dashboard segment of the composite risk score: ≥ 70 High, ≥ 40 Moderate, else Low
    (NULL included)."""
    s = F.col(score)
    return F.when(s >= 70, "High Risk").when(s >= 40, "Moderate Risk").otherwise("Low Risk")


def funnel_stage(status: str = "Approval_Status") -> Column:
    """Approval funnel stage: 'Pending' is 'Under Review', Approved and Rejected unchanged,
    anything else (other spellings, NULL) 'Unknown'."""
    s = F.col(status)
    return (
        F.when(s == PENDING, "Under Review")
        .when(s == APPROVED, APPROVED)
        .when(s == REJECTED, REJECTED)
        .otherwise("Unknown")
    )
