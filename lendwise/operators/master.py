"""The per-loan master table: cleaned loans with borrower attributes, a payment summary and
risk features. It feeds the statistics, the models and the reporting star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.functions import features as feat
from lendwise.schema import DELINQUENT_STATUSES, PAID

SUMMARY_COLUMNS = ("payment_count", "total_payment_amount", "paid_payments", "late_or_missed")
BORROWER_COLUMNS = (
    "Name",
    "Age",
    "Gender",
    "Marital_Status",
    "Education",
    "Occupation",
    "Annual_Income",
    "Credit_Score",
    "City",
    "State",
)


def payment_summary(clean_payments: DataFrame) -> DataFrame:
    """Per non-NULL Loan_ID with payments: count, total cleaned amount, payments exactly 'Paid'
    and payments exactly 'Late' or 'Missed'. Orphan loans are kept."""
    return (
        clean_payments.filter(F.col("Loan_ID").isNotNull())
        .groupBy("Loan_ID")
        .agg(
            F.count("Payment_ID").alias("payment_count"),
            F.sum("Payment_Amount").cast("double").alias("total_payment_amount"),
            F.count_if(F.col("Payment_Status") == PAID).alias("paid_payments"),
            F.count_if(F.col("Payment_Status").isin(*DELINQUENT_STATUSES)).alias("late_or_missed"),
        )
    )


def with_features(master: DataFrame) -> DataFrame:
    """Add Debt_to_Income_Ratio, Payment_Compliance_Score, Risk_Category, Customer_Risk_Score,
    Default_Target and Approval_Target."""
    return (
        master.withColumn("Debt_to_Income_Ratio", feat.debt_to_income())
        .withColumn("Payment_Compliance_Score", feat.payment_compliance())
        .withColumn("Risk_Category", feat.risk_category())
        .withColumn("Customer_Risk_Score", feat.customer_risk_score())
        .withColumn("Default_Target", feat.default_target())
        .withColumn("Approval_Target", feat.approval_target())
    )


def master_dataset(
    clean_loans: DataFrame, clean_borrowers: DataFrame, clean_payments: DataFrame
) -> DataFrame:
    """One row per cleaned loan with its borrower's ten attributes (NULL without a borrower),
    its payment summary (0 without payments) and the risk features. Branches are not joined."""
    summary = payment_summary(clean_payments)
    # The short summary comes first, so that the borrowers' attributes are not moved again for a second join.
    joined = clean_loans.join(summary, "Loan_ID", "left").join(
        clean_borrowers.select("Customer_ID", *BORROWER_COLUMNS), "Customer_ID", "left"
    )
    filled = joined.select(
        *clean_loans.columns,
        *BORROWER_COLUMNS,
        F.coalesce("payment_count", F.lit(0)).cast("bigint").alias("payment_count"),
        F.coalesce("total_payment_amount", F.lit(0.0)).alias("total_payment_amount"),
        F.coalesce("paid_payments", F.lit(0)).cast("bigint").alias("paid_payments"),
        F.coalesce("late_or_missed", F.lit(0)).cast("bigint").alias("late_or_missed"),
    )
    return with_features(filled)
