"""Dashboard jobs: the datasets behind each visual, over the reporting star."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lendwise.operators import dashboard as d
from lendwise.operators import measures as ms
from lendwise.operators import monitoring as mo
from lendwise.plans.warehouse import star_from_raw


def _star(spark: SparkSession, data_dir: str):
    return star_from_raw(spark, data_dir)[1]


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row headline KPIs of the executive page."""
    return d.executive_kpis(_star(spark, data_dir))


def approval_status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications and share per approval status."""
    return d.approval_status_share(_star(spark, data_dir))


def state_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, approval rate, default rate and approved amount per borrower state."""
    return d.state_distribution(_star(spark, data_dir))


def revenue_by_loan_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments collected per loan type."""
    return d.revenue_by_loan_type(_star(spark, data_dir))


def loan_type_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications per loan type and approval status."""
    return d.loan_type_by_status(_star(spark, data_dir))


def approval_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications per approval funnel stage."""
    return d.approval_funnel(_star(spark, data_dir))


def ticket_size_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of approved amounts per loan type."""
    return d.ticket_size_summary(_star(spark, data_dir))


def high_risk_customer_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowers with a high-risk application, their score, worst risk score and approved amount."""
    return d.high_risk_customer_table(_star(spark, data_dir))


def risk_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications per loan type and risk category."""
    return d.risk_matrix(_star(spark, data_dir))


def compliance_vs_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compliance and risk score of each approved loan."""
    return d.compliance_vs_risk(_star(spark, data_dir))


def top_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten branches that collected the most."""
    return d.top_branches(_star(spark, data_dir))


def branch_risk_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval rate, default rate, mean risk score and high-risk borrowers per branch."""
    return d.branch_risk_comparison(_star(spark, data_dir))


def collections_vs_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collections and defaulted loans per branch."""
    return d.collections_vs_defaults(_star(spark, data_dir))


def drill_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan counts and amounts at all, state, branch and borrower levels."""
    return d.drill_through(_star(spark, data_dir))


def yoy_loan_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year growth in approved loans."""
    return d.yoy_loan_growth(_star(spark, data_dir))


def revenue_per_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly collections per branch of the network."""
    return d.revenue_per_branch(_star(spark, data_dir))


def high_risk_customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct high-risk borrowers per state."""
    return d.high_risk_customers_by_state(_star(spark, data_dir))


def kpis_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly loan KPIs and collections over the full calendar."""
    return d.kpis_by_month(_star(spark, data_dir))


def kpis_by_loan_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard KPIs sliced by loan type."""
    return d.kpis_by_loan_type(_star(spark, data_dir))


def kpis_by_approval_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan KPIs sliced by approval status."""
    return d.kpis_by_approval_status(_star(spark, data_dir))


def measures_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """All fifteen measures per borrower state, loan type and application year."""
    return ms.evaluate_measures(_star(spark, data_dir), by=("State", "Loan_Type", "Year"))


def loan_growth_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth in approved loans of every quarter and month against the same dates a year earlier."""
    cleaned, star = star_from_raw(spark, data_dir)
    return mo.loan_growth_by_period(cleaned["loans"], star.dim_date)


def falling_compliance(
    spark: SparkSession,
    data_dir: str,
    earlier: mo.Period = (dt.date(2024, 7, 1), dt.date(2024, 12, 31)),
    recent: mo.Period = (dt.date(2025, 1, 1), dt.date(2025, 6, 30)),
) -> DataFrame:
    """Borrowers whose payment compliance fell between two periods, an early warning for collections."""
    return mo.falling_compliance(_star(spark, data_dir).fact_payments, earlier, recent)
