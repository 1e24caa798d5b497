"""Report jobs over the raw tables, rows counted as delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendwise.operators import reports as r
from lendwise.session import configure
from lendwise.sources.tables import read_table


def _read(spark: SparkSession, data_dir: str, *names: str, position: bool = False):
    configure(spark)
    return [read_table(spark, data_dir, n, position=position) for n in names]


def customer_loan_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans, approvals, defaults and approved amount per borrower profile."""
    return r.customer_loan_profile(*_read(spark, data_dir, "borrowers", "loans"))


def branch_portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans handled, approved amount, collections and mean approved rate per branch."""
    return r.branch_portfolio_summary(*_read(spark, data_dir, "branches", "loans", "payments"))


def screen_high_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowers with a large largest-loan-to-income ratio and a low score (0.70, 620)."""
    return r.screen_high_risk(*_read(spark, data_dir, "borrowers", "loans"))


def approval_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approval rate of applications per borrower state."""
    return r.approval_rate_by_state(*_read(spark, data_dir, "borrowers", "loans"))


def state_approval_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The state summary procedure; same rows as the approval rate by state."""
    return r.state_approval_summary(*_read(spark, data_dir, "borrowers", "loans"))


def default_prone_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten education/occupation/age-band segments with the highest default rate."""
    return r.default_prone_segments(*_read(spark, data_dir, "borrowers", "loans"))


def branch_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments collected per branch."""
    return r.branch_revenue(*_read(spark, data_dir, "branches", "loans", "payments"))


def credit_score_by_loan_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean borrower credit score per loan type."""
    return r.credit_score_by_loan_type(*_read(spark, data_dir, "borrowers", "loans"))


def monthly_disbursement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved loans and amount per application month."""
    return r.monthly_disbursement(*_read(spark, data_dir, "loans"))


def high_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowers with a high loan-to-income ratio or a very low score (0.75, 580)."""
    return r.high_risk_customers(*_read(spark, data_dir, "borrowers", "loans"))


def default_rate_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate of approved loans per state and city with at least 50 loans."""
    return r.default_rate_by_city(*_read(spark, data_dir, "borrowers", "loans"))


def portfolio_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan count and amount per occupation and loan type."""
    return r.portfolio_mix(*_read(spark, data_dir, "borrowers", "loans"))


def repeat_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty borrowers with the most applications."""
    return r.repeat_borrowers(*_read(spark, data_dir, "borrowers", "loans"))


def loans_above_state_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved loans above their state's mean approved amount."""
    return r.loans_above_state_average(*_read(spark, data_dir, "borrowers", "loans"))


def delinquency_by_loan_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of late or missed payments per loan type."""
    return r.delinquency_by_loan_type(*_read(spark, data_dir, "loans", "payments"))


def lifetime_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty borrowers from whom the most has been collected."""
    return r.lifetime_collections(*_read(spark, data_dir, "borrowers", "loans", "payments"))


def branch_npa_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-performing share of approved loans per branch name."""
    return r.branch_npa_ratio(*_read(spark, data_dir, "branches", "loans"))


def loan_demand_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal-loan applications and requested amount per state."""
    return r.loan_demand_by_state(*_read(spark, data_dir, "borrowers", "loans"))


def credit_score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every borrower row in one of ten equal-count credit-score tiles."""
    return r.credit_score_deciles(*_read(spark, data_dir, "borrowers"))


def rolling_disbursement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly approved amount with its three-month rolling mean."""
    return r.rolling_disbursement(*_read(spark, data_dir, "loans"))


def branch_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branches ranked by payments collected."""
    return r.branch_revenue_rank(*_read(spark, data_dir, "branches", "loans", "payments"))


def default_volume_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """State and loan-type pairs densely ranked by defaulted loans."""
    return r.default_volume_rank(*_read(spark, data_dir, "borrowers", "loans"))


def customer_payment_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments, delinquent payments and percentage paid per borrower."""
    return r.customer_payment_risk(*_read(spark, data_dir, "borrowers", "loans", "payments"))


def first_defaulted_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each borrower's earliest defaulted loan."""
    return r.first_defaulted_loan(*_read(spark, data_dir, "loans", position=True))


def customers_without_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowers holding no approved loan."""
    return r.customers_without_approval(*_read(spark, data_dir, "borrowers", "loans"))


def state_approval_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications per state and approval status."""
    return r.state_approval_funnel(*_read(spark, data_dir, "borrowers", "loans"))


def payment_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days between consecutive payments of each loan."""
    return r.payment_gaps(*_read(spark, data_dir, "payments", position=True))


def average_ticket_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean approved amount per branch name and loan type."""
    return r.average_ticket_size(*_read(spark, data_dir, "branches", "loans"))


def exposure_by_risk_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved exposure per credit-score risk bucket."""
    return r.exposure_by_risk_bucket(*_read(spark, data_dir, "borrowers", "loans"))


def top_customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25 borrower profiles with the most defaults and largest approved amounts."""
    return r.top_customer_profiles(*_read(spark, data_dir, "borrowers", "loans"))


def top_branch_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 branch portfolios with the highest collections."""
    return r.top_branch_portfolios(*_read(spark, data_dir, "branches", "loans", "payments"))


def vintage_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate of approved loans per application year and loan type."""
    return r.vintage_default_rates(*_read(spark, data_dir, "loans"))


def payment_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments, amount and share per payment month and status."""
    return r.payment_status_mix(*_read(spark, data_dir, "payments"))


def branch_portfolio_per_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch summary with each loan row counted once: approved amount and mean approved rate
    without the once-per-payment repetition of the standing report."""
    branches, loans, payments = _read(spark, data_dir, "branches", "loans", "payments")
    return r.branch_portfolio_summary(branches, loans, payments, per_loan=True)


def payment_schedule_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months without any payment between each loan's first and last payment month."""
    return r.payment_schedule_gaps(*_read(spark, data_dir, "payments"))
