"""Plan shape: no Python UDFs, filters and column pruning reach the scan, and no
single-partition window runs over a base table."""

from __future__ import annotations

import pytest

from lendwise.plans import dashboard, reports
from lendwise.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "approval_rate_by_state",
        "customer_loan_profile",
        "branch_portfolio_summary",
        "credit_score_deciles",
        "payment_gaps",
        "first_defaulted_loan",
        "lifetime_collections",
    ],
)
def test_reports_stay_in_the_jvm(spark, sf_small, name):
    plan = _plan(getattr(reports, name)(spark, sf_small))
    assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_status_filter_and_columns_reach_the_scan(spark, sf_small):
    loans = read_table(spark, sf_small, "loans")
    df = loans.filter(loans.Approval_Status == "Approved").select("Loan_ID", "Loan_Amount")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(Approval_Status), EqualTo(Approval_Status,Approved)]" in plan
    assert "ReadSchema: struct<Loan_ID:bigint,Loan_Amount:decimal(12,2),Approval_Status:string>" in plan


def test_deciles_use_no_single_partition_window(spark, sf_small):
    plan = _plan(reports.credit_score_deciles(spark, sf_small))
    assert "SinglePartition" not in plan.split("BroadcastExchange")[0]
    assert "Window [ntile" not in plan


def test_facts_are_aggregated_before_the_dimension_join(spark, sf_small):
    plan = _plan(reports.approval_rate_by_state(spark, sf_small))
    join_at = plan.find("Join")
    # The per-borrower partial aggregate of loans sits below the join with borrowers.
    assert "partial_count" in plan[join_at:]


def test_branch_list_is_broadcast(spark, sf_small):
    plan = _plan(reports.branch_npa_ratio(spark, sf_small))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_gaps_window_runs_over_distinct_dates(spark, sf_small):
    plan = _plan(reports.payment_gaps(spark, sf_small))
    window_at = plan.find("Window [lag")
    assert window_at >= 0
    # Below the window: the aggregate to one row per (loan, date), not the payment rows.
    assert "Aggregate" in plan[window_at:]


def test_headline_figures_read_the_stored_facts_without_a_join(spark, sf_small):
    assert "Join" not in _plan(dashboard.executive_kpis(spark, sf_small))


def test_measures_of_one_grain_share_an_aggregate(spark, sf_small):
    # Borrowers: one table. Loans with their borrowers: two, read for the figures, for those a year
    # earlier and for the groups. Payments with their loans and borrowers: three, for figures and groups.
    scans = _plan(dashboard.measures_by_slice(spark, sf_small)).count("FileScan parquet")
    assert scans == 1 + 3 * 2 + 2 * 3
