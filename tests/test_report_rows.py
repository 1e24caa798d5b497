"""Reports on a small hand-made delivery, with every expected row worked out by hand."""

from __future__ import annotations

from pathlib import Path

import pytest

from lendwise.plans import dashboard, operations, reports
from tests.records import borrower, branch, deliver, loan, payment


@pytest.fixture(scope="module")
def lender(spark, tmp_path_factory):
    return deliver(
        spark,
        str(tmp_path_factory.mktemp("lender")),
        borrowers=[
            borrower(1, Annual_Income=1000, Credit_Score=600), borrower(2, Annual_Income=0, Credit_Score=500),
            borrower(3, Credit_Score=None), borrower(4, Credit_Score=750), borrower(4, Credit_Score=750),
        ],
        branches=[branch(1), branch(2), branch(3)],
        loans=[
            loan(1, 1, 1, Loan_Amount=700, Default_Status="Default", Interest_Rate=8), loan(2, 1, 1, Approval_Status="Rejected"),
            loan(3, 2, 1, Loan_Amount=50, Interest_Rate=11, Loan_Type=None), loan(4, 4, 2, Loan_Amount=5, Interest_Rate=None),
        ],
        payments=[
            payment(1, 1), payment(2, 1, Payment_Status="Late"), payment(3, 1, Payment_Status="Missed", Payment_Amount=None),
            payment(4, 3), payment(5, 99, Payment_Amount=500), payment(6, None),
        ],
        loan_updates=[],
    )


def _rows(frame, *columns):
    return sorted((tuple(row[c] for c in columns) for row in frame.collect()), key=repr)


def test_borrower_profiles(spark, lender):
    columns = ("Customer_ID", "Total_Loans", "Approved_Loans", "Defaulted_Loans", "Approved_Amount")
    want = [(1, 2, 1, 1, 700.0), (2, 1, 1, 0, 50.0), (3, 0, 0, 0, 0.0), (4, 2, 2, 0, 10.0)]
    assert _rows(reports.customer_loan_profile(spark, lender), *columns) == want
    top = reports.top_customer_profiles(spark, lender).collect()
    assert [tuple(row[c] for c in columns) for row in top] == [want[0], want[1], want[3], want[2]]


def test_branch_portfolios(spark, lender):
    columns = ("Branch_ID", "Loans_Handled", "Approved_Loan_Amount", "Collected_Amount", "Avg_Interest_Rate")
    # Loan 1 has three payments and counts three times: 3 * 700 + 50, and (3 * 8 + 11) / 4.
    want = [(1, 3, 2150.0, 30.0, 8.75), (2, 1, 5.0, 0.0, None), (3, 0, 0.0, 0.0, None)]
    assert _rows(reports.branch_portfolio_summary(spark, lender), *columns) == want
    assert [row.Branch_ID for row in reports.top_branch_portfolios(spark, lender).collect()] == [1, 2, 3]


def test_risk_lists(spark, lender):
    found = reports.customer_payment_risk(spark, lender)
    assert _rows(found, "Customer_ID", "Payment_Count", "Delinquent_Count", "Payment_Compliance") == [(1, 3, 2, 33.33), (2, 1, 0, 100.0)]
    assert _rows(reports.high_risk_customers(spark, lender), "Customer_ID", "Debt_To_Income", "Defaulted_Loans") == [(2, None, 0)]
    assert _rows(reports.screen_high_risk(spark, lender), "Customer_ID", "Debt_To_Income_Ratio", "Defaulted_Loans") == [(1, 0.7, 1)]
    exposure = reports.exposure_by_risk_bucket(spark, lender)
    assert _rows(exposure, "Risk_Bucket", "Loans_Count") == [("High Risk", 2), ("Low Risk", 2)]


def test_default_prone_segments_need_forty_loans(spark, scratch_dir):
    people = [borrower(1, Age=30), borrower(2, Age=31), borrower(3, Age=None)]
    loans = [loan(i, 1 + i % 3, Default_Status="Default" if i % 4 == 0 else "No Default") for i in range(120)] + [loan(200, 3)]
    folder = deliver(spark, scratch_dir, borrowers=people, loans=loans[3:])
    found = _rows(reports.default_prone_segments(spark, folder), "Age_Band", "Applications", "Defaults", "Default_Rate")
    assert found == [("51+", 40, 10, 25.0)]


def test_payments_on_unknown_loans_have_no_loan_type(spark, lender):
    assert _rows(dashboard.kpis_by_loan_type(spark, lender), "Loan_Type", "Total_Loans")[0][1] == 3
    revenue = dict(_rows(dashboard.kpis_by_loan_type(spark, lender), "Loan_Type", "Revenue"))
    assert revenue[None] == pytest.approx(10)


def test_refresh_replaces_all_tables_and_agrees_with_cleaning(spark, lender, scratch_dir):
    first = operations.warehouse_refresh(spark, lender, scratch_dir)
    written = {p: p.stat().st_mtime_ns for p in Path(scratch_dir).rglob("fact_loans/part-*")}
    second = operations.warehouse_refresh(spark, lender, scratch_dir)
    assert _rows(first, "Layer", "Table_Name", "Rows") == _rows(second, "Layer", "Table_Name", "Rows")
    assert written and not any(path.exists() for path in written)
