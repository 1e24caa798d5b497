"""Portfolio reports on a hand-made delivery with repeated keys, odd spellings and missing values.

Every expected row is worked out by hand. Borrower 2 was delivered twice, in two spellings, so each of
their loans counts once per record; loans 14 and 16 belong to unknown borrowers.
"""

from __future__ import annotations

import datetime as dt

import pytest

from lendwise.plans import reports
from tests.records import borrower, branch, deliver, loan, payment

JUNE = dt.date(2023, 6, 2)

STATES = [("North", 4, 3, 75.0), ("NORTH", 2, 1, 50.0), (None, 1, 1, 100.0)]
EXPECTED = {
    "approval_rate_by_state": STATES,
    "state_approval_summary": STATES,
    "state_approval_funnel": [
        ("North", "Approved", 3), ("North", "Rejected", 1), ("NORTH", "Approved", 1), ("NORTH", "Rejected", 1), (None, "Approved", 1),
    ],
    "branch_revenue": [(1, "Main", 6.0), (2, "Main", 6.0), (3, "Quay", None)],
    "branch_revenue_rank": [(1, "Main", 6.0, 1), (2, "Main", 6.0, 1), (3, "Quay", None, 3)],
    "credit_score_by_loan_type": [("Personal", 633.33), ("Home", 700.0), (None, 501.0)],
    "monthly_disbursement": [("2023-05", 2, 100.0), ("2023-06", 1, 30.0), (None, 1, 70.0)],
    "portfolio_mix": [
        ("Salaried", "Personal", 3, 150.0), (None, "Personal", 1, 50.0), ("Salaried", "Home", 1, 30.0), (None, "Home", 1, 30.0),
        ("Salaried", None, 1, 70.0),
    ],
    "loan_demand_by_state": [("North", 3, 150.0), ("NORTH", 1, 50.0)],
    "delinquency_by_loan_type": [("Personal", 3, 2, 66.67), ("Home", 2, 0, 0.0), (None, 1, 0, 0.0)],
    "average_ticket_size": [("Main", "Personal", 100.0), ("Main", "Home", 30.0), ("Main", None, 70.0)],
    "default_volume_rank": [
        ("North", "Personal", 1, 1), ("North", "Home", 1, 1), ("NORTH", "Home", 1, 1), (None, None, 1, 1), ("NORTH", "Personal", 0, 2),
    ],
    "branch_portfolio_per_loan": [
        (1, "Main", "North", 2, 130.0, 6.0, 9.5), (2, "Main", "South", 3, 70.0, 6.0, 10.0), (3, "Quay", "North", 1, 0.0, 0.0, None),
    ],
}
IN_ORDER = {
    "repeat_borrowers": [(1, "Ann", 2, 100.0), (2, "BOB", 2, 80.0), (2, "Bob", 2, 80.0)],
    "lifetime_collections": [(1, "Ann", 6.0), (2, "BOB", 6.0), (2, "Bob", 6.0), (3, "Cy", None)],
}


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory):
    return deliver(
        spark,
        str(tmp_path_factory.mktemp("town")),
        borrowers=[
            borrower(1, Name="Ann", Credit_Score=600),
            borrower(2, Name="Bob", State="NORTH", Credit_Score=None),
            borrower(2, Name="BOB", Occupation=None, Credit_Score=700),
            borrower(3, Name="Cy", State=None, Credit_Score=501),
        ],
        branches=[branch(1, Branch_Name="Main"), branch(2, Branch_Name="Main", State="South"), branch(3, Branch_Name="Quay")],
        loans=[
            loan(10, 1, 1, Loan_Type="Personal", Default_Status="Default", Interest_Rate=8),
            loan(11, 1, 2, Loan_Type="Personal", Loan_Amount=None),
            loan(12, 2, 2, Loan_Type="Personal", Loan_Amount=50, Approval_Status="Rejected"),
            loan(13, 3, 2, Loan_Type=None, Loan_Amount=70, Default_Status="Default", Application_Date=None),
            loan(14, 9, 9, Loan_Amount=500, Approval_Status="approved"),
            loan(15, 2, 1, Loan_Amount=30, Default_Status="Default", Interest_Rate=11, Application_Date=JUNE),
            loan(16, 8, 3, Loan_Amount=20, Approval_Status="Rejected", Application_Date=JUNE),
        ],
        payments=[
            payment(1, 10), payment(2, 10, Payment_Amount=-4, Payment_Status="Late"),
            payment(3, 12, Payment_Amount=6, Payment_Status="Missed"), payment(4, 13, Payment_Amount=None, Payment_Status="late"),
            payment(5, 77, Payment_Amount=100), payment(6, None), payment(7, 15, Payment_Amount=0, Payment_Status="Partial"),
            payment(8, 16, Payment_Amount=None),
        ],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, town, name):
    found = getattr(reports, name)(spark, town).collect()
    assert sorted(map(tuple, found), key=repr) == sorted(EXPECTED[name], key=repr)


@pytest.mark.parametrize("name", IN_ORDER)
def test_ranked_report(spark, town, name):
    assert [tuple(row) for row in getattr(reports, name)(spark, town).collect()] == IN_ORDER[name]


def test_small_groups_have_no_rate(spark, scratch_dir):
    """50 approved loans in Port and 49 in Quay, over branches that share a name and one with 39 loans."""
    people = [borrower(1), borrower(2, City="Quay")]
    loans = [loan(i, 1 if i < 50 else 2, 1 + i % 2 if i < 60 else 3, Default_Status="Default" if i % 3 == 0 else "No Default") for i in range(99)]
    loans += [loan(200, 2, 3, Approval_Status="Rejected")]
    branches = [branch(1, Branch_Name="Main"), branch(2, Branch_Name="Main", State="South"), branch(3)]
    folder = deliver(spark, scratch_dir, borrowers=people, branches=branches, loans=loans)
    assert [tuple(r) for r in reports.default_rate_by_city(spark, folder).collect()] == [("North", "Port", 50, 34.0)]
    assert [tuple(r) for r in reports.branch_npa_ratio(spark, folder).collect()] == [("Main", 60, 20, 33.33)]
