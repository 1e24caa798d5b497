"""Dashboard datasets and measures on a small hand-built star, plus the refresh on real tables."""

from __future__ import annotations

import datetime as dt

import pytest

from lendwise.operators import dashboard as d
from lendwise.operators import measures as ms
from lendwise.operators.warehouse import Star, dim_date
from lendwise.plans import operations, warehouse

LOAN_COLS = (
    "Loan_ID long, Customer_ID long, Branch_ID long, Loan_Type string, Application_Date date, "
    "Approval_Status string, Default_Status string, Loan_Amount double, Risk_Category string, "
    "Customer_Risk_Score double, Payment_Compliance_Score double"
)


def _star(spark, loans, payments=(), customers=(), branches=()):
    fact_loans = spark.createDataFrame(list(loans), LOAN_COLS)
    fact_payments = spark.createDataFrame(
        list(payments),
        "Payment_ID long, Loan_ID long, Customer_ID long, Branch_ID long, Payment_Date date, "
        "Payment_Amount double, Payment_Status string",
    )
    dim_customers = spark.createDataFrame(
        list(customers), "Customer_ID long, Name string, Credit_Score double, State string, City string"
    )
    dim_branches = spark.createDataFrame(list(branches), "Branch_ID long, Branch_Name string")
    cal = dim_date(
        fact_loans.select("Application_Date"),
        fact_payments.select("Payment_Date"),
    )
    return Star(fact_loans, fact_payments, dim_customers, dim_branches, cal, spark.range(0).selectExpr("1 as Loan_Type_Key", "'' as Loan_Type"))


# Made-up loans, borrowers and payments for hand-checked cases.
def _loan(i, status, default="No Default", year=2020, cust=1, branch=1, amount=100.0, ltype="Home", risk="Low Risk"):
    return (i, cust, branch, ltype, dt.date(year, 1, 1), status, default, amount, risk, 50.0, 0.0)


def test_approved_loans_override_the_status_slice(spark):
    # Four approved and two rejected loans: the Rejected row shows 2, 4 and a rate of 2.0.
    loans = [_loan(i, "Approved") for i in range(4)] + [_loan(10, "Rejected"), _loan(11, "Rejected")]
    got = {r.Approval_Status: r for r in d.kpis_by_approval_status(_star(spark, loans)).collect()}
    assert (got["Rejected"].Total_Loans, got["Rejected"].Approved_Loans) == (2, 4)
    assert got["Rejected"].Approval_Rate == 2.0
    assert got["Approved"].Approval_Rate == 1.0


def test_yoy_growth_by_count(spark):
    # Approved counts 2, 3, 0, 4 over four years give growth 0, 0.5, -1, 0.
    loans, i = [], 0
    for year, n in ((2019, 2), (2020, 3), (2021, 0), (2022, 4)):
        for _ in range(n):
            loans.append(_loan(i, "Approved", year=year))
            i += 1
    loans.append(_loan(99, "Rejected", year=2021))
    got = {r.Year: r.YoY_Growth for r in d.yoy_loan_growth(_star(spark, loans)).collect()}
    assert got == {2019: 0.0, 2020: 0.5, 2021: -1.0, 2022: 0.0}


def test_measures_follow_one_way_filters(spark):
    loans = [
        _loan(1, "Approved", cust=1, ltype="Home", default="Default"),
        _loan(2, "Rejected", cust=2, ltype="Auto"),
        _loan(3, "Approved", cust=2, ltype="Auto"),
    ]
    customers = [(1, "A", 700.0, "North", "X"), (2, "B", 600.0, "South", "Y"), (3, "C", 500.0, "South", "Z")]
    payments = [(1, 1, 1, 1, dt.date(2020, 2, 1), 10.0, "Paid"), (2, 3, 2, 1, dt.date(2020, 3, 1), 5.0, "Late")]
    star = _star(spark, loans, payments, customers, [(1, "Main")])
    row = ms.evaluate_measures(star, filters={"Loan_Type": ["Auto"]}).collect()[0]
    # The loan-type slicer does not reach the customer dimension.
    assert row.total_customers == 3 and row.avg_credit_score == pytest.approx(600.0)
    assert (row.total_loans, row.approved_loans, row.revenue) == (2, 1, 5.0)
    by_status = {r.Approval_Status: r for r in ms.evaluate_measures(star, by=["Approval_Status"]).collect()}
    assert by_status["Rejected"].approved_loans == 2
    assert by_status["Rejected"].approval_rate == 2.0


def test_refresh_reconciles_and_resumes(spark, odd_dir, scratch_dir):
    log = {(r.Layer, r.Table_Name): r.Rows for r in operations.warehouse_refresh(spark, odd_dir, root=scratch_dir).collect()}
    assert log[("raw", "loans")] == spark.read.parquet(f"{odd_dir}/loans.parquet").count()
    assert log[("cleaned", "master")] == log[("reporting", "fact_loans")] == log[("cleaned", "loans")]
    again = {(r.Layer, r.Table_Name): r.Rows for r in operations.warehouse_refresh(spark, odd_dir, root=scratch_dir).collect()}
    assert again == log


def test_reconciliation_is_zero(spark, odd_dir):
    rows = warehouse.reconcile_kpis(spark, odd_dir).collect()
    assert len(rows) == 5 and all(r.Difference == 0 for r in rows)


def test_measure_growth_by_year_matches_the_growth_dataset(spark):
    loans, i = [], 0
    for year, n in ((2019, 2), (2020, 3), (2021, 1), (2022, 4)):
        for _ in range(n):
            loans.append(_loan(i, "Approved", year=year))
            i += 1
    star = _star(spark, loans)
    by_year = {r.Year: r.yoy_loan_growth for r in ms.evaluate_measures(star, by=["Year"]).collect()}
    growth = {r.Year: r.YoY_Growth for r in d.yoy_loan_growth(star).collect()}
    assert by_year == {y: g for y, g in growth.items() if y in by_year}
    assert by_year[2020] == 0.5 and by_year[2021] == pytest.approx(-2 / 3)


def test_revenue_per_branch_and_high_risk_by_state(spark):
    loans = [
        _loan(1, "Approved", cust=1, branch=1, year=2020, risk="High Risk"),
        _loan(2, "Approved", cust=1, branch=1, year=2020, risk="Very High Risk"),
        _loan(3, "Rejected", cust=2, branch=2, year=2021, risk="Low Risk"),
    ]
    customers = [(1, "A", 600.0, "North", "X"), (2, "B", 800.0, "South", "Y"), (3, "C", None, None, None)]
    payments = [(1, 1, 1, 1, dt.date(2020, 3, 1), 10.0, "Paid"), (2, 2, 1, 1, dt.date(2021, 3, 1), 30.0, "Paid")]
    branches = [(1, "Main"), (2, "East"), (3, "Idle")]
    star = _star(spark, loans, payments, customers, branches)
    per_year = {r.Year: (r.Revenue, r.Branches, r.Revenue_Per_Branch) for r in d.revenue_per_branch(star).collect()}
    assert per_year == {2020: (10.0, 3, 10.0 / 3), 2021: (30.0, 3, 10.0)}
    by_state = {r.State: r.High_Risk_Customers for r in d.high_risk_customers_by_state(star).collect()}
    assert by_state == {"North": 1, "South": 0, None: 0}


def test_loan_type_slice_leaves_customer_figures_whole(spark):
    loans = [_loan(1, "Approved", cust=1, ltype="Home"), _loan(2, "Rejected", cust=2, ltype="Auto")]
    customers = [(1, "A", 600.0, "North", "X"), (2, "B", 800.0, "South", "Y"), (3, "C", 700.0, "South", "Z")]
    payments = [(1, 1, 1, 1, dt.date(2020, 3, 1), 40.0, "Paid")]
    star = _star(spark, loans, payments, customers, [(1, "Main"), (2, "East")])
    rows = {r.Loan_Type: r for r in d.kpis_by_loan_type(star).collect()}
    for r in rows.values():
        assert (r.Total_Customers, r.Avg_Credit_Score) == (3, 700.0)
    assert (rows["Home"].Revenue, rows["Home"].Revenue_Per_Branch) == (40.0, 20.0)
    assert rows["Auto"].Revenue is None and rows["Auto"].Approval_Rate == 0.0


def test_growth_compares_with_the_same_dates_a_year_earlier(spark):
    def approved(key, day):
        return (*_loan(key, "Approved")[:4], day, *_loan(key, "Approved")[5:])

    days = [(2019, 1), (2019, 8), (2019, 8), (2020, 1), (2020, 1)]
    star = _star(spark, [approved(i, dt.date(year, month, 9)) for i, (year, month) in enumerate(days)])
    first_quarter = ms.evaluate_measures(star, ["yoy_loan_growth"], by=["Year"], filters={"Quarter": [1]})
    assert {r.Year: r.yoy_loan_growth for r in first_quarter.collect()} == {2019: 0.0, 2020: 1.0}
    months = ms.evaluate_measures(star, ["yoy_loan_growth"], by=["Year", "Year_Month"])
    assert {r.Year_Month: r.yoy_loan_growth for r in months.collect()} == {"2019-01": 0.0, "2019-08": 0.0, "2020-01": 1.0}
    year = ms.evaluate_measures(star, ["yoy_loan_growth"], by=["Year"], filters={"Year": [2020]})
    assert [r.yoy_loan_growth for r in year.collect()] == [pytest.approx(-1 / 3)]


def _sorted(frame):
    return sorted(map(tuple, frame.collect()), key=repr)


def test_datasets_behind_the_visuals(spark):
    """Five loans of three borrowers, one unknown, at two of three branches."""
    loans = [
        _loan(1, "Approved", "Default", cust=1, branch=1, risk="High Risk"),
        _loan(2, "Approved", cust=1, branch=2, amount=30.0, ltype="Auto"),
        _loan(3, "Rejected", cust=2, branch=1, risk="High Risk"),
        _loan(4, "Pending", cust=2, branch=1, ltype=None, risk=None),
        _loan(5, "Approved", cust=9, branch=1, amount=None, risk="Very High Risk"),
    ]
    day = dt.date(2020, 2, 1)
    payments = [(1, 1, 1, 1, day, 10.0, "Paid"), (2, 2, 1, 2, day, 25.0, "Late"), (3, 77, None, None, day, 5.0, "Paid"), (4, 4, 2, 1, day, 2.0, "Missed")]
    customers = [(1, "A", 700.0, "North", "X"), (2, "B", 600.0, "South", "Y"), (3, "C", 500.0, "East", "Z")]
    star = _star(spark, loans, payments, customers, [(1, "Main"), (2, "Quay"), (3, "Idle")])

    assert _sorted(d.approval_status_share(star)) == [("Approved", 3, 0.6), ("Pending", 1, 0.2), ("Rejected", 1, 0.2)]
    assert _sorted(d.state_distribution(star)) == [("North", 2, 1.0, 0.5, 130.0), ("South", 2, 0.0, 0.0, None), (None, 1, 1.0, 0.0, None)]
    assert _sorted(d.revenue_by_loan_type(star)) == [("Auto", 25.0), ("Home", 10.0), (None, 7.0)]
    assert _sorted(d.loan_type_by_status(star)) == [("Auto", "Approved", 1), ("Home", "Approved", 2), ("Home", "Rejected", 1), (None, "Pending", 1)]
    assert _sorted(d.risk_matrix(star)) == [("Auto", "Low Risk", 1), ("Home", "High Risk", 2), ("Home", "Very High Risk", 1), (None, None, 1)]
    assert _sorted(d.compliance_vs_risk(star)) == [(1, 0.0, 50.0), (2, 0.0, 50.0), (5, 0.0, 50.0)]
    assert [tuple(r) for r in d.top_branches(star, 2).collect()] == [(2, "Quay", 25.0), (1, "Main", 12.0)]
    assert _sorted(d.branch_risk_comparison(star)) == [(1, "Main", 0.5, 0.5, 50.0, 3), (2, "Quay", 1.0, 0.0, 50.0, 0), (3, "Idle", 0.0, 0.0, None, 0)]
    assert _sorted(d.collections_vs_defaults(star)) == [(1, "Main", 12.0, 1), (2, "Quay", 25.0, 0), (3, "Idle", None, 0)]

    scored = spark.createDataFrame([(1, 0.5), (2, 0.25), (3, 0.9), (5, 0.125)], "Loan_ID long, Predicted_Default double")
    assert _sorted(d.predicted_default_by_state(scored, star)) == [("North", 2, 0.375), (None, 1, 0.125)]
    assert _sorted(d.loan_detail(scored, star)) == [
        (1, 100.0, 700.0, 0.0, 0.5), (2, 30.0, 700.0, 0.0, 0.25), (3, 100.0, 600.0, 0.0, None), (4, 100.0, 600.0, 0.0, None), (5, None, None, 0.0, 0.125),
    ]
