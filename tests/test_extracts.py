"""Loading a mixed delivery of CSV records. All records are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

import pytest

from lendwise.operators.extracts import split_lines
from lendwise.plans import operations
from tests.records import borrower, branch, deliver, loan, payment

PERSON = "{},Ann,30,Female,,Graduate,Salaried,1000.5,700,Port,North"
LOAN = "{},{},{},5000.00,12,9.5,Home,2024-02-29,Approved,No Default"
PAYMENT = "{},{},2025-03-31,10,Paid,2025-03-31 14:05:00"

LINES = [
    ("loans", LOAN.format(20, 11, 1), None),  # its borrower comes two lines later
    ("loans", LOAN.format(21, 99, 1), "reference"),
    ("borrowers", PERSON.format(11), None),
    ("borrowers", PERSON.format(11), "key"),
    ("borrowers", PERSON.format(1), "key"),
    ("borrowers", PERSON.format(""), "key"),
    ("payments", PAYMENT.format(30, 20), None),
    ("payments", PAYMENT.format(31, 21), "reference"),  # that loan was rejected
    ("payments", PAYMENT.format(32, ""), "reference"),
    ("branches", '5,"Port ""Old"", Annex",,North', None),
    ("branches", '6,Port "Old",,North', "columns"),
    ("branches", '6,"Port,,North', "columns"),
    ("branches", "6,Port,,North,", "columns"),
    ("branches", "", "columns"),
    ("branches", "6.0,Port,,North", "type"),
    ("branches", "6, Port ,,North", None),
    ("Branches", "7,Port,,North", "table"),
]


@pytest.fixture
def delivery(spark, scratch_dir):
    lines = [{"Line_ID": i, "Table_Name": table, "Line": line} for i, (table, line, _) in enumerate(LINES)]
    tables = {"borrowers": [borrower(1)], "branches": [branch(1)], "loans": [loan(1)], "payments": [payment(1)]}
    return deliver(spark, f"{scratch_dir}/source", extract_lines=lines, **tables)


def test_every_line_has_its_fate_and_a_rerun_adds_nothing(spark, delivery, scratch_dir):
    expected = [(i, t, "rejected" if reason else "loaded", reason) for i, (t, _, reason) in enumerate(LINES)]
    for _ in range(2):
        report = operations.load_csv_extracts(spark, delivery, root=scratch_dir)
        assert sorted(tuple(r) for r in report.collect()) == expected
        branches = operations.extended_table(spark, delivery, "branches", root=scratch_dir)
        assert sorted((r.Branch_ID, r.Branch_Name) for r in branches.collect()) == [
            (1, "Branch 1"),
            (5, 'Port "Old", Annex'),
            (6, " Port "),
        ]
    loans = operations.extended_table(spark, delivery, "loans", root=scratch_dir).collect()
    assert {r.Loan_ID: r.Interest_Rate for r in loans} == {1: Decimal(10), 20: Decimal("9.5")}


def test_delivery_reaches_the_cleaned_tables_once(spark, delivery, scratch_dir):
    for _ in range(2):
        found = {r.KPI: (r.Value_Before, r.Value_After, r.Change) for r in operations.refresh_after_delivery(spark, delivery, scratch_dir).collect()}
        assert found == {
            "customers": (1.0, 2.0, 1.0),
            "loans": (1.0, 2.0, 1.0),
            "approved_loans": (1.0, 2.0, 1.0),
            "defaulted_loans": (0.0, 0.0, 0.0),
            "revenue": (10.0, 20.0, 10.0),
        }
    loans = operations.tables_after_delivery(spark, delivery, scratch_dir)["loans"]
    assert sorted(r.Loan_ID for r in loans.collect()) == [1, 20]


@pytest.mark.parametrize(
    "record",
    [
        PAYMENT.replace("2025-03-31,", "2025-02-30,"),
        PAYMENT.replace("2025-03-31,", "31/03/2025,"),
        PAYMENT.replace("14:05:00", "14:05"),
        PAYMENT.replace(",10,", ",10.001,"),
        PAYMENT.replace(",10,", ",10000000000,"),
        PAYMENT.replace(",10,", ', 10,'),
        PAYMENT.replace(",10,", ',"1,000.00",'),
    ],
)
def test_values_must_be_written_as_their_type(spark, record):
    lines = spark.createDataFrame([(1, "payments", record.format(1, 1))], "Line_ID long, Table_Name string, Line string")
    assert split_lines(lines).collect()[0].Reason == "type"
