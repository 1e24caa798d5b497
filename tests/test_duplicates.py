"""Borrowers registered twice. All people are made up for the tests."""

from __future__ import annotations

import unicodedata
from itertools import combinations

from lendwise.operators.duplicates import borrower_duplicates
from tests.records import borrower, delivered, loan

NAMES = ["Zoë Ann", "Zoe Ann", "zoë  ann ", "Zoë Ann", "Zoë An", "Zoë Ahn", "Zëo Ann", "Zoë Annn", "", "a", "b", "ab", "ba", "aab", "aaab", "Bo\tLi"]


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_pairs_equal_comparing_everyone(spark):
    people = [borrower(i, Name=name, Age=30 + i % 3, City=("Port", " PORT")[i % 2]) for i, name in enumerate(NAMES * 2)]
    people += [borrower(90, Name="Bo Li", Age=None), borrower(91, Name="Bo Li", City=None), borrower(92, Name="Bo Li", State="South")]
    people += [borrower(0, Name="Bo Li")]  # a later record of the same key does not count
    loans = [loan(1, 0, Loan_Amount=10), loan(1, 5, Loan_Amount=99), loan(2, 16, Loan_Amount=5), loan(3, 0, Approval_Status="Pending"), loan(4, 3, Loan_Amount=None)]
    found = borrower_duplicates(delivered(spark, "borrowers", people), delivered(spark, "loans", loans)).collect()

    def plain(text):
        return " ".join(unicodedata.normalize("NFC", text).lower().split())

    held = {0: 10.0, 16: 5.0}
    wanted = [
        (a["Customer_ID"], b["Customer_ID"], held.get(a["Customer_ID"], 0.0) + held.get(b["Customer_ID"], 0.0))
        for a, b in combinations(people[: 2 * len(NAMES)], 2)
        if abs(a["Age"] - b["Age"]) <= 1 and _edits(plain(a["Name"]), plain(b["Name"])) <= 1
    ]
    assert sorted(map(tuple, found)) == sorted(wanted) and len(wanted) > 50


def test_the_listed_names_are_never_sent_to_every_machine(spark):
    """Each borrower is listed many times over, so that a small table makes a large list."""
    people = delivered(spark, "borrowers", [borrower(i, Name=name) for i, name in enumerate(NAMES)])
    found = borrower_duplicates(people, delivered(spark, "loans", [loan(1, 0)]))
    assert "Broadcast" not in found._jdf.queryExecution().sparkPlan().toString()
