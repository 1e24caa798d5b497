"""Each report job against its reference SQL, on generated tables and on the odd-row copy."""

from __future__ import annotations

import pytest

from lendwise.plans import reports
from lendwise.plans.sql import reference_sql
from tests.compare import assert_same_rows

REPORTS = [
    "loans_above_state_average",
    "credit_score_deciles",
    "rolling_disbursement",
    "customers_without_approval",
    "payment_gaps",
    "vintage_default_rates",
    "payment_status_mix",
    "payment_schedule_gaps",
]


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql(spark, odd_dir, name):
    df = getattr(reports, name)(spark, odd_dir)
    assert_same_rows(df, reference_sql(name), odd_dir)


@pytest.mark.parametrize("name", ["credit_score_deciles", "payment_gaps"])
def test_report_on_generated_tables(spark, sf_medium, name):
    df = getattr(reports, name)(spark, sf_medium)
    assert_same_rows(df, reference_sql(name), sf_medium)
