"""Results do not depend on how Spark partitions the work."""

from __future__ import annotations

import pytest

from lendwise.plans import reports
from lendwise.operators import cleaning
from lendwise.sources.tables import read_table
from tests.compare import normalise


@pytest.mark.parametrize("name", ["credit_score_deciles", "payment_gaps", "first_defaulted_loan", "branch_portfolio_summary"])
def test_reports_ignore_partition_count(spark, odd_dir, name):
    results = []
    for parts in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        try:
            results.append(normalise(getattr(reports, name)(spark, odd_dir).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]


def test_cleaning_ignores_input_partitioning(spark, odd_dir):
    raw = read_table(spark, odd_dir, "loans", position=True)
    a = normalise(cleaning.clean_loans(raw).collect())
    b = normalise(cleaning.clean_loans(raw.repartition(13)).collect())
    assert a == b
