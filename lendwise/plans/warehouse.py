"""Reporting-star jobs: facts, dimensions and the KPI reconciliation.

The star is built from the cleaned layer and the master table and stored once per version of the
source, so dashboard jobs read its facts without joining anew. Each job here writes its table to
the reporting layer and returns the written table.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame, SparkSession

from lendwise.operators import warehouse as w
from lendwise.plans.cleaning import cleaned_tables, master_table, stored_table
from lendwise.sources.layers import layer_path, write_table


def star_from_raw(spark: SparkSession, data_dir: str) -> tuple[dict[str, DataFrame], w.Star]:
    """The source's cleaned tables and the stored star over them."""
    cleaned = cleaned_tables(spark, data_dir)

    @cache
    def built() -> dict[str, DataFrame]:
        return w.build_star(cleaned, master_table(spark, data_dir)).tables()

    def stored(name: str, *sources: str) -> DataFrame:
        return stored_table(spark, data_dir, name, sources, lambda: built()[name], "reporting")

    return cleaned, w.Star(
        fact_loans=stored("fact_loans", "borrowers", "loans", "payments"),
        fact_payments=stored("fact_payments", "loans", "payments"),
        dim_customers=cleaned["borrowers"],
        dim_branches=cleaned["branches"],
        dim_date=stored("dim_date", "loans", "payments"),
        dim_loan_type=stored("dim_loan_type", "loans"),
    )


def _write(spark: SparkSession, df: DataFrame, table: str, data_dir: str) -> DataFrame:
    return write_table(df, layer_path(spark, "reporting", table, data_dir))


def fact_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write Fact_Loans: one row per cleaned loan with risk features, segment,
    funnel stage and loan-type key."""
    _, star = star_from_raw(spark, data_dir)
    return _write(spark, star.fact_loans, "fact_loans", data_dir)


def fact_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write Fact_Payments: one row per cleaned payment with its loan's borrower and
    branch."""
    _, star = star_from_raw(spark, data_dir)
    return _write(spark, star.fact_payments, "fact_payments", data_dir)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the gap-free calendar of whole years covering all dates."""
    _, star = star_from_raw(spark, data_dir)
    return _write(spark, star.dim_date, "dim_date", data_dir)


def dim_loan_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the loan-type dimension with surrogate keys."""
    _, star = star_from_raw(spark, data_dir)
    return _write(spark, star.dim_loan_type, "dim_loan_type", data_dir)


def reconcile_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline counts and revenue of the cleaned layer against the reporting star."""
    cleaned, star = star_from_raw(spark, data_dir)
    return w.reconcile_kpis(cleaned, star)
