"""Exploratory statistics jobs over the master table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendwise.operators import explore as e
from lendwise.plans.cleaning import master_table


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlations among borrower, loan and default variables."""
    return e.correlation_matrix(master_table(spark, data_dir))


def income_vs_loan_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income and amount of every approved loan."""
    return e.income_vs_loan_amount(master_table(spark, data_dir))


def credit_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-bin credit-score histogram over all applications."""
    return e.credit_score_histogram(master_table(spark, data_dir))


def monthly_default_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate of approved loans per application month."""
    return e.monthly_default_trend(master_table(spark, data_dir))


def top_default_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten states with the highest default rate among approved loans."""
    return e.top_default_states(master_table(spark, data_dir))
