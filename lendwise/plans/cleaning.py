"""Cleaning jobs: the cleaned layer, the payment summary and the per-loan master table.

Each cleaned table is computed once per version of its source files and of the cleaning rules and
stored in the cleaned layer (see :func:`cleaned_table`); every job that needs it, including the master table, the
reporting star, the statistics and the models, reads the stored table, as the lender's
reports read the cleaned files.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from lendwise.operators import cleaning as c
from lendwise.operators import master as m
from lendwise.schema import RAW_SCHEMAS
from lendwise.session import configure
from lendwise.sources.files import path_exists, read_text, source_fingerprint, write_text
from lendwise.sources.layers import layer_path, write_table
from lendwise.sources.tables import read_table

CLEANERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "borrowers": c.clean_borrowers,
    "branches": c.clean_branches,
    "loans": c.clean_loans,
    "payments": c.clean_payments,
}


def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, data_dir, name, position=True)


#: Raise this when stored tables or models would come out differently for a reason that the
#: cleaning rules' own constants don't show.
LOGIC_VERSION = 1


def derived_version(spark: SparkSession, data_dir: str, sources: Sequence[str] = tuple(RAW_SCHEMAS)) -> str:
    """Names the files of ``sources`` together with the rules in force; it changes with either."""
    rules = (LOGIC_VERSION, c.IQR_MULTIPLIER, c.BORROWER_RULES, c.BRANCH_RULES, c.LOAN_RULES, c.PAYMENT_RULES)
    return hashlib.sha1(f"{source_fingerprint(spark, data_dir, sources)} {rules}".encode()).hexdigest()[:16]


def stored_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    sources: Sequence[str],
    build: Callable[[], DataFrame],
    layer: str = "cleaned",
) -> DataFrame:
    """The table ``name`` of a layer for the current version of ``sources`` and of the rules:
    built and written once, then read.

    A builder writes into a folder of its own and then publishes it in the completion marker,
    so readers never see a half-written table and two concurrent builders never overwrite
    each other's files.
    """
    configure(spark)
    base = layer_path(spark, layer, f"{name}-{derived_version(spark, data_dir, sources)}", data_dir)
    marker = f"{base}/_COMPLETE"
    if path_exists(spark, marker):
        return spark.read.parquet(read_text(spark, marker).strip())
    data = f"{base}/data-{uuid.uuid4().hex[:12]}"
    written = write_table(build(), data)
    write_text(spark, marker, data)
    return written


def compute_cleaned(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four cleaned tables computed from the raw tables (nothing stored)."""
    return {name: clean(_raw(spark, data_dir, name)) for name, clean in CLEANERS.items()}


def cleaned_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One cleaned table (borrowers, branches, loans or payments) of the current source."""
    return stored_table(spark, data_dir, name, [name], lambda: CLEANERS[name](_raw(spark, data_dir, name)))


def cleaned_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four cleaned tables of the current source."""
    return {name: cleaned_table(spark, data_dir, name) for name in CLEANERS}


def master_from(cleaned: dict[str, DataFrame]) -> DataFrame:
    """The master table from cleaned tables."""
    return m.master_dataset(cleaned["loans"], cleaned["borrowers"], cleaned["payments"])


def master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The master table of the current source, built from the stored cleaned tables."""
    sources = ("borrowers", "loans", "payments")
    return stored_table(
        spark,
        data_dir,
        "master",
        sources,
        lambda: master_from({name: cleaned_table(spark, data_dir, name) for name in sources}),
    )


def clean_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, impute and cap raw borrower records into the cleaned borrowers table."""
    return cleaned_table(spark, data_dir, "borrowers")


def clean_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, impute and cap raw loan applications into the cleaned loans table."""
    return cleaned_table(spark, data_dir, "loans")


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate, fill and cap raw payment records into the cleaned payments table."""
    return cleaned_table(spark, data_dir, "payments")


def clean_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the branch list into the cleaned branches table."""
    return cleaned_table(spark, data_dir, "branches")


def payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loan: payment count, total cleaned amount, paid and late-or-missed counts."""
    return m.payment_summary(cleaned_table(spark, data_dir, "payments"))


def master_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the per-loan master table of cleaned loans, borrowers, payment summary
    and risk features."""
    return master_table(spark, data_dir)


def cleaning_fences_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and outlier fences of the seven capped columns."""
    raw = {t: _raw(spark, data_dir, t) for t in ("borrowers", "loans", "payments")}
    return c.cleaning_fences_approx(raw)
