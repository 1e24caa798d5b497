"""Operational jobs: raw ingest, data-quality checks, the update feed, CSV export and the batch
refresh of all layers.

Every job writes with overwrite semantics (or, for the audit trail, appends only rows not yet
present), so a rerun over the same input replaces rather than duplicates.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise import __version__
from lendwise.operators import duplicates as b
from lendwise.operators import explore as e
from lendwise.operators import extracts as x
from lendwise.operators import quality as q
from lendwise.operators import updates as u
from lendwise.operators import warehouse as w
from lendwise.plans.cleaning import CLEANERS, cleaned_tables, master_table
from lendwise.schema import KEYS, RAW_SCHEMAS
from lendwise.session import configure
from lendwise.sources.catalog import load_master
from lendwise.sources.files import path_exists, read_text, source_fingerprint, write_csv, write_text
from lendwise.sources.layers import layer_path, source_tag, write_table
from lendwise.sources.tables import POSITION, read_table

MODEL_VERSION = f"lendwise-{__version__}"


def _table_counts(df: DataFrame, key: str) -> tuple[int, int]:
    row = df.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(key).alias("k")).collect()[0]
    return row["n"], row["k"]


def ingest_raw_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load the five raw tables with their declared schemas into the raw layer, unchanged, and
    report rows and distinct keys per table. A source whose columns or types differ from the
    declaration fails the job; a rerun replaces the raw layer."""
    configure(spark)
    report = []
    for name in RAW_SCHEMAS:
        written = write_table(
            read_table(spark, data_dir, name), layer_path(spark, "raw", name, data_dir, root)
        )
        rows, keys = _table_counts(written, KEYS[name])
        report.append((name, rows, keys))
    return spark.createDataFrame(report, "table_name string, rows bigint, distinct_keys bigint")


def data_quality_violations(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """List every constraint violation in the raw tables, write the report, and quarantine
    offending rows: each source is written once, partitioned into ``Status=accepted`` (rows
    unchanged) and ``Status=rejected`` (with their ``Violations``)."""
    configure(spark)
    tables = {t: read_table(spark, data_dir, t) for t in q.CHECKED_TABLES}
    report = write_table(
        q.data_quality_violations(tables), layer_path(spark, "quality", "violations", data_dir, root)
    )
    for t in q.CHECKED_TABLES:
        marked = q.mark_violations(t, tables[t], report)
        status = F.when(F.size("Violations") == 0, "accepted").otherwise("rejected")
        writer = marked.withColumn("Status", status).write.mode("overwrite").partitionBy("Status")
        # Static: a status that no row has any more must not keep its old rows.
        writer.option("partitionOverwriteMode", "static").parquet(
            layer_path(spark, "quality", f"{t}_checked", data_dir, root)
        )
    return report


def quarantined(spark: SparkSession, data_dir: str, table: str, root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """(accepted rows as delivered, rejected rows with Violations) of one checked source."""
    checked = spark.read.parquet(layer_path(spark, "quality", f"{table}_checked", data_dir, root))
    accepted = checked.filter(F.col("Status") == "accepted").drop("Status", "Violations")
    rejected = checked.filter(F.col("Status") == "rejected").drop("Status")
    return accepted, rejected


def _loans_and_updates(spark: SparkSession, data_dir: str):
    configure(spark)
    return (
        read_table(spark, data_dir, "loans", position=True),
        read_table(spark, data_dir, "loan_updates", position=True),
    )


def apply_loan_updates(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Upsert the loan update feed into the loans table (latest change per field wins) and set
    aside undated updates and updates for unknown loans. Overwrites, so reruns are idempotent."""
    loans, updates = _loans_and_updates(spark, data_dir)
    target = u.target_loans(loans)
    write_table(
        u.rejected_updates(target, updates).drop("_position"),
        layer_path(spark, "operational", "loan_updates_rejected", data_dir, root),
    )
    return write_table(
        u.apply_loan_updates(loans, updates),
        layer_path(spark, "operational", "loans_current", data_dir, root),
    )


def loan_status_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write the history of every loan's rate and statuses with validity periods, so that reports can
    be run as of any past time."""
    return write_table(
        u.loan_status_history(*_loans_and_updates(spark, data_dir)),
        layer_path(spark, "operational", "loan_status_history", data_dir, root),
    )


def borrower_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowers who are probably registered under two keys, with the approved amount they hold together."""
    configure(spark)
    return b.borrower_duplicates(*[read_table(spark, data_dir, t, position=True) for t in ("borrowers", "loans")])


#: The ends of the years that the portfolio is reported for.
YEAR_ENDS = tuple(dt.datetime(year, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc) for year in range(2021, 2025))


def portfolio_as_of(spark: SparkSession, data_dir: str, times: Sequence[dt.datetime] = YEAR_ENDS) -> DataFrame:
    """The portfolio's loans with the rate and statuses valid at past times, so that any report can be
    rerun as of then."""
    return u.portfolio_as_of(*_loans_and_updates(spark, data_dir), times)


def load_csv_extracts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load a mixed delivery of CSV records into borrowers, branches, loans and payments and report
    every line's fate.

    The rows that a table gains are stored beside its delivered files, and :func:`extended_table`
    reads both as one table. Loading the delivery again replaces them, so no row enters twice.
    Rejected lines are set aside with their reason.
    """
    configure(spark)
    lines = read_table(spark, data_dir, "extract_lines")
    report, loaded = x.load_extracts(lines, {t: read_table(spark, data_dir, t) for t in q.CHECKED_TABLES})
    for table, rows in loaded.items():
        write_table(rows, _extracted(spark, data_dir, table, root))
    written = write_table(report, layer_path(spark, "operational", "extract_report", data_dir, root))
    rejected = written.filter(F.col("Status") == "rejected").select("Line_ID", "Reason")
    write_table(
        lines.join(rejected, "Line_ID"), layer_path(spark, "operational", "extract_lines_rejected", data_dir, root)
    )
    return written


def _extracted(spark: SparkSession, data_dir: str, table: str, root: str | None) -> str:
    return layer_path(spark, "operational", f"{table}_extracted", data_dir, root)


def extended_table(
    spark: SparkSession, data_dir: str, table: str, root: str | None = None, position: bool = False
) -> DataFrame:
    """A raw table with the rows that :func:`load_csv_extracts` appended to it; with ``position``, these
    come after all delivered rows."""
    delivered = read_table(spark, data_dir, table, position=position)
    path = _extracted(spark, data_dir, table, root)
    if not path_exists(spark, path):
        return delivered
    added = spark.read.schema(RAW_SCHEMAS[table]).parquet(path)
    if position:
        # "~" sorts after the scheme or slash that a file path begins with.
        place = F.struct(F.concat(F.lit("~"), F.col("_metadata.file_path")).alias("file"), F.col("_metadata.row_index").alias("row"))
        added = added.withColumn(POSITION, place)
    return delivered.unionByName(added)


def refresh_after_delivery(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Take a CSV delivery into the portfolio: load its valid records, rebuild the cleaned tables with them and
    compare the headline KPIs before and after.

    Medians and caps take in the new rows. The rebuilt tables are written beside those of the source, and
    :func:`tables_after_delivery` reads them. Loading and rebuilding replace earlier output, so a rerun changes nothing.
    """
    load_csv_extracts(spark, data_dir, root)
    for table, clean in CLEANERS.items():
        rebuilt = clean(extended_table(spark, data_dir, table, root, position=True))
        write_table(rebuilt, layer_path(spark, "cleaned", f"{table}_after_delivery", data_dir, root))
    return w.compare_kpis(cleaned_tables(spark, data_dir), tables_after_delivery(spark, data_dir, root))


def tables_after_delivery(spark: SparkSession, data_dir: str, root: str | None = None) -> dict[str, DataFrame]:
    """The cleaned tables that :func:`refresh_after_delivery` wrote."""
    return {t: spark.read.parquet(layer_path(spark, "cleaned", f"{t}_after_delivery", data_dir, root)) for t in CLEANERS}


AUDIT_KEY = ("Loan_ID", "Changed_At", "Old_Default_Status", "New_Default_Status")


def append_audit(spark: SparkSession, changes: DataFrame, path: str) -> DataFrame:
    """Append default-status changes (from :func:`lendwise.operators.updates.
    default_status_changes`) to the loan_audit table at ``path``.

    Changes already logged are skipped, so rerunning on the same feed adds nothing; new rows get
    Audit_IDs after the table's largest, in (Changed_At, Loan_ID, position) order. Returns the
    whole table.
    """
    last = 0
    fresh = changes
    if path_exists(spark, path):
        existing = spark.read.parquet(path)
        last = existing.agg(F.max("Audit_ID")).collect()[0][0] or 0
        fresh = changes.join(existing.select(*AUDIT_KEY), list(AUDIT_KEY), "left_anti")
    numbered = u.number_audit_rows(fresh, first_id=last + 1)
    numbered.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def audit_default_changes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Log every default-status change the update feed makes: append them to the loan_audit
    table (a rerun on the same feed adds nothing) and return the table."""
    return write_default_audit(spark, data_dir, root)


def compute_default_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit trail of the feed, numbered from 1, without writing it."""
    loans, updates = _loans_and_updates(spark, data_dir)
    return u.audit_default_changes(loans, updates)


def write_default_audit(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Append the feed's default-status changes to the loan_audit table; rerunning on the same
    feed adds nothing."""
    loans, updates = _loans_and_updates(spark, data_dir)
    path = layer_path(spark, "operational", "loan_audit", data_dir, root)
    return append_audit(spark, u.default_status_changes(loans, updates), path)


def export_cleaned_csv(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Export the four cleaned tables and the master table as headed CSV folders, replacing
    earlier output; returns rows written per table."""
    configure(spark)
    cleaned = {f"clean_{k}": v for k, v in cleaned_tables(spark, data_dir).items()}
    cleaned["master_dataset"] = master_table(spark, data_dir)
    report = []
    for name, df in cleaned.items():
        path = layer_path(spark, "exports", name, data_dir, root)
        write_csv(df, path)
        report.append((name, df.count()))
    return spark.createDataFrame(report, "table_name string, rows bigint")


def master_export_profile(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Export the master table as CSV, read it back from the text files and profile every column, before
    exploration or training starts from the export."""
    path = layer_path(spark, "exports", "master_dataset_profiled", data_dir, root)
    write_csv(master_table(spark, data_dir), path)
    return e.column_profile(load_master(spark, path, "csv"))


# ---------------------------------------------------------------------------------------------
# Batch refresh
# ---------------------------------------------------------------------------------------------


def warehouse_refresh(
    spark: SparkSession, data_dir: str, root: str | None = None, resume: bool = True
) -> DataFrame:
    """Run the batch refresh end to end and return its log.

    Layers, in order: raw (the five sources, schema-checked), quality (violation report),
    cleaned (four tables and the master), reporting (facts and dimensions) and the KPI
    reconciliation, which fails the refresh on any difference. Each finished layer leaves a
    marker with the run it belongs to and its row counts. A run that follows a failed one over the
    same source continues it at the first unfinished layer; any other run replaces every table.
    """
    configure(spark)
    fingerprint = source_fingerprint(spark, data_dir)
    marker_dir = layer_path(spark, "operational", f"_refresh_{source_tag(data_dir)}", data_dir, root)

    def record(name: str) -> dict:
        path = f"{marker_dir}/{name}.json"
        return json.loads(read_text(spark, path)) if path_exists(spark, path) else {}

    def state(finished: bool) -> None:
        text = json.dumps({"run": run, "fingerprint": fingerprint, "finished": finished})
        write_text(spark, f"{marker_dir}/run.json", text)

    last = record("run")
    continued = resume and last.get("fingerprint") == fingerprint and not last["finished"]
    run = last["run"] if continued else uuid.uuid4().hex
    state(finished=False)

    def done(layer: str):
        marker = record(layer)
        return marker["rows"] if marker.get("run") == run else None

    def finish(layer: str, rows: dict[str, int]) -> dict[str, int]:
        write_text(spark, f"{marker_dir}/{layer}.json", json.dumps({"run": run, "rows": rows}))
        return rows

    def path(layer: str, table: str) -> str:
        return layer_path(spark, layer, table, data_dir, root)

    log: list[tuple[str, str, int]] = []

    raw_rows = done("raw")
    if raw_rows is None:
        raw_rows = {}
        for name in RAW_SCHEMAS:
            written = write_table(read_table(spark, data_dir, name), path("raw", name))
            raw_rows[name] = written.count()
        finish("raw", raw_rows)
    log += [("raw", k, v) for k, v in raw_rows.items()]

    def raw_layer(name: str) -> DataFrame:
        return spark.read.schema(RAW_SCHEMAS[name]).parquet(path("raw", name))

    if done("quality") is None:
        tables = {t: raw_layer(t) for t in q.CHECKED_TABLES}
        report = write_table(q.data_quality_violations(tables), path("quality", "violations"))
        finish("quality", {"violations": report.count()})

    cleaned_rows = done("cleaned")
    if cleaned_rows is None:
        # The stored tables keep the first row in the source's file order, which a copy need not have.
        stored = {**cleaned_tables(spark, data_dir), "master": master_table(spark, data_dir)}
        written = {k: write_table(v, path("cleaned", k)) for k, v in stored.items()}
        cleaned_rows = finish("cleaned", {k: v.count() for k, v in written.items()})
    log += [("cleaned", k, v) for k, v in cleaned_rows.items()]
    cleaned = {k: spark.read.parquet(path("cleaned", k)) for k in cleaned_rows}

    reporting_rows = done("reporting")
    if reporting_rows is None:
        star = w.build_star(cleaned, cleaned["master"])
        written = {k: write_table(v, path("reporting", k)) for k, v in star.tables().items()}
        reporting_rows = finish("reporting", {k: v.count() for k, v in written.items()})
    log += [("reporting", k, v) for k, v in reporting_rows.items()]

    star = w.Star(**{k: spark.read.parquet(path("reporting", k)) for k in reporting_rows})
    recon = write_table(w.reconcile_kpis(cleaned, star), path("reporting", "kpi_reconciliation"))
    off = recon.filter(F.col("Difference") != 0).collect()
    if off:
        raise RuntimeError(f"KPI reconciliation failed: {[r.asDict() for r in off]}")

    state(finished=True)
    refreshed = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return spark.createDataFrame(
        [(layer, table, rows, refreshed, MODEL_VERSION) for layer, table, rows in log],
        "Layer string, Table_Name string, Rows bigint, Refreshed_At timestamp, Model_Version string",
    )
