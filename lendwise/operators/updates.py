"""The loan update feed: upsert it into the loans table and log default-status changes.

Updates apply per loan in Updated_At order, ties in delivery order. Updates without a time or
for a loan not in the table are set aside. The target is the first delivered row per Loan_ID.

Both jobs are aggregations or small per-loan windows keyed by Loan_ID, so they are
deterministic functions of their inputs: running them again on the same feed gives the same
table, which is what makes the writes idempotent.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.functions.ordering import global_row_number, keep_first, previous_in_key
from lendwise.schema import AUDIT_NOTE
from lendwise.sources.tables import POSITION

UPDATED_FIELDS = ("Interest_Rate", "Approval_Status", "Default_Status")


def _order() -> Column:
    return F.struct(F.col("Updated_At"), F.col(POSITION))


def target_loans(loans: DataFrame) -> DataFrame:
    """First delivered row per Loan_ID."""
    return keep_first(loans, "Loan_ID")


def applicable_updates(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Updates with a time for a loan in the target."""
    return updates.filter(F.col("Updated_At").isNotNull()).join(
        target.select("Loan_ID"), "Loan_ID", "left_semi"
    )


def rejected_updates(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Updates set aside: no Updated_At, or a Loan_ID the target does not hold."""
    unknown = updates.join(target.select("Loan_ID"), "Loan_ID", "left_anti").withColumn(
        "Reason", F.when(F.col("Updated_At").isNull(), "no_time").otherwise("unknown_loan")
    )
    undated = (
        updates.filter(F.col("Updated_At").isNull())
        .join(target.select("Loan_ID"), "Loan_ID", "left_semi")
        .withColumn("Reason", F.lit("no_time"))
    )
    return unknown.unionByName(undated)


def apply_loan_updates(loans: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per target loan with the latest non-NULL value of each updated field and
    Last_Updated_At, the latest applied update time (NULL if none).

    The latest value per field is a grouped max over (Updated_At, position) restricted to rows
    where the field is set: a hash of per-loan partial results, never a sort of the whole feed.
    """
    for df, name in ((loans, "loans"), (updates, "loan_updates")):
        if POSITION not in df.columns:
            raise ValueError(f"{name} must be read with position=True")
    target = target_loans(loans)
    valid = applicable_updates(target, updates)
    latest = valid.groupBy("Loan_ID").agg(
        F.max("Updated_At").alias("Last_Updated_At"),
        *[
            F.max(F.when(F.col(f).isNotNull(), F.struct(_order().alias("o"), F.col(f).alias("v")))).alias(
                f"_new_{f}"
            )
            for f in UPDATED_FIELDS
        ],
    )
    merged = target.join(latest, "Loan_ID", "left")
    return merged.select(
        *[
            F.coalesce(F.col(f"_new_{c}.v"), F.col(c)).alias(c) if c in UPDATED_FIELDS else F.col(c)
            for c in target.columns
        ],
        "Last_Updated_At",
    )


def loan_status_history(loans: DataFrame, updates: DataFrame) -> DataFrame:
    """Every loan's rate and statuses as versions with the time from and until which they hold.

    Version 1 is the loan as delivered. All updates of one time count as one step, and a step that
    changes nothing opens no version. Updates of the same loan and time are combined before the
    ordered windows, which see one row per loan and time.
    """
    target = target_loans(loans)
    steps = (
        applicable_updates(target, updates)
        .groupBy("Loan_ID", F.col("Updated_At").alias("Valid_From"))
        .agg(*[F.max_by(f, F.when(F.col(f).isNotNull(), F.col(POSITION))).alias(f) for f in UPDATED_FIELDS])
    )
    start = target.select("Loan_ID", F.lit(None).cast("timestamp").alias("Valid_From"), *UPDATED_FIELDS)
    in_order = Window.partitionBy("Loan_ID").orderBy(F.asc_nulls_first("Valid_From"))
    state = F.struct(*[F.last(f, ignorenulls=True).over(in_order).alias(f) for f in UPDATED_FIELDS])
    states = start.unionByName(steps).select("Loan_ID", "Valid_From", state.alias("_state"))
    versions = states.withColumn("_before", F.lag("_state").over(in_order)).filter(
        ~F.col("_state").eqNullSafe(F.col("_before"))
    )
    return versions.select(
        "Loan_ID",
        F.row_number().over(in_order).alias("Version"),
        "_state.*",
        "Valid_From",
        F.lead("Valid_From").over(in_order).alias("Valid_To"),
    )


def portfolio_as_of(loans: DataFrame, updates: DataFrame, times: Sequence[dt.datetime]) -> DataFrame:
    """The loans applied for by each of ``times``, with the rate and statuses that held then.

    A version of a loan is repeated for the times that fall into its validity, so one pass over the history
    serves any number of times and no join compares periods.
    """
    asked = F.array(*[F.lit(time) for time in times])
    after = F.col("Valid_From")
    valid = F.filter(asked, lambda t: F.coalesce(after <= t, F.lit(True)) & F.coalesce(t < F.col("Valid_To"), F.lit(True)))
    versions = loan_status_history(loans, updates).select("Loan_ID", F.explode(valid).alias("As_Of"), *UPDATED_FIELDS)
    fixed = target_loans(loans).select("Loan_ID", "Customer_ID", "Branch_ID", "Loan_Type", "Loan_Amount", "Application_Date")
    return (
        versions.join(fixed, "Loan_ID")
        .filter(F.col("Application_Date") <= F.to_date("As_Of"))
        .select("As_Of", "Loan_ID", "Customer_ID", "Branch_ID", "Loan_Type", "Loan_Amount", *UPDATED_FIELDS)
    )


def default_status_changes(loans: DataFrame, updates: DataFrame) -> DataFrame:
    """Every default-status change the feed makes, before numbering.

    Per loan the non-NULL statuses form a sequence: the loan's own status first, then each
    update's in order. A change is an update whose status differs from the one before it in
    that sequence; the first status after a NULL start sets the status without a change.
    """
    target = target_loans(loans)
    valid = applicable_updates(target, updates).filter(F.col("Default_Status").isNotNull())
    starts = target.filter(F.col("Default_Status").isNotNull()).select(
        "Loan_ID",
        F.col("Default_Status").alias("status"),
        F.lit(0).alias("is_update"),
        F.lit(None).cast("timestamp").alias("Changed_At"),
        F.lit(None).cast(valid.schema[POSITION].dataType).alias(POSITION),
    )
    steps = valid.select(
        "Loan_ID",
        F.col("Default_Status").alias("status"),
        F.lit(1).alias("is_update"),
        F.col("Updated_At").alias("Changed_At"),
        F.col(POSITION),
    )
    seq = starts.unionByName(steps)
    # The previous status per loan, computed so that a loan with very many updates is spread
    # over several tasks.
    with_prev = previous_in_key(seq, ["Loan_ID"], ["is_update", "Changed_At", POSITION], "status", "previous")
    return with_prev.filter(
        (F.col("is_update") == 1) & F.col("previous").isNotNull() & (F.col("status") != F.col("previous"))
    ).select(
        "Loan_ID",
        F.col("previous").alias("Old_Default_Status"),
        F.col("status").alias("New_Default_Status"),
        "Changed_At",
        F.col(POSITION),
    )


def audit_default_changes(loans: DataFrame, updates: DataFrame, first_id: int = 1) -> DataFrame:
    """The audit trail: one row per default-status change with Audit_ID numbered from
    ``first_id`` by Changed_At, Loan_ID and delivery position, and the trigger's note.

    Numbering uses a distributed global row number (range partitioning plus per-partition
    offsets), not a single-partition window.
    """
    return number_audit_rows(default_status_changes(loans, updates), first_id)


def number_audit_rows(changes: DataFrame, first_id: int = 1) -> DataFrame:
    """Audit rows from changes, Audit_ID counting from ``first_id`` by Changed_At, Loan_ID and
    delivery position."""
    numbered, _ = global_row_number(
        changes, [F.asc("Changed_At"), F.asc("Loan_ID"), F.asc(POSITION)]
    )
    return numbered.select(
        (F.col("_row_number") + F.lit(first_id)).cast("bigint").alias("Audit_ID"),
        "Loan_ID",
        "Old_Default_Status",
        "New_Default_Status",
        "Changed_At",
        F.lit(AUDIT_NOTE).alias("Note"),
    )
