"""Stream merges on small made-up feeds: late and out-of-order arrivals, re-deliveries, a
replayed batch, and a stop and restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from lendwise.functions.ordering import keep_first
from lendwise.operators import updates as u
from lendwise.schema import LOAN_UPDATES, PAYMENTS
from lendwise.sources.tables import POSITION, file_position
from lendwise.streaming import loan_updates as lu
from tests.compare import normalise


def ts(day, hour=0):
    return dt.datetime(2024, 1, day, hour)


# Made-up payment deliveries, in arrival files. Payment 2 is re-delivered later, payment 3
# arrives first with a later receipt time than its copy in the third file, payment 4 has a
# conflicting copy with the same receipt time (the earlier delivery wins).
FILES = [
    [
        (1, 10, dt.date(2024, 1, 1), Decimal("100.00"), "Paid", ts(2)),
        (2, 10, dt.date(2024, 1, 1), Decimal("50.00"), "Late", ts(2)),
        (3, 11, dt.date(2023, 6, 1), Decimal("70.00"), "Paid", ts(20)),
        (4, None, dt.date(2024, 1, 3), None, "Missed", ts(4)),
    ],
    [
        (2, 10, dt.date(2024, 1, 1), Decimal("50.00"), "Late", ts(9)),
        (4, None, dt.date(2024, 1, 3), Decimal("5.00"), "Paid", ts(4)),
        (5, 12, dt.date(2024, 1, 4), Decimal("-20.00"), "Partial", ts(5)),
    ],
    [
        (3, 11, dt.date(2023, 6, 1), Decimal("75.00"), "Missed", ts(1)),
        (6, 12, dt.date(2024, 1, 4), Decimal("30.00"), "Paid", ts(6)),
    ],
]


def _write_landing(spark, landing, files):
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, PAYMENTS).coalesce(1).write.parquet(f"{landing}/arrival={i:05d}")


def test_update_stream_applies_late_updates_in_order(spark, scratch_dir):
    loans = spark.createDataFrame(
        [(1, 1, 1, Decimal("1000.00"), 12, Decimal("10.00"), "Home", dt.date(2023, 1, 1), "Approved", "No Default")],
        "Loan_ID long, Customer_ID long, Branch_ID long, Loan_Amount decimal(12,2), Loan_Term int, "
        "Interest_Rate decimal(5,2), Loan_Type string, Application_Date date, Approval_Status string, "
        "Default_Status string",
    ).withColumn(POSITION, file_position_literal())
    target = keep_first(loans, "Loan_ID")
    landing, out = f"{scratch_dir}/upd", f"{scratch_dir}/updout"
    # Made-up updates: the second file holds an update older than one already applied.
    feed = [
        [(1, Decimal("12.00"), "Approved", "Default", ts(10))],
        [(1, Decimal("11.00"), "Approved", "No Default", ts(5)), (99, None, "Approved", "Default", ts(6))],
    ]
    for i, rows in enumerate(feed):
        spark.createDataFrame(rows, LOAN_UPDATES).coalesce(1).write.parquet(f"{landing}/arrival={i:05d}")
    q = lu.start_update_stream(spark, target, landing, out, f"{scratch_dir}/updck")
    q.processAllAvailable()
    q.stop()
    current = lu.read_current_loans(spark, target, out).collect()
    assert [(r.Interest_Rate, r.Default_Status, r.Last_Updated_At) for r in current] == [
        (Decimal("12.00"), "Default", ts(10))
    ]
    audit = lu.read_audit_trail(spark, out).collect()
    assert [(r.Audit_ID, r.Old_Default_Status, r.New_Default_Status, r.Changed_At) for r in audit] == [
        (1, "No Default", "Default", ts(10))
    ]
    batch_updates = spark.read.option("recursiveFileLookup", "true").schema(LOAN_UPDATES).parquet(landing)
    batch_updates = batch_updates.withColumn(POSITION, file_position())
    assert normalise(u.apply_loan_updates(loans, batch_updates).collect()) == normalise(current)


def file_position_literal():
    from pyspark.sql import functions as F

    return F.struct(F.lit("loans").alias("file"), F.lit(0).cast("long").alias("row"))


def test_update_stream_restart_applies_each_update_once(spark, scratch_dir):
    loans = spark.createDataFrame(
        [
            (1, 1, 1, Decimal("1000.00"), 12, Decimal("10.00"), "Home", dt.date(2023, 1, 1), "Approved", "No Default"),
            (2, 1, 1, Decimal("500.00"), 6, Decimal("9.00"), "Auto", dt.date(2023, 2, 1), "Pending", "Not Applicable"),
        ],
        "Loan_ID long, Customer_ID long, Branch_ID long, Loan_Amount decimal(12,2), Loan_Term int, "
        "Interest_Rate decimal(5,2), Loan_Type string, Application_Date date, Approval_Status string, "
        "Default_Status string",
    ).withColumn(POSITION, file_position_literal())
    target = keep_first(loans, "Loan_ID")
    landing, out, ck = f"{scratch_dir}/u2", f"{scratch_dir}/u2out", f"{scratch_dir}/u2ck"
    # Made-up feed: loan 1 defaults, then cures; loan 2 is approved; one update has no time.
    feed = [
        [(1, None, "Approved", "Default", ts(3)), (2, None, "Approved", "No Default", ts(4))],
        [(1, Decimal("8.50"), "Approved", "No Default", ts(8)), (2, None, "Approved", None, None)],
    ]
    spark.createDataFrame(feed[0], LOAN_UPDATES).coalesce(1).write.parquet(f"{landing}/arrival=00000")
    q = lu.start_update_stream(spark, target, landing, out, ck)
    q.processAllAvailable()
    q.stop()
    spark.createDataFrame(feed[1], LOAN_UPDATES).coalesce(1).write.parquet(f"{landing}/arrival=00001")
    q = lu.start_update_stream(spark, target, landing, out, ck)
    q.processAllAvailable()
    q.stop()
    current = {r.Loan_ID: (r.Interest_Rate, r.Approval_Status, r.Default_Status) for r in lu.read_current_loans(spark, target, out).collect()}
    assert current == {1: (Decimal("8.50"), "Approved", "No Default"), 2: (Decimal("9.00"), "Approved", "No Default")}
    audit = [(r.Audit_ID, r.Loan_ID, r.Old_Default_Status, r.New_Default_Status) for r in lu.read_audit_trail(spark, out).collect()]
    assert sorted(audit) == [
        (1, 1, "No Default", "Default"),
        (2, 2, "Not Applicable", "No Default"),
        (3, 1, "Default", "No Default"),
    ]
    rejects = spark.read.parquet(f"{out}/rejects").collect()
    assert [(r.Loan_ID, r.Reason) for r in rejects] == [(2, "no_time")]
