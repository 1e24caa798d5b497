"""The loan update feed as a stream, merged into the loans table and the default audit trail.

Updates may arrive out of Updated_At order. Each micro-batch is merged with ``foreachBatch``:

1. the batch's applicable updates (a time, and a loan the target holds) are appended to the
   update history as this batch's folder; undated or unknown-loan updates go to a rejects
   folder;
2. for the loans the batch touches, their whole history (earlier batches and this one) is
   replayed in Updated_At order, ties in delivery order, giving each loan's current fields and
   its default-status changes, written as this batch's version of those loans.

A late update older than one already applied therefore lands in its place in the order and
never overwrites newer values. Writes go to a folder per batch id with overwrite, so a
replayed batch replaces its own output; readers take the latest version per loan. The audit
trail is numbered when read, by Changed_At, Loan_ID and delivery position, so its Audit_IDs
equal a batch run over the whole feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lendwise.operators import updates as u
from lendwise.schema import LOAN_UPDATES
from lendwise.session import configure
from lendwise.sources.files import path_exists
from lendwise.sources.tables import POSITION, file_position

BATCH = "batch_id"


def read_update_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 1) -> DataFrame:
    """The landing folder of loan-update Parquet files as a stream, with delivery position."""
    return (
        spark.readStream.schema(LOAN_UPDATES)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(landing_dir)
        .withColumn(POSITION, file_position())
    )


def merge_update_batch(
    batch: DataFrame, batch_id: int, target: DataFrame, history_dir: str, state_dir: str, audit_dir: str, rejects_dir: str
) -> None:
    """Merge one micro-batch of updates; ``target`` is the first delivered row per loan."""
    spark = batch.sparkSession
    batch = batch.cache()
    u.rejected_updates(target, batch).drop(POSITION).write.mode("overwrite").parquet(
        f"{rejects_dir}/{BATCH}={batch_id}"
    )
    valid = u.applicable_updates(target, batch)
    valid.write.mode("overwrite").parquet(f"{history_dir}/{BATCH}={batch_id}")
    touched = valid.select("Loan_ID").distinct()
    history = (
        spark.read.parquet(history_dir)
        .filter(F.col(BATCH) <= batch_id)
        .drop(BATCH)
        .join(touched, "Loan_ID", "left_semi")
    )
    loans = target.join(touched, "Loan_ID", "left_semi")
    state = u.apply_loan_updates(loans.withColumn(POSITION, F.lit(None).cast(history.schema[POSITION].dataType)), history)
    state.write.mode("overwrite").parquet(f"{state_dir}/{BATCH}={batch_id}")
    changes = u.default_status_changes(
        loans.withColumn(POSITION, F.lit(None).cast(history.schema[POSITION].dataType)), history
    )
    touched.join(changes, "Loan_ID", "left").write.mode("overwrite").parquet(
        f"{audit_dir}/{BATCH}={batch_id}"
    )
    batch.unpersist()


def start_update_stream(
    spark: SparkSession,
    target: DataFrame,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int = 1,
) -> StreamingQuery:
    """Start the update stream against ``target`` (loans, first delivered row per Loan_ID)."""
    configure(spark)
    dirs = {k: f"{out_dir}/{k}" for k in ("history", "state", "audit", "rejects")}
    return (
        read_update_stream(spark, landing_dir, files_per_trigger)
        .writeStream.foreachBatch(
            lambda df, bid: merge_update_batch(
                df, bid, target, dirs["history"], dirs["state"], dirs["audit"], dirs["rejects"]
            )
        )
        .option("checkpointLocation", checkpoint_dir)
        .start()
    )


def _latest(df: DataFrame) -> DataFrame:
    newest = Window.partitionBy("Loan_ID")
    return df.withColumn("_newest", F.max(BATCH).over(newest)).filter(
        F.col(BATCH) == F.col("_newest")
    ).drop("_newest", BATCH)


def read_current_loans(spark: SparkSession, target: DataFrame, out_dir: str) -> DataFrame:
    """Every target loan with the updates merged so far (untouched loans unchanged)."""
    state_dir = f"{out_dir}/state"
    base = target.drop(POSITION).withColumn("Last_Updated_At", F.lit(None).cast("timestamp"))
    if not path_exists(spark, state_dir):
        return base
    latest = _latest(spark.read.parquet(state_dir))
    untouched = base.join(latest.select("Loan_ID"), "Loan_ID", "left_anti")
    return untouched.unionByName(latest.select(*base.columns))


def read_audit_trail(spark: SparkSession, out_dir: str) -> DataFrame:
    """The default-status audit trail, numbered by Changed_At, Loan_ID and delivery position."""
    latest = _latest(spark.read.parquet(f"{out_dir}/audit")).filter(F.col("Changed_At").isNotNull())
    return u.number_audit_rows(latest)
