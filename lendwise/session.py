"""Session settings and the shared folders a job writes to.

Jobs never pick a machine-local folder themselves: lineage is cut with ``checkpoint()`` in the
folder the cluster names in ``spark.checkpoint.dir`` and tables are written under the folder
named by ``lendwise.output.dir`` (or a path passed by the caller).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "lendwise.output.dir"

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Stored layers and intermediate copies are a large part of what a job moves; zstd keeps them small.
    "spark.sql.parquet.compression.codec": "zstd",
}

#: The lending tables' short rows take some twenty times their stored size in memory. Small scan tasks can sort
#: them without spilling, however large a table grows.
LENDING_CONF = RECOMMENDED_CONF | {"spark.sql.files.maxPartitionBytes": "16m"}


def configure(spark: SparkSession, settings: dict[str, str] = LENDING_CONF) -> SparkSession:
    """Apply the settings that jobs assume: UTC session time zone, adaptive execution, compact tables and, for
    the lending tables, small scan tasks."""
    for key, value in settings.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The reliable checkpoint folder configured on this session, if any."""
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        spark.sparkContext.setCheckpointDir(value)
        return spark.sparkContext.getCheckpointDir()
    return None


def is_shared(folder: str, master: str) -> bool:
    """Whether all machines under ``master`` see ``folder``: a local path serves one machine only."""
    return master.startswith("local") or ("://" in folder and not folder.startswith("file:"))


def shared_root(spark: SparkSession) -> str:
    """A folder that all machines of the cluster share: the checkpoint folder, else the warehouse.

    By default the warehouse is a folder on one machine, which is refused on a cluster."""
    folder = checkpoint_dir(spark)
    if folder is None:
        folder = spark.conf.get("spark.sql.warehouse.dir")
        if not is_shared(folder, spark.sparkContext.master):
            raise ValueError(f"{folder} is local to one machine; set spark.checkpoint.dir to a folder that the cluster shares")
    return folder.rstrip("/")


class Copies:
    """The tables that :func:`materialize` has written since :func:`tracked_copies` began."""

    def __init__(self, spark: SparkSession):
        self._spark, self.paths = spark, []

    def keep_last(self) -> None:
        """Delete all of them but the last, which must not be read from the others any more."""
        *old, last = self.paths
        for path in old:
            folder = self._spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(folder, True)
        self.paths = [last]


_tracked: ContextVar[Copies | None] = ContextVar("copies", default=None)


@contextmanager
def tracked_copies(spark: SparkSession) -> Iterator[Copies]:
    """Track the tables that are materialized inside the ``with`` block, so that it can delete them."""
    copies = Copies(spark)
    before = _tracked.set(copies)
    try:
        yield copies
    finally:
        _tracked.reset(before)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several later jobs.

    The rows are written as a Parquet table to the shared folder and read back, which cuts the
    lineage: a lost executor does not force the upstream shuffles to run again, later scans are
    columnar, and the planner knows the table's real size.
    """
    path = f"{shared_root(df.sparkSession)}/lendwise-{uuid.uuid4().hex}"
    if copies := _tracked.get():
        copies.paths.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def output_root(spark: SparkSession) -> str:
    """Root folder for tables a job writes when the caller passes no path.

    ``lendwise.output.dir`` wins; otherwise a ``lendwise-output`` folder in the shared one.
    """
    value = spark.conf.get(OUTPUT_DIR_KEY, None)
    if value:
        return value.rstrip("/")
    return shared_root(spark) + "/lendwise-output"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the output root."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
