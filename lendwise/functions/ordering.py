"""Order-dependent building blocks that stay distributed.

* :func:`keep_first` keeps the first delivered row per key with ``row_number() = 1`` over the
  delivery position; Spark plans this with a partial per-key limit before the shuffle
  (``WindowGroupLimit``), so a hot key is cut to one row per map task before it moves.
* :func:`global_row_number` numbers rows in a total order without a single-partition window:
  rows are range-partitioned and sorted, each partition counts its rows, the per-partition
  offsets (one row per partition) are summed and broadcast, and a row's position is its
  partition's offset plus its index inside the partition. The partitioned rows are
  materialised once before counting: range bounds are sampled per evaluation, so counting
  and numbering must read the same partitioned copy.
* :func:`total_before` is a running sum per key that no task has to compute for a whole key.
* :func:`previous_in_key` is ``lag`` within a key that stays correct and parallel when one key
  holds a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendwise.session import materialize
from lendwise.sources.tables import POSITION

ROW_NUMBER = "_row_number"
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def keep_first(df: DataFrame, key: str | Sequence[str], order: str = POSITION) -> DataFrame:
    """One row per ``key``: the row with the smallest ``order`` value (delivery position).

    NULL keys form one group. The output keeps the input's columns, without ``order``.
    """
    keys = [key] if isinstance(key, str) else list(key)
    first = Window.partitionBy(*keys).orderBy(F.col(order))
    return (
        df.withColumn("_first", F.row_number().over(first))
        .filter(F.col("_first") == 1)
        .select(*[c for c in df.columns if c != order])
    )


def global_row_number(
    df: DataFrame, order: Sequence[Column], partitions: int | None = None
) -> tuple[DataFrame, Column]:
    """Add ``_row_number`` (0-based position in ``order``) and return it with the row total.

    Returns ``(numbered, total)`` where ``total`` is a column holding the number of rows,
    available on ``numbered``. Rows equal under ``order`` get consecutive positions in an
    unspecified order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), _LOCAL_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
    )
    # One row per partition: small by construction, whatever the data size.
    per_part = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy("_part").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = per_part.select(
        "_part",
        F.coalesce(F.sum("_rows").over(running), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(everything).alias("_total"),
    )
    numbered = (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(ROW_NUMBER, F.col("_offset") + F.col("_local"))
        .drop("_mid", "_part", "_local", "_offset")
    )
    return numbered, F.col("_total")


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def ntile_from_position(position: Column, total: Column, n: int) -> Column:
    """NTILE(n) of a row at 0-based ``position`` among ``total`` rows: the first total mod n
    tiles hold ⌊total/n⌋ + 1 rows, the rest ⌊total/n⌋."""
    q = _div(total, F.lit(n))
    r = total % F.lit(n)
    big = r * (q + F.lit(1))
    return (
        F.when(position < big, _div(position, q + F.lit(1)) + F.lit(1))
        .otherwise(r + _div(position - big, q) + F.lit(1))
        .cast("int")
    )


def total_before(df: DataFrame, key: str, order: str, amount: str, output: str) -> DataFrame:
    """Add ``output``: the sum of ``amount`` over the rows of the same ``key`` that come earlier in
    ``order`` (0 on a key's first row). ``(key, order)`` must be unique.

    Rows are range-partitioned on both columns, so a key spans as many tasks as its rows need; each
    partition sums up its own rows and adds what the key's earlier partitions hold.
    """
    # Written once: range bounds are sampled anew whenever the partitioning is computed.
    ranged = materialize(df.repartitionByRange(key, order).withColumn("_part", F.spark_partition_id()))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)

    def sum_before(column: str, by: list[str], sort: str) -> Column:
        window = earlier.partitionBy(*by).orderBy(sort)
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    held = ranged.groupBy(key, "_part").agg(F.sum(amount).alias("_held"))
    offsets = held.select(key, "_part", sum_before("_held", [key], "_part").alias("_offset"))
    return (
        ranged.withColumn("_local", sum_before(amount, ["_part", key], order))
        .join(offsets, [key, "_part"])
        .select(*df.columns, (F.col("_offset") + F.col("_local")).alias(output))
    )


def previous_in_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    output: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``output``: ``value`` of the previous row of the same key in ``order`` (NULL on a
    key's first row), like ``lag`` over ``partitionBy(keys).orderBy(order)``, without putting a
    whole key in one task.

    Rows are range-partitioned on (keys, order) and the partitioned copy is materialised, so a
    key with very many rows spans several partitions. The lag runs per (partition, key); the
    first row of a key in a partition takes the last value of the same key in its nearest
    earlier partition, from a table with one row per (partition, key).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [*keys, *order]
    ranged = materialize(
        df.repartitionByRange(n, *[F.col(c) for c in cols])
        .sortWithinPartitions(*cols)
        .withColumn("_part", F.spark_partition_id())
    )
    local = Window.partitionBy("_part", *keys).orderBy(*order)
    marked = ranged.withColumn("_local_prev", F.lag(value).over(local)).withColumn(
        "_local_first", F.row_number().over(local) == 1
    )
    tails = ranged.groupBy("_part", *keys).agg(
        F.max(F.struct(*[F.col(c) for c in order], F.col(value).alias("_v"))).alias("_tail")
    )
    # The same key's tail in its nearest earlier partition: a window over at most one row per
    # partition for each key.
    before = Window.partitionBy(*keys).orderBy("_part")
    carried = tails.select(
        "_part", *keys, F.lag(F.col("_tail._v")).over(before).alias("_carried")
    )
    cond = F.col("m._part") == F.col("c._part")
    for k in keys:
        cond = cond & F.col(f"m.{k}").eqNullSafe(F.col(f"c.{k}"))
    joined = marked.alias("m").join(carried.alias("c"), cond, "left")
    previous = F.when(F.col("m._local_first"), F.col("c._carried")).otherwise(F.col("m._local_prev"))
    return joined.select(*[F.col(f"m.{c}") for c in df.columns], previous.alias(output))
