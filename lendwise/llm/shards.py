"""Sharding documents without splitting groups of equal texts, by best-fit-decreasing bin packing.

Groups are taken from the largest to the smallest; each goes to the shard with the least room that
still holds it. Open shards stand in a balanced tree by their remaining room.

Groups of one size are interchangeable, so the plan is made from the number of groups per size, and
a run of equal groups enters a shard at once. Sizes are rounded up to ten significant binary
digits, which keeps the number of different sizes at a few tens of thousands for any amount of data
and never overfills a shard. Spark numbers the groups by size, and a group's number tells its shard.

Defined results: NULL and empty texts are one group of size one per row; repeated rows are copies.
A group larger than a shard's fair share has a shard of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from random import Random

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.ordering import ROW_NUMBER, global_row_number
from lendwise.llm.corpus import read_corpus_table
from lendwise.session import materialize

SHARDS = 8
_DIGITS = 10


class RoomTree:
    """Open shards ordered by (remaining room, shard) in a treap, a tree balanced by random ranks."""

    def __init__(self):
        self._root, self._random = None, Random(0)

    def _split(self, node, key):
        """The nodes below ``key`` and the others."""
        if node is None:
            return None, None
        if node[0] < key:
            node[3], other = self._split(node[3], key)
            return node, other
        other, node[2] = self._split(node[2], key)
        return other, node

    def _join(self, low, high):
        if low is None or high is None:
            return low or high
        if low[1] > high[1]:
            low[3] = self._join(low[3], high)
            return low
        high[2] = self._join(low, high[2])
        return high

    def add(self, room: int, shard: int) -> None:
        low, high = self._split(self._root, (room, shard))
        self._root = self._join(self._join(low, [(room, shard), self._random.random(), None, None]), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the shard with the least room of at least ``size``, if there is one."""
        low, high = self._split(self._root, (size, -1))
        if high is None:
            self._root = low
            return None
        first = high
        while first[2] is not None:
            first = first[2]
        _, rest = self._split(high, (first[0][0], first[0][1] + 1))
        self._root = self._join(low, rest)
        return first[0]


def best_fit_decreasing(sizes: list[tuple[int, int]], capacity: int) -> tuple[list[tuple[int, int]], int]:
    """Pack groups, given as (size, count) from large to small, into shards of fixed capacity.

    Returns runs (number of groups, shard) in the order of the groups, and the number of shards. A
    group above the capacity gets a shard to itself.
    """
    runs, shards, rooms = [], 0, RoomTree()
    for size, count in sizes:
        while count:
            room, shard = rooms.take_tightest(size) or (capacity, shards)
            shards = max(shards, shard + 1)
            fitting = min(count, max(room // size, 1))
            runs.append((fitting, shard))
            rooms.add(max(room - fitting * size, 0), shard)
            count -= fitting
    return runs, shards


def even_shards(sizes: list[tuple[int, int]], shards: int) -> list[tuple[int, int]]:
    """Runs as of :func:`best_fit_decreasing` that fill a given number of shards evenly.

    Groups above the fair share of what is left are set apart first. For the rest, bisection finds
    the smallest capacity with which best-fit-decreasing needs no more shards than there are.
    """
    sizes, total = [list(size) for size in sizes], sum(size * count for size, count in sizes)
    runs, own = [], 0
    while sizes and own < shards - 1 and sizes[0][0] * (shards - own) > total:
        runs.append((1, own))
        own, total = own + 1, total - sizes[0][0]
        sizes[0][1] -= 1
        if not sizes[0][1]:
            sizes.pop(0)
    if not sizes:
        return runs
    left = shards - own
    low = -(-total // left)
    high = low + sizes[0][0]
    best, _ = best_fit_decreasing(sizes, high)
    while high - low > low // 20_000:
        middle = (low + high) // 2
        found, needed = best_fit_decreasing(sizes, middle)
        if needed <= left:
            best, high = found, middle
        else:
            low = middle + 1
    return runs + [(count, own + shard) for count, shard in best]


def _rounded_up(size: Column) -> Column:
    unit = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(size)) - _DIGITS, F.lit(0))).cast("long")
    return (F.ceil(size / unit) * unit).cast("long")


def shard_groups(groups: DataFrame, shards: int | None = None, capacity: int | None = None) -> DataFrame:
    """Assign a shard to every row of ``groups`` (``key``, unique, and ``bytes``).

    Give either the number of ``shards``, to be filled evenly, or their fixed ``capacity``, of which
    as few as possible are used. Returns ``key`` and ``shard``.
    """
    ranked, _ = global_row_number(groups.select("key", _rounded_up(F.col("bytes")).alias("about")), [F.desc("about"), F.asc("key")])
    sizes = [(row["about"], row["count"]) for row in groups.groupBy(_rounded_up(F.col("bytes")).alias("about")).count().collect()]
    sizes.sort(reverse=True)
    runs = even_shards(sizes, shards) if shards else best_fit_decreasing(sizes, capacity)[0]
    ends = np.cumsum([count for count, _ in runs])
    places = np.array([shard for _, shard in runs], np.int32)

    @F.pandas_udf("int")
    def shard_of(numbers: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in numbers:
            yield pd.Series(places[np.searchsorted(ends, batch.to_numpy(), side="right")])

    return ranked.select("key", shard_of(ROW_NUMBER).alias("shard"))


def shard_documents(documents: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every document.

    ``slot`` numbers a shard's documents from 0 by doc_id.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialize(
        documents.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.sha1(text.cast("binary")).alias("key"),
        )
    )
    groups = materialize(rows.groupBy("key").agg(F.sum("size").alias("bytes")))
    placed = materialize(rows.join(materialize(shard_groups(groups, shards=shards)), "key").drop("key"))
    numbered, _ = global_row_number(placed, [F.asc("shard"), F.asc("doc_id")])
    counts = dict(placed.groupBy("shard").count().collect())
    before, firsts = 0, []
    for shard in range(shards):
        firsts.append(before)
        before += counts.get(shard, 0)
    return numbered.select(
        "doc_id", "size", "text_crc32", "shard",
        (F.col(ROW_NUMBER) - F.get(F.array(*map(F.lit, firsts)), F.col("shard"))).cast("long").alias("slot"),
    )


def shards_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    placed = shard_documents(read_corpus_table(spark, folder, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
