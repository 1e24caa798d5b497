"""Audit of how quality filters act together, for every order in which they can be applied.

What a filter removes depends on the filters before it, so its loss in one order says little about
its worth. A set of filters already applied is a state of the subset lattice, and applying one more
is an edge. Documents are counted once per combination of filters that they fail; from these counts
follows what every edge removes.

The orders that reach a state are counted forwards from the empty set, those that lead from a state
to the full set backwards. Their product is the number of orders that use an edge. Removals weighted
with it give each filter's Shapley value, and the steps of a single order are read from the same
edges.

Defined results: NULL texts count as empty ones, and NULL parts as the empty string. Rows without
an id are never copies of others. A document with several label rows has every label that one of
them gives. An empty table gives an empty result.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.llm.corpus import read_corpus_table
from lendwise.session import materialize

#: The filter that removes copies; the others look at a text alone.
COPIES = "E"
_GAPS = r"[\x20\x09-\x0D]+"


def text_failures(text: Column, words: Column) -> dict[str, Column]:
    """Failure condition of each filter on a text: too short, repetitive, shouting, or with markup."""
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_counts(documents: DataFrame, labels: DataFrame, part: str) -> tuple[DataFrame, str]:
    """Documents per ``part`` and combination of failed filters, and the filters' names in bit order.

    ``failed`` has a bit for each filter; ``rows`` counts documents, ``good`` and ``toxic`` those so
    labelled. Copies meet in the partial counts of each task, so a text that many rows repeat takes
    one row per task in the shuffle.
    """
    texts = documents.select(
        "doc_id", F.coalesce(part, F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("words", F.array_remove(F.split("text", _GAPS), ""))
    failures = text_failures(F.col("text"), F.col("words"))
    bits = [F.when(failure, 1 << i).otherwise(0) for i, failure in enumerate(failures.values())]
    marked = materialize(
        texts.select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("text_key"), sum(bits, F.lit(0)).alias("failed"))
    )
    firsts = marked.groupBy("text_key").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    known = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    copy = F.when(F.col("first").isNull() & F.col("doc_id").isNotNull(), 1 << len(failures)).otherwise(0)
    counts = (
        marked.join(firsts, ["text_key", "doc_id"], "left")
        .join(known, "doc_id", "left")
        .groupBy("part", (F.col("failed") + copy).alias("failed"))
        .agg(
            F.count("*").alias("rows"),
            *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("good", "toxic")],
        )
    )
    return counts, "".join(failures) + COPIES


def lattice_edges(filters: int) -> list[tuple[int, int, int]]:
    """Every edge of the subset lattice: the filters before it, the one it adds, and the orders that use it."""
    full = (1 << filters) - 1
    reaching, leaving = [1] + [0] * full, [0] * full + [1]
    for state in range(1, full + 1):
        reaching[state] = sum(reaching[state ^ 1 << i] for i in range(filters) if state >> i & 1)
    for state in reversed(range(full)):
        leaving[state] = sum(leaving[state | 1 << i] for i in range(filters) if not state >> i & 1)
    return [
        (state, 1 << i, reaching[state] * leaving[state | 1 << i])
        for state in range(full)
        for i in range(filters)
        if not state >> i & 1
    ]


def edge_removals(counts: DataFrame, filters: int) -> DataFrame:
    """What each lattice edge (``before``, ``added``) removes and leaves per part, and the filter's Shapley sum.

    ``counts`` is small: at most one row per part and combination of failed filters.
    """
    edges = F.array(*[F.struct(F.lit(b).alias("before"), F.lit(a).alias("added"), F.lit(n).alias("orders")) for b, a, n in lattice_edges(filters)])
    failed, before, added = F.col("failed"), F.col("before"), F.col("added")
    fails, unseen = failed.bitwiseAND(added) != 0, failed.bitwiseAND(before) == 0

    def total(condition: Column, column: str = "rows") -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return (
        counts.select("*", F.inline(edges))
        .groupBy("part", "before", "added", "orders")
        .agg(
            total(~fails & unseen).alias("kept"),
            total(fails & unseen).alias("removed"),
            total(fails & ~unseen).alias("redundant"),
            total(failed == added).alias("unique_fails"),
            total(fails & unseen, "good").alias("good_lost"),
            total(fails & unseen, "toxic").alias("toxic_lost"),
        )
        .withColumn("shapley", F.sum(F.col("orders") * F.col("removed")).over(Window.partitionBy("part", "added")))
    )


def audit_filters(documents: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """The effect of every filter at every step of every order, per value of the column ``part``.

    Returns ``part``, ``filter_order``, ``step`` (from 1) and, for the filter applied there: ``kept``
    and ``removed`` documents, ``redundant`` (failing it, but removed before), ``unique_fails``
    (failing it alone), ``good_lost`` and ``toxic_lost`` (removed here with that label), and
    ``shapley``, its removals summed over all orders.
    """
    counts, names = failure_counts(documents, labels, part)
    steps, bit = [], {name: 1 << i for i, name in enumerate(names)}
    for order in permutations(names):
        before = 0
        for step, name in enumerate(order, 1):
            steps.append(("".join(order), step, before, bit[name]))
            before |= bit[name]
    orders = documents.sparkSession.createDataFrame(steps, "filter_order string, step int, before int, added int")
    # All orders of five filters are 600 steps, however many documents there are.
    return edge_removals(counts, len(names)).join(F.broadcast(orders), ["before", "added"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )


def filter_audit_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Interaction of the text filters and the removal of copies, per source of the documents."""
    return audit_filters(read_corpus_table(spark, folder, "documents"), read_corpus_table(spark, folder, "labels"))
