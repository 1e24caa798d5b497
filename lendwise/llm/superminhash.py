"""Near-duplicate documents by SuperMinHash: groups of texts that share most of their word pairs.

Signature. Every shingle deals the ranks 0, 1, 2, ... to the places of a signature in an order of its own, and
each place keeps the smallest value it gets: the rank plus a random fraction. As one shingle's ranks are a
permutation, they are spread more evenly than independent hashes, and the share of equal places estimates
the similarity of two sets with less variance. Dealing stops at the first rank that can improve no place,
which for most texts is after a few.

Candidates. A signature is cut into bands; texts that agree in a whole band share a bucket. Two texts at the least
similarity of 0.8 miss each other in all 36 bands of five places once in 1.6 million cases.

Verification. Sets are compared in full. A bucket's first member meets the others, and what links becomes one
group; the members that share buckets with the most texts come first, as they are nearest to a group's
middle. A bucket whose members are all in one group is done; in the others, the next members meet those of
other groups, ever more of them at a time, until nothing is left to compare. So a bucket of thousands of near copies
takes about one comparison per copy, and no link between groups is lost.

Before two sets meet, their parities do: 512 bits, each of which an element turns over. Elements that both sets
have cancel out, so two parities differ in at most as many bits as the sets differ in elements. Pairs that this rules
out, which are most of those that fall short of the least similarity, never leave the bucket.

Copies share one set, are told apart by a 64-bit hash of it and take part once.

Defined results: a text with fewer words than a shingle is one shingle; a text without words has no
shingle and is a group of its own, and so is a NULL text. Rows without an id belong to the group of
their text, whose id they don't decide; such a row is kept only if its group has no id at all.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from itertools import repeat
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lendwise.llm.components import connected_components
from lendwise.llm.corpus import mixed, read_corpus_table
from lendwise.session import materialize

SHINGLE_WORDS = 2
#: Least similarity of linked texts, in percent.
MIN_PERCENT = 80
BANDS, BAND_PLACES = 36, 5
PARITY_LONGS = 8
_BLOCK = 1 << 16


def shingles(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles, with A-Z lower-cased and ASCII white space as gaps."""
    words = (text or "").encode().lower().split()
    size = min(len(words), words_per_shingle)
    if not size:
        return np.empty(0, np.uint64)
    hashed = np.fromiter(map(xxh64_intdigest, words, repeat(size)), np.uint64, len(words))
    total = len(words) - size + 1
    joined = np.zeros(total, np.uint64)
    for i in range(size):
        joined = mixed(joined * np.uint64(31) + hashed[i : i + total])
    return np.unique(joined)


def super_minhash(elements: np.ndarray, places: int) -> np.ndarray:
    """Signature of a set of 64-bit hashes: for each of at most 255 places the least rank and fraction dealt to it."""
    best = np.full(places, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(elements), _BLOCK):
        block = elements[at : at + _BLOCK]
        order = np.tile(np.arange(places, dtype=np.uint8), (len(block), 1))
        rows = np.arange(len(block))
        for rank in range(places):
            least = np.uint64(rank << 56)
            if best.max() < least:
                break
            drawn = mixed(block + np.uint64((rank + 1) * 0x9E3779B97F4A7C15 % 2**64))
            pick = rank + ((drawn & np.uint64(0xFFFFFFFF)) * np.uint64(places - rank) >> np.uint64(32)).astype(np.int64)
            place = order[rows, pick]
            order[rows, pick] = order[:, rank]
            np.minimum.at(best, place, least | drawn >> np.uint64(8))
    return best


def parity(elements: np.ndarray) -> np.ndarray:
    """Whether an odd number of the elements falls on each of 512 places, as signed 64-bit numbers."""
    places = PARITY_LONGS * 64
    counts = np.bincount((elements % np.uint64(places)).astype(np.int64), minlength=places)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _may_link(n: Column, other_n: Column, bits: Column, other_bits: Column) -> Column:
    """False only for sets of ``n`` elements each whose sizes or parities show that they are too unlike."""
    different = reduce(add, [F.bit_count(bits[i].bitwiseXOR(other_bits[i])) for i in range(PARITY_LONGS)])
    near = 100 * F.least(n, other_n) >= MIN_PERCENT * F.greatest(n, other_n)
    return near & ((100 - MIN_PERCENT) * (n + other_n) >= (100 + MIN_PERCENT) * different)


def signed(text: Column) -> Column:
    """A struct of ``n_shingles``, ``set_key`` (hash of the shingle set), ``parity`` and ``buckets``, one per band."""

    @F.pandas_udf("n_shingles long, set_key long, parity array<long>, buckets array<long>")
    def sketched(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            found = shingles(text)
            if not len(found):
                rows.append((0, None, None, None))
                continue
            bands = super_minhash(found, BANDS * BAND_PLACES).reshape(BANDS, BAND_PLACES)
            bucket = np.arange(BANDS, dtype=np.uint64)
            for place in bands.T:
                bucket = mixed(bucket * np.uint64(31) + place)
            key = np.uint64(xxh64_intdigest(found.tobytes())).view(np.int64)
            rows.append((len(found), key, parity(found), bucket.view(np.int64)))
        return pd.DataFrame(rows, columns=["n_shingles", "set_key", "parity", "buckets"]).astype({"set_key": "Int64"})

    return sketched(text)


def _shingle_sets(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """``set_key`` and ``elements`` for the rows ``doc_id`` and ``text_key`` of ``wanted``, read again from their texts."""

    @F.pandas_udf("array<long>")
    def elements(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(text).view(np.int64) for text in texts])

    found = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text").alias("d").join(
        wanted.alias("w"), F.expr("d.text_key = w.text_key AND d.doc_id <=> w.doc_id")
    )
    return materialize(found.select("set_key", elements(F.col("d.text")).alias("elements")).dropDuplicates(["set_key"]))


def confirmed_links(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) of sets whose common elements are at least 80 % of all their elements."""
    common = F.size(F.array_intersect("left", "right"))
    return (
        pairs.join(sets.select(F.col("set_key").alias("a"), F.col("elements").alias("left")), "a")
        .join(sets.select(F.col("set_key").alias("b"), F.col("elements").alias("right")), "b")
        .filter(100 * common >= MIN_PERCENT * (F.size("left") + F.size("right") - common))
        .select(*pairs.columns)
    )


def _merged(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` after ``links`` (``a``, ``b``) between roots; a set without a row there is its own root."""
    joined = connected_components(links)
    moved = roots.join(joined.toDF("root", "to"), "root", "left").select("node", F.coalesce("to", "root").alias("root"))
    return materialize(moved.unionByName(joined.join(roots, "node", "left_anti")))


def _undecided(members: DataFrame, roots: DataFrame) -> DataFrame:
    """The ``members`` (``bucket``, ``node``, ``n``) of buckets that hold more than one group, with their ``root``."""
    rooted = materialize(members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    groups = rooted.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    return rooted.join(groups.filter("low < high").select("bucket"), "bucket", "left_semi")


def grouped_sets(buckets: DataFrame, parities: DataFrame, sets_of: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``node`` and ``root``, the smallest node of its group, for all sets that link to others.

    ``buckets`` has ``bucket``, ``node`` and ``n``, the set's size; ``parities`` has each ``node`` and its ``parity``.
    ``sets_of`` returns ``set_key`` and ``elements`` for a table of nodes.
    """
    roots = buckets.select("node", F.col("node").alias("root")).limit(0)
    met = buckets.join(buckets.groupBy("bucket").count(), "bucket").groupBy("node").agg((-F.sum("count")).alias("alone"))
    waiting, turns = materialize(_undecided(buckets.join(met, "node"), roots).join(parities, "node")), 1
    sets = sets_of(waiting.select("node").distinct())
    while waiting.limit(1).count():
        turn = F.row_number().over(Window.partitionBy("bucket").orderBy("alone", "node"))
        leaders = materialize(waiting.withColumn("turn", turn).filter(F.col("turn") <= turns).drop("turn"))
        possible = _may_link(*map(F.col, ("n", "leader_n", "parity", "leader_parity")))
        pairs = (
            waiting.join(leaders.toDF(*[c if c == "bucket" else f"leader_{c}" for c in leaders.columns]), "bucket")
            .filter((F.col("root") != F.col("leader_root")) & possible)
            .select(*[pick(c, f"leader_{c}") for c in ("node", "root") for pick in (F.least, F.greatest)])
            .toDF("a", "b", "root_a", "root_b")
            .distinct()
        )
        links = confirmed_links(pairs, sets).select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
        roots = _merged(roots, links)
        others = waiting.drop("root").join(leaders.select("bucket", "node"), ["bucket", "node"], "left_anti")
        waiting, turns = materialize(_undecided(others, roots)), 8 * turns
    return roots


def near_duplicate_sets(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``documents``.

    ``component_id`` is the smallest doc_id of the group, and the document that has it is ``kept``.
    """
    found = documents.select("doc_id", F.xxhash64("text").alias("text_key"), signed(F.col("text")).alias("found"))
    signatures = materialize(found.select("doc_id", "text_key", "found.*"))
    rows = signatures.select("doc_id", "n_shingles", "set_key")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")
    firsts = materialize(signatures.filter("n_shingles > 0").groupBy("set_key").agg(F.min(place).alias("first")).select("set_key", "first.*"))
    first = signatures.alias("s").join(firsts.alias("f"), F.expr("s.set_key = f.set_key AND s.doc_id <=> f.doc_id AND s.text_key = f.text_key"), "left_semi")
    buckets = first.select(F.col("set_key").alias("node"), F.col("n_shingles").alias("n"), F.explode("buckets").alias("bucket")).distinct()
    roots = grouped_sets(
        buckets.select("bucket", "node", "n"),
        first.select(F.col("set_key").alias("node"), "parity").dropDuplicates(["node"]),
        lambda nodes: _shingle_sets(documents, firsts.join(nodes, firsts["set_key"] == nodes["node"], "left_semi")),
    )
    rooted = firsts.join(roots, firsts["set_key"] == roots["node"], "left").select("set_key", "doc_id", F.coalesce("root", "set_key").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = materialize(rooted.join(smallest, "root").select("set_key", "component_id"))
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return (
        rows.join(groups, "set_key", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicates_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document by its word pairs."""
    return near_duplicate_sets(read_corpus_table(spark, folder, "documents"))
