"""Near-duplicate documents by SimHash.

A fingerprint has 64 bits; a bit is set if more than half of the text's shingle hashes have it.
Two texts link if their fingerprints differ in at most two bits, and linked texts form groups.

Search. A fingerprint is cut into 32 segments of two bits and mapped to the number of set bits in
each: a point on a grid with coordinates 0, 1 and 2. The Manhattan distance of two points is never
above the number of differing bits, so only points within distance two can belong to linked
fingerprints. Two points are that close exactly if some grid cell is within one step of both.
Fingerprints therefore visit the cells within one step of their own, and those that meet no other
fingerprint in any cell are done.

Verification. The rest is checked bit by bit in the same way: two fingerprints differ in at most
two bits exactly if some 64-bit value is at most one bit away from both. No more than 65 different
fingerprints can surround a value, so no group is ever large, and each is joined by a star instead
of all its pairs. Copies share one fingerprint and take part once, however many there are.

Defined results: NULL and empty texts have fingerprint zero and link like any other; a text with
fewer words than a shingle is one shingle; repeated rows fall into one group.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lendwise.llm.components import connected_components
from lendwise.llm.corpus import read_corpus_table
from lendwise.session import materialize

SHINGLE_WORDS = 3
_SEED = 42
_BLOCK = 1 << 16
#: One bit in each two-bit segment.
_LOW = 0x5555555555555555


def simhash(text: str | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash over word shingles, with A-Z lower-cased and ASCII white space as gaps."""
    words = (text or "").encode().lower().split()
    size = min(len(words), words_per_shingle)
    if not size:
        return 0
    total = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, total, _BLOCK):
        part = words[at : at + _BLOCK + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size)), strict=False))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words_per_shingle: int = SHINGLE_WORDS) -> Column:
    """:func:`simhash` of a text column."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(text, words_per_shingle) for text in texts], dtype="int64")

    return hashed(text)


def linked_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` that connect all values of ``fingerprint`` at most two bits apart.

    Fingerprints within two bits of each other are connected directly or through others that are.
    """
    fp, cell = F.col("fingerprint"), F.col("point")
    half = F.shiftrightunsigned(fp, 1)
    low, high = fp.bitwiseXOR(half).bitwiseAND(F.lit(_LOW)), fp.bitwiseAND(half).bitwiseAND(F.lit(_LOW))
    # A step changes one segment's count by one: 0-1 flips its low bit, 1-2 flips both bits.
    steps = F.array(*[F.lit(_signed(m << (2 * i))) for i in range(32) for m in (1, 3)])
    around = F.filter(F.transform(steps, lambda step: cell.bitwiseXOR(step)), lambda c: _has_three(c) == 0)
    # Each row grows to dozens, so the few bytes of the fingerprints are dealt to all tasks first. Dealing
    # by key would add nothing to what distinct() does, and Spark would leave it out.
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    visits = (
        fingerprints.select("fingerprint")
        .distinct()
        .repartition(tasks)
        .select(fp, low.bitwiseOR(F.shiftleft(high, 1)).alias("point"))
        .select(fp, F.explode(F.concat(F.array(cell), around)).alias("cell"))
    )
    met = visits.groupBy("cell").agg(F.min(fp).alias("least"), F.max(fp).alias("most")).filter("least < most")
    near = visits.join(met.select("cell"), "cell", "left_semi").select("fingerprint").distinct()

    flips = F.array(F.lit(0), *[F.lit(_signed(1 << i)) for i in range(64)])
    members = F.col("members")
    return (
        near.select(fp, F.explode(F.transform(flips, lambda bit: fp.bitwiseXOR(bit))).alias("middle"))
        .groupBy("middle")
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size(members) > 1)
        .select(F.array_min(members).alias("a"), F.explode(members).alias("b"))
        .filter("a < b")
        .distinct()
    )


def _has_three(point: Column) -> Column:
    """Non-zero if a segment holds 3, which no count of two bits can be."""
    return point.bitwiseAND(F.shiftrightunsigned(point, 1)).bitwiseAND(F.lit(_LOW))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _with_root(rows: DataFrame, prints: DataFrame) -> DataFrame:
    """Add ``root``, the smallest fingerprint that links lead to, to ``rows`` with a ``fingerprint``."""
    roots = connected_components(linked_fingerprints(prints)).withColumnRenamed("node", "fingerprint")
    return rows.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicate_groups(documents: DataFrame, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` for each row of ``documents``.

    ``component_id`` is the smallest doc_id that can be reached over links, the document's own
    included; NULL ids are passed over.
    """
    prints = materialize(documents.select("doc_id", fingerprint(documents["text"], words_per_shingle).alias("fingerprint")))
    firsts = _with_root(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), prints)
    smallest = firsts.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = materialize(firsts.join(smallest, "root").select("fingerprint", "component_id"))
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def duplicate_groups_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_corpus_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def keep_one_per_group(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, with all its columns.

    It is the one with the smallest doc_id; rows without an id come last, and among rows with the
    same id the hash of the text decides. Of rows that repeat both id and text, one stays.
    """
    text_hash = F.xxhash64(documents["text"])
    prints = materialize(documents.select("doc_id", text_hash.alias("text_hash"), fingerprint(documents["text"]).alias("fingerprint")))
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
    firsts = _with_root(prints.groupBy("fingerprint").agg(F.min(place).alias("first")), prints)
    kept = firsts.groupBy("root").agg(F.min("first").alias("first")).select("first.doc_id", "first.text_hash")
    same = documents["doc_id"].eqNullSafe(kept["doc_id"]) & (text_hash == kept["text_hash"])
    return documents.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text"])
