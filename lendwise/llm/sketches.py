"""Document fingerprints whose size follows the text: threshold-scaled sketches.

A sketch keeps every shingle hash below a fixed fraction of the hash range. Texts of very different
length thus sample their shared shingles alike: the sketch of a union is the union of the sketches,
and the share of a small text's hashes found in a large one estimates how much of it is contained.
The rule is the same for every length, so a short text may have few hashes or none.

Defined results: NULL and empty texts have the empty sketch. An empty sketch tells nothing about likeness,
so it is unlike every other (0); equal texts are alike (1) whatever their sketches. A text with fewer
words than a shingle is one shingle; a text without words is hashed whole.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lendwise.llm.corpus import mixed, read_corpus_table, word_hashes

SHINGLE_WORDS = 5
FRACTION = 1 / 4
_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("n_chars", pa.int64())]
    + [(name, pa.string()) for name in ("edited_sha256", "fingerprint", "edited_fingerprint")]
    + [(name, pa.float64()) for name in ("near_edited", "near_next")]
)


def sketch(text: str | None, words_per_shingle: int = SHINGLE_WORDS, fraction: float = FRACTION) -> np.ndarray:
    """Sorted distinct shingle hashes below ``fraction`` of the 64-bit range."""
    if not text:
        return np.empty(0, np.uint64)
    words = word_hashes(text)
    if not len(words):
        words = np.array([zlib.crc32(text.encode()) + (1 << 32)], np.uint64)
    size = min(len(words), words_per_shingle)
    total = len(words) - size + 1
    hashes = np.zeros(total, np.uint64)
    for i in range(size):
        hashes = mixed(hashes * np.uint64(31) + words[i : i + total] + np.uint64(1))
    return np.unique(hashes[hashes < np.uint64(int(fraction * 2**64))])


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common shingles among all shingles of two texts (Jaccard), from 0 to 1."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common) if len(a) or len(b) else 0.0


def containment(part: np.ndarray, whole: np.ndarray) -> float:
    """Estimated share of one text's shingles that occur in another, from 0 to 1."""
    return len(np.intersect1d(part, whole, assume_unique=True)) / len(part) if len(part) else 0.0


def encoded(hashes: np.ndarray) -> str:
    """A sketch as text: its hashes as little-endian 64-bit integers in Base64."""
    return base64.b64encode(hashes.astype("<u8").tobytes()).decode()


def decoded(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), "<u8")


def with_following_row(documents: DataFrame, parts: int) -> DataFrame:
    """``documents`` in runs of descending ``doc_id``, each followed by the first row of the next.

    Adds ``part``, the number of the run, and ``follows``, true for the repeated row that closes
    it; the last run is closed by the very first row. The texts are shuffled once.
    """
    bounds = documents.agg(
        F.percentile_approx("doc_id", [i / parts for i in range(1, parts)], 100 * parts).alias("inner"),
        F.max("doc_id").alias("first"),
    ).first()
    firsts = sorted({*(bounds["inner"] or []), bounds["first"]} - {None}, reverse=True)
    last = max(len(firsts) - 1, 0)
    # Run k begins with the id firsts[k]; NULL ids come last.
    number = F.coalesce(F.size(F.filter(F.array(*map(F.lit, firsts)), lambda first: first >= F.col("doc_id"))) - 1, F.lit(last))
    number = F.when(F.col("doc_id").isNull(), F.lit(last)).otherwise(number) if firsts else F.lit(0)
    begins = F.col("doc_id").isin(firsts) if firsts else F.lit(True)
    before = F.when(number == 0, F.lit(last)).otherwise(number - 1)
    places = F.when(begins, F.array(F.struct(number.alias("part"), F.lit(False).alias("follows")), F.struct(before.alias("part"), F.lit(True).alias("follows"))))
    places = places.otherwise(F.array(F.struct(number.alias("part"), F.lit(False).alias("follows"))))
    return (
        documents.select("*", F.inline(places))
        .repartition(parts, "part")
        .sortWithinPartitions("part", "follows", F.col("doc_id").desc_nulls_last(), "text")
    )


def sketch_documents_and_edits(documents: DataFrame) -> DataFrame:
    """Sketch every text, an edited copy of it and the next one, by descending ``doc_id``.

    The edit replaces the last half of the characters by as many from the beginning of the next
    document; after the last document comes the first.
    """
    spark = documents.sparkSession
    parts = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # document, text and sketch of the row before, and its run
        for batch in batches:
            rows = []
            for doc_id, text, part, follows in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if waiting and waiting[3] == part and waiting[2] is None:
                    continue  # the run is closed; a repeated closing row adds nothing
                text = text or ""
                own = sketch(text)
                if waiting and waiting[3] == part:
                    rows.append(_compared(*waiting[:3], text, own))
                waiting = (doc_id, text, None if follows else own, part)
            yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    rows = with_following_row(documents.select(F.col("doc_id").cast("long"), "text"), parts)
    return rows.select("doc_id", "text", "part", "follows").mapInArrow(compared, from_arrow_schema(_SCHEMA))


def _compared(doc_id: int | None, text: str, own: np.ndarray, following: str, next_own: np.ndarray) -> dict:
    half = len(text) // 2
    edited = text[: len(text) - half] + following[:half]
    changed = sketch(edited)
    return {
        "doc_id": doc_id,
        "n_chars": len(text),
        "edited_sha256": hashlib.sha256(edited.encode()).hexdigest(),
        "fingerprint": encoded(own),
        "edited_fingerprint": encoded(changed),
        "near_edited": 1.0 if text == edited else likeness(own, changed),
        "near_next": 1.0 if text == following else likeness(own, next_own),
    }


def sketches_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sketches of all documents and of an edited copy of each, with their likeness."""
    return sketch_documents_and_edits(read_corpus_table(spark, folder, "documents"))
