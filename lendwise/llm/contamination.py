"""Benchmark decontamination: find passages of benchmark items in documents by winnowing.

A text's fingerprint keeps the smallest 5-word hash of every window of six such hashes. Two texts
that share ten successive words share a whole window and therefore its smallest hash, so joining
fingerprints misses no passage of that length. Items of fewer than ten words are looked up by one
hash of all their words.

The join only names suspect texts. Hits are then extended: every run of ten words of a suspect becomes a
row, is joined with the items' runs by a 128-bit hash of its words, and the words under the matching runs are
counted. Rows and time thus grow with the length of a text, however much of it is benchmark text.
Fingerprints and runs are joined per distinct text, so copies don't multiply the work, and whole texts are read
again only where the first join found something. Everything here is DataFrame operations.

Defined results: NULL and empty texts have no words and no hits; an item without words matches
nothing; repeated items count as often as their different ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.llm.corpus import read_corpus_table
from lendwise.session import materialize

WINDOW_WORDS = 10
GRAM_WORDS = 5
#: ASCII characters that are neither a digit nor a lower-case letter.
_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(lowered: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), _GAPS), "")


def words_of(text: Column) -> Column:
    """Words of a text with A-Z lower-cased: runs of digits, letters and non-ASCII characters."""
    return _words(F.translate(text, _UPPER, _LOWER))


def _roughly_lowered(text: Column) -> Column:
    """A quick lower-casing that never makes equal words differ, for finding candidates.

    It also lower-cases non-ASCII letters. Only the final sigma depends on its surroundings.
    """
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def _runs(words: Column, length: int, join) -> Column:
    """``join`` of every run of ``length`` successive words."""
    runs = F.transform(words, lambda word, i: join(word, *[F.get(words, i + j) for j in range(1, length)]))
    return F.slice(runs, 1, F.greatest(F.size(words) - (length - 1), F.lit(0)))


def with_fingerprint(texts: DataFrame, short_lengths: list[int]) -> DataFrame:
    """Add ``n_words`` and ``marks``, the winnowed hashes of ``text``.

    ``marks`` also hold the hashes of all runs of the ``short_lengths``.
    """
    per_window = WINDOW_WORDS - GRAM_WORDS + 1
    hashed = texts.withColumn("words", _words(_roughly_lowered(F.col("text")))).withColumn(
        "grams", _runs(F.col("words"), GRAM_WORDS, F.xxhash64)
    )
    marks = _runs(F.col("grams"), per_window, F.least)
    for length in short_lengths:
        marks = F.concat(marks, _runs(F.col("words"), length, lambda *run: F.xxhash64(F.lit(len(run)), *run)))
    return hashed.select(*texts.columns, F.size("words").cast("long").alias("n_words"), F.array_distinct(marks).alias("marks"))


def _run_keys(words: Column, span: int) -> Column:
    """Place and 128-bit hash of every run of ``span`` successive words."""

    def hashed(*run: Column) -> Column:
        return F.struct(F.xxhash64(F.lit(span), *run).alias("low"), F.xxhash64(F.lit(-span), *run).alias("high"))

    return F.transform(
        _runs(words, span, hashed), lambda run, i: F.struct(i.alias("at"), (i + span).alias("end"), run["low"].alias("low"), run["high"].alias("high"))
    )


def _marked_and_found(documents: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The documents with the hash of their text as ``key``, and ``n_hit`` and ``items`` per contaminated ``key``."""
    items = materialize(
        benchmark.filter("item_id IS NOT NULL")
        .select("item_id", "text", F.size(_words(_roughly_lowered(F.col("text")))).alias("length"))
        .filter("length > 0")
    )
    short = sorted(row["length"] for row in items.filter(F.col("length") < WINDOW_WORDS).select("length").distinct().collect())
    spans = [*short, WINDOW_WORDS]
    exact = items.withColumn("words", words_of(F.col("text")))
    # An item of fewer words than a window is one run of all its words.
    runs = F.concat(*[F.when(F.least("length", F.lit(WINDOW_WORDS)) == span, _run_keys(F.col("words"), span)).otherwise(F.array()) for span in spans])
    item_runs = materialize(exact.select("item_id", F.inline(runs)).select("item_id", "low", "high").distinct())
    item_marks = materialize(
        with_fingerprint(items, short)
        .withColumn("whole", F.array(_whole_hash(_words(_roughly_lowered(F.col("text"))), short)))
        .select(F.explode(F.when(F.col("length") < WINDOW_WORDS, F.col("whole")).otherwise(F.col("marks"))).alias("mark"))
        .distinct()
    )

    key = F.xxhash64("text")
    marked = materialize(with_fingerprint(documents.select("doc_id", "text"), short).select("doc_id", key.alias("key"), "n_words", "marks"))
    suspects = materialize(marked.select("key", F.explode("marks").alias("mark")).join(item_marks, "mark", "left_semi").select("key").distinct())
    texts = documents.select(key.alias("key"), "text").join(suspects, "key", "left_semi").dropDuplicates(["key"])
    hits = materialize(
        texts.withColumn("words", words_of(F.col("text")))
        .select("key", F.inline(F.concat(*[_run_keys(F.col("words"), span) for span in spans])))
        .join(item_runs.select("low", "high").distinct(), ["low", "high"], "left_semi")
    )
    before = F.max("end").over(Window.partitionBy("key").orderBy("at", "end").rowsBetween(Window.unboundedPreceding, -1))
    new_words = F.greatest(F.col("end") - F.greatest("at", F.coalesce("before", F.lit(0))), F.lit(0))
    covered = hits.withColumn("before", before).groupBy("key").agg(F.sum(new_words).alias("n_hit"))
    ids = (
        hits.select("key", "low", "high").distinct().join(item_runs, ["low", "high"])
        .groupBy("key").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    )
    return marked, materialize(covered.join(ids, "key"))


def find_contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Words of ``benchmark`` items (``item_id``, ``text``) found in ``documents`` (``doc_id``, ``text``).

    Returns per document ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of an item
    window), ``items`` (ids, as sorted text, of items with such a window) and ``contaminated``.
    """
    marked, found = _marked_and_found(documents, benchmark)
    hits = F.coalesce("n_hit", F.lit(0)).cast("long")
    return marked.join(found, "key", "left").select(
        "doc_id", "n_words", hits.alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        (hits > 0).alias("contaminated"),
    )


def _whole_hash(words: Column, lengths: list[int]) -> Column:
    """The hash that a run of all ``words`` has among a text's marks; NULL for other lengths."""
    found = F.lit(None).cast("long")
    for length in lengths:
        found = F.when(F.size(words) == length, F.xxhash64(F.lit(length), *[F.get(words, F.lit(i)) for i in range(length)])).otherwise(found)
    return found


def contamination_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark words in every document, with a digest of the items that they come from."""
    found = find_contamination(read_corpus_table(spark, folder, "documents"), read_corpus_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def keep_clean_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns.

    Their texts decide, as ids can be missing or repeated.
    """
    _, found = _marked_and_found(documents, read_corpus_table(spark, folder, "benchmark"))
    dirty = materialize(found.filter("n_hit > 0").select(F.col("key").alias("dirty")))
    return documents.join(dirty, F.xxhash64(documents["text"]) == dirty["dirty"], "left_anti")
