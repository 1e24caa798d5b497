"""Language identification by compression.

Every language gets a dictionary of raw text in it. A text is compressed once with each
dictionary; the language whose dictionary leaves the fewest bytes is the prediction. If the two
best dictionaries leave nearly the same number of bytes, the text fits neither and is rejected.

Letter case, digits and punctuation say little about the language but much about the layout of a
page, so texts and dictionaries are reduced to lower-case letters and single spaces first. A text
is compressed in blocks, each against the dictionary alone: otherwise a long text would be coded
by its own beginning, which is the same for all languages.

Defined results: NULL texts and texts without a letter are ``und`` with score 0 and are rejected;
so is every text when there is no labelled row to learn from. Equal sizes go to the language with
more labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.llm.corpus import fold_of, read_corpus_table

UNDETERMINED = "und"
HELD_OUT_FOLD, FOLDS = 2, 4
#: Bytes 0-255 with everything but ASCII letters and non-ASCII bytes turned into a space.
_LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))


@dataclass(frozen=True)
class LanguageDictionaries:
    """Languages, most frequent first, with the raw text that serves as each one's dictionary."""

    languages: tuple[str, ...]
    texts: tuple[bytes, ...]


def letters_of(text: str | None) -> bytes:
    """Lower-case words of letters, separated by single spaces, in UTF-8."""
    return b" ".join((text or "").lower().encode().translate(_LETTERS).split())


def sampled_pieces(known: DataFrame, texts_per_language: int, chars_per_text: int) -> DataFrame:
    """``lang``, ``hash`` and ``piece`` of the different texts with the smallest hashes per language.

    Copies are combined before texts are ranked, so that a text in many rows is ranked once. Each of 16
    shares of a language is ranked on its own first, and only its best texts meet the others.
    """
    piece = F.substring("text", F.floor(F.length("text") / 3).cast("int") + 1, F.lit(chars_per_text))
    pieces = (
        known.select("lang", F.xxhash64("text").alias("hash"), piece.alias("piece"))
        .groupBy("lang", "hash")
        .agg(F.min("piece").alias("piece"))
        .withColumn("share", F.pmod("hash", F.lit(16)))
    )
    for group in (["lang", "share"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*group).orderBy("hash"))
        pieces = pieces.withColumn("place", place).filter(F.col("place") <= texts_per_language)
    return pieces.select("lang", "hash", "piece")


def fit_dictionaries(
    labelled: DataFrame, texts_per_language: int = 320, chars_per_text: int = 320
) -> LanguageDictionaries:
    """Build one dictionary per value of ``lang`` from the columns ``text`` and ``lang``.

    The sample is bounded: ``texts_per_language`` different texts with the smallest hashes, and
    ``chars_per_text`` characters from a third of the way into each, so that shared openings and
    closing licence lines don't fill a dictionary. Rows with a NULL in either column are ignored.
    """
    known = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    pieces = sampled_pieces(known, texts_per_language, chars_per_text).collect()
    counts = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    languages = sorted(counts, key=lambda lang: (-counts[lang], lang))
    texts = {lang: [] for lang in languages}
    for row in sorted(pieces, key=lambda row: row["hash"]):
        texts[row["lang"]].append(letters_of(row["piece"]))
    return LanguageDictionaries(tuple(languages), tuple(b" ".join(texts[lang]) for lang in languages))


def predict_language(
    text: Column,
    dictionaries: LanguageDictionaries,
    min_margin: float = 0.005,
    min_letters: int = 200,
    level: int = 5,
    block: int = 4096,
) -> Column:
    """A struct of ``lang`` (string), ``score`` (double) and ``rejected`` (boolean) for a text.

    ``score`` is the share of bytes that the best dictionary saves against the second best. A text
    of at least ``min_letters`` bytes of letters is rejected below ``min_margin``; a shorter one
    can't show a margin of that size reliably and is kept.
    """

    @F.pandas_udf("lang string, score double, rejected boolean")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = []
        for raw in dictionaries.texts:
            dictionary = zstandard.ZstdCompressionDict(raw, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=level)
            compressors.append(
                zstandard.ZstdCompressor(level=level, dict_data=dictionary, write_content_size=False)
            )

        def judged(value: str | None) -> tuple[str, float, bool]:
            data = letters_of(value)
            if not any(map(str.isalpha, value or "")) or not compressors:
                return UNDETERMINED, 0.0, True
            blocks = [data[at : at + block] for at in range(0, len(data), block)]
            sizes = [sum(len(c.compress(b)) for b in blocks) for c in compressors]
            best, second = (sorted(sizes) + [2 * max(sizes)])[:2]
            margin = (second - best) / second if second else 0.0
            narrow = margin < min_margin and len(data) >= min_letters
            return dictionaries.languages[sizes.index(best)], margin, narrow

        for batch in batches:
            yield pd.DataFrame(map(judged, batch), columns=["lang", "score", "rejected"])

    return predicted(text)


def _learned(documents: DataFrame) -> LanguageDictionaries:
    return fit_dictionaries(documents.filter(fold_of("doc_id", FOLDS) != HELD_OUT_FOLD))


def languages_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out of learning."""
    documents = read_corpus_table(spark, folder, "documents").select("doc_id", "text", "lang")
    found = predict_language(F.col("text"), _learned(documents))
    return documents.select(
        "doc_id",
        F.coalesce(fold_of("doc_id", FOLDS) == HELD_OUT_FOLD, F.lit(True)).alias("held_out"),
        found.alias("found"),
    ).select(
        "doc_id",
        "held_out",
        F.col("found.lang").alias("lang_pred"),
        F.col("found.score").alias("score"),
        F.col("found.rejected").alias("rejected"),
    )


def keep_identified_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents whose language can be told, with all their columns.

    Without a labelled document there is nothing to judge by, and all are kept.
    """
    dictionaries = _learned(documents.select("doc_id", "text", "lang"))
    if not dictionaries.languages:
        return documents
    found = predict_language(documents["text"], dictionaries)
    return documents.filter(~found["rejected"])
