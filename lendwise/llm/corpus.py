"""Shared access to the text tables and the small helpers several operators need."""

from __future__ import annotations

import re
import zlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A run of ASCII letters and digits or of any non-ASCII characters, in lower-cased UTF-8.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_BLOCK = 1 << 20


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fold_of(key: str | Column, folds: int) -> Column:
    """Remainder of the CRC-32 of a key written as text; NULL for a NULL key."""
    column = F.col(key) if isinstance(key, str) else key
    return F.crc32(column.cast("string").cast("binary")) % folds


def word_hashes(text: str | None) -> np.ndarray:
    """CRC-32 of every word of a text, in order, as unsigned 64-bit values.

    The text is cut at spaces into blocks of about a megabyte, so that a very long text never
    exists as one list of words.
    """
    data = (text or "").lower().encode()
    found = [np.empty(0, np.uint64)]
    at = 0
    while at < len(data):
        end = data.find(b" ", at + _BLOCK)
        end = len(data) if end < 0 else end
        words = WORD.findall(data, at, end)
        found.append(np.fromiter(map(zlib.crc32, words), np.uint64, len(words)))
        at = end
    return np.concatenate(found)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the finaliser of SplitMix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
