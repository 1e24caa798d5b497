"""Token counts of whole texts, huge ones included.

A tokenizer's memory grows with the text it is given. A text above a size limit is therefore
encoded in chunks that overlap. In an overlap both chunks have tokens; the two are spliced at a
position where either begins a token and where the tokenizer is bound to begin one: a space between
two printable ASCII characters. The split pattern looks ahead but never back, so from such a
position on both chunks give the tokens of the whole text. If an overlap holds no such position,
it is doubled until it does, or until the chunk reaches the end of the text.

Defined results: NULL and empty texts have no bytes and no tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.bpe import ByteLevelEncoder, read_tokenizer
from lendwise.llm.corpus import read_corpus_table

TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
_SPACE = 0x20


def count_tokens(text: str, encoder: ByteLevelEncoder, chunk: int = 1 << 16, overlap: int = 1 << 10) -> int:
    """Number of tokens of ``text``; chunk and overlap are in bytes of UTF-8."""
    if len(text) <= chunk // 4:
        return len(encoder.encode(text))
    data = text.encode()
    bytes_ = np.frombuffer(data, np.uint8)
    printable = (bytes_ > _SPACE) & (bytes_ < 0x7F)
    certain = np.zeros(len(data) + 1, bool)
    certain[1 : len(data) - 1] = (bytes_[1:-1] == _SPACE) & printable[:-2] & printable[2:]

    def token_starts(at: int, end: int) -> np.ndarray:
        lengths = encoder.lengths[encoder.encode(data[at:end].decode())]
        return at + np.cumsum(lengths) - lengths

    def character_start(at: int) -> int:
        while at < len(data) and data[at] & 0xC0 == 0x80:
            at -= 1
        return at

    total, wide = 0, overlap
    end = character_start(min(chunk, len(data)))
    starts = token_starts(0, end)
    while end < len(data):
        at = character_start(max(end - wide, 0))
        next_end = character_start(min(at + max(chunk, 2 * wide), len(data)))
        following = token_starts(at, next_end)
        shared = np.intersect1d(starts, following, assume_unique=False)
        # The character after a shared space must lie in both chunks.
        shared = shared[certain[shared] & (shared + 1 < end)]
        if len(shared):
            total += int(np.searchsorted(starts, shared[-1]))
            starts, end, wide = following[np.searchsorted(following, shared[-1]) :], next_end, overlap
        elif at > int(starts[0]):
            wide *= 2
        else:  # the overlap holds all that is left of this chunk: go on with a longer one
            begin = int(starts[0])
            end = character_start(min(begin + 2 * (end - begin), len(data)))
            starts, wide = token_starts(begin, end), overlap
    return total + len(starts)


def token_count(text: Column, tokenizer: str, chunk: int = 1 << 16, overlap: int = 1 << 10) -> Column:
    """:func:`count_tokens` of a text column; ``tokenizer`` holds the tokenizer file's contents."""

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = ByteLevelEncoder(tokenizer)
        for batch in batches:
            yield pd.Series([count_tokens(text or "", encoder, chunk, overlap) for text in batch], dtype="int64")

    return counted(text)


def token_counts_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context of 512 tokens."""
    documents = read_corpus_table(spark, folder, "documents")
    return documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), read_tokenizer(TOKENIZER)).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
