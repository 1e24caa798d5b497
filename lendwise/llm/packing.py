"""Packing documents into training sequences of a fixed token capacity, in their given order.

The tokens of successive documents form one stream, which is cut into windows. A window may end at
the end of a document for free, at the end of a sentence for a small penalty and inside a sentence
for a large one; whatever it falls short of the capacity is padding. Dynamic programming finds the
cuts with the least padding plus penalties. The best start of a window that ends at a position is a
minimum over the positions at most one capacity back, which a monotone queue keeps at hand, so the
work is linear in the number of positions.

Every task packs the documents of its own partition, a bounded run of tokens at a time; the last
window of a run is reopened for the next. What is left at a partition's end is cut into sequences
whose lengths are powers of two, which need no padding.

Defined results: NULL and empty texts are documents of the closing token alone; repeated rows are
packed as often as they occur.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from lendwise.llm.bpe import WordEncoder, read_tokenizer
from lendwise.llm.corpus import read_corpus_table

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
CAPACITY = 4096
SENTENCE_PENALTY, INNER_PENALTY = 8, 128
_SENTENCE_ENDS = ".!?"
_RUN_WINDOWS = 64
_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def choose_cuts(positions: np.ndarray, penalties: np.ndarray, capacity: int) -> list[int]:
    """End positions of the windows that cover a stream at the least cost.

    ``positions`` are the increasing places where a cut is allowed, the stream's end last, no two
    neighbours (nor 0 and the first) more than ``capacity`` apart; ``penalties`` are their costs.
    The last window costs no padding, as more may follow.
    """
    ends, costs = [0, *positions.tolist()], [0, *penalties.tolist()]
    best = [0] * len(ends)
    come_from = [0] * len(ends)
    queue = deque([(0, 0)])  # (cost up to a start, plus its position; index), increasing in both
    for i in range(1, len(ends) - 1):
        end = ends[i]
        while ends[queue[0][1]] < end - capacity:
            queue.popleft()
        least, come_from[i] = queue[0]
        best[i] = least + capacity - end + costs[i]
        key = best[i] + end
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, i))
    last = len(ends) - 1
    reach = next(i for i in range(last, -1, -1) if i == 0 or ends[i - 1] < ends[last] - capacity)
    come_from[last] = min(range(reach, last), key=best.__getitem__)
    cuts, i = [], last
    while i:
        cuts.append(ends[i])
        i = come_from[i]
    return cuts[::-1]


def _allowed_cuts(ids: np.ndarray, document_ends: np.ndarray, sentence_ends: np.ndarray, capacity: int):
    """Positions for :func:`choose_cuts` with their penalties, gaps filled up by cuts in sentences."""
    sentences = np.flatnonzero(np.isin(ids, sentence_ends)) + 1
    positions = np.union1d(sentences, document_ends)
    gaps, step = np.diff(positions, prepend=0), max(capacity // 64, 1)
    inner = [np.arange(positions[i] - gaps[i] + step, positions[i], step) for i in np.flatnonzero(gaps > step)]
    positions = np.union1d(positions, np.concatenate(inner)) if inner else positions
    penalties = np.full(len(positions), INNER_PENALTY)
    penalties[np.isin(positions, sentences, assume_unique=True)] = SENTENCE_PENALTY
    penalties[np.isin(positions, document_ends, assume_unique=True)] = 0
    return positions.astype(np.int64), penalties


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of a document: where it begins and how long it is, in tokens, and where it lies.

    ``documents`` needs ``doc_id`` and ``text``; ``tokenizer`` holds the tokenizer file's contents.
    ``start`` is the piece's place in its document, ``offset`` its place in its sequence.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer)
        closing = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        sentence_ends = np.concatenate([np.frombuffer(encoder.encode(mark), "<u4") for mark in _SENTENCE_ENDS])
        sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple[int | None, int, bytes]] = []  # document, tokens of it already packed, its ids
        held = 0

        def emit(last: bool) -> pa.RecordBatch:
            nonlocal sequence, waiting, held
            lengths = np.array([len(ids) // 4 - start for _, start, ids in waiting])
            stream = np.concatenate([np.frombuffer(ids, "<u4")[start:] for _, start, ids in waiting])
            cuts = choose_cuts(*_allowed_cuts(stream, np.cumsum(lengths), sentence_ends, capacity), capacity)
            tail = cuts.pop()
            begin = cuts[-1] if cuts else 0
            if last:
                rest = tail - begin
                for power in (1 << k for k in reversed(range(rest.bit_length()))):
                    if rest & power:
                        begin += power
                        cuts.append(begin)
            rows, at, document, used = [], 0, 0, 0
            for cut in cuts:
                offset = 0
                while at < cut:
                    doc_id, start, ids = waiting[document]
                    start += used
                    length = min(cut - at, len(ids) // 4 - start)
                    crc = zlib.crc32(memoryview(ids)[4 * start : 4 * (start + length)])
                    rows.append((doc_id, start, length, crc, len(ids) // 4, sequence, offset))
                    at, offset, used = at + length, offset + length, used + length
                    if start + length == len(ids) // 4:
                        document, used = document + 1, 0
                sequence += 1
            left = waiting[document:]
            waiting = [(d, start + used * (i == 0), ids) for i, (d, start, ids) in enumerate(left)]
            held = sum(len(ids) // 4 - start for _, start, ids in waiting)
            columns = list(zip(*rows, strict=True)) or [()] * 7
            names = [field.split()[0] for field in _SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        for batch in batches:
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                ids = encoder.encode(text or "") + closing
                waiting.append((doc_id, 0, ids))
                held += len(ids) // 4
                if held >= _RUN_WINDOWS * capacity:
                    yield emit(last=False)
        if waiting:
            yield emit(last=True)

    return documents.select(documents["doc_id"].cast("long"), "text").mapInArrow(packed, _SCHEMA)


def pack_all_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack_documents(read_corpus_table(spark, folder, "documents"), read_tokenizer(TOKENIZER))


def pack_remaining_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The given documents packed into sequences of at most 4096 tokens."""
    return pack_documents(documents, read_tokenizer(TOKENIZER))
