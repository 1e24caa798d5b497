import zlib
from functools import cache

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lendwise.llm.bpe import read_tokenizer
from lendwise.llm.packing import TOKENIZER, choose_cuts, pack_documents

from .rows import documents, invented, odd_texts


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 10), st.integers(0, 9)), min_size=1, max_size=12))
def test_cuts_cost_the_least(steps):
    positions, penalties = np.cumsum([step for step, _ in steps]), np.array([penalty for _, penalty in steps])

    @cache
    def least(i):
        """Cost of covering the stream up to its i-th position, tried in all ways."""
        if i < 0:
            return 0
        starts = [j for j in range(-1, i) if positions[i] - (positions[j] if j >= 0 else 0) <= 10]
        if i == len(steps) - 1:
            return min(map(least, starts))
        return min(least(j) + 10 - positions[i] + (positions[j] if j >= 0 else 0) for j in starts) + penalties[i]

    cuts = choose_cuts(positions, penalties, 10)
    widths = np.diff([0, *cuts])
    assert cuts[-1] == positions[-1] and widths.max() <= 10
    assert sum(10 - widths[:-1]) + sum(penalties[np.searchsorted(positions, cuts[:-1])]) == least(len(steps) - 1)


def _check(rows, pieces, capacity):
    library = Tokenizer.from_str(read_tokenizer(TOKENIZER))
    texts = [(i, library.encode(text or "", add_special_tokens=False).ids + [2]) for i, text in rows]
    waiting = sorted(((i is None, i or 0), ids) for i, ids in texts)
    by_document = {}
    for piece in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        by_document.setdefault(piece["doc_id"], []).append(piece)
    total = 0
    for (missing, doc_id), ids in waiting:
        # Copies of an id are told apart by the length and the contents of their pieces.
        found, at = by_document[None if missing else doc_id], 0
        while at < len(ids):
            fits = lambda p: p["start"] == at and p["doc_tokens"] == len(ids) and p["ids_crc32"] == zlib.crc32(np.array(ids[at : at + p["length"]], "<u4").tobytes())
            piece = next(p for p in found if fits(p))
            found.remove(piece)
            at, total = at + piece["length"], total + piece["length"]
    assert not any(by_document.values())
    sequences = {}
    for piece in sorted(pieces, key=lambda p: p["offset"]):
        assert piece["offset"] == sequences.get(piece["sequence_id"], 0)
        sequences[piece["sequence_id"]] = piece["offset"] + piece["length"]
    assert max(sequences.values()) <= capacity
    padding = sum(capacity - used for used in sequences.values() if used & (used - 1))
    return padding / total


def test_every_token_lies_in_one_piece(spark):
    rows = odd_texts() + [(i, ". ".join(invented(i * 50 + k, 12) for k in range(i % 40))) for i in range(20, 400)]
    frame = documents(spark, rows)
    for capacity, most in ((4096, 0.02), (64, 0.2)):
        assert _check(rows, pack_documents(frame, read_tokenizer(TOKENIZER), capacity).collect(), capacity) < most


def test_no_documents(spark):
    assert pack_documents(documents(spark, []), read_tokenizer(TOKENIZER)).collect() == []
