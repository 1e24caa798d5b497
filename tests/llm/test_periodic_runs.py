import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from lendwise.llm.periodic_runs import Positions, find_runs, summarise_runs

from .rows import documents, invented, odd_texts


def _plain_runs(words):
    """Try every period at every place."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:], strict=False)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            if not equal and start is not None:
                length = i - start + period
                part = words[start : start + length]
                if length >= max(6, 4 * period) and all(part[q:] != part[:-q] for q in range(1, period)):
                    found.append((start, length, period))
                start = None
    return sorted(found)


def _plain_collapse(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + length for s, length, q in runs))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=5), st.integers(1, 8)), max_size=5))
def test_runs_equal_trying_every_period(parts):
    words = [word for part, times in parts for word in part * times]
    assert find_runs(np.array(words, np.int32)) == _plain_runs(words)


def test_large_sets_of_positions_stay_sorted():
    kept = Positions(50_000)
    for i in range(1, 9_000):
        kept.add(i * 37 % 50_000)
    positions = [p for block in kept.blocks for p in block]
    assert positions == sorted(positions) and kept.size == len(positions) == 9_000
    assert [block[-1] for block in kept.blocks] == kept.lasts
    assert kept.around(50_001) == [50_000] and all(p not in (a, b) and a < p < b for p in (38, 40_001) for a, b in [kept.around(p)])


def test_long_repetitive_text_is_fast():
    words = np.tile(np.append(np.zeros(300, np.int32), 1), 200)
    assert find_runs(words) == sorted([(301 * i, 300, 1) for i in range(200)] + [(0, len(words), 301)])


def test_summary_of_odd_texts(spark):
    chorus = "sing la la la la la la la home\tsing la la la la la la la home"
    rows = [*odd_texts(), (20, chorus), (21, "x y " * 9 + invented(5, 30)), (22, "Tick tock " * 40), (23, "no " * 5), (24, "no " * 6)]
    found = summarise_runs(documents(spark, rows)).collect()
    assert len(found) == len(rows)

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    wanted = []
    for i, text in rows:
        words = (text or "").encode().split()
        words = [w.decode() for w in words]
        runs = _plain_runs(words) if len(words) < 1000 else []
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        listed = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        wanted.append((i, len(runs), start, length, period, length and 1000 * length // period, digest(listed), digest(_plain_collapse(words, runs))))
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, wanted))
    assert summarise_runs(documents(spark, [])).collect() == []
