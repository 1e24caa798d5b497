"""Periodic runs in texts: stretches of words that repeat themselves at a fixed distance.

A run is a stretch of words in which words one period apart are the same, which holds at least four
periods and six words, and which no neighbouring word extends. Its period is the smallest one.

Method: maximal-pair enumeration. The suffixes of a text's words are sorted, and neighbouring ones
with a long common prefix are merged from the longest prefix down. This builds the LCP-interval tree
from the bottom up: an interval holds all positions where one phrase occurs. When two intervals
merge, each position of the smaller one is compared with the nearest positions of the other. Two
occurrences form a maximal pair if the words on their left belong to different classes; the merge
itself shows that the words on their right differ. A maximal pair whose distance is at most a third
of the phrase is a run as it stands, with no extension to either side. Larger multiples of the period give the
same stretch again, so the smallest distance counts.

Only the smaller interval's positions move, so a text of n words takes in the order of n log² n steps
however often it repeats itself.

Defined results: NULL and empty texts have no words, no runs and an empty collapsed text.
"""

from __future__ import annotations

from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Periods that a run holds at least, and its least number of words.
MIN_PERIODS, MIN_WORDS = 4, 6
_BLOCK = 2048


class Positions:
    """A sorted set of positions in blocks, so that adding one moves few others."""

    __slots__ = ("blocks", "lasts", "size")

    def __init__(self, position: int):
        self.blocks, self.lasts, self.size = [[position]], [position], 1

    def around(self, position: int) -> list[int]:
        """The nearest position on each side of one that isn't in the set."""
        k = bisect_left(self.lasts, position)
        if k == len(self.blocks):
            return [self.lasts[-1]]
        block = self.blocks[k]
        i = bisect_left(block, position)
        if i:
            return [block[i - 1], block[i]]
        return [self.lasts[k - 1], block[0]] if k else [block[0]]

    def add(self, position: int) -> None:
        k = min(bisect_left(self.lasts, position), len(self.blocks) - 1)
        block = self.blocks[k]
        insort(block, position)
        self.size += 1
        if len(block) > _BLOCK:
            self.blocks[k : k + 1] = [block[: _BLOCK // 2], block[_BLOCK // 2 :]]
            self.lasts.insert(k, block[_BLOCK // 2 - 1])
            k += 1
        self.lasts[k] = self.blocks[k][-1]


def repeats_a_phrase(words: np.ndarray, length: int) -> bool:
    """Whether some phrase of ``length`` words may occur twice; False is certain, True nearly so."""
    hashes = np.zeros(max(len(words) - length + 1, 0), np.uint64)
    for i in range(length):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + words[i : i + len(hashes)].astype(np.uint64)
    hashes.sort()
    return bool((hashes[1:] == hashes[:-1]).any())


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the suffixes of ``words`` in sorted order, and each one's common prefix with the one before.

    Ranks of phrases of 1, 2, 4, ... words are made until all suffixes differ; the same ranks then
    tell the common prefixes, a power of two at a time.
    """
    n = len(words)
    distinct, ranks = 0, [np.unique(words, return_inverse=True)[1].astype(np.int32)]
    while distinct < n:
        following = np.zeros(n, np.int64)
        span = 1 << (len(ranks) - 1)
        following[: max(n - span, 0)] = ranks[-1][span:] + 1
        values, rank = np.unique(ranks[-1].astype(np.int64) * (n + 1) + following, return_inverse=True)
        distinct = len(values)
        ranks.append(rank.astype(np.int32))
    order = np.argsort(ranks.pop())
    a, b, common = order[:-1].copy(), order[1:].copy(), np.zeros(max(n - 1, 0), np.int64)
    for level in reversed(range(len(ranks))):
        inside = np.flatnonzero((a < n) & (b < n))
        same = inside[ranks[level][a[inside]] == ranks[level][b[inside]]]
        for moved in (a, b, common):
            moved[same] += 1 << level
    return order, np.concatenate([np.zeros(min(n, 1), np.int64), common])


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs (start, length, period) among words given as numbers, in order."""
    if not repeats_a_phrase(words, MIN_WORDS - 1):
        return []
    order, prefixes = sorted_suffixes(words)
    repeated = np.flatnonzero(prefixes >= MIN_WORDS - 1)
    word, place = words.tolist(), order.tolist()
    # An interval of sorted suffixes is known by its ends; those of one suffix are not stored.
    opposite: dict[int, int] = {}
    members: dict[int, Positions] = {}
    found: dict[tuple[int, int], int] = {}
    repeated = repeated[np.argsort(-prefixes[repeated], kind="stable")]
    for right, depth in zip(repeated.tolist(), prefixes[repeated].tolist(), strict=True):
        start, end = opposite.get(right - 1, right - 1), opposite.get(right, right)
        into = members.pop(start, None) or Positions(place[start])
        moving = members.pop(right, None) or Positions(place[right])
        if into.size < moving.size:
            into, moving = moving, into
        added = [position for block in moving.blocks for position in block]
        for position in added:
            for other in into.around(position):
                first, distance = min(position, other), abs(position - other)
                if (MIN_PERIODS - 1) * distance > depth:
                    continue
                if not first or word[first - 1] != word[first + distance - 1]:
                    stretch = first, depth + distance
                    found[stretch] = min(distance, found.get(stretch, distance))
        for position in added:
            into.add(position)
        opposite[start], opposite[end], members[start] = end, start, into
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by spaces, with only the first period of every run."""
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words).decode()


def runs_of(text: Column) -> Column:
    """A struct of ``runs`` (start, length and period in words, in order) and ``collapsed`` (string)."""

    @F.pandas_udf("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def searched(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            words = (value or "").encode().split()
            number = dict(zip(words, range(len(words)), strict=True))
            runs = find_runs(np.fromiter(map(number.__getitem__, words), np.int32, len(words)))
            rows.append(([dict(zip(("start", "length", "period"), run, strict=True)) for run in runs], collapsed(words, runs)))
        return pd.DataFrame(rows, columns=["runs", "collapsed"])

    return searched(text)


def summarise_runs(documents: DataFrame) -> DataFrame:
    """Number of runs, the longest one and digests of all runs and of the collapsed text, per row.

    Of equally long runs the first counts, and then the one with the shorter period.
    """
    run = F.col("found.runs")
    longest = F.array_max(F.transform(run, lambda r: F.struct(r["length"], (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform(run, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    period = -F.col("longest.shorter")
    return (
        documents.select("doc_id", runs_of(F.col("text")).alias("found"))
        .select("doc_id", "found", longest.alias("longest"))
        .select(
            "doc_id",
            F.size(run).cast("long").alias("n_runs"),
            (-F.col("longest.before")).alias("start"),
            F.col("longest.length").alias("length"),
            period.alias("period"),
            F.floor(1000 * F.col("longest.length") / period).alias("exponent_milli"),
            F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
            F.sha2("found.collapsed", 256).alias("collapsed_sha256"),
        )
    )
