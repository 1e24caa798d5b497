from itertools import combinations
from random import Random

import numpy as np

from lendwise.llm.corpus import mixed
from lendwise.llm.superminhash import near_duplicate_sets, parity, shingles, super_minhash

from .rows import documents, invented, odd_texts


def _plain_set(text):
    words = (text or "").encode().lower().split()
    return {*zip(words, words[1:], strict=False)} if len(words) > 1 else {*words}


def _plain_groups(rows):
    """Smallest id of each row's group, by comparing every pair of texts."""
    sets = [_plain_set(text) for _, text in rows]
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            old, new = group[b], group[a]
            group = [new if g == old else g for g in group]
    return [min((i for (i, _), g in zip(rows, group, strict=True) if g == own and i is not None), default=None) for own in group]


def _check(spark, rows):
    found = near_duplicate_sets(documents(spark, rows)).collect()
    wanted = [(i, len(_plain_set(text)), first, i == first) for (i, text), first in zip(rows, _plain_groups(rows), strict=True)]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, wanted))


def test_groups_of_odd_texts(spark):
    _check(spark, [*odd_texts(), (30, "one."), (31, "ONE.\n"), (32, "one. one. ONE."), (33, "\xa0 a"), (None, invented(1, 80).upper())])


def test_groups_equal_comparing_all_pairs(spark):
    """Chains of edits, so that many texts link to some members of a group only."""
    pick, rows = Random(3), []
    for _ in range(8):
        words = invented(pick.random(), pick.choice([6, 25, 90])).split()
        for _ in range(25):
            words = [*words]
            for _ in range(pick.choice([1, len(words) // 12 + 1])):
                words[pick.randrange(len(words))] = f"new{pick.randrange(10**6)}"
            rows.append((pick.randrange(10**9), " ".join(words)))
    _check(spark, rows)


def test_one_bucket_of_unlike_texts_is_compared_to_the_end(spark):
    """Texts that share three quarters of their pairs with a template, and a few that are nearly alike."""
    template = invented(5, 200)
    rows = [(i, f"{template} {invented(1000 + i, 30)}") for i in range(40)]
    rows += [(100 + i, f"{text} twice") for i, text in rows[30:]]
    _check(spark, rows)


def test_parities_differ_in_no_more_bits_than_sets_in_elements():
    for seed in range(60):
        numbers = mixed(np.arange(seed * 10**6, seed * 10**6 + 40 * seed + 9, dtype=np.uint64))
        a, b = numbers[: 30 * seed + 5], numbers[3 * seed :]
        different = int(np.bitwise_count((parity(a) ^ parity(b)).view(np.uint64)).sum())
        assert different <= len(np.setxor1d(a, b)) and (different - len(np.setxor1d(a, b))) % 2 == 0
    assert not parity(numbers[:0]).any()


def test_signature_estimates_similarity_with_little_variance():
    errors = []
    for seed in range(200):
        numbers = mixed(np.arange(seed * 1000, seed * 1000 + 90, dtype=np.uint64))
        a, b = super_minhash(numbers[:60], 64), super_minhash(numbers[30:], 64)
        errors.append((a == b).mean() - 1 / 3)
    independent = (1 / 3 * 2 / 3 / 64) ** 0.5
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.9 * independent
    assert (super_minhash(numbers, 64) == super_minhash(numbers[::-1], 64)).all()


def test_empty_table_and_texts_without_words(spark):
    assert near_duplicate_sets(documents(spark, [])).collect() == []
    assert [tuple(row) for row in near_duplicate_sets(documents(spark, [(4, " ")])).collect()] == [(4, 0, 4, True)]
    assert not len(shingles(None))
