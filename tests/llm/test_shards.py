import zlib
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from lendwise.llm.shards import best_fit_decreasing, shard_documents, shard_groups

from .rows import documents, invented, odd_texts


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_runs_equal_packing_one_by_one(sizes):
    rooms, places = [], []
    for size in sorted(sizes, reverse=True):
        fitting = [(room, shard) for shard, room in enumerate(rooms) if room >= size]
        shard = min(fitting)[1] if fitting else len(rooms)
        if not fitting:
            rooms.append(30)
        rooms[shard] -= size
        places.append(shard)
    counted = [(size, sizes.count(size)) for size in sorted(set(sizes), reverse=True)]
    runs, needed = best_fit_decreasing(counted, 30)
    assert [shard for count, shard in runs for _ in range(count)] == places and needed == len(rooms)


def _checked(rows, found, shards):
    assert len(found) == len(rows)
    by_shard, groups = defaultdict(list), defaultdict(set)
    for row in found:
        by_shard[row["shard"]].append(row)
        groups[row["text_crc32"]].add(row["shard"])
    assert all(len(places) == 1 for places in groups.values())
    assert all(sorted(r["slot"] for r in part) == list(range(len(part))) for part in by_shard.values())
    want = sorted((i or 0, len((text or "").encode()) + 1, zlib.crc32((text or "").encode())) for i, text in rows)
    assert sorted((r["doc_id"] or 0, r["size"], r["text_crc32"]) for r in found) == want
    return [sum(r["size"] for r in by_shard[k]) for k in range(shards)]


def test_even_shards(spark):
    rows = [(i, invented(i, 5 + i * 7 % 90)) for i in range(1500)]
    sizes = _checked(rows, shard_documents(documents(spark, rows)).collect(), 8)
    assert max(sizes) < 1.005 * min(sizes)


def test_odd_texts_and_a_group_above_its_share(spark):
    rows = odd_texts()  # one text is longer than all others together
    assert sum(size > 0 for size in _checked(rows, shard_documents(documents(spark, rows)).collect(), 8)) == 8
    assert shard_documents(documents(spark, [])).collect() == []


def test_fixed_capacity(spark):
    groups = spark.createDataFrame([(f"k{i}", 40 + i % 50) for i in range(400)], "key string, bytes long")
    placed = shard_groups(groups, capacity=1000).join(groups, "key").groupBy("shard").sum("bytes").collect()
    total = sum(row[1] for row in placed)
    assert max(row[1] for row in placed) <= 1000 and len(placed) <= -(-total // 1000) + 1
