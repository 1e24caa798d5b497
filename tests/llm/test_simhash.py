from itertools import combinations

from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from lendwise.llm.components import connected_components
from lendwise.llm.simhash import keep_one_per_group, linked_fingerprints, near_duplicate_groups, simhash

from .rows import documents, invented, odd_texts


def _plain_simhash(text, size=3):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, bool(words)))]
    hashes = [xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def _components(nodes, linked):
    root = {n: n for n in nodes}
    for a, b in combinations(nodes, 2):
        if linked(a, b):
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = {n: new if r == old else r for n, r in root.items()}
    return root


@settings(max_examples=60, deadline=None)
@given(st.text(alphabet="ab AÉ\n \x1c", max_size=40))
def test_fingerprint_equals_plain_version(text):
    assert simhash(text) % (1 << 64) == _plain_simhash(text)


def test_links_join_exactly_the_fingerprints_two_bits_apart(spark):
    bases = [_plain_simhash(invented(seed, 20)) for seed in range(12)] + [0, (1 << 64) - 1]
    values = {b ^ (1 << i) ^ (1 << j) for b in bases for i, j in ((0, 0), (3, 4), (3, 63), (4, 5), (10, 11), (40, 50))}
    values |= {bases[0] ^ 0b111 << 20, bases[1] ^ 0b1111 << 30}  # three and four bits off
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    edges = linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    assert all(0 < ((a ^ b) % (1 << 64)).bit_count() <= 2 for a, b in edges.collect())
    roots = dict(connected_components(edges).collect())
    assert {v: roots.get(v, v) for v in signed} == _components(signed, lambda a, b: ((a ^ b) % (1 << 64)).bit_count() <= 2)


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([((i * 37) % 101, ((i + 1) * 37) % 101) for i in range(100)], "a long, b long")
    assert {root for _, root in connected_components(edges).collect()} == {0}
    assert connected_components(edges.limit(0)).collect() == []


def test_groups_of_odd_texts(spark):
    rows = odd_texts()
    found = near_duplicate_groups(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    prints = {_plain_simhash(text) for _, text in rows}
    roots = _components(sorted(prints), lambda a, b: (a ^ b).bit_count() <= 2)
    for row in found:
        same = [i for i, text in rows if i is not None and roots[_plain_simhash(text)] == roots[row["fingerprint"] % (1 << 64)]]
        assert row["component_id"] == min(same, default=None)


def test_stage_keeps_one_of_each_group(spark):
    rows = documents(spark, odd_texts())
    kept = keep_one_per_group(spark, rows, "")
    wanted = {row["component_id"] for row in near_duplicate_groups(rows).collect()}
    assert kept.columns == rows.columns and sorted(row["doc_id"] or 0 for row in kept.collect()) == sorted(i or 0 for i in wanted)


def test_stage_loses_no_text_without_an_id_of_its_own(spark):
    """Made-up rows whose ids are missing or repeated; every text but the copies is unlike the others."""
    texts = {seed: invented(seed, 60) for seed in range(30, 36)}
    rows = [(None, texts[30]), (None, texts[31]), (None, texts[31]), (5, texts[32]), (5, texts[33]), (5, texts[33])]
    rows += [(7, texts[34]), (None, texts[34]), (8, texts[35]), (None, None), (3, "")]
    kept = keep_one_per_group(spark, documents(spark, rows), "").select("doc_id", "text").collect()
    wanted = [(None, texts[30]), (None, texts[31]), (5, texts[32]), (5, texts[33]), (7, texts[34]), (8, texts[35]), (3, "")]
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, wanted))
