import hashlib

import numpy as np

from lendwise.llm.sketches import FRACTION, containment, decoded, encoded, likeness, sketch, sketch_documents_and_edits

from .rows import documents, invented, odd_texts


def _alike(a, b):
    return 1 if a == b else round(likeness(sketch(a), sketch(b)), 9)


def test_rows_are_compared_with_the_next_one(spark):
    texts = odd_texts()
    ordered = sorted(texts, key=lambda row: (row[0] is None, -(row[0] or 0), row[1] is not None, row[1] or ""))
    wanted = []
    for i, (doc_id, text) in enumerate(ordered):
        text, following = text or "", ordered[(i + 1) % len(ordered)][1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        wanted.append((doc_id or 0, len(text), hashlib.sha256(edited.encode()).hexdigest(), _alike(text, edited), _alike(text, following)))
    found = sketch_documents_and_edits(documents(spark, texts)).collect()
    got = [(r["doc_id"] or 0, r["n_chars"], r["edited_sha256"], round(r["near_edited"], 9), round(r["near_next"], 9)) for r in found]
    assert sorted(got) == sorted(wanted)


def test_small_tables(spark):
    assert sketch_documents_and_edits(documents(spark, [])).collect() == []
    (row,) = sketch_documents_and_edits(documents(spark, [(1, "one two three four")])).collect()
    assert row["near_next"] == 1 and row["edited_sha256"] == hashlib.sha256(b"one two tone two t").hexdigest()


def test_sketches_merge_and_estimate_containment():
    parts = [invented(seed, 3000) for seed in range(4)]
    whole = sketch("\n".join(parts))
    assert 0.98 <= containment(sketch(parts[2]), whole) <= 1 and containment(sketch(invented(9, 3000)), whole) < 0.05
    assert likeness(np.union1d(*map(sketch, parts[:2])), sketch("\n".join(parts[:2]))) > 0.98
    # Half of the shingles are shared: a third of all.
    assert abs(likeness(sketch(" ".join(parts[:2])), sketch(" ".join(parts[1:3]))) - 1 / 3) < 0.08


def _plain_likeness(a, b):
    """Share of common word shingles, without hashes or thresholds."""
    sets = [{tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in (a.split(), b.split())]
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1])


def test_likeness_is_near_the_exact_share():
    for seed in range(20):
        a, b, c = (invented(10 * seed + i, 1500) for i in range(3))
        assert abs(likeness(sketch(f"{a} {b}"), sketch(f"{b} {c}")) - _plain_likeness(f"{a} {b}", f"{b} {c}")) < 0.08


def test_short_texts_follow_the_same_rule():
    """One shingle is kept as often as the fraction says, and a union's sketch is the union of sketches."""
    kept = sum(len(sketch(invented(seed, 5))) for seed in range(2000)) / 2000
    assert abs(kept - FRACTION) < 0.05
    assert likeness(sketch(""), sketch("")) == 0 == containment(sketch(None), sketch("a b"))


def test_sketch_as_text():
    hashes = sketch(invented(1, 500))
    assert np.array_equal(decoded(encoded(hashes)), hashes)
