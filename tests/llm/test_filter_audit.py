import re
from collections import Counter
from itertools import permutations

from lendwise.llm.filter_audit import audit_filters, lattice_edges

from .rows import documents, invented, odd_texts

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def _plain_audit(rows, labels):
    """Apply the filters one after another, for each order."""
    firsts = {}
    for i, text, _ in rows:
        if i is not None:
            firsts[text or ""] = min(i, firsts.get(text or "", i))

    def failed(i, text):
        text = text or ""
        words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
        return {
            name
            for name, fails in {
                "A": len(words) < 50,
                "B": 100 * len(set(words)) < 65 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                "D": bool(re.search("[#$%&*|]", text)),
                "E": i is not None and firsts[text] < i,
            }.items()
            if fails
        }

    found = {}
    for part in {part or "" for *_, part in rows}:
        own = [(failed(i, text), labels.get(i, ())) for i, text, p in rows if (p or "") == part]
        shapley = Counter()
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [x for x in left if name in x[0]]
                left = [x for x in left if name not in x[0]]
                shapley[name] += len(gone)
                found[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in f for f, _ in own) - len(gone), sum(f == {name} for f, _ in own),
                    sum("good" in known for _, known in gone), sum("toxic" in known for _, known in gone),
                ]
        for (p, order, step), counts in found.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return found


def test_audit_equals_filtering_in_every_order(spark):
    noisy = [(40, "A $ sign"), (41, invented(1, 80) + " #"), (42, "SHOUTING " * 60), (43, "SHOUTING " * 60), (39, "A $ sign")]
    rows = [(i, text, ("web", None, "")[k % 3]) for k, (i, text) in enumerate(odd_texts() + noisy)]
    table = documents(spark, [(i, text) for i, text, _ in rows]).drop("part")
    table = spark.createDataFrame([(*row, part) for row, (*_, part) in zip(table.collect(), rows, strict=True)], table.schema.add("part", "string"))
    labels = {1: ("good",), 41: ("toxic",), 43: ("good", "toxic"), 6: ("good",)}
    label_rows = [(i, int("good" in known), int("toxic" in known)) for i, known in labels.items()] + [(41, 0, None), (None, 1, 1), (999, 1, 1)]
    found = audit_filters(table, spark.createDataFrame(label_rows, "doc_id long, quality int, toxic int"), "part").collect()
    got = {(row["part"], row["filter_order"], row["step"]): [row[name] for name in (*COUNTS, "shapley")] for row in found}
    assert len(got) == len(found) and got == _plain_audit(rows, labels)


def test_each_edge_is_used_by_the_right_number_of_orders():
    used = Counter()
    for order in permutations(range(4)):
        before = 0
        for i in order:
            used[before, 1 << i] += 1
            before |= 1 << i
    assert used == {(before, added): orders for before, added, orders in lattice_edges(4)}


def test_empty_table(spark):
    empty = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(empty, labels, "lang").collect() == []
