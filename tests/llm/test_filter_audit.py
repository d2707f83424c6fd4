"""The filter audit against filters applied one after another to made-up rows."""

import re
from fractions import Fraction
from itertools import permutations

from odd_rows import odd_documents
from wavelore.llm.filter_audit import filter_interactions, shapley_values


def fails(row, rows):
    """The filters that a row fails, straight from their definitions."""
    doc_id, _, text = row
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    failed = set()
    if len(words) < 100:
        failed.add("A")
    if 100 * len(set(words)) < 80 * len(words):
        failed.add("B")
    if 100 * len(re.findall("[A-Z]", text)) > 10 * len(text):
        failed.add("C")
    if re.search(r"[#$%&*|]", text):
        failed.add("D")
    if any(other < doc_id and (t or "") == text for other, _, t in rows):
        failed.add("E")
    return failed


def test_steps_equal_filters_applied_in_turn(spark):
    long = " ".join(f"w{i}" for i in range(120))
    texts = [long, long, long + " #", long.upper(), "A B", "a a a", None, "", "é #" * 60, long, "one|two", " ".join(["x", "y"] * 80)]
    rows = [(i, ("en", None, "de")[i % 3 if i < 9 else 0], t) for i, t in enumerate(texts)]
    labels = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 12, 1)] + [(0, 1, 0), (99, 1, 1)]
    good = {i for i, q, _ in labels if q}
    toxic = {i for i, _, t in labels if t}
    found = filter_interactions(
        spark.createDataFrame(rows, "doc_id long, lang string, text string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    ).collect()
    expected = {}
    for part in ("en", "", "de"):
        failed = {r[0]: fails(r, rows) for r in rows if (r[1] or "") == part}
        share = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(failed)
            for step, f in enumerate(order, 1):
                gone = {d for d in left if f in failed[d]}
                left -= gone
                share[f] += len(gone)
                every = sum(f in x for x in failed.values())
                alone = sum(x == {f} for x in failed.values())
                expected[part, "".join(order), step] = [len(left), len(gone), every - len(gone), alone, len(gone & good), len(gone & toxic)]
        for (p, order, step), values in expected.items():
            if p == part:
                values.append(share[order[step - 1]])
    assert {tuple(r[:3]): list(r[3:]) for r in found} == expected


def test_shapley_values_of_unequal_players():
    # two of three players are needed, the first of them always
    worth = lambda coalition: int(coalition & 1 and coalition & 6 != 0)
    assert shapley_values(worth, 3) == [Fraction(2, 3), Fraction(1, 6), Fraction(1, 6)]


def test_odd_rows(spark):
    documents = odd_documents(spark).selectExpr("*", "found AS lang", "1 AS failed", "'x' AS digest", "true AS first")
    labels = spark.createDataFrame([(0, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    rows = filter_interactions(documents, labels).where("step = 5").collect()
    assert {(r["part"], r["kept"]) for r in rows} == {("a", 1), ("b", 0), ("", 0)}
    assert {r["part"]: r["toxic_lost"] for r in filter_interactions(documents, labels).where("filter_order = 'ABCDE' AND step = 1").collect()} == {
        "a": 1,
        "b": 1,
        "": 0,
    }
    assert filter_interactions(documents.where("false"), labels).count() == 0
