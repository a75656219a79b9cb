"""The audit of filter orders against applying every order to every row."""

import random
from collections import Counter
from itertools import permutations
from math import factorial

import pytest
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, source string, bits string, failed int"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    names = [f"w{i}" for i in range(90)]
    rows = []
    for i in range(150):
        words = [rng.choice(names[:rng.choice([20, 90])]) for _ in range(rng.choice([10, 49, 50, 80]))]
        text = " ".join(words) + rng.choice(["", "", " #", " ABCDEFGHIJKLMNOPQRSTUV", "\t\n"])
        rows.append((i, text, rng.choice(["a", "b", "", None]), "x", 1))
    copied = rows[7][1]
    return rows + [(200 + i, copied, "a", "x", 1) for i in range(9)] + [
        (300, None, "c", "x", 1), (301, "", "c", None, None), (302, " \n", None, "x", 1), (3, copied, "a", "x", 1),
        (None, copied, "b", "x", 1), (None, "né à côté " * 30, "b", "x", 1), (303, "né à côté " * 30000, "b", "x", 1)]


def expected_failures(rows):
    order = lambda i: 1 << 62 if i is None else i
    first = {}
    for i, text, *_ in rows:
        first[text or ""] = min(order(i), first.get(text or "", 1 << 63))
    for i, text, source, *_ in rows:
        text = text or ""
        words = text.split()
        capitals = sum("A" <= c <= "Z" for c in text)
        yield i, source or "", (len(words) < 50, 100 * len(set(words)) < 65 * len(words),
                                100 * capitals > 5 * len(text), any(c in "#$%&*|" for c in text),
                                order(i) > first[text])


def test_failures_equal_plain_python(spark, rows):
    from dendrite.llm.filter_audit import find_failures

    found = find_failures(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert Counter((r[0], r[1], tuple(r)[2:]) for r in found) == Counter(expected_failures(rows))
    assert find_failures(spark.createDataFrame([], SCHEMA)).count() == 0


def test_every_order_equals_applying_the_filters_in_turn(spark, rows):
    from dendrite.llm.filter_audit import count_removals, order_steps

    failures = list(expected_failures(rows))
    table = spark.createDataFrame([(i, part, *fails) for i, part, fails in failures],
                                  "doc_id long, part string, a boolean, b boolean, c boolean, d boolean, e boolean")
    removals = count_removals(table, {x.upper(): F.col(x) for x in "abcde"}, F.col("part"), {"odd": F.col("doc_id") % 2 == 1})
    found = {(r["part"], r["filter_order"], r["step"]): r for r in order_steps(removals, "ABCDE", ["odd"]).collect()}
    expected, shapley = {}, Counter()
    parts = {part for _, part, _ in failures}
    for part in parts:
        for order in permutations("ABCDE"):
            left = [(i or 0, fails) for i, p, fails in failures if p == part]
            everything = left
            for step, name in enumerate(order, 1):
                f = "ABCDE".index(name)
                gone = [x for x in left if x[1][f]]
                left = [x for x in left if not x[1][f]]
                shapley[part, name] += len(gone)
                expected[part, "".join(order), step] = (
                    len(left), len(gone), sum(x[1][f] for x in everything) - len(gone),
                    sum(x[1][f] and sum(x[1]) == 1 for x in everything), sum(i % 2 for i, _ in gone))
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        r = found[key]
        assert (r["kept"], r["removed"], r["redundant"], r["unique_fails"], r["odd"]) == values, key
        assert r["shapley"] == shapley[key[0], key[1][key[2] - 1]]


def test_edges_carry_every_order_once():
    from dendrite.llm.filter_audit import lattice_edges

    for n in range(1, 7):
        edges = lattice_edges(n)
        for size in range(n):
            assert sum(e.orders for e in edges if e.state.bit_count() == size) == factorial(n)


def test_null_conditions_and_bad_sizes(spark):
    from dendrite.llm.filter_audit import count_removals, order_steps

    one = spark.createDataFrame([("p", None)], "part string, x boolean")
    r = count_removals(one, {"X": F.col("x")}, F.col("part"), {"t": F.col("x")}).first()
    assert (r["entering"], r["removed"], r["t"]) == (1, 0, 0)
    with pytest.raises(ValueError):
        count_removals(one, {}, F.col("part"), {})
    with pytest.raises(ValueError):
        order_steps(one, "ABCDEFGH", [])
