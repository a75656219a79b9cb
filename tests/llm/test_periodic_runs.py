"""Repeating stretches against testing every period at every place."""

import random

import numpy as np
import pytest

SCHEMA = "doc_id long, text string, pieces string, repeats string, row string"


def plain_runs(words):
    """Longest stretches by their smallest period, by definition."""
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        i = q
        while i < n:
            if words[i] != words[i - q]:
                i += 1
                continue
            first = i
            while i < n and words[i] == words[i - q]:
                i += 1
            if i - first + q >= max(6, 4 * q):
                found.setdefault((first - q, i), q)
    return sorted((s, q, e - s) for (s, e), q in found.items())


def plain_collapse(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + q <= i < s + n for s, q, n in runs))


def random_text(rng, words):
    """Words among which stretches repeat with all kinds of periods, nested too."""
    out = []
    while len(out) < words:
        block = [rng.choice("abc") for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 13, 30]))]
        if rng.random() < 0.3:
            block = block * rng.randint(2, 6) + ["x"]
        whole = block * rng.choice([1, 1, 3, 4, 5, 9])
        out += whole + block[:rng.randint(0, len(block))]
    return out[:words]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    texts = [" ".join(random_text(rng, rng.choice([5, 6, 7, 8, 30, 200, 700]))) for _ in range(80)]
    texts += [None, "", " \n", "a " * 5, "a a a a a a", "b a a a a a a b", " ".join(f"w{i}" for i in range(300)),
              "é à " * 4, texts[4], texts[4], "aaaa" * 200, "a\tb\n" * 3 + "a b"]
    return [(i if i % 9 else None, t, "p", "r", None) for i, t in enumerate(texts)]


def test_collapsed_texts_and_runs_equal_brute_force(spark, rows):
    from dendrite.llm.periodic_runs import collapse_runs

    found = collapse_runs(spark.createDataFrame(rows, SCHEMA).repartition(4))
    assert sorted(found.columns) == sorted(["doc_id", "text", "pieces", "repeats", "row"])
    result = [(r["doc_id"], r["text"], [tuple(x) for x in r["repeats"]["runs"]], r["repeats"]["text"])
              for r in found.collect()]
    expected = []
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        runs = plain_runs(words)
        expected.append((doc_id, text, runs, plain_collapse(words, runs)))
    assert sorted(result, key=str) == sorted(expected, key=str)
    assert any(len(r[2]) > 3 for r in result)
    assert collapse_runs(spark.createDataFrame([], SCHEMA)).count() == 0


def test_pieces_of_a_long_text_are_stitched(spark, monkeypatch):
    from dendrite.llm import periodic_runs

    monkeypatch.setattr(periodic_runs, "TILES", 2)
    rng = random.Random(1)
    words = ["a", "b"] * 300 + random_text(rng, 900) + ["c", "d", "e", "e", "f", "g", "g"] * 50
    hashes = np.array([hash(w) & 0xFFFFFFFFFFFF for w in words], np.uint64)
    pieces = periodic_runs.repeating_pieces(hashes, np.array([0, len(words)]))
    assert len(pieces) > 40
    table = spark.createDataFrame(pieces.tolist(), "row long, period int, start int, end int")
    runs = periodic_runs._stitched(table).first()["runs"]
    assert [tuple(r) for r in runs] == plain_runs(words)


def test_every_run_covers_a_tile_of_its_scale():
    from dendrite.llm.periodic_runs import scales

    last = 0
    for low, high, tile, step in scales(5000):
        assert low == last + 1 and step > 0
        assert max(6, 4 * low) >= tile + step - 1      # a run holds a tile wherever it starts
        assert tile >= 2 * high - 1                    # which has one smallest period
        assert tile - step >= high                     # and shares a period with its neighbour
        last = high
    assert last >= 1250
