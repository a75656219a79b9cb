"""SimHash classes against comparing every pair of fingerprints."""

import random
import re

import numpy as np
import pytest
import xxhash

SCHEMA = "doc_id long, text string, fingerprint string, component string"


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    grams = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))]
    hashes = [xxhash.xxh64(g.encode(), seed=42).intdigest() for g in grams]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def plain_components(prints, ids, radius=4):
    label = list(range(len(prints)))
    find = lambda i: i if label[i] == i else find(label[i])
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= radius:
                label[find(i)] = find(j)
    best = {}
    for i, doc in enumerate(ids):
        if doc is not None:
            best[find(i)] = min(doc, best.get(find(i), doc))
    return [best.get(find(i)) for i in range(len(ids))]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    made = []
    for i in range(60):
        base = [rng.choice("aBcdefghijklmnoé") * rng.randint(1, 5) for _ in range(rng.choice([3, 40, 200]))]
        for j in range(rng.choice([1, 1, 4])):
            words = list(base)
            words[rng.randrange(len(words))] = f"z{j}"
            made.append((1000 - len(made), rng.choice([" ", "\n\t "]).join(words), "x", None))
    return made + [(1, None, "x", "y"), (2, "", "x", "y"), (5, " \n", "x", "y"), (3, made[0][1], "x", "y"), (3, made[9][1], "", ""),
                   (None, made[0][1], "x", "y"), (None, "alone and without an id", "x", "y"), (9, "long tail " * 60000, "x", "y")]


def test_classes_equal_all_pairs(spark, rows):
    from dendrite.llm.simhash import simhash_classes

    prints = [plain_simhash(text) for _, text, *_ in rows]
    expected = zip([r[0] for r in rows], prints, plain_components(prints, [r[0] for r in rows]))
    found = simhash_classes(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    key = lambda r: tuple(map(str, r))
    assert sorted(((r[0], r[1] % (1 << 64), r[2]) for r in found), key=key) == sorted(expected, key=key)
    assert simhash_classes(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("radius", [0, 1, 4, 7])
@pytest.mark.parametrize("count", [1, 10**5, 10**8, 10**11])
def test_near_fingerprints_agree_under_a_mask(radius, count):
    from dendrite.llm.simhash import block_masks

    masks, _ = block_masks(count, radius)
    rng = random.Random(count)
    for _ in range(300):
        a = rng.getrandbits(64)
        b = a
        for k in rng.sample(range(64), radius):
            b ^= 1 << k
        assert any(a & m == b & m for m in masks)


@pytest.mark.parametrize("two_lists", [False, True])
def test_tiles_link_what_all_pairs_link(two_lists):
    from dendrite.llm.simhash import linked_roots

    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    values = np.unique(np.concatenate([centres ^ (np.uint64(1) << rng.integers(0, 64, 40).astype(np.uint64))
                                       ^ (np.uint64(1) << rng.integers(0, 64, 40).astype(np.uint64)) for _ in range(30)]))
    rng.shuffle(values)
    cut = len(values) // 3
    left, right = (values[:cut], values[cut:]) if two_lists else (values, None)
    a, b = linked_roots(left, right, 4)
    root = dict(zip(a.tolist(), b.tolist()))
    pairs = [(int(x), int(y)) for x in left for y in (right if two_lists else left)
             if x != y and int(x ^ y).bit_count() <= 4]
    label = {int(v): int(v) for v in values}
    def find(v):
        while label[v] != v:
            v = label[v]
        return v
    for x, y in pairs:
        label[find(x)] = find(y)
    together = {}
    for v in map(int, values):
        together.setdefault(find(v), set()).add(root.get(v, v))
    assert all(len(roots) == 1 for roots in together.values())
    assert len({next(iter(r)) for r in together.values()}) == len(together)


def test_groups_too_large_for_a_task_are_split_without_losing_links(spark, monkeypatch):
    from dendrite.llm import simhash

    monkeypatch.setattr(simhash, "GROUP_ROWS", 8)
    rng = random.Random(3)
    prints = {rng.getrandbits(63) for _ in range(30)}
    for p in list(prints)[:10]:
        prints |= {p ^ (1 << k) for k in range(12)}
    prints = sorted(prints)
    table = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = [(r["a"], r["b"]) for r in simhash.near_fingerprints(table).collect()]
    assert all((a ^ b) for a, b in links)
    components = plain_components(prints, list(range(len(prints))))
    label = {p: p for p in prints}
    def find(v):
        while label[v] != v:
            v = label[v]
        return v
    for a, b in links:
        label[find(a)] = find(b)
    groups = {}
    for p, c in zip(prints, components):
        groups.setdefault(c, set()).add(find(p))
    assert all(len(g) == 1 for g in groups.values()) and len({min(g) for g in groups.values()}) == len(groups)
