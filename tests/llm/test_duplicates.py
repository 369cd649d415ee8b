"""Near-duplicate documents and vectors, and repeated passages, against brute-force versions."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from ferrule.llm import embedding_dedup, simhash, substring_dedup
from ferrule.llm.xxh import xxh64


def smallest_reachable(ids, links):
    parent = {i: i for i in ids}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def test_bulk_hash_equals_the_library():
    rng = random.Random(1)
    data = bytes(rng.randrange(256) for _ in range(3000))
    begins = np.array([rng.randrange(2500) for _ in range(800)])
    ends = begins + np.array([rng.randrange(300) for _ in begins])
    want = [xxhash.xxh64_intdigest(data[b:e], 42) for b, e in zip(begins, ends)]
    assert xxh64(data, begins, ends, 42).tolist() == want


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_documents(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(300)] + ["É", "Ab"]
    originals = [[rng.choice(words) for _ in range(rng.choice([2, 4, 40, 300]))] for _ in range(30)]
    rows = []
    for i in range(400):
        text = list(originals[0] if i % 3 == 0 else rng.choice(originals))
        for _ in range(rng.choice([0, 1, 2])):
            text[rng.randrange(len(text))] = rng.choice(words)
        rows.append((i, " \n".join(text)))
    rows += [(900, None), (901, ""), (902, " \t"), (903, "x" * 50_000), (None, "a b c"), (5, rows[5][1])]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, id int, component string")
    got = {r.id: (r.fingerprint & (1 << 64) - 1, r.component) for r in simhash.near_duplicates(table).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows if i is not None}
    ids = list(prints)
    links = [(a, b) for k, a in enumerate(ids) for b in ids[:k] if (prints[a] ^ prints[b]).bit_count() <= 4]
    component = smallest_reachable(ids, links)
    assert {i: got[i] for i in ids} == {i: (prints[i], component[i]) for i in ids}
    assert simhash.near_duplicates(table.limit(0)).count() == 0


def test_near_duplicate_vectors(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 64))
    vectors = [centres[i % 20] * (i % 3 + 1) + rng.normal(size=64) * rng.choice([0, 0.2, 0.35]) for i in range(500)]
    hot = rng.normal(size=64)
    vectors += [hot + rng.normal(size=64) * 0.1 for _ in range(1200)]  # more than one block
    rows = [(i, [float(np.float32(x)) for x in v], i % 2) for i, v in enumerate(vectors)]
    odd = [
        (9000, None, 1), (9001, [0.0] * 64, 1), (9002, [1.0, None], 1), (9003, [float("nan")] * 64, 1),
        (9004, rows[0][1], None), (9005, [1.0, 2.0], 1), (9006, [2.0, 4.0], 1), (9007, [], 1),
    ]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    got = {r.id: r for r in embedding_dedup.near_duplicates(table).collect()}
    x = np.array([r[1] for r in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = (x @ x.T >= 0.93) & (np.arange(len(x))[:, None] % 2 == np.arange(len(x)) % 2)
    np.fill_diagonal(near, False)
    found = np.array([got[i].n_links for i in range(len(x))])
    assert (found <= near.sum(axis=1)).all()
    assert found.sum() >= 0.99 * near.sum()
    component = smallest_reachable(range(len(x)), zip(*(a.tolist() for a in np.nonzero(np.triu(near)))))
    assert np.mean([component[i] == got[i].component for i in range(len(x))]) > 0.99
    assert [got[i].n_links for i in range(9000, 9008)] == [0, 0, 0, 0, 0, 1, 1, 0]
    assert got[9006].component == 9005 and not got[9006].kept and got[9000].kept


@pytest.mark.parametrize("window", [7, 20])
def test_repeated_passages(spark, window):
    rng = random.Random(window)
    words = "abcdefghijklmnop"
    passages = [[rng.choice(words) for _ in range(rng.randint(8, 60))] for _ in range(8)]
    rows = []
    for i in range(250):
        parts = [
            rng.choice(passages) if rng.random() < 0.5 else [rng.choice(words[: rng.choice([1, 16])])] * rng.randint(1, 30)
            for _ in range(rng.randint(0, 8))
        ]
        rows.append((i, None if i == 7 else " ".join(sum(parts, []))))
    seen, want = set(), {}
    for id_, text in rows:
        split, gone = (text or "").split(), set()
        for start in range(len(split) - window + 1):
            edge = tuple(split[start : start + window])
            gone |= set(range(start, start + window)) if edge in seen else set()
            seen.add(edge)
        want[id_] = (len(split), len(gone), " ".join(w for k, w in enumerate(split) if k not in gone))
    rng.shuffle(rows)
    table = spark.createDataFrame([*rows, (None, "a b")], "doc_id long, text string").repartition(5)
    got = {r.id: (r.n_words, r.n_removed, r.text) for r in substring_dedup.remove_repeated_passages(table, window=window).collect()}
    assert got.pop(None) == (2, 0, "a b")
    assert got == want
