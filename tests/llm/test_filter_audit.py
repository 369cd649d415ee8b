"""The document-term matrix and the comparison of filter orders against plain versions."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa

from ferrule.llm import filter_audit, support

SCHEMA = "doc_id long, text string, lang string, words string"


def made_up_docs():
    rng = random.Random(10)
    words = ["ba", "do", "KI", "Lu", "me", "$5", "a|b", "Été", "x y"]
    texts = [None, "", "", " \t", "A", "word " * 5000, "$"]
    texts += [rng.choice([" ", "\n", "\x0b"]).join(rng.choices(words[: rng.randint(1, 9)], k=rng.randrange(1, 300))) for _ in range(150)]
    texts += [" ".join(f"w{i}" for i in range(rng.randrange(90, 110))) for _ in range(100)]
    rows = [(i, text, rng.choice(["en", "de", None, ""]), "x") for i, text in enumerate(texts)]
    return [*rows, *rows[-20:], (None, texts[-1], "en", "x")]


def plain_failures(rows):
    first = {}
    for i, text, *_ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    for i, text, part, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = (
            len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            bool(re.search(r"[#$%&*|]", text)), i is not None and i > first[text],
        )
        yield i, part or "", "".join(name for name, fails in zip("ABCDE", failed) if fails)


def test_filters_and_their_orders_equal_plain_versions(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "SHARD_BYTES", 5000)
    rows = made_up_docs()
    judged = filter_audit.failed_filters(spark.createDataFrame(rows, SCHEMA).repartition(3))
    want = list(plain_failures(rows))
    got = Counter((r.id, r.part, "".join(n for b, n in enumerate("ABCDE") if r.fails >> b & 1)) for r in judged.collect())
    assert got == Counter(want)

    marks = [(i, i % 3 == 0, i % 5 == 0) for i in range(200)]
    labels = spark.createDataFrame([*marks, (0, False, None), (None, True, True)], "id long, good boolean, toxic boolean")
    marks = {i: marked for i, *marked in marks}
    expected, everywhere = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {w[1] for w in want}:
            left = [w for w in want if w[1] == part]
            gone = []
            for step, name in enumerate(order, 1):
                out = [w for w in left if name in w[2]]
                left = [w for w in left if name not in w[2]]
                lost = [sum(marks.get(w[0], (0, 0))[k] for w in out) for k in (0, 1)]
                alone = sum(w[1] == part and w[2] == name for w in want)
                expected[part, order, step] = [len(left), len(out), sum(name in w[2] for w in gone), alone, *lost]
                everywhere[part, name] += len(out)
                gone += out
    for r in filter_audit.compare_orders(judged, labels).collect():
        found = [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost]
        assert found == expected.pop((r.part, r.filter_order, r.step))
        assert r.shapley == everywhere[r.part, r.filter_order[r.step - 1]]
    assert not expected


def test_matrix_gives_back_the_words(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "SHARD_BYTES", 200)
    texts = spark.createDataFrame([(i, f"a b{i % 7} a c{i}") for i in range(60)] + [(60, "")], "id long, text string")
    matrix = filter_audit.document_term_matrix(texts.coalesce(2)).collect()
    assert len(matrix) > 2
    rows = {}
    for shard in matrix:
        start = 0
        for text, end in zip(shard.texts, shard.row_ends):
            rows[text.id] = dict(zip(shard.columns[start:end], shard.counts[start:end]))
            start = end
    assert {n for row in rows.values() for n in row} == set(range(1 + 7 + 60))
    (a,) = set.intersection(*(set(rows[i]) for i in range(60)))
    assert rows[60] == {} and all(rows[i].pop(a) == 2 for i in range(60))
    assert all(set(rows[i].values()) == {1} and len(rows[i]) == 2 for i in range(60))
    assert all((len(set(rows[i]) & set(rows[j])) == 1) == (i % 7 == j % 7) for i in range(60) for j in range(i))


def test_no_documents(spark):
    judged = filter_audit.failed_filters(spark.createDataFrame([], SCHEMA))
    labels = spark.createDataFrame([], "id long, good boolean, toxic boolean")
    assert filter_audit.compare_orders(judged, labels).count() == 0


def test_a_shard_counted_in_slices(monkeypatch):
    texts = [text or "" for _, text, *_ in made_up_docs()]

    def cells():
        words, entries, word, counts = filter_audit._sparse_rows(pa.array(texts))
        row = np.repeat(np.arange(len(texts)), entries)
        return sorted(zip(row.tolist(), words.take(pa.array(word)).to_pylist(), counts.tolist()))

    whole = cells()
    monkeypatch.setattr(support, "SLICE_BYTES", 2000)
    assert cells() == whole == sorted((i, w, n) for i, text in enumerate(texts) for w, n in Counter(re.findall(r"[^\x20\x09-\x0D]+", text)).items())
