"""Toxicity, quality, benchmark leaks, URL verdicts and personal data."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from ferrule.llm import decontaminate, pii, quality, toxicity, url_reputation

SYLLABLES = ["ba", "do", "ki", "lu", "me", "no", "ra", "ti"]


def made_up_text(rng, size):
    return ["".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4))) for _ in range(size)]


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(1)
    rows = []
    for i in range(600):
        words, toxic = made_up_text(rng, rng.randint(20, 400)), int(i % 4 == 0)
        if toxic:  # "vexor" stands for an insult; the word is made up for this test
            for _ in range(2 + len(words) // 50):
                words[rng.randrange(len(words))] = "vexor" + rng.choice(SYLLABLES)
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame([*rows, (1000, None, None), (1001, "", 0)], "doc_id long, text string, toxic int")
    labels = docs.select("doc_id", "toxic").filter(toxicity.in_training_part(F.col("doc_id")))
    model = toxicity.train(docs.drop("toxic"), labels)
    scores = {r.id: r.toxicity for r in toxicity.score(docs, model).collect()}
    held = {r.doc_id for r in docs.filter(~toxicity.in_training_part(F.col("doc_id"))).collect()}
    right = [(scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows if i in held]
    assert len(right) > 80 and sum(right) / len(right) > 0.97
    assert all(0 <= s <= 1 for s in scores.values()) and scores[1000] < 0.5 and scores[1000] == scores[1001]
    assert toxicity.drop_toxic(docs, model).columns == docs.columns
    empty = toxicity.train(docs.drop("toxic"), labels.limit(0))
    assert toxicity.score(docs, empty).count() == docs.count()


def test_resampling_prefers_texts_like_the_good_ones(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(w + ("###" if i % 5 == 0 else "") for w in made_up_text(rng, 80))) for i in range(500)]
    docs = spark.createDataFrame([*rows, (None, "x"), (900, None)], "doc_id long, text string")
    good = spark.createDataFrame([(i,) for i in range(100) if i % 5], "id long")
    chosen = [r.id for r in quality.resample(docs, good, 0.8).collect()]
    assert len(chosen) == round(0.8 * 501) == len(set(chosen))
    assert sum(i % 5 == 0 for i in chosen if i < 500) <= 2


def test_every_good_text_counts_towards_the_target(spark):
    docs = spark.range(30_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("w"), F.col("id") % 997).alias("text"))
    chosen = quality.resample(docs, docs.select(F.col("doc_id").alias("id")), 1.0)
    assert chosen.count() == 30_000
    assert chosen.filter("log_weight != 0").count() == 0  # all texts are good, so both models are the same


def test_largest_with_ties(spark, monkeypatch):
    monkeypatch.setattr(quality, "BAND", 5)
    rows = spark.range(2000).select("id", F.floor(F.col("id") / 50).cast("double").alias("v"))
    for k in (0, 1, 77, 1999, 5000):
        got = sorted(r.id for r in quality.largest(rows, "v", k).collect())
        assert got == sorted(sorted(range(2000), key=lambda i: (-(i // 50), i))[:k])


def test_leaks_with_edits(spark):
    rng = random.Random(3)
    items = [(i, " ".join(made_up_text(rng, rng.randint(15, 60)))) for i in range(30)]
    rows, truth = [], {}
    for i in range(300):
        item, text = rng.choice(items)
        words = text.split()
        for _ in range(int(len(words) * rng.choice([0, 0.1, 0.2]))):
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 1)] = ["changed"] * rng.randint(0, 1)
        rows.append((i, " ".join([*made_up_text(rng, 50), *words, *made_up_text(rng, 50)]).upper()))
        truth[i] = item
    rows += [(i, " ".join(made_up_text(rng, 300))) for i in range(300, 500)] + [(900, None), (901, "")]
    odd = [(100, None), (None, "a b c d e f"), (101, "too short")]
    found = decontaminate.find_leaks(
        spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items + odd, "item_id long, text string")
    ).collect()
    hits = {(r.id, r.item) for r in found}
    assert sum((i, item) in hits for i, item in truth.items()) >= 0.95 * len(truth)
    assert all(r.id < 300 for r in found)


def test_long_or_much_edited_items_are_all_found():
    rng = random.Random(7)
    for size, similarity in ((400, 0.8), (40, 0.6)):
        items = [(i, " ".join(made_up_text(rng, size))) for i in range(30)]
        index = decontaminate.ItemIndex.build(items, similarity)
        for row, (_, item) in enumerate(items):
            words = item.split()
            for _ in range(int(index.edits[row])):
                at = rng.randrange(len(words))
                words[at : at + rng.randint(0, 1)] = ["changed"] * rng.randint(0, 1)
            text = [*made_up_text(rng, 50), *words, *made_up_text(rng, 50)]
            numbers = decontaminate.np.array([index.vocabulary.get(w, 0) for w in text])
            found = decontaminate._leaks(numbers, decontaminate.np.array([0, len(text)]), index)
            assert row in [x[1] for x in found]


def fewest_edits(item, text):
    """Between the item and any stretch of the text, by plain dynamic programming."""
    row = [0] * (len(text) + 1)
    for word in item:
        before, row = row, [row[0] + 1]
        for i, other in enumerate(text):
            row.append(min(before[i] + (word != other), before[i + 1] + 1, row[i] + 1))
    return min(row)


def test_leaks_equal_plain_edit_distances():
    rng, words = random.Random(12), [a + b for a in SYLLABLES for b in SYLLABLES]
    for sizes, similarity, least in (((1, 4), 0.8, 1), ((5, 12), 0.6, 1), ((10, 40), 0.8, 0.97)):
        items = [[rng.choice(words) for _ in range(rng.randint(*sizes))] for _ in range(12)]
        index = decontaminate.ItemIndex.build([(i, " ".join(item)) for i, item in enumerate(items)], similarity)
        texts = []
        for _ in range(60):
            edited = list(rng.choice(items))
            for _ in range(rng.randrange(len(edited) // 3 + 1)):
                at = rng.randrange(len(edited) + 1)
                edited[at : at + rng.randint(0, 1)] = rng.sample(words, rng.randint(0, 1))
            texts.append([*rng.sample(words, 9), *edited, *rng.sample(words, rng.randrange(9))])
        numbers = decontaminate.np.array([index.vocabulary.get(w, 0) for text in texts for w in text])
        starts = decontaminate.np.cumsum([0, *map(len, texts)])
        found = decontaminate._leaks(numbers, starts, index)
        want = {(t, i) for t, text in enumerate(texts) for i, item in enumerate(items) if fewest_edits(item, text) <= index.edits[i]}
        got = {row[:2] for row in found}
        assert got <= want and len(got) >= least * len(want) > 20
        for text, item, first, end, edits in found:
            begin = starts[text]
            assert fewest_edits(items[item], texts[text][first - begin : end - begin]) <= edits


def test_closest_span():
    item, text = (decontaminate.np.array(x) for x in ([1, 2, 3, 4, 5], [9, 9, 1, 2, 7, 4, 5, 9]))
    assert decontaminate.closest_span(item, text) == (1, 2, 7)


def test_url_verdicts(spark):
    rules = [("org/", "allow"), ("example.org/es/", "block"), ("com/de/", "block")]
    urls = [
        (1, None), (2, "HTTP://A.Example.ORG/es/x?y"), (3, "x"), (4, "http://org"), (5, "a://b://c/d#e"),
        (6, "https://exampleorg/en/"), (7, "http://org/?a"),
    ]
    urls += [(100 + i, "http://bad.com/de/1") for i in range(60)] + [(99, "http://bad.com/en/"), (98, "http://new.com/en/")]
    urls += [(200 + i, f"http://h{i}.org/") for i in range(100)]  # allowed pages elsewhere
    got = {r.id: r for r in url_reputation.judge_pages(spark.createDataFrame(urls, "page_id long, url string"), rules).collect()}
    assert len(got) == len(urls)
    assert [(got[i].host, got[i].path, got[i].rule) for i in range(1, 8)] == [
        ("", "", None), ("a.example.org", "/es/x", "example.org/es/"), ("", "", None), ("org", "", None),
        ("b:", "//c/d", None), ("exampleorg", "/en/", None), ("org", "/", "org/"),
    ]
    assert got[2].verdict == got[99].verdict == "block" and got[1].verdict == got[7].verdict == "allow"


PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
]


def test_patterns_equal_plain_regular_expressions():
    rng = random.Random(4)
    # all addresses and numbers here are made up for the test
    parts = ["a", ".", "@", "1", "9", "-", " ", "+", "(", ")", "é", "a.b@c", "4111 1111 1111 1111", "10.2.3.4", "256", "+1 202 555 0101 2"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        want = []
        for kind, pattern in enumerate(PATTERNS):
            for m in re.finditer(pattern, text):
                digits = re.sub(r"\D", "", m[0])
                fits = (
                    True, all(int(p) <= 255 for p in m[0].split(".")) if kind == 1 else True,
                    13 <= len(digits) <= 19 and pii.passes_luhn(digits), 9 <= len(digits) <= 15,
                )
                if fits[kind]:
                    want.append((kind, *m.span()))
        assert pii.pattern_spans(text) == want


def test_repeated_mentions_and_masking(spark):
    rng = random.Random(5)
    # phone numbers made up for the test
    train = [(i, f"call +1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)} now") for i in range(200)]
    field = pii.train(spark.createDataFrame(train, "doc_id long, text string"))
    texts = ["call +1 (017) 555-7713, later (017) 555-7713", None, "", "in 2024 on 3 days", "x" * 100_000 + "@"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("spans", F.lit(1))
    spans = {r.id: [(s.kind, s.by_pattern) for s in r.spans] for r in pii.find_personal_data(docs, field).collect()}
    assert spans == {0: [("phone", True), ("phone", False)], 1: [], 2: [], 3: [], 4: []}
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(docs, field).collect()}
    assert masked == dict(enumerate(texts)) | {0: "call [PHONE], later [PHONE]"}


def test_every_repeat_of_a_number_is_found(spark):
    rng = random.Random(6)
    # phone numbers made up for the test; some are repeated without their country code in the training texts too
    train = []
    for i in range(200):
        number = f"({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
        train.append((i, f"call +1 {number} now" + f" or {number}" * (i % 4)))
    trained = pii.train(spark.createDataFrame(train, "doc_id long, text string"))
    untrained = pii.fit(pii.mention_graph([], []))
    for between in (" or ", " and so on" * 20 + " "):
        for repeats in (1, 2, 5, 50):
            text = "call +1 (017) 555-7713" + f"{between}(017) 555-7713" * repeats + " but not 20240131"
            for field in (trained, untrained):
                (found,) = pii._all_spans([text], field, 0.5)
                assert [(kind, by_pattern) for kind, _, _, by_pattern in found] == [(3, True)] + [(3, False)] * repeats
