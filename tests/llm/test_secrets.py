"""The ledger of scanned contents.  All secrets here are made up for the test."""

from __future__ import annotations

import dataclasses
import random
import re

from ferrule.llm import secrets
from ferrule.plans import storage
from ferrule.session import run_folder

SCHEMA = "path string, version int, content string, blob string"


def history(spark, rows):
    return spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)


def found_in(result):
    return {(r.path, r.version): [(f.kind, f.start, f.end) for f in r.findings] for r in result.collect()}


def test_findings_reach_every_path_that_holds_a_blob(spark):
    key = "AKIA" + "Q7" * 8
    rows = [("a", 1, f"id {key}"), ("a", 2, "clean"), ("b", 1, f"id {key}"), ("b", 2, None), ("c", 1, ""), (None, None, "clean")]
    rows += [(f"copy{i}", 1, "PassWord = 'abcdefghijkl' " + "0123456789abcdef") for i in range(200)]
    result = found_in(secrets.scan_history(history(spark, rows), run_folder(spark, "ledger")))
    assert len(result) == len(rows)
    assert result["a", 1] == result["b", 1] == [("access", 3, 23)]
    assert result["a", 2] == result["b", 2] == result["c", 1] == result[None, None] == []
    assert all(result[f"copy{i}", 1] == [("assign", 0, 24), ("hex", 26, 42)] for i in range(200))


def test_only_unseen_blobs_and_rules_are_scanned(spark):
    folder = run_folder(spark, "ledger")
    first = [("a", 1, "token: aaaaaaaaaaaa"), ("b", 1, "nothing")]
    more = [*first, ("a", 2, "token: bbbbbbbbbbbb"), ("c", 1, "nothing")]

    def ledger():
        return [(len(r.rules), r.rules[0]) for r in storage.read(spark, folder, secrets.LEDGER).collect()]

    secrets.scan_history(history(spark, first), folder)
    assert len(ledger()) == 2
    assert found_in(secrets.scan_history(history(spark, more), folder))["a", 1] == [("assign", 0, 19)]
    assert len(ledger()) == 3
    changed = tuple(dataclasses.replace(r, version=2, least=13) if r.kind == "assign" else r for r in secrets.RULES)
    assert found_in(secrets.scan_history(history(spark, more), folder, changed))["a", 1] == []
    assert sorted(ledger())[:3] == [(1, "assign@2")] * 3 and len(ledger()) == 6
    assert found_in(secrets.scan_history(history(spark, more), folder))["a", 2] == [("assign", 0, 19)]
    assert len(ledger()) == 6


def test_no_contents(spark):
    assert secrets.scan_history(history(spark, []), run_folder(spark, "ledger")).count() == 0


def test_rules_equal_plain_regular_expressions():
    rng = random.Random(9)
    plain = [
        (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
        (r"AKIA[A-Z0-9]+", 0, 18), (r"[0-9a-f]+", 0, 16),
    ]
    parts = ["token", "SECRET", "api_key", "=", ":", " ", '"', "AKIA", "ABCDEFGH", "abc", "0123456789", "f", "K", "-", "\n"]
    rules = [(r, re.compile(r.pattern, re.ASCII | (re.IGNORECASE if r.any_case else 0))) for r in secrets.BASE_RULES]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(16)))
        want = [
            (rule.name, *m.span())
            for rule, (pattern, group, least) in zip(secrets.BASE_RULES, plain)
            for m in re.finditer(pattern, text, re.ASCII) if len(m[group]) >= least
        ]
        assert secrets.find_secrets(text, rules) == want
