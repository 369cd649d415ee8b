"""Finding secrets in every version of every file, scanning no content twice.

Content is addressed by its SHA-256.  A ledger records which rules, each with its
version, have searched a blob and what they found.  A run scans one copy of every
blob that some rule has not seen yet, appends the outcome to the ledger, and joins
findings back to all paths and versions that hold the blob.  After a rule changes,
only that rule runs again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.llm.support import stored, text_slices
from ferrule.plans import storage


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count if the named group has at least ``least`` characters.

    Matches are leftmost and do not overlap; one that is too short is dropped, and the
    search goes on behind it.  Give a changed rule a new version.
    """

    kind: str
    version: int
    pattern: str
    least: int = 1
    group: int = 0
    any_case: bool = False

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


#: Values given to a name that tells of a secret, cloud access keys, and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", 1, r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2, True),
    Rule("access", 1, r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", 1, r"[0-9a-f]{16,}"),
)
#: Private keys in PEM form, and passwords inside URLs.
MORE_RULES = (
    Rule("pem", 1, r"-----BEGIN [A-Z0-9 ]{0,40}PRIVATE KEY-----[A-Za-z0-9+/=\s]*", 60),
    Rule("url", 1, r"://[^\s/:@]{1,64}:([^\s/:@]{1,256})@", 6, 1),
)
RULES = BASE_RULES + MORE_RULES

LEDGER = "blobs"
_LEDGER_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule: string, start: int, end: int>>"
#: Paths that share a blob are spread over this many tasks when its findings are joined to them.
SPREAD = 32


def find_secrets(text: str, rules: Sequence[tuple[Rule, re.Pattern[str]]]) -> list[tuple[str, int, int]]:
    """Rule name, start and end (in characters, end exclusive) of everything the rules find."""
    return [
        (rule.name, *match.span())
        for rule, pattern in rules for match in pattern.finditer(text) if len(match[rule.group]) >= rule.least
    ]


def _ledger(spark: SparkSession, folder: str, rules: Sequence[Rule]) -> DataFrame:
    """The ledger's rows with what the given rules have to do with them."""
    names = [r.name for r in rules]
    rows = storage.read(spark, folder, LEDGER, _LEDGER_SCHEMA)
    return rows.select("blob", "rules", F.filter("findings", lambda f: f["rule"].isin(names)).alias("findings"))


def scan_new_blobs(versions: DataFrame, folder: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan what the ledger in ``folder`` does not know; return ``path``, ``version`` and ``blob`` of all versions.

    ``versions`` has the columns ``path``, ``version`` and ``content`` (null: empty).
    A run that stops before its ledger rows are written leaves the ledger as it was.
    """
    spark = versions.sparkSession
    versions = versions.withColumn("content", F.coalesce(F.col("content").cast("string"), F.lit("")))
    address = F.unhex(F.sha2("content", 256)).alias("blob")
    place = F.xxhash64("path", "version").alias("place")  # tells the copies of a blob apart
    addressed = stored(versions.select("path", "version", address, place), "blob-addresses")
    known = _ledger(spark, folder, rules).groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
    wanted = F.array(*[F.lit(r.name) for r in rules])
    missing = F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>"))).alias("missing")
    unseen = addressed.groupBy("blob").agg(F.min("place").alias("place")).join(known, "blob", "left").select(
        "blob", "place", missing
    ).filter(F.size("missing") > 0)
    # shuffled at every size: the blobs to scan can be few or as many as there are texts
    texts = versions.select(address, place, F.col("content").alias("text")).join(unseen.hint("shuffle_hash"), ["blob", "place"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [
            (rule, re.compile(rule.pattern, re.ASCII | (re.IGNORECASE if rule.any_case else 0))) for rule in rules
        ]
        for batch in text_slices(batches):
            due = [set(names) for names in batch.column("missing").to_pylist()]
            found = [
                [dict(zip(("rule", "start", "end"), f)) for f in find_secrets(text, [p for p in patterns if p[0].name in names])]
                for text, names in zip(batch.column("text").to_pylist(), due)
            ]
            kind = pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("blob"), batch.column("missing"), pa.array(found, kind)], names=["blob", "rules", "findings"]
            )

    storage.append(texts.select("blob", "missing", "text").mapInArrow(run, _LEDGER_SCHEMA), folder, LEDGER)
    return addressed.drop("place")


def scan_history(versions: DataFrame, folder: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``path``, ``version``, ``blob`` and ``findings`` (kind, start, end) of every version, by start, then kind.

    Kinds sort in the order of ``rules``.  Null and empty contents have no
    findings.  Repeated rows and rows without a path or version come out like others.
    """
    spark = versions.sparkSession
    addressed = scan_new_blobs(versions, folder, rules)
    kinds, names = [r.kind for r in rules], F.array(*[F.lit(r.name) for r in rules])
    ordered = F.array_sort(F.transform("all", lambda f: F.struct(
        f["start"].alias("start"), F.array_position(names, f["rule"]).cast("int").alias("rule"), f["end"].alias("end")
    )))
    found = _ledger(spark, folder, rules).filter(F.size("findings") > 0).groupBy("blob").agg(
        F.array_distinct(F.flatten(F.collect_list("findings"))).alias("all")
    ).select("blob", F.transform(ordered, lambda f: F.struct(
        F.element_at(F.array(*map(F.lit, kinds)), f["rule"]).alias("kind"), f["start"].alias("start"), f["end"].alias("end")
    )).alias("findings"))
    copies = found.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    part = F.pmod(F.xxhash64("path", "version"), F.lit(SPREAD)).cast("int")
    joined = addressed.withColumn("part", part).join(copies, ["blob", "part"], "left")
    none = F.array().cast(found.schema["findings"].dataType)
    return joined.select("path", "version", "blob", F.coalesce("findings", none).alias("findings"))
