"""Toxicity of texts: a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

The features of a text are the rates of its hashed n-grams, each times the log of
how much more often it occurs in toxic than in other texts.  A logistic
regression weighs them.  Rates, not mere presence, keep long texts apart that
have a telling n-gram by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrule.llm.support import stored, text_slices

#: Lengths of the n-grams, in characters.
SIZES = (4, 5)
#: N-grams are hashed to this many buckets.
BUCKETS = 1 << 20
#: Characters added to a text's length, so that one n-gram in a short text is no high rate.
SMOOTHING = 400
#: Text whose n-grams are all held at once in training.
COUNTED_BYTES = 500_000


@dataclass
class ToxicityModel:
    """``weights`` of the n-gram buckets (zero for those that tell nothing) and the ``bias``."""

    weights: np.ndarray
    bias: float


def in_training_part(id_: Column, folds: int = 5) -> Column:
    """Whether labels of this id may be learned; the rest is held out."""
    return F.pmod(F.crc32(id_.cast("string").cast("binary")), F.lit(folds)) != 0


def _grams(texts: pa.Array, wanted: np.ndarray | None) -> tuple[np.ndarray, ...]:
    """Text number, bucket and count of the n-grams of each text, and their rate in a thousand characters.

    Letters are lower-cased and every text begins and ends with a line break.
    ``wanted`` marks the buckets that matter; None stands for all.
    """
    lower = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    chars = np.frombuffer(("\n" + "\n\n".join(lower.to_pylist()) + "\n").encode("utf-32-le", "replace"), np.uint32)
    ends = np.cumsum(np.asarray(pc.utf8_length(lower)).astype(np.int64) + 2)
    rows, buckets = [], []
    code = chars * np.uint32(0x9E3779B1)
    for size in range(2, max(SIZES) + 1):
        code = (code[:-1] ^ code[:-1] >> np.uint32(15)) * np.uint32(0x85EBCA6B) + chars[size - 1 :]
        if size not in SIZES:
            continue
        bucket = (code ^ code >> np.uint32(13)) * np.uint32(0xC2B2AE35) >> np.uint32(12)
        at = np.arange(len(bucket)) if wanted is None else np.flatnonzero(wanted[bucket])
        row = np.searchsorted(ends, at, side="right")
        inside = at + size <= ends[row]
        rows.append(row[inside])
        buckets.append(bucket[at[inside]])
    pairs, counts = np.unique(
        np.concatenate(rows).astype(np.int64) * BUCKETS + np.concatenate(buckets), return_counts=True
    )
    row = pairs // BUCKETS
    return row, pairs % BUCKETS, counts, counts * 1000 / (np.diff(ends, prepend=0)[row] + SMOOTHING)


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample: int = 8_000,
    features: int = 1_000,
    rounds: int = 600,
) -> ToxicityModel:
    """Learn from ``labels`` (0 or 1) of texts in ``docs``.

    At most ``sample`` labelled texts are used, chosen by a hash of their ids;
    n-grams are counted on the cluster, and only the ``features`` most telling
    ones of each sampled text reach the driver.  Without examples of both
    classes every text gets the share of toxic examples as its score.
    """
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
        .filter(F.col("id").isNotNull() & F.col("label").isin(0, 1))
        .orderBy(F.xxhash64("id"), "id").limit(sample)
    )
    texts = stored(
        docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
        .join(F.broadcast(chosen), "id").select("label", "text").repartition(8),  # at most ``sample`` rows
        "toxicity-sample",
    )

    tallies = ["clean", "toxic", "clean_count", "toxic_count"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts_with, occurrences = np.zeros((2, BUCKETS), np.int64), np.zeros((2, BUCKETS), np.int64)
        for batch in text_slices(batches, limit=COUNTED_BYTES):
            row, bucket, counts, _ = _grams(batch.column("text"), None)
            label = np.asarray(batch.column("label"))[row]
            for k in (0, 1):
                texts_with[k] += np.bincount(bucket[label == k], minlength=BUCKETS)
                occurrences[k] += np.bincount(bucket[label == k], counts[label == k], BUCKETS).astype(np.int64)
        seen = np.flatnonzero(texts_with.any(axis=0))
        columns = (seen, *texts_with[:, seen], *occurrences[:, seen])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["bucket", *tallies])

    totals = {r["label"]: r["count"] for r in texts.groupBy("label").count().collect()}
    clean, toxic = totals.get(0, 0), totals.get(1, 0)
    if not clean or not toxic:
        share = (toxic + 1e-6) / (clean + toxic + 1e-3)
        return ToxicityModel(np.zeros(BUCKETS), float(np.log(share / (1 - share))))
    p = (F.col("toxic") + 1) / (toxic + 2)
    q = (F.col("clean") + 1) / (clean + 2)
    mean = (F.col("toxic") + F.col("clean") + 1) / (clean + toxic + 2)
    telling = F.abs(p - q) / F.sqrt(mean * (1 - mean) * (1 / toxic + 1 / clean))
    counts = texts.mapInArrow(count, "bucket long" + "".join(f", {c} long" for c in tallies)).groupBy("bucket").agg(
        *[F.sum(c).alias(c) for c in tallies]
    )
    ratio = F.log((F.col("toxic_count") + 1) / toxic / ((F.col("clean_count") + 1) / clean))
    best = counts.select("bucket", ratio.alias("ratio"), telling.alias("telling")).orderBy(
        F.desc("telling"), "bucket"
    ).limit(features).collect()
    ratios = np.zeros(BUCKETS)
    ratios[[r["bucket"] for r in best]] = [r["ratio"] for r in best]
    wanted = ratios != 0

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            row, bucket, _, rate = _grams(batch.column("text"), wanted)
            offsets = pa.array(np.searchsorted(row, np.arange(batch.num_rows + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (bucket.astype(np.int32), rate)]
            yield pa.RecordBatch.from_arrays([batch.column("label"), *lists], names=["label", "grams", "rates"])

    examples = texts.mapInArrow(present, "label int, grams array<int>, rates array<double>").toArrow()
    label = examples["label"].to_numpy().astype(float)
    grams, rates = (examples[c].combine_chunks() for c in ("grams", "rates"))
    row = np.repeat(np.arange(len(label)), np.asarray(pc.list_value_length(grams)))
    return _fit(row, grams.flatten().to_numpy(), rates.flatten().to_numpy(), label, ratios, rounds)


def _fit(
    row: np.ndarray, bucket: np.ndarray, rate: np.ndarray, label: np.ndarray, ratios: np.ndarray, rounds: int
) -> ToxicityModel:
    """Logistic regression with a quadratic penalty, by accelerated gradient steps."""
    used, column = np.unique(bucket, return_inverse=True)
    value, n = ratios[bucket] * rate, len(label)
    norm = max(1.0, float(np.bincount(row, value**2, n).mean()))
    w = v = np.zeros(len(used) + 1)
    step, penalty = 4 / (norm + 1), 1e-4
    for k in range(rounds):
        ahead = w + k / (k + 3) * (w - v)
        score = np.bincount(row, value * ahead[column], n) + ahead[-1]
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - label) / n
        slope = np.append(np.bincount(column, value * error[row], len(used)), error.sum()) + penalty * ahead
        v, w = w, ahead - step * slope
    weights = np.zeros(BUCKETS)
    weights[used] = w[:-1] * ratios[used]
    return ToxicityModel(weights, float(w[-1]))


def _scores(texts: pa.Array, weights: np.ndarray, bias: float) -> np.ndarray:
    row, bucket, _, rate = _grams(texts, weights != 0)
    total = np.bincount(row, weights[bucket] * rate, len(texts)) + bias
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``toxicity`` (0 to 1, from the whole text) of every row.

    Null and empty texts get the score of a text without n-grams.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in text_slices(batches):
            chance = _scores(batch.column("text"), model.weights, model.bias)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(chance)], names=["id", "toxicity"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        run, "id long, toxicity double"
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores under ``limit``, with all their columns."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in text_slices(batches, text_col):
            yield batch.filter(pa.array(_scores(batch.column(text_col), model.weights, model.bias) < limit))

    return docs.mapInArrow(run, docs.schema)
