"""Choosing texts that resemble good ones, by importance resampling.

Hashed words and word pairs are modelled as drawn from one distribution in good
texts and another in the whole corpus.  A text's weight is the ratio of its
likelihoods under the two; Gumbel noise and a top-k turn weights into a sample
without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrule.llm.support import WordHashes, mixed, stored, text_slices, words_of

#: Words and word pairs are hashed to this many buckets.
BUCKETS = 20_000
#: The band around the last chosen weight is narrowed until it has at most this many rows.
BAND = 10_000


def _grams(texts: pa.Array, hashes_of: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Text number and bucket of every word and every pair of neighbouring words."""
    words, starts = words_of(pa.compute.utf8_lower(texts))
    hashes = hashes_of(words)
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    pair = mixed(hashes[:-1] * np.uint64(3) + hashes[1:])
    within = text[:-1] == text[1:]
    return np.concatenate([text, text[:-1][within]]), np.concatenate([hashes, pair[within]]) % np.uint64(BUCKETS)


def gram_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in the ``text`` column of all rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes_of, counts = WordHashes(), np.zeros(BUCKETS, np.int64)
        for batch in text_slices(batches):
            counts += np.bincount(_grams(batch.column("text"), hashes_of)[1].astype(np.int64), minlength=BUCKETS)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS)
    for r in texts.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[r["bucket"]] = r["n"]
    return counts


def importance_weights(texts: DataFrame, good: np.ndarray, raw: np.ndarray) -> DataFrame:
    """``id`` and ``log_weight``: the log-likelihood ratio of each whole text."""
    log_ratio = np.log((good + 1) / (good.sum() + BUCKETS)) - np.log((raw + 1) / (raw.sum() + BUCKETS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes_of = WordHashes()
        for batch in text_slices(batches):
            text, bucket = _grams(batch.column("text"), hashes_of)
            weight = np.bincount(text, log_ratio[bucket.astype(np.int64)], batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(weight)], names=["id", "log_weight"])

    return texts.mapInArrow(run, "id long, log_weight double")


def largest(rows: DataFrame, value: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``value``; of equal values, those with the smallest id.

    The value of the last row is found by counting rows in ever narrower bands,
    so that no task sorts or gathers the whole table.
    """
    low, high, n = rows.agg(F.min(value), F.max(value), F.count(value)).first()
    if k >= n:
        return rows
    above = 0  # rows over the band
    while n > BAND and low < high:
        step = (high - low) / 1000
        if low + step == low or high - step == high:
            break
        band = F.least(F.floor((F.col(value) - low) / step), F.lit(999)).cast("int")
        inside = rows.filter(F.col(value).between(low, high)).groupBy(band.alias("band")).agg(
            F.count(F.lit(1)).alias("n"), F.min(value).alias("low"), F.max(value).alias("high")
        ).orderBy(F.desc("band")).collect()
        for b in inside:
            if above + b["n"] >= k:
                break
            above += b["n"]
        low, high, n = b["low"], b["high"], b["n"]
    last = rows.filter(F.col(value).between(low, high)).orderBy(F.desc(value), "id").limit(k - above)
    return rows.filter(F.col(value) > high).union(last)


def resample(
    docs: DataFrame,
    good_ids: DataFrame,
    share: float,
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 11,
) -> DataFrame:
    """``id``, ``log_weight`` and ``rank_key`` of the chosen share of texts.

    ``good_ids`` (column ``id``) names texts known to be good; all of them make up
    the target model.  Both models and the weights cover texts whole.  The noise
    depends only on id and ``seed``, so a rerun chooses the same texts.  Null
    and empty texts weigh 0.  Rows without an id are never chosen.  Repeated rows
    are drawn alike.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).filter(
        F.col("id").isNotNull()
    )
    # shuffled at every size: the good ids grow with the texts
    good = gram_counts(texts.join(good_ids.select("id").hint("shuffle_hash"), "id", "left_semi"))
    weights = importance_weights(texts, good, gram_counts(texts))
    uniform = (F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    keyed = stored(weights.withColumn("rank_key", F.col("log_weight") - F.log(-F.log(uniform))), "importance")
    return largest(keyed, "rank_key", round(share * keyed.count()))
