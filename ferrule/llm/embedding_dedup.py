"""Near-duplicate vectors by cross-polytope hashing after fast Hadamard rotations.

A vector is rotated at random (three rounds of sign flips and a Walsh-Hadamard
transform) and hashed to its largest coordinate and that coordinate's sign.
Several hashes name a bucket, several tables repeat this, and each vector also
enters the buckets of its next best coordinates.  Vectors that share a bucket
are candidates; their cosine decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrule.llm.components import connected_components
from ferrule.llm.grouping import close_pairs, comparison_blocks, spanning_links
from ferrule.llm.support import column_array, mixed, stored, whole_groups

#: Groups of at most this many vectors are compared pair by pair, larger ones by matrix products.
SMALL = 16


def is_comparable(vector: Column) -> Column:
    """Neither null nor zero, and without null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _rotated(x: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Random rotation of the rows of ``x``, whose width is a power of two."""
    n, d = x.shape
    for flips in signs:
        x = x * flips
        half = 1
        while half < d:
            pairs = x.reshape(n, d // (2 * half), 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, d)
            half *= 2
        x = x / np.sqrt(d)
    return x


def bucket_ids(x: np.ndarray, tables: int, hashes: int, probes: int, seed: int) -> np.ndarray:
    """The buckets of each row of ``x``: ``probes ** hashes`` for each table, table by table."""
    d = 1 << (max(x.shape[1], probes) - 1).bit_length()
    x = np.pad(x, ((0, 0), (0, d - x.shape[1])))
    rng = np.random.default_rng([seed, d])
    out = []
    for table in range(tables):
        best = []
        for _ in range(hashes):
            y = _rotated(x, rng.choice([-1.0, 1.0], size=(3, d)))
            top = np.argsort(-np.abs(y), axis=1, kind="stable")[:, :probes]
            best.append(top * 2 + (np.take_along_axis(y, top, axis=1) > 0))
        for choice in product(range(probes), repeat=hashes):
            code = np.full(len(x), table, np.uint64)
            for b, c in zip(best, choice):
                code = code * np.uint64(2 * d) + b[:, c].astype(np.uint64)
            out.append(mixed(code + np.uint64(d)))
    return np.stack(out, axis=1).view(np.int64)


def _first_meeting(left: np.ndarray, right: np.ndarray, here: np.ndarray, per_table: int) -> np.ndarray:
    """Whether ``here`` is the smallest bucket that two vectors share, so that each pair counts once."""
    first = np.ones(len(here), bool)
    for k in range(left.shape[1]):
        table = k // per_table * per_table
        open_ = np.flatnonzero(first & (left[:, k] < here))
        shared = (left[open_, k, None] == right[open_, table : table + per_table]).any(axis=1)
        first[open_[shared]] = False
    return first


def near_duplicates(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    threshold: float = 0.93,
    tables: int = 8,
    hashes: int = 2,
    probes: int = 2,
    seed: int = 7,
) -> DataFrame:
    """``id``, ``n_links``, ``component`` and ``kept`` of every row.

    Two vectors with the same label are linked if their cosine, in double
    precision, is at least ``threshold``.  ``n_links`` counts the vectors linked
    directly, ``component`` is the smallest id reachable, and ``kept`` marks the
    row that has it.  With the default parameters, pairs at the threshold are
    found with probability over 0.99 in 64 dimensions; raise ``hashes`` and
    ``tables`` together when buckets grow with the data.

    Vectors that are null, zero or hold null or non-finite components, and rows
    without a label, are linked with nothing.  Equal vectors are compared once
    and counted as often as they occur.  Vectors of different lengths are never
    linked.  Rows without an id stay, with no links and no component.  Other
    columns are not read.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
        F.col(vector_col).cast("array<double>").alias("vector"),
    )
    able = F.col("id").isNotNull() & F.col("label").isNotNull() & is_comparable(F.col("vector"))
    keyed = rows.select(
        "id", F.when(able, F.xxhash64("label", "vector")).alias("key"),
        F.when(able, F.xxhash64("vector", "label", F.lit(1))).alias("check"), "label", "vector",
    )
    distinct = keyed.filter(F.col("key").isNotNull()).groupBy("key", "check").agg(
        F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"),
        F.first("label").alias("label"), F.first("vector").alias("vector"),
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list = [None] * batch.num_rows
            vectors = batch.column("vector")
            lengths = np.asarray(pa.compute.list_value_length(vectors))
            for size in np.unique(lengths):
                at = np.flatnonzero(lengths == size)
                x = vectors.take(pa.array(at)).flatten().to_numpy().reshape(len(at), size)
                for i, ids in zip(at.tolist(), bucket_ids(_unit(x), tables, hashes, probes, seed).tolist()):
                    found[i] = ids
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int64()))], names=[*batch.schema.names, "buckets"])

    placed = stored(
        distinct.withColumn("size", F.size("vector")).mapInArrow(
            place,
            "key long, check long, node long, copies long, label string, vector array<double>, size int, buckets array<long>",
        ),
        "placed-vectors",
    )
    members = placed.drop("key", "check").withColumn("bucket", F.explode(F.array_distinct("buckets")))
    keys = ["label", "size", "bucket"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, [*keys, "low", "high"]):
            yield _linked(table, starts, threshold, probes**hashes)

    links = stored(comparison_blocks(members, keys, "node").mapInArrow(link, "a long, b long, weight long"), "vector-links")
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("weight").alias("linked"))
    reached = connected_components(links.filter(F.col("b").isNotNull()))
    classes = (
        placed.select("key", "check", "node", "copies").join(counts, "node", "left").join(reached, "node", "left")
        .select("key", "check", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    )
    return (
        keyed.select("id", "key", "check").join(classes, ["key", "check"], "left")
        .select("id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component"))
        .withColumn("kept", F.coalesce(F.col("id") == F.col("component"), F.lit(True)))
    )


def _unit(x: np.ndarray) -> np.ndarray:
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _linked(table: pa.Table, starts: np.ndarray, threshold: float, per_table: int) -> pa.RecordBatch:
    """Rows ``a``, ``b``, ``weight``: a link of ``a`` (``b`` may be null), and how many vectors it stands for."""
    node, copies, bucket = (column_array(table, c) for c in ("node", "copies", "bucket"))
    low, high, own = (column_array(table, c) for c in ("low", "high", "own"))
    vectors, buckets = (table.column(c).combine_chunks() for c in ("vector", "buckets"))
    per_row = np.asarray(pa.compute.list_value_length(buckets))[0]
    met = buckets.flatten().to_numpy().reshape(-1, per_row)
    sizes = column_array(table, "size")
    begins = np.concatenate([[0], np.cumsum(sizes)])
    values = vectors.flatten().to_numpy()

    def unit(first: int, last: int) -> np.ndarray:
        return _unit(values[begins[first] : begins[last]].reshape(last - first, -1))

    left, right = close_pairs(starts, SMALL)
    apart = (low[left] == high[left]) | (own[left] != own[right])
    left, right = left[apart], right[apart]
    if len(left):
        cosine = np.zeros(len(left))
        for size in np.unique(sizes[left]):
            at = np.flatnonzero(sizes[left] == size)
            one, two = (_unit(values[begins[rows[at]][:, None] + np.arange(size)]) for rows in (left, right))
            cosine[at] = np.einsum("ij,ij->i", one, two)
        left, right = left[cosine >= threshold], right[cosine >= threshold]
        new = _first_meeting(met[left], met[right], bucket[left], per_table)
        left, right = left[new], right[new]
    a, b, weight = [node[left], node[right]], [node[right], node[left]], [copies[right], copies[left]]
    missing = [np.zeros(2 * len(left), bool)]
    for first, last in zip(starts[:-1], starts[1:]):
        if last - first <= SMALL:
            continue
        x = unit(first, last)
        near = x @ x.T >= threshold
        np.fill_diagonal(near, False)
        if low[first] != high[first]:
            near &= own[first:last, None] != own[None, first:last]
        i, j = np.nonzero(np.triu(near))
        for k in range(0, len(i), 50_000):
            one, two = i[k : k + 50_000], j[k : k + 50_000]
            old = ~_first_meeting(met[first + one], met[first + two], np.full(len(one), bucket[first]), per_table)
            near[one[old], two[old]] = near[two[old], one[old]] = False
        total = near @ copies[first:last]
        some = np.flatnonzero(total)
        tied = np.array(spanning_links(last - first, lambda i, rows, near=near: near[i, rows]), np.int64).reshape(-1, 2)
        a += [node[first + some], node[first + tied[:, 0]]]
        b += [np.zeros(len(some), np.int64), node[first + tied[:, 1]]]
        weight += [total[some], np.zeros(len(tied), np.int64)]
        missing += [np.ones(len(some), bool), np.zeros(len(tied), bool)]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.concatenate(a)), pa.array(np.concatenate(b), mask=np.concatenate(missing)), pa.array(np.concatenate(weight))],
        names=["a", "b", "weight"],
    )
