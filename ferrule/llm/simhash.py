"""Near-duplicate texts by SimHash fingerprints within a few differing bits."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrule.llm.components import connected_components
from ferrule.llm.grouping import close_pairs, comparison_blocks, spanning_links
from ferrule.llm.support import column_array, joined, stored, text_slices, whole_groups, words_of
from ferrule.llm.xxh import xxh64

#: Seed of the XXH64 hash of shingles.
SEED = 42
#: Fingerprints have 32 segments of two bits; these are dealt to this many zones of the grid beyond the distance.
SPARE_ZONES = 3
#: Groups of at most this many fingerprints are compared pair by pair.
SMALL = 16
_LOW_BITS = 0x5555555555555555
#: For each byte value, its bits in eight lanes of a byte each.
_LANES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """``id`` and 64-bit ``fingerprint`` of every text.

    A bit is set where more than half of the hashes of the text's shingles of
    ``shingle`` words have it.  A text of fewer words is one shingle; a text
    without words (or null) has fingerprint zero.  ASCII letters are lower-cased.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, starts = words_of(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(_of_words(pc.ascii_lower(words), starts, shingle).view(np.int64))],
                names=["id", "fingerprint"],
            )

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        run, "id long, fingerprint long"
    )


def _of_words(words: pa.Array, starts: np.ndarray, shingle: int) -> np.ndarray:
    """Fingerprints of the texts whose words begin at ``starts``."""
    after = np.cumsum(np.asarray(pc.binary_length(words)).astype(np.int64) + 1)
    begins, ends = np.concatenate([[0], after[:-1]]), after - 1
    sizes = np.diff(starts)
    counts = np.where(sizes > 0, np.maximum(sizes - shingle + 1, 1), 0)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    first = np.repeat(starts[:-1] - offsets[:-1], counts) + np.arange(offsets[-1])
    last = first + np.repeat(np.minimum(sizes, shingle), counts) - 1
    hashes = xxh64(joined(words), begins[first], ends[last], SEED) if len(first) else np.zeros(0, np.uint64)
    out = np.zeros(len(sizes), np.uint64)
    for i in np.flatnonzero(sizes).tolist():
        out[i] = _majority(hashes[offsets[i] : offsets[i + 1]])
    return out


def _majority(hashes: np.ndarray) -> np.uint64:
    """The bits set in more than half of ``hashes``."""
    counts = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 255):  # a lane counts up to 255
        part = _LANES[hashes[k : k + 255].view(np.uint8)].reshape(-1, 8).sum(axis=0, dtype=np.uint64)
        counts += part.view(np.uint8)
    return np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0]


def segment_counts(fingerprint: Column) -> Column:
    """The number of set bits of each two-bit segment, written as that many ones.

    In this form the Manhattan distance of two vectors of counts is the number
    of bits in which they differ.
    """
    half = F.shiftrightunsigned(fingerprint, 1)
    some = fingerprint.bitwiseOR(half).bitwiseAND(F.lit(_LOW_BITS))
    both = fingerprint.bitwiseAND(half).bitwiseAND(F.lit(_LOW_BITS))
    return some.bitwiseOR(F.shiftleft(both, 1))


def grid_masks(distance: int) -> list[int]:
    """The segments that make up a cell, one mask for each way to choose its zones.

    The segments are dealt to ``distance + SPARE_ZONES`` zones.  Vectors within
    Manhattan distance ``distance`` differ in at most so many zones, so they
    share the cell of at least one choice of ``SPARE_ZONES`` zones.
    """
    zones = [sum(3 << 2 * s for s in range(z, 32, distance + SPARE_ZONES)) for z in range(distance + SPARE_ZONES)]
    masks = [sum(chosen) for chosen in combinations(zones, SPARE_ZONES)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``distance`` bits of each other.

    ``prints`` has distinct ``fingerprint`` values, each with a ``node`` id.
    Counts of set bits by segment put every fingerprint in the cells of a grid;
    within a cell, the Manhattan distance of the counts is a lower bound that
    rules out most pairs, and the rest is decided by the fingerprints themselves.
    Within a large group only links that hold it together are returned.
    """
    cells = F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col("counts").bitwiseAND(F.lit(mask)).alias("cell"))
        for i, mask in enumerate(grid_masks(distance))
    ])
    placed = prints.withColumn("counts", segment_counts(F.col("fingerprint"))).select(
        F.explode(cells).alias("at"), "node", "fingerprint", "counts"
    ).select("at.*", "node", "fingerprint", "counts")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, ["choice", "cell", "low", "high"]):
            node = column_array(table, "node")
            bits = column_array(table, "fingerprint").view(np.uint64)
            counts = column_array(table, "counts").view(np.uint64)
            left, right = close_pairs(starts, SMALL)
            near = np.bitwise_count(counts[left] ^ counts[right]) <= distance
            left, right = left[near], right[near]
            near = np.bitwise_count(bits[left] ^ bits[right]) <= distance
            a, b = [node[left[near]]], [node[right[near]]]
            for first, last in zip(starts[:-1], starts[1:]):
                if last - first > SMALL:
                    own, bound = bits[first:last], counts[first:last]

                    def linked_with(i: int, rows: np.ndarray) -> np.ndarray:
                        near = np.bitwise_count(bound[rows] ^ bound[i]) <= distance
                        near[near] = np.bitwise_count(own[rows[near]] ^ own[i]) <= distance
                        return near

                    links = np.array(spanning_links(last - first, linked_with), np.int64).reshape(-1, 2) + first
                    a.append(node[links[:, 0]])
                    b.append(node[links[:, 1]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], names=["a", "b"])

    return comparison_blocks(placed, ["choice", "cell"], "node").mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, distance: int = 4
) -> DataFrame:
    """``id``, ``fingerprint`` and ``component`` of every row.

    ``component`` is the smallest id among the texts reachable by steps of at
    most ``distance`` differing bits.  Texts without words share fingerprint
    zero and are linked like any others.  Rows without an id keep their
    fingerprint and get the component of their group, or null if the group has
    no id at all.  Other columns of ``docs`` are not read.  An empty table gives
    an empty result.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    distinct = stored(
        prints.filter(F.col("id").isNotNull()).groupBy("fingerprint").agg(F.min("id").alias("node")), "distinct-prints"
    )
    found = connected_components(fingerprint_links(distinct, distance))
    classes = distinct.join(found, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component")
    )
    return prints.join(classes, "fingerprint", "left").select("id", "fingerprint", "component")
