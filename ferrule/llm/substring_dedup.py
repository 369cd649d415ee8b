"""Removing long passages that an earlier text already has, by compacting a de Bruijn graph of word sequences.

Every ``window`` consecutive words are an edge of the graph.  Consecutive edges
of a text that contain the same marker (the short word sequence with the
smallest hash inside the edge) form a path; since markers depend on the words
alone, copies of a passage are cut into the same paths.  Equal paths are joined
by their hash, and the source coordinates of the earliest one stay.  Only where
paths branch, that is, where different paths share a marker, are single edges
compared.  Text with no repeated marker costs one row for about eight words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrule.llm.support import WordHashes, column_array, mixed, stored, text_slices, words_of

#: Words in a marker; windows must be longer.
MARKER = 6
#: Base of the polynomial hashes of word sequences, odd so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 1 << 64)
_POSITION = np.uint64((1 << 31) - 1)
#: What a row asks for: compare it with its group, remove its windows, look at each of its windows, or only count as another path.
PATH, REPEATED, BRANCHING, OTHER = 0, 1, 2, 3
_ROWS = "key long, path long, id long, start int, edges int, kind byte"
_SPANS = "id long, start int, edges int, kind byte"


class _Sequences:
    """Hashes of word sequences anywhere in a batch of texts, from prefix sums of a polynomial."""

    def __init__(self, hashes: np.ndarray) -> None:
        n = len(hashes) + 1
        powers, inverses = np.full(n, BASE, np.uint64), np.full(n, _INVERSE, np.uint64)
        powers[0] = inverses[0] = 1
        self.inverses = np.multiply.accumulate(inverses)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * np.multiply.accumulate(powers)[:-1])])

    def __call__(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return mixed((self.sums[last] - self.sums[first]) * self.inverses[first])


def _paths(hashes: np.ndarray, starts: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Text number, first edge, number of edges, marker and path hash of every path."""
    sizes = np.diff(starts)
    text = np.repeat(np.arange(len(sizes)), np.maximum(sizes - window + 1, 0))
    if not len(text):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    edge = np.flatnonzero(np.arange(len(hashes)) + window <= np.repeat(starts[1:], sizes))
    markers = _Sequences(hashes)(np.arange(len(hashes) - MARKER + 1), np.arange(MARKER, len(hashes) + 1))
    least = markers & ~_POSITION | np.arange(len(markers), dtype=np.uint64)
    width, span = 1, window - MARKER + 1
    while width < span:  # the smallest of ever more neighbours
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    at = (least[edge] & _POSITION).astype(np.int64)
    new = np.ones(len(edge), bool)
    new[1:] = (at[1:] != at[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    edges = np.diff(np.append(first, len(edge)))
    words = _Sequences(mixed(hashes))
    return text[first], edge[first], edges, markers[at[first]], words(edge[first], edge[first] + edges + window - 1)


def _rows(key, path, ids, start, edges, kind) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [
            pa.array(key.view(np.int64)),
            pa.array(path.view(np.int64)),
            pa.array(ids),
            pa.array(start.astype(np.int32)),
            pa.array(edges.astype(np.int32)),
            pa.array(kind.astype(np.int8)),
        ],
        names=["key", "path", "id", "start", "edges", "kind"],
    )


def _settle_in_batch(key, path, ids, start, edges, branches: bool) -> pa.RecordBatch:
    """Decide what a batch can decide alone, so that a frequent passage sends one row per batch.

    Of equal paths only the earliest takes part in the comparison across
    batches; the others are repeats already.  With ``branches``, different paths
    with one marker are marked as branching, and one row tells other batches so.
    Decided rows are spread by their text instead of their key.
    """
    order = np.lexsort((start, ids, path, key))
    key, path, ids, start, edges = (x[order] for x in (key, path, ids, start, edges))
    again = np.zeros(len(key), bool)
    again[1:] = (key[1:] == key[:-1]) & (path[1:] == path[:-1])
    kind = np.where(again, REPEATED, PATH)
    extra = np.zeros(0, np.int64)
    if branches and len(key):
        heads = np.flatnonzero(~again)
        same = key[heads][1:] == key[heads][:-1]
        shared = np.append(same, False) | np.insert(same, 0, False)
        kind[heads[shared]] = BRANCHING
        extra = heads[shared & ~np.insert(same, 0, False)]
    spread = np.where(kind == PATH, key, mixed(ids.view(np.uint64) ^ start.astype(np.uint64)))
    take = np.concatenate([np.arange(len(key)), extra])
    kinds = np.concatenate([kind, np.full(len(extra), OTHER)])
    keys = np.concatenate([spread, key[extra]])
    return _rows(keys, path[take], ids[take], start[take], edges[take], kinds)


def _settle(rows: DataFrame) -> DataFrame:
    """Compare paths across batches: which are repeats of an earlier one, and which branch.

    Rows come sorted by key, path and source; only the latest path of a key is
    remembered, so the size of a group does not matter.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key = last_path = None
        waiting: tuple[int, int, int] | None = None  # the only path of the latest key so far
        for batch in batches:
            key, path, ids, start, edges, kind = (column_array(batch, c) for c in batch.schema.names)
            done = (kind == REPEATED) | (kind == BRANCHING)
            out = [(ids[done], start[done], edges[done], kind[done])]
            key, path, ids, start, edges, kind = (x[~done] for x in (key, path, ids, start, edges, kind))
            if len(key):
                # a row that only stands for other paths is a path of its own
                other = kind == OTHER
                before_key = np.concatenate([[key[0] if last_key is None else last_key], key[:-1]])
                same_key = key == before_key
                same_key[0] &= last_key is not None
                before_path = np.concatenate([[path[0] if last_path is None else last_path], path[:-1]])
                before_other = np.concatenate([[False], other[:-1]])
                again = same_key & (path == before_path) & ~other & ~before_other
                head = np.flatnonzero(~again)
                joined = same_key[head]
                shared = joined | np.append(joined[1:], False)
                if waiting and len(head) and joined[0]:
                    out.append(tuple(np.array([x]) for x in (*waiting, BRANCHING)))
                if len(head):
                    final = head[-1]
                    waiting = None if shared[-1] or other[final] else (ids[final], start[final], edges[final])
                branching = head[shared & ~other[head]]
                out.append((ids[again], start[again], edges[again], np.full(again.sum(), REPEATED)))
                out.append((ids[branching], start[branching], edges[branching], np.full(len(branching), BRANCHING)))
                last_key, last_path = key[-1], path[-1]
            ids, start, edges, kind = (np.concatenate(x) for x in zip(*out))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(start.astype(np.int32)), pa.array(edges.astype(np.int32)), pa.array(kind.astype(np.int8))],
                names=["id", "start", "edges", "kind"],
            )

    return rows.repartition("key").sortWithinPartitions("key", "path", "id", "start").mapInArrow(run, _SPANS)


def _spans_by_text(spans: DataFrame) -> DataFrame:
    """One row for each text with the list of its spans."""
    return spans.groupBy("id").agg(F.collect_list(F.struct("start", "edges")).alias("spans"))


def _spans_of(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start and edges of all spans in a batch."""
    lists = batch.column("spans")
    lengths = np.asarray(pa.compute.fill_null(pa.compute.list_value_length(lists), 0))
    flat = lists.flatten()
    return np.repeat(np.arange(len(lengths)), lengths), flat.field("start").to_numpy(), flat.field("edges").to_numpy()


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20
) -> DataFrame:
    """``id``, ``n_words``, ``n_removed`` and the remaining ``text`` of every row.

    A word goes if some ``window`` consecutive words around it also start
    earlier: in a text with a smaller id, or earlier in the same text.  All
    decisions are made on the given texts, not on what is left of them.  The
    remaining words are joined by single spaces.  Null and empty texts have no
    words.  Rows without an id are neither changed nor compared; other columns
    are not read.  Ids must be unique: rows that share one are judged as one
    text and lose the union of their repeated passages.
    """
    if window <= MARKER:
        raise ValueError(f"window must exceed {MARKER} words")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes_of = WordHashes()
        for batch in text_slices(batches):
            batch = batch.filter(batch.column("id").is_valid())
            words, starts = words_of(batch.column("text"))
            text, first, edges, marker, path = _paths(hashes_of(words), starts, window)
            yield _settle_in_batch(marker, path, column_array(batch, "id")[text], first - starts[text], edges, True)

    def single_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes_of = WordHashes()
        for batch in text_slices(batches):
            batch = batch.filter(batch.column("spans").is_valid())
            words, starts = words_of(batch.column("text"))
            hashes = hashes_of(words)
            text, first, edges = _spans_of(batch)
            within = np.arange(edges.sum()) - np.repeat(np.cumsum(edges) - edges, edges)
            text, start = np.repeat(text, edges), np.repeat(first, edges) + within
            at = start + starts[text]
            yield _settle_in_batch(
                _Sequences(hashes)(at, at + window), _Sequences(mixed(hashes))(at, at + window),
                column_array(batch, "id")[text], start, np.ones(len(at), np.int32), False,
            )

    def remaining(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            words, starts = words_of(batch.column("text"))
            text, first, edges = _spans_of(batch)
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, starts[text] + first, 1)
            np.add.at(change, starts[text] + first + edges + window - 1, -1)
            kept = np.cumsum(change[:-1]) == 0
            before = np.concatenate([[0], np.cumsum(kept)])[starts]
            left = pa.LargeListArray.from_arrays(pa.array(before), words.filter(pa.array(kept)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(np.diff(starts)),
                    pa.array(np.diff(starts) - np.diff(before)),
                    pa.compute.binary_join(left, pa.scalar(" ", pa.large_string())).cast(pa.string()),
                ],
                names=["id", "n_words", "n_removed", "text"],
            )

    found = stored(_settle(texts.mapInArrow(paths, _ROWS)), "passages")
    branching = _spans_by_text(found.filter(F.col("kind") == BRANCHING))
    edges = _settle(texts.join(branching, "id", "left").mapInArrow(single_edges, _ROWS))
    repeated = found.union(edges).filter(F.col("kind") == REPEATED)
    return texts.join(_spans_by_text(repeated), "id", "left").mapInArrow(
        remaining, "id long, n_words long, n_removed long, text string"
    )
