"""What the operators of this package share: stored intermediate tables and Arrow text helpers."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame

from ferrule.session import run_folder

#: Distinct words whose hash a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 500_000
#: Text that a Python worker turns into arrays at once.
SLICE_BYTES = 4_000_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Cuts the lineage and lets several later steps read the result without
    recomputing it; the files are on shared storage, so losing an executor
    loses nothing.
    """
    path = f"{run_folder(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", limit: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Cut batches where their texts exceed ``limit`` bytes (``SLICE_BYTES``), so that working memory stays bounded.

    A longer text comes alone and whole.  After each batch, memory that Arrow
    holds but no longer uses goes back to the system, as Python workers live on
    from task to task.
    """
    limit = limit or SLICE_BYTES
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0)).astype(np.int64)
        first, held = 0, 0
        for row, size in enumerate(sizes.tolist()):
            if row > first and held + size > limit:
                yield batch.slice(first, row - first)
                first, held = row, 0
            held += size
        if first < batch.num_rows:
            yield batch.slice(first)
        pa.default_memory_pool().release_unused()


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of a column of texts in one flat array, and where each text's words start.

    Words are runs of anything but ASCII white space.  Null texts have none.
    ``starts`` has one entry more than there are texts.
    """
    split = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    words = split.flatten()
    full = np.asarray(pc.greater(pc.binary_length(words), 0))
    before = np.concatenate([[0], np.cumsum(full)])
    offsets = np.asarray(split.offsets) - split.offsets[0].as_py()
    return words.filter(pa.array(full)), before[offsets]


def joined(words: pa.Array) -> bytes:
    """The words with a space between them."""
    words = words.cast(pa.large_binary())
    whole = pa.LargeListArray.from_arrays(pa.array([0, len(words)], pa.int64()), words)
    return pc.binary_join(whole, pa.scalar(b" ", pa.large_binary()))[0].as_py()


def distinct_words(words: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """The distinct words, and the number of each word among them."""
    coded = words.cast(pa.large_binary()).dictionary_encode()
    return joined(coded.dictionary).split(b" ") if len(words) else [], np.asarray(coded.indices)


class WordHashes:
    """64-bit hashes of words; every distinct word of a batch is hashed once."""

    def __init__(self) -> None:
        self.known: dict[bytes, int] = {}

    def __call__(self, words: pa.Array) -> np.ndarray:
        distinct, codes = distinct_words(words)
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        known, hashes = self.known, []
        for word in distinct:
            value = known.get(word)
            if value is None:
                value = known[word] = xxhash.xxh3_64_intdigest(word)
            hashes.append(value)
        return np.array(hashes, np.uint64)[codes]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def packed_ints(values: np.ndarray) -> bytes:
    """Integers from 0 to 2^32 - 1 in little space: bytes of equal weight together, compressed."""
    planes = np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpacked_ints(data: bytes) -> np.ndarray:
    """The integers that ``packed_ints`` was given."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup batches sorted by ``keys`` into tables that end where a group ends.

    Yields each table with the row where each of its groups starts, and the
    number of rows as last entry.  At most one batch and one group are held.
    """
    held: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if held is not None:
            table = pa.concat_tables([held, table])
        if not table.num_rows:
            continue
        starts = _starts(table, keys)
        if len(starts) > 1:
            yield table.slice(0, starts[-1]).combine_chunks(), starts
        held = table.slice(starts[-1])
    if held is not None and held.num_rows:
        yield held.combine_chunks(), np.array([0, held.num_rows])


def _starts(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    new = np.zeros(table.num_rows, bool)
    new[0] = True
    for key in keys:
        column = column_array(table, key)
        new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(new)


def column_array(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """A column without nulls as a numpy array."""
    column = table.column(name)
    return column.to_numpy() if isinstance(column, pa.ChunkedArray) else column.to_numpy(zero_copy_only=False)
