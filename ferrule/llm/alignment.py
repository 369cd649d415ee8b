"""Aligning the tokens that two tokenizers make of the same texts.

Both tokenise every text whole.  Where a token of each ends at the same byte and
the next ones begin with a space, the text is cut; such a window holds a word or
two.  How a window's tokens align depends on its token ids alone, so every
distinct pair of id tuples is aligned once for each shard of texts.

Groups are the smallest runs of tokens that cover the same bytes.  Links are the
pairs of tokens whose bytes overlap.  The documents that hold a link are counted
over all texts: shards send the pairs they have seen, each once, and get their
counts back.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from ferrule.llm.support import column_array, packed_ints, stored, text_slices, unpacked_ints

#: How the byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
#: White space so long that the tokenizer's pattern would run out of memory on it.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")
#: Bytes of text in one shard.
SHARD_BYTES = 2_000_000
#: Stands between the two id tuples of a window.
BETWEEN = 0xFFFFFFFF


def _byte_symbols() -> dict[str, int]:
    """The character that stands for each byte: itself if printable in Latin-1, else the next one from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + n): b for n, b in enumerate(hidden)}


class ByteLevelTokens:
    """Byte-level byte-pair encoding from a tokenizer's JSON, whose ids follow the order of its merges."""

    def __init__(self, tokenizer_json: str) -> None:
        import tiktoken

        content = json.loads(tokenizer_json)
        special, symbols = {t["id"] for t in content["added_tokens"]}, _byte_symbols()
        ranks = {
            bytes(symbols[c] for c in token): number
            for token, number in content["model"]["vocab"].items() if number not in special
        }
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            self.bytes[number] = token

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text with a space before it."""
        return [self._ids(f" {text}") if text else _NONE for text in texts]

    def _ids(self, text: str) -> np.ndarray:
        parts, start = [], 0
        for run in LONG_SPACE.finditer(text):
            end = run.end() - (run.end() < len(text))  # the last space belongs to what follows
            parts += [text[start : run.start()], text[run.start() : end]]
            start = end
        return np.concatenate([self.encoding.encode_to_numpy(p, disallowed_special=()) for p in [*parts, text[start:]]])


class PieceTokens:
    """A SentencePiece model that adds a space before the text."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        self.bytes = [
            bytes([int(piece[3:5], 16)]) if self.processor.is_byte(number) else piece.replace("▁", " ").encode()
            for number in range(self.processor.get_piece_size())
            for piece in [self.processor.id_to_piece(number)]
        ]

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(self.processor.encode(text, num_threads=1), np.uint32) if text else _NONE for text in texts]


_NONE = np.zeros(0, np.uint32)


class _Side:
    """One tokenizer with its tokens' bytes, lengths and decimal ids."""

    def __init__(self, tokenizer: ByteLevelTokens | PieceTokens, end_of_group: str) -> None:
        self.ids_of = tokenizer
        self.bytes = pa.array(tokenizer.bytes, pa.large_binary())
        self.length = np.array([len(b) for b in tokenizer.bytes], np.int64)
        self.spaced = np.array([b[:1] == b" " for b in tokenizer.bytes])
        numbers = range(len(tokenizer.bytes))
        self.decimal = pa.array([f"{n}," for n in numbers] + [f"{n}{end_of_group}" for n in numbers], pa.large_string())

    def tokens(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids, the number of ids of each text, and whether their bytes are a space and the text."""
        each = self.ids_of(texts)
        counts = np.array([len(x) for x in each], np.int64)
        ids = np.concatenate([*each, _NONE])
        taken = self.bytes.take(pa.array(ids))
        data = memoryview(taken.buffers()[2] or b"").cast("B")
        ends = _offsets(self.length[ids])[_offsets(counts)].tolist()
        same = [bool(text) and data[s:e] == b" " + text.encode() for text, s, e in zip(texts, ends, ends[1:])]
        return ids, counts, np.array(same, bool)


@lru_cache(maxsize=1)
def _sides(byte_level: str, pieces: bytes) -> tuple[_Side, _Side]:
    """Both tokenizers, made once for each Python worker."""
    return _Side(ByteLevelTokens(byte_level), "|"), _Side(PieceTokens(pieces), ";")


def _offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)])


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, one range after the other."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())


def _shared(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens of either side end where one of the other side does."""
    marks = np.zeros(int(ends_a[-1]) + 1 if len(ends_a) else 1, np.uint8)
    marks[ends_a] = 1
    marks[ends_b] |= 2
    return marks[ends_a] == 3, marks[ends_b] == 3


def _interleaved(part_a: np.ndarray, part_b: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where tokens go if each part's tokens of A come first, then ``gap`` others, then those of B; and the parts' sizes.

    ``part_a`` and ``part_b`` give every token's part, in order.
    """
    parts = int(part_a[-1]) + 1 if len(part_a) else 0
    of_a, of_b = np.bincount(part_a, minlength=parts), np.bincount(part_b, minlength=parts)
    at_a = np.arange(len(part_a)) + (np.cumsum(of_b) - of_b + gap * np.arange(parts))[part_a]
    at_b = np.arange(len(part_b)) + (np.cumsum(of_a) + gap * np.arange(1, parts + 1))[part_b]
    return at_a, at_b, of_a + of_b + gap


def _part(last: np.ndarray) -> np.ndarray:
    """The number of each token's part, given which tokens are the last of one."""
    return np.cumsum(last) - last


class WindowAlignments:
    """Groups and links of windows, each given once by its two id tuples."""

    def __init__(self, windows: pa.Array, a: _Side, b: _Side) -> None:
        offsets = np.frombuffer(windows.buffers()[1], np.int64)[: len(windows) + 1] // 4
        stream = np.frombuffer(windows.buffers()[2] or b"", "<u4")[offsets[0] : offsets[-1]]
        window = np.repeat(np.arange(len(windows)), np.diff(offsets))
        between = stream == BETWEEN
        behind = _part(between) > window  # a window's own separator has passed
        in_a, in_b = ~behind & ~between, behind & ~between
        ids_a, ids_b = stream[in_a], stream[in_b]
        ends_a, ends_b = np.cumsum(a.length[ids_a]), np.cumsum(b.length[ids_b])
        last_a, last_b = _shared(ends_a, ends_b)

        at_a, at_b, sizes = _interleaved(_part(last_a), _part(last_b), 0)
        order = np.empty(len(ids_a) + len(ids_b), np.int64)
        order[at_a] = ids_a + last_a * len(a.length)
        order[at_b] = ids_b + last_b * len(b.length) + len(a.decimal)
        written = pa.concat_arrays([a.decimal, b.decimal]).take(pa.array(order))
        self.groups = np.bincount(window[in_a][last_a], minlength=len(windows))
        ends = _offsets(sizes)[_offsets(self.groups)]
        text_ends = np.frombuffer(written.buffers()[1], np.int64)[ends] if len(windows) else np.zeros(1, np.int64)
        #: Each window's groups as text, every group with a semicolon behind it.
        self.text = pa.Array.from_buffers(
            pa.large_binary(), len(windows), [None, pa.py_buffer(text_ends), written.buffers()[2]]
        )
        overlaps = np.union1d(ends_a, ends_b)
        of_a, of_b = np.searchsorted(ends_a, overlaps), np.searchsorted(ends_b, overlaps)
        self.links = np.bincount(window[in_a][of_a], minlength=len(windows))
        pairs = ids_a[of_a].astype(np.int64) << 32 | ids_b[of_b]
        #: The distinct linked pairs, and the number of each link among them, window by window.
        self.pairs, self.pair = np.unique(pairs, return_inverse=True)


def _documents_with(pairs: int, text: np.ndarray, window: np.ndarray, found: WindowAlignments) -> np.ndarray:
    """How many texts hold each pair."""
    seen = np.unique(text * len(found.links) + window)
    text, window = np.divmod(seen, max(len(found.links), 1))
    links = found.links[window]
    held = np.repeat(text, links) * pairs + found.pair[_ranges(_offsets(found.links)[window], links)]
    held.sort()
    new = np.ones(len(held), bool)
    new[1:] = held[1:] != held[:-1]
    return np.bincount(held[new] % max(pairs, 1), minlength=pairs)


def _align_shard(texts: list[str], a: _Side, b: _Side, with_groups: bool) -> dict[str, object]:
    """What a shard keeps: figures of every text, its windows, and the pairs it has seen."""
    ids_a, n_a, same_a = a.tokens(texts)
    ids_b, n_b, same_b = b.tokens(texts)
    same = same_a & same_b
    ids_a, ids_b = ids_a[np.repeat(same, n_a)], ids_b[np.repeat(same, n_b)]
    n_a, n_b = n_a * same, n_b * same
    ends_a, ends_b = np.cumsum(a.length[ids_a]), np.cumsum(b.length[ids_b])
    # every text begins with a space, so that a text's end is an anchor too
    anchor_a = _shared(ends_a, ends_b)[0] & np.append(a.spaced[ids_a[1:]], [True] * bool(len(ids_a)))
    anchor_b = np.isin(ends_b, ends_a[anchor_a], kind="table") if len(ids_a) else np.zeros(0, bool)
    window_a = _part(anchor_a)
    at_a, at_b, sizes = _interleaved(window_a, _part(anchor_b), 1)
    stream = np.full(sizes.sum(), BETWEEN, "<u4")
    stream[at_a], stream[at_b] = ids_a, ids_b
    windows = pa.Array.from_buffers(
        pa.large_binary(), len(sizes), [None, pa.py_buffer(_offsets(sizes) * 4), pa.py_buffer(stream)]
    ).dictionary_encode()
    found = WindowAlignments(windows.dictionary, a, b)
    window = np.asarray(windows.indices).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), n_a)[anchor_a]
    first = _offsets(np.bincount(text, minlength=len(texts)))

    written = found.text.take(windows.indices)
    ends = np.frombuffer(written.buffers()[1], np.int64)[first].tolist() if len(window) else [0] * len(first)
    data = memoryview(written.buffers()[2] or b"")
    groups = [data[s : e - 1] if e > s else None for s, e in zip(ends, ends[1:])]
    return {
        "n_a": n_a, "n_b": n_b,
        "n_groups": np.diff(_offsets(found.groups[window])[first]),
        "n_links": np.diff(_offsets(found.links[window])[first]),
        "groups_sha256": ["" if g is None else hashlib.sha256(g).hexdigest() for g in groups],
        "groups": [str(g or b"", "ascii") for g in groups] if with_groups else [None] * len(texts),
        "windows": np.diff(first),
        "window": packed_ints(window), "links": packed_ints(found.links), "pair": packed_ints(found.pair),
        "pairs": found.pairs, "documents": _documents_with(len(found.pairs), text, window, found),
    }


def _rows_in_one(columns: dict[str, pa.Array]) -> pa.Array:
    """A single cell that holds all rows as a list of structs."""
    rows = pa.StructArray.from_arrays(list(columns.values()), list(columns))
    return pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows)


_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_PACKED = ("window", "links", "pair")


def _aligned_shards(docs: DataFrame, vocabularies: tuple[str, bytes], with_groups: bool) -> DataFrame:
    """One row for each shard of texts: figures of its texts, its windows, and the pairs of tokens it has seen."""
    text = StructType([docs.schema["id"], *StructType.fromDDL(
        ", ".join(f"{c} long" for c in _COUNTS) + ", groups_sha256 string, groups string, windows long"
    )])
    schema = StructType.fromDDL(
        "shard string, pairs array<struct<a: long, b: long, documents: long>>, "
        + ", ".join(f"{c} binary" for c in _PACKED)
    ).add("texts", ArrayType(text))
    shared = docs.sparkSession.sparkContext.broadcast(vocabularies)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _sides(*shared.value)
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(text_slices(batches, limit=SHARD_BYTES)):
            got = _align_shard(pc.fill_null(batch.column("text"), "").to_pylist(), a, b, with_groups)
            pairs = {"a": got["pairs"] >> 32, "b": got["pairs"] & 0xFFFFFFFF, "documents": got["documents"]}
            texts = {"id": batch.column("id")} | {c: pa.array(got[c]) for c in _COUNTS} | {
                "groups_sha256": pa.array(got["groups_sha256"], pa.string()),
                "groups": pa.array(got["groups"], pa.string()), "windows": pa.array(got["windows"]),
            }
            row = {
                "shard": pa.array([f"{task}-{number}"]),
                "pairs": _rows_in_one({k: pa.array(v) for k, v in pairs.items()}),
                **{c: pa.array([got[c]], pa.binary()) for c in _PACKED}, "texts": _rows_in_one(texts),
            }
            yield pa.RecordBatch.from_arrays(list(row.values()), names=list(row))

    return docs.mapInArrow(run, schema)


def _scored(shard: pa.Table, counts: pa.Table) -> pa.Table:
    """The texts of a shard with the counts of their links, given those of the shard's pairs."""
    documents, best = np.zeros((2, counts.num_rows), np.int64)
    place = column_array(counts, "place")
    documents[place], best[place] = column_array(counts, "documents"), column_array(counts, "best")
    window, links, pair = (unpacked_ints(shard.column(c)[0].as_py()) for c in _PACKED)
    texts = shard.column("texts").combine_chunks().flatten()
    columns = dict(zip([f.name for f in texts.type], texts.flatten()))
    first = _offsets(np.asarray(columns.pop("windows")))
    for name, of_pair in (("n_best", best), ("count_sum", documents)):
        of_window = np.diff(_offsets(of_pair[pair])[_offsets(links)])
        columns[name] = pa.array(np.diff(_offsets(of_window[window])[first]))
    return pa.table(columns)


def align_tokens(
    docs: DataFrame,
    byte_level_file: str | None = None,
    piece_file: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_groups: bool = True,
) -> DataFrame:
    """How the tokens of a byte-level (A) and a SentencePiece (B) vocabulary align in every text.

    ``id``; ``n_a`` and ``n_b`` tokens, ``n_groups`` and ``n_links``; ``groups``, such
    as ``a1,a2|b1;a3|b2,b3`` with the ids in order, and their SHA-256 in hex; and,
    with a link's count being the number of texts that hold its pair of ids,
    ``count_sum`` over the links and ``n_best``, the links whose count no other
    pair with the same A id exceeds.

    Null and empty texts, and texts that one of the tokenizers does not keep byte
    for byte, have no tokens: zeros, empty groups and an empty hash.  Each
    repeated row is a text of its own, also in the counts.  Rows without an id are
    treated like others.  ``with_groups=False`` leaves ``groups`` null, as they take
    more space than the texts.  The files are by default those in the folder
    ``TOKENIZER_DIR`` names.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    vocabularies = (
        Path(byte_level_file or os.path.join(folder, "byte_bpe_50k.json")).read_text(),
        Path(piece_file or os.path.join(folder, "piece_bpe_32k.model")).read_bytes(),
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    shards = stored(_aligned_shards(texts, vocabularies, with_groups), "token-alignment")
    # a pair comes at most once from each shard, so that no pair has more than a small share of these rows
    seen = shards.select("shard", F.posexplode("pairs").alias("place", "pair")).select("shard", "place", "pair.*")
    counts = seen.groupBy("a", "b").agg(F.sum("documents").alias("documents"))
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    counts = counts.join(most, "a").select("a", "b", "documents", (F.col("documents") == F.col("most")).cast("int").alias("best"))
    asked = seen.select(F.col("shard").alias("asking"), "place", "a", "b")
    answers = asked.join(counts, ["a", "b"]).select("asking", "place", "documents", "best")
    row = [f for f in shards.schema["texts"].dataType.elementType if f.name != "windows"]
    result = StructType([*row, *StructType.fromDDL("n_best long, count_sum long")])
    columns = ["shard", *_PACKED, "texts"]
    return shards.select(columns).groupBy("shard").cogroup(answers.groupBy("asking")).applyInArrow(_scored, result)
