"""Packing tokenised texts into sequences of fixed capacity by minimum bin slack.

Only the number of pieces of each length decides how bins are filled, and there
are at most ``capacity`` lengths.  So the plan is made from that histogram: a
subset-sum search over the lengths left finds the fullest combination, which is
used as often as the pieces allow and then removed.  Spark numbers the pieces of
each length and looks up their places; texts and tokens stay where they are.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from ferrule.llm.support import column_array, distinct_words, stored, text_slices, words_of

#: A pass over the batches of a task.
Pass = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
#: Which piece of its length a row is: the task that made it, and its number there.
NUMBER = (StructField("_task", IntegerType()), StructField("_nth", LongType()))
#: Token after every text.
END = 0
#: Distinct words whose tokens a Python worker remembers before it starts afresh (about 80 MB).
REMEMBERED_WORDS = 400_000
#: Words handed to the tokenizer at once.
TOGETHER = 10_000


def _separated(texts: pa.Array) -> pa.Array:
    """The same texts as far as tokens go, but with fewer distinct words.

    Tokens never reach from a letter to punctuation or a digit and do not tell
    upper from lower case.  Texts that may spell out a special token stay.
    """
    texts = pc.fill_null(texts, "")
    if pc.any(pc.match_substring(texts, "<|")).as_py():
        return texts
    return pc.replace_substring_regex(pc.ascii_lower(texts), r"([a-z])([!-@\[-`{-~])", r"\1 \2")


class _WordTokens:
    """Token ids of words; each distinct word is tokenised once.

    White space always ends a token in vocabularies that drop it, so a text's
    ids are those of its words in order.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[bytes, bytes] = {}

    def __call__(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of ids of each word."""
        distinct, codes = distinct_words(words)
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        new = [w for w in distinct if w not in self.known]
        for k in range(0, len(new), TOGETHER):  # the tokenizer needs far more memory than the ids it returns
            part = new[k : k + TOGETHER]
            done = self.tokenizer.encode([w.decode() for w in part], is_pretokenized=True, add_special_tokens=False)
            ids = np.array(done.ids, "<u4")
            ends = np.cumsum(np.bincount(np.array(done.word_ids, np.int64), minlength=len(part))).tolist()
            for word, first, last in zip(part, [0, *ends], ends):
                self.known[word] = ids[first:last].tobytes()
        each = [self.known[w] for w in distinct]
        sizes = np.array([len(x) // 4 for x in each], np.int64)
        flat, firsts = np.frombuffer(b"".join(each), "<u4"), np.cumsum(sizes) - sizes
        counts = sizes[codes]
        return flat[np.repeat(firsts[codes] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())], counts


@lru_cache(maxsize=1)
def _word_tokens(tokenizer_json: str) -> _WordTokens:
    """One for each vocabulary, so that the tasks of a Python worker share what it knows."""
    return _WordTokens(tokenizer_json)


def _tokenising(docs: DataFrame, tokenizer_file: str | None, capacity: int) -> Pass:
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    vocabulary = docs.sparkSession.sparkContext.broadcast(Path(path).read_text())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_of = _word_tokens(vocabulary.value)
        for batch in text_slices(batches):
            words, starts = words_of(_separated(batch.column("text")))
            ids, counts = tokens_of(words)
            before = np.concatenate([[0], np.cumsum(counts)])[starts]
            lengths = np.diff(before) + 1
            stream = np.full(lengths.sum(), END, "<u4")
            stream[np.arange(len(ids)) + np.repeat(np.arange(len(lengths)), lengths - 1)] = ids
            pieces = -(-lengths // capacity)
            doc = np.repeat(np.arange(len(lengths)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            length = np.minimum(lengths[doc] - piece * capacity, capacity)
            offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int64) * 4
            binary = pa.Array.from_buffers(
                pa.large_binary(), len(doc), [None, pa.py_buffer(offsets), pa.py_buffer(stream)]
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(doc)),
                    pa.array(piece.astype(np.int32)),
                    pa.array(piece * capacity),
                    pa.array(length),
                    binary.cast(pa.binary()),
                ],
                names=["id", "piece", "start", "length", "token_ids"],
            )

    return run


def _piece_fields(docs: DataFrame, id_col: str) -> list[StructField]:
    return [
        StructField("id", docs.schema[id_col].dataType), StructField("piece", IntegerType()),
        StructField("start", LongType()), StructField("length", LongType()), StructField("token_ids", BinaryType()),
    ]


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
) -> DataFrame:
    """``id``, ``piece``, ``start``, ``length`` and ``token_ids`` of every text.

    The ids of a text, followed by one end token, are cut into pieces of
    ``capacity`` only where they exceed it.  ``token_ids`` holds them as
    little-endian unsigned 32-bit integers.  Null and empty texts have just the
    end token.  Repeated rows and rows without an id are treated like others.
    ``tokenizer_file`` must be a vocabulary that drops white space; by default
    it is the word-level vocabulary in the folder ``TOKENIZER_DIR`` names.
    """
    run = _tokenising(docs, tokenizer_file, capacity)
    return _texts(docs, id_col, text_col).mapInArrow(run, StructType(_piece_fields(docs, id_col)))


def fill_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """How to fill bins: (number of bins, [(length, copies), ...]) until nothing is left.

    Each combination holds the longest piece left and whatever fills the rest
    best.  A set of reachable sums is an integer with one bit for each sum.
    """
    left = {length: n for length, n in counts.items() if n > 0}
    bins = []
    while left:
        lengths = sorted(left, reverse=True)
        room = capacity - lengths[0]
        reachable, steps = 1, []
        everything = (1 << room + 1) - 1
        for length in lengths:
            if reachable >> room & 1:
                break
            if length > room:
                continue
            spare = min(left[length] - (length == lengths[0]), room // length)
            take = 1
            while spare > 0:  # 1, 2, 4, ... copies at once give every number of copies
                take = min(take, spare)
                steps.append((length, take, reachable))
                reachable |= reachable << length * take & everything
                spare -= take
                take *= 2
        total = reachable.bit_length() - 1
        chosen = {lengths[0]: 1}
        for length, take, before in reversed(steps):
            if not before >> total & 1:
                chosen[length] = chosen.get(length, 0) + take
                total -= length * take
        times = min(left[length] // n for length, n in chosen.items())
        for length, n in chosen.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
        bins.append((times, sorted(chosen.items(), reverse=True)))
    return bins


def _numbering(length_col: str, capacity: int) -> Pass:
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The how-manieth piece of its length each row is in this task."""
        from pyspark import TaskContext

        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            length = column_array(batch, length_col)
            if len(length) and not 1 <= length.min() <= length.max() <= capacity:
                raise ValueError(f"lengths must lie between 1 and {capacity}")
            order = np.argsort(length, kind="stable")
            counts = np.bincount(length, minlength=capacity + 1)
            nth = np.empty(len(length), np.int64)
            nth[order] = np.arange(len(length)) - (np.cumsum(counts) - counts)[length[order]]
            nth += seen[length]
            seen += counts
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(length), task, np.int32)), pa.array(nth)], names=[*batch.schema.names, *(f.name for f in NUMBER)]
            )

    return number


def pack(pieces: DataFrame, length_col: str = "length", capacity: int = 2048) -> DataFrame:
    """``pieces`` with the ``sequence_id`` each goes to and its ``offset`` there.

    Offsets run from 0 without gaps.  Lengths must lie between 1 and
    ``capacity``.  All columns stay; existing columns named like the two new
    ones are replaced.  An empty table stays empty.
    """
    pieces = pieces.drop("sequence_id", "offset", *(f.name for f in NUMBER))
    numbered = pieces.mapInArrow(_numbering(length_col, capacity), StructType([*pieces.schema.fields, *NUMBER]))
    return _placed(numbered, length_col, capacity)


def pack_texts(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 2048,
    with_ids: bool = True,
) -> DataFrame:
    """What ``pack`` makes of the ``token_pieces`` of ``docs``, in one pass over the texts.

    A single Python worker for each task tokenises and numbers the pieces.
    Without ``with_ids``, ``ids_crc32`` (the checksum of the ids) replaces
    ``token_ids``, which are then not stored.
    """
    tokenise, number = _tokenising(docs, tokenizer_file, capacity), _numbering("length", capacity)
    numbered = _texts(docs, id_col, text_col).mapInArrow(
        lambda batches: number(tokenise(batches)), StructType([*_piece_fields(docs, id_col), *NUMBER])
    )
    if not with_ids:
        numbered = numbered.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return _placed(numbered, "length", capacity)


def _placed(numbered: DataFrame, length_col: str, capacity: int) -> DataFrame:
    """Plan the sequences from the number of pieces of each length, and look up the place of every piece."""
    columns = [c for c in numbered.columns if c not in {f.name for f in NUMBER}]
    numbered = stored(numbered, "pieces")
    by_task = stored(numbered.groupBy(F.col(length_col).alias("_length"), "_task").agg(F.count(F.lit(1)).alias("_n")), "piece-counts")
    histogram = {r[0]: r[1] for r in by_task.groupBy("_length").agg(F.sum("_n")).collect()}

    places, bin_number, used = [], 0, dict.fromkeys(histogram, 0)
    for times, combination in fill_bins(histogram, capacity):
        offset = 0
        for length, copies in combination:
            places.append((length, used[length], used[length] + copies * times, copies, bin_number, offset))
            used[length] += copies * times
            offset += length * copies
        bin_number += times
    # one row for each length in a combination: bounded by the capacity, whatever the number of pieces
    plan = numbered.sparkSession.createDataFrame(
        places, "_at long, _from long, _until long, _copies long, _bin long, _offset long"
    )
    earlier = Window.partitionBy("_length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    first = by_task.select("_length", "_task", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_first"))
    ranked = numbered.withColumn("_length", F.col(length_col)).join(first, ["_length", "_task"])
    rank, within = F.col("_first") + F.col("_nth"), F.col("_first") + F.col("_nth") - F.col("_from")
    return ranked.join(
        F.broadcast(plan), (F.col("_length") == F.col("_at")) & (rank >= F.col("_from")) & (rank < F.col("_until"))
    ).select(
        *[F.col(f"`{c}`") for c in columns],
        (F.col("_bin") + F.floor(within / F.col("_copies"))).cast("long").alias("sequence_id"),
        (F.col("_offset") + within % F.col("_copies") * F.col("_length")).cast("long").alias("offset"),
    )
