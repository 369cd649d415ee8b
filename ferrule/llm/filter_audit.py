"""What each text filter removes, alone and in every order the filters can be applied in.

Words are counted in a sparse document-term matrix.  Every distinct word of all
texts gets a number, its column; texts are rows.  The matrix is kept in shards of
compressed sparse rows, so that no task holds more than a few megabytes of text.
A row's sum is the text's number of words, and its entries are its distinct words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from ferrule.llm.support import column_array, packed_ints, stored, text_slices, unpacked_ints, words_of

#: The filters, each with a bit of its own in ``fails``: few words, repeated words, capitals, symbols, copies.
FILTERS = "ABCDE"
#: Bytes of text in one shard of the matrix.
SHARD_BYTES = 16_000_000
#: Copies of a text are spread over this many tasks when they learn which of them is the first.
SPREAD = 32


def _bytes_in(texts: pa.Array, characters: str) -> np.ndarray:
    """How many bytes of each text are one of the given ASCII characters."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    wanted = np.zeros(256, bool)
    wanted[list(characters.encode())] = True
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    places = np.flatnonzero(wanted[data]) + offsets[0]
    return np.diff(np.searchsorted(places, offsets))


def _counted_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of some texts; entries of each row; the word and the count of each entry."""
    words, starts = words_of(texts)
    coded = words.dictionary_encode()
    row = np.repeat(np.arange(len(texts)), np.diff(starts))
    width = max(len(coded.dictionary), 1)
    cells, counts = np.unique(row * width + np.asarray(coded.indices), return_counts=True)
    row, word = np.divmod(cells, width)
    return coded.dictionary, np.bincount(row, minlength=len(texts)), word, counts


def _sparse_rows(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The same for a whole shard, counted in slices so that the words of only a few texts are held at once."""
    slices = text_slices(iter([pa.record_batch([texts], names=["text"])]))
    known, entries, word, counts = zip(*[_counted_words(part.column("text")) for part in slices])
    words = pa.chunked_array(known).unique()
    places = [np.asarray(pc.index_in(own, words))[at] for own, at in zip(known, word)]
    return words, np.concatenate(entries), np.concatenate(places), np.concatenate(counts)


def _counted_shards(texts: DataFrame, symbols: str) -> DataFrame:
    """One row for each shard: its distinct words, its part of the matrix by their places, and its texts' other figures."""
    kept = [f for f in texts.schema if f.name != "text"]
    row = StructType([*kept, *StructType.fromDDL("characters long, capitals long, symbols long")])
    schema = StructType.fromDDL("shard string, words array<string>, entries binary, word binary, counts binary").add(
        "texts", ArrayType(row)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(text_slices(batches, limit=SHARD_BYTES)):
            text = batch.column("text")
            words, *matrix = _sparse_rows(text)
            rows = [batch.column(f.name) for f in kept] + [
                pc.utf8_length(text).cast(pa.int64()),
                pa.array(_bytes_in(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ")), pa.array(_bytes_in(text, symbols)),
            ]
            rows = pa.StructArray.from_arrays(rows, row.fieldNames())
            yield pa.RecordBatch.from_arrays([
                pa.array([f"{task}-{number}"]),
                pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words.cast(pa.string())),
                *[pa.array([packed_ints(part)], pa.binary()) for part in matrix],
                pa.ListArray.from_arrays(pa.array([0, len(rows)], pa.int32()), rows),
            ], names=schema.fieldNames())

    return texts.mapInArrow(run, schema)


def word_numbers(words: DataFrame) -> DataFrame:
    """``word`` and ``number`` of every distinct word in column ``word``; numbers run from 0 without gaps."""
    # the number of a task and of a row in it, in the upper and lower bits
    rows = stored(words.select("word").distinct().withColumn("_at", F.monotonically_increasing_id()), "dictionary")
    task = F.shiftright("_at", 33)
    sizes = rows.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("_n"))  # one row for each task
    before = F.sum("_n").over(Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n")
    firsts = sizes.select("_task", before.alias("_before"))
    return rows.withColumn("_task", task).join(firsts, "_task").select(
        "word", (F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1)).alias("number")
    )


def document_term_matrix(texts: DataFrame, symbols: str = "") -> DataFrame:
    """Shards of the matrix of all texts: ``row_ends``, ``columns`` and ``counts``, and the ``texts`` that are its rows.

    A shard's row r has the entries from ``row_ends[r - 1]`` (0 for the first) up to
    ``row_ends[r]``; ``columns`` are numbers of words, the same in all shards.  ``texts``
    has every column but ``text``, and how many characters, capitals (A to Z) and
    ``symbols`` the text has.
    """
    shards = stored(_counted_shards(texts, symbols), "term-counts")
    # a word comes at most once from each shard, so that no word has more than a small share of these rows
    seen = shards.select("shard", F.posexplode("words").alias("place", "word"))
    asked = seen.select(F.col("shard").alias("asking"), "place", "word")
    numbered = asked.join(word_numbers(seen), "word").select("asking", "place", "number")
    schema = StructType.fromDDL("row_ends array<long>, columns array<long>, counts array<long>").add(shards.schema["texts"])

    def encode(shard: pa.Table, numbers: pa.Table) -> pa.Table:
        column = np.zeros(numbers.num_rows, np.int64)
        column[column_array(numbers, "place")] = column_array(numbers, "number")
        entries, word, counts = (unpacked_ints(shard.column(c)[0].as_py()) for c in ("entries", "word", "counts"))
        return pa.table({
            "row_ends": pa.array([np.cumsum(entries)]), "columns": pa.array([column[word]]), "counts": pa.array([counts]),
            "texts": shard.column("texts"),
        })

    rest = shards.drop("words")
    return rest.groupBy("shard").cogroup(numbered.groupBy("asking")).applyInArrow(encode, schema)


def word_totals(matrix: DataFrame) -> DataFrame:
    """The texts of the matrix with ``words``, the sum of a text's row, and ``distinct_words``, its entries."""
    row = matrix.schema["texts"].dataType.elementType
    schema = StructType([*row, *StructType.fromDDL("words long, distinct_words long")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in range(batch.num_rows):
                ends, counts = (np.asarray(batch.column(c)[shard].values) for c in ("row_ends", "counts"))
                ends = np.concatenate([[0], ends])
                sums = np.concatenate([[0], np.cumsum(counts)])[ends]
                texts = batch.column("texts")[shard].values
                yield pa.RecordBatch.from_arrays(
                    [*texts.flatten(), pa.array(np.diff(sums)), pa.array(np.diff(ends))], names=schema.fieldNames()
                )

    return matrix.mapInArrow(run, schema)


def failed_filters(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_col: str = "lang",
    least_words: int = 100,
    least_distinct: int = 80,
    most_capitals: int = 10,
    symbols: str = "#$%&*|",
) -> DataFrame:
    """``id``, ``part`` and ``fails`` of every text: a bit for each of ``FILTERS``, the first the lowest.

    A text fails A with fewer than ``least_words`` words, B if fewer than
    ``least_distinct`` percent of them are distinct, C if more than ``most_capitals``
    percent of its characters are capitals, D if it holds any of ``symbols``, and E
    if a text with a smaller id is identical.  Words are runs of anything but ASCII
    white space.

    Null texts are empty; an empty text fails A only, and E if another is empty too.
    A null part is an empty string.  Rows without an id are judged like others, but
    are neither copies nor have any.  Repeated rows each count.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("content"), text.alias("text"),
    )
    percent = F.lit(100)
    own = (
        F.col("words") < least_words,
        percent * F.col("distinct_words") < F.col("words") * least_distinct,
        percent * F.col("capitals") > F.col("characters") * most_capitals,
        F.col("symbols") > 0,
    )
    bits = sum((F.when(failed, 1 << bit).otherwise(0) for bit, failed in enumerate(own)), F.lit(0))
    judged = stored(
        word_totals(document_term_matrix(texts, symbols)).select("id", "part", "content", bits.alias("_own")), "filters"
    )
    copied = judged.groupBy("content").agg(F.min("id").alias("_first"), F.max("id").alias("_last"))
    copied = copied.filter(F.col("_first") < F.col("_last")).select(
        "content", "_first", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("_share")
    )
    share = F.pmod(F.xxhash64("id"), F.lit(SPREAD)).cast("int")
    later = F.when(F.col("id") > F.col("_first"), 1 << len(own)).otherwise(0)
    return judged.withColumn("_share", share).join(copied, ["content", "_share"], "left").select(
        "id", "part", (F.col("_own") + later).alias("fails")
    )


def _orders() -> list[tuple[str, int, int, int]]:
    """Every order of the filters and each of its steps, with the bits of the filters before it and its own."""
    found = []
    for order in permutations(FILTERS):
        before = 0
        for step, name in enumerate(order, 1):
            own = 1 << FILTERS.index(name)
            found.append(("".join(order), step, before, own))
            before |= own
    return found


def compare_orders(judged: DataFrame, labels: DataFrame) -> DataFrame:
    """What every step of every order of the filters does to each part of the texts.

    ``judged`` is the result of ``failed_filters``; ``labels`` has ``id``, ``good`` and
    ``toxic`` (booleans; of several rows with an id, one that is true decides).  Per
    ``part``, ``filter_order`` and ``step``: texts ``kept`` after the step, ``removed`` by it,
    ``redundant`` (they fail its filter, but an earlier one had removed them),
    ``unique_fails`` (they fail no other filter), ``good_lost`` and ``toxic_lost`` among
    the removed, and ``shapley``: what the step's filter removes, summed over all orders.

    Texts are counted by what they fail before the orders are compared, so that the
    orders cost the same however many texts there are.
    """
    labelled = labels.groupBy("id").agg(F.max("good").alias("good"), F.max("toxic").alias("toxic"))
    counts = judged.join(labelled, "id", "left").groupBy("part", "fails").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    orders = _orders()
    cases = F.array(*[F.struct(F.lit(b).alias("before"), F.lit(o).alias("own")) for b, o in sorted({x[2:] for x in orders})])
    fails, before, own = F.col("fails"), F.col("before"), F.col("own")
    failed, earlier = fails.bitwiseAND(own) > 0, fails.bitwiseAND(before) > 0

    def number(which: Column, of: str = "n") -> Column:
        return F.sum(F.when(which, F.col(of)).otherwise(0)).cast("long")

    outcomes = counts.select("*", F.inline(cases)).groupBy("part", "before", "own").agg(
        number(~failed & ~earlier).alias("kept"), number(failed & ~earlier).alias("removed"),
        number(failed & earlier).alias("redundant"), number(fails == own).alias("unique_fails"),
        number(failed & ~earlier, "good").alias("good_lost"), number(failed & ~earlier, "toxic").alias("toxic_lost"),
    )
    steps = judged.sparkSession.createDataFrame(orders, "filter_order string, step int, before int, own int")
    everywhere = F.sum("removed").over(Window.partitionBy("part", "own"))
    return outcomes.join(F.broadcast(steps), ["before", "own"]).withColumn("shapley", everywhere).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"
    )
