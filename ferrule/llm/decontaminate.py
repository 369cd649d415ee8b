"""Finding benchmark items in texts, also with some words changed, added or left out.

Word windows as long as an item are embedded by random walks (Chakraborty,
Goldenberg and Koucky): a walk copies the current word and then steps on or
stays, as a random function of word and time says, so that few edits leave most
places of the walk equal.  Repeated samples of a few places make hash keys;
windows that share a key with the item are compared by their exact edit
distance.  Windows are taken where a text has some words in a row with the item,
which every window within the distance has.

With many edits walks drift apart.  Windows of items that allow so many are
compared wherever enough of the item's words are near, which misses none.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrule.llm.support import REMEMBERED_WORDS, distinct_words, mixed, text_slices, words_of

#: Items that one pass over the texts looks for; their words are sent to every executor.
ITEMS_AT_ONCE = 20_000
#: Walks of each window, and places sampled from each walk.
WALKS, PLACES = 16, 2
#: Places are sampled from this many steps for each word; later a walk may have left its window.
STEPS = 1.7
#: Walks decide for items with at most so many edits, and so many for each word: 97 % of such windows share a key or more.
WALKED_EDITS, WALKED_SHARE = 11, 0.2
#: Windows that are embedded at once.
_AT_ONCE = 20_000
#: Windows that are compared at once, and the words they may have together.
_COMPARED_AT_ONCE, _COMPARED_WORDS = 256, 100_000
_NO_LETTERS = re.compile(r"[\W_]+")


def plain_word(word: str) -> str:
    """The word in lower case without punctuation."""
    word = word.lower()
    return word if word.isalnum() else _NO_LETTERS.sub("", word)


@dataclass
class ItemIndex:
    """Benchmark items as word numbers, with what is needed to find them."""

    ids: np.ndarray
    sizes: np.ndarray
    words: np.ndarray  # one row for each item, filled up with 0
    edits: np.ndarray  # most edits allowed
    vocabulary: dict[str, int]
    grams: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]  # by length: keys in order, item, place in the item
    walked: np.ndarray  # whether walks decide which windows are compared
    keys: np.ndarray  # one row for each item: a key for each walk, if walks decide

    @classmethod
    def build(cls, items: list[tuple[int, str | None]], similarity: float, least_words: int = 1) -> ItemIndex:
        vocabulary: dict[str, int] = {}
        known = []
        for id_, text in items:
            plain = [w for w in map(plain_word, (text or "").split()) if w]
            if id_ is not None and len(plain) >= max(least_words, 1):
                known.append((id_, [vocabulary.setdefault(w, len(vocabulary) + 1) for w in plain]))
        sizes = np.array([len(w) for _, w in known], np.int64)
        words = np.zeros((len(known), max([1, *sizes])), np.int64)
        for row, (_, w) in enumerate(known):
            words[row, : len(w)] = w
        edits = np.floor(sizes * (1 - similarity) + 1e-9).astype(np.int64)
        # so many edits leave at least one run of this many words
        runs = np.minimum(np.maximum((sizes - edits) // (edits + 1), 1), 4)
        grams = {}
        for run in np.unique(runs).tolist():
            found = [(_gram_keys(words[i, : sizes[i]], run), i) for i in np.flatnonzero(runs == run)]
            keys = np.concatenate([k for k, _ in found])
            item = np.concatenate([np.full(len(k), i) for k, i in found])
            place = np.concatenate([np.arange(len(k)) for k, _ in found])
            order = np.argsort(keys, kind="stable")
            grams[run] = keys[order], item[order], place[order]
        walked = (edits <= WALKED_EDITS) & (edits <= WALKED_SHARE * sizes + 1e-9)
        keys = np.zeros((len(known), WALKS), np.uint64)
        short = words[walked, : sizes[walked].max(initial=1)]
        keys[walked] = np.stack([walk_keys(short, sizes[walked], walk) for walk in range(WALKS)], axis=1)
        return cls(np.array([i for i, _ in known], np.int64), sizes, words, edits, vocabulary, grams, walked, keys)


def _gram_keys(words: np.ndarray, run: int) -> np.ndarray:
    """A hash of every ``run`` words in a row."""
    n = max(len(words) - run + 1, 0)
    key = np.zeros(n, np.uint64)
    for k in range(run):
        key = mixed(key + words[k : k + n].astype(np.uint64))
    return key


def walk_keys(windows: np.ndarray, sizes: np.ndarray, walk: int) -> np.ndarray:
    """The hash key of each window from ``PLACES`` places of one random walk."""
    rng = np.random.default_rng(walk)
    sampled = np.sort((rng.random(PLACES)[None, :] * STEPS * sizes[:, None]).astype(np.int64), axis=1)
    at, rows = np.zeros(len(windows), np.int64), np.arange(len(windows))
    padded = np.pad(windows, ((0, 0), (0, 1)))
    key = np.zeros(len(windows), np.uint64)
    for time in range(int(sampled.max(initial=-1)) + 1):
        word = np.where(at < sizes, padded[rows, np.minimum(at, sizes)], 0).astype(np.uint64)
        for place in range(PLACES):
            key = np.where(sampled[:, place] == time, mixed(key + word + np.uint64(1)), key)
        step = mixed(word * np.uint64(0x9E3779B97F4A7C15) + np.uint64(walk * 1_000_003 + time))
        at += (step >> np.uint64(40) & np.uint64(1)).astype(np.int64)
    return key


def closest_span(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Fewest word edits between ``item`` and any stretch of ``text``, and where that begins and ends."""
    cost, first, end = closest_spans(item[None], np.array([len(item)]), text[None])
    return int(cost[0]), int(first[0]), int(end[0])


def closest_spans(items: np.ndarray, sizes: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same for each pair of rows: items of ``sizes`` words, and texts filled up with words that no item has."""
    width = np.arange(texts.shape[1] + 1)
    cost = np.zeros((len(texts), len(width)), np.int64)
    origin = np.repeat(width[None], len(texts), axis=0)
    fewest, first, end = np.zeros((3, len(texts)), np.int64)
    for place in range(int(sizes.max(initial=0))):
        replaced, dropped = cost[:, :-1] + (texts != items[:, place, None]), cost[:, 1:] + 1
        best = np.concatenate([cost[:, :1] + 1, np.minimum(replaced, dropped)], axis=1)
        begin = np.concatenate([origin[:, :1], np.where(replaced <= dropped, origin[:, :-1], origin[:, 1:])], axis=1)
        # words added in the text: carry the best cost to the right, one edit a word
        reach = np.minimum.accumulate(best - width, axis=1)
        source = np.maximum.accumulate(np.where(best - width == reach, width, 0), axis=1)
        cost, origin = reach + width, np.take_along_axis(begin, source, axis=1)
        done = np.flatnonzero(sizes == place + 1)
        end[done] = cost[done].argmin(axis=1)
        fewest[done], first[done] = cost[done, end[done]], origin[done, end[done]]
    return fewest, first, end


def _enough_words(words: np.ndarray, starts: np.ndarray, index: ItemIndex, windows: np.ndarray) -> np.ndarray:
    """Whether the words around each window (text, item, begin) hold as many of the item's as its edits leave."""
    enough = np.zeros(len(windows), bool)
    wanted = np.zeros(len(index.vocabulary) + 1, bool)
    text, item, begin = windows.T
    new = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(item, prepend=-1) != 0)).tolist()
    for first, last in zip(new, [*new[1:], len(windows)]):
        start, end = starts[text[first]], starts[text[first] + 1]
        size, edits = index.sizes[item[first]], index.edits[item[first]]
        own = index.words[item[first], :size]
        wanted[own] = True
        before = np.concatenate([[0], np.cumsum(wanted[words[start:end]])])
        wanted[own] = False
        low = np.maximum(begin[first:last] - edits, start) - start
        high = np.minimum(begin[first:last] + size + edits, end) - start
        enough[first:last] = before[high] - before[low] >= size - edits
    return enough


def _leaks(words: np.ndarray, starts: np.ndarray, index: ItemIndex) -> list[tuple[int, int, int, int, int]]:
    """(text number, item row, first word, end, edits) of the items found in texts given as word numbers."""
    text_of = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    item, begin, text = [], [], []
    for run, (keys, items, places) in index.grams.items():
        known = np.concatenate([[0], np.cumsum(words > 0)])
        at = np.flatnonzero(known[run:] - known[:-run] == run) if len(words) >= run else np.zeros(0, np.int64)
        at = at[text_of[at] == text_of[at + run - 1]]
        key = np.zeros(len(at), np.uint64)
        for k in range(run):
            key = mixed(key + words[at + k].astype(np.uint64))
        first, last = np.searchsorted(keys, key), np.searchsorted(keys, key, side="right")
        times = last - first
        hit = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
        at = np.repeat(at, times)
        item.append(items[hit])
        begin.append(at - places[hit])
        text.append(text_of[at])
    if not item:
        return []
    found = np.unique(np.stack([np.concatenate(x) for x in (text, item, begin)], axis=1), axis=0)
    walked = index.walked[found[:, 1]]
    passed = np.zeros(len(found), bool)
    passed[~walked] = _enough_words(words, starts, index, found[~walked])
    rows = np.flatnonzero(walked)
    column = np.arange(index.sizes[index.walked].max(initial=1))
    padded = np.concatenate([words, np.zeros(len(column) + 1, np.int64)])
    for k in range(0, len(rows), _AT_ONCE):
        text, item, begin = found[rows[k : k + _AT_ONCE]].T
        sizes = index.sizes[item]
        at = begin[:, None] + column
        inside = (column < sizes[:, None]) & (at >= starts[text][:, None]) & (at < starts[text + 1][:, None])
        windows = np.where(inside, padded[np.where(inside, at, 0)], 0)
        open_, same = np.arange(len(text)), np.zeros(len(text), bool)
        for walk in range(WALKS):
            if not len(open_):
                break
            equal = walk_keys(windows[open_], sizes[open_], walk) == index.keys[item[open_], walk]
            same[open_[equal]] = True
            open_ = open_[~equal]
        passed[rows[k : k + _AT_ONCE]] = same
    return _compared(words, starts, index, found[passed])


def _compared(words: np.ndarray, starts: np.ndarray, index: ItemIndex, windows: np.ndarray) -> list[tuple[int, int, int, int, int]]:
    """The items that are within their edits around the windows (text, item, begin, in order); spans do not overlap."""
    out: list[tuple[int, int, int, int, int]] = []

    def covered(text: int, item: int, begin: int) -> bool:
        return bool(out) and out[-1][:2] == (text, item) and begin < out[-1][3]

    longest = int((index.sizes + 2 * index.edits).max(initial=1))
    together = max(1, min(_COMPARED_AT_ONCE, _COMPARED_WORDS // longest))
    k = 0
    while k < len(windows):
        if covered(*windows[k].tolist()):
            k += 1
            continue
        text, item, begin = part = windows[k : k + together].T
        k += together
        sizes, edits = index.sizes[item], index.edits[item]
        low, high = np.maximum(begin - edits, starts[text]), np.minimum(begin + sizes + edits, starts[text + 1])
        at = low[:, None] + np.arange((high - low).max())
        near = np.where(at < high[:, None], words[np.minimum(at, len(words) - 1)], -1)
        cost, first, end = closest_spans(index.words[item], sizes, near)
        rows = np.stack([*part, low + first, low + end, cost, edits], axis=1)
        for text, item, begin, first, end, cost, edits in rows[cost <= edits].tolist():
            if not covered(text, item, begin) and not covered(text, item, first):
                out.append((text, item, first, end, cost))
    return out


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    similarity: float = 0.8,
    least_words: int = 1,
) -> DataFrame:
    """``id``, ``item``, ``first_word``, ``end_word`` and ``edits`` of every benchmark item found in a text.

    An item is found where some stretch of the text turns into it with at most
    ``1 - similarity`` word edits for each of its words.  Case, punctuation and
    white space do not count; word places refer to the words of the text between
    white space.  Items without words or id are never found, nor are those under
    ``least_words``: raise it if items of a word or two are too common to tell
    anything.  Texts without words hold nothing; repeated rows are searched alike.
    Large item sets are looked for in several passes.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    wanted = items.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).cast("string").alias("text"))
    passes = max(1, -(-wanted.count() // ITEMS_AT_ONCE))
    found = None
    for k in range(passes):
        part = wanted.filter(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k)
        index = ItemIndex.build([tuple(r) for r in part.orderBy("item", "text").collect()], similarity, least_words)
        here = _search(texts, index)
        found = here if found is None else found.union(here)
    return found


def _search(texts: DataFrame, index: ItemIndex) -> DataFrame:
    sent = texts.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, known = sent.value, {}
        for batch in text_slices(batches):
            words, starts = words_of(batch.column("text"))
            distinct, codes = distinct_words(words)
            if len(known) > REMEMBERED_WORDS:
                known = {}
            numbers = []
            for word in distinct:
                number = known.get(word)
                if number is None:
                    plain = plain_word(word.decode())
                    number = known[word] = index.vocabulary.get(plain, 0) if plain else -1
                numbers.append(number)
            numbered = np.array(numbers, np.int64)[codes]
            worded = np.flatnonzero(numbered >= 0)  # punctuation alone is no word
            before = np.concatenate([[0], np.cumsum(numbered >= 0)])[starts]
            rows = _leaks(numbered[worded], before, index)
            if rows:
                text, item, first, last, edits = np.array(rows, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(pa.array(text)),
                        pa.array(index.ids[item]),
                        pa.array(worded[first] - starts[text]),
                        pa.array(worded[last - 1] + 1 - starts[text]),
                        pa.array(edits),
                    ],
                    names=["id", "item", "first_word", "end_word", "edits"],
                )

    return texts.mapInArrow(run, "id long, item long, first_word long, end_word long, edits long")
