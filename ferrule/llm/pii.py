"""Finding and masking personal data: fixed patterns, completed by a skip-chain conditional random field.

Patterns with checks find most e-mail addresses, IP addresses, card and phone
numbers.  The random field labels everything in a text that looks like one.  Each
such mention has a potential for its form and context, and neighbours share one.
Mentions that repeat each other or end in the same digits, however far apart, are
all tied to one hub.  Messages passed along these edges make labels consistent
within the text, so that a phone number found once with its country code is also
found without it, however often it is repeated.  The field is trained on what the
patterns find, but does not see a leading plus sign.
"""

from __future__ import annotations

import itertools
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrule.llm.support import stored, text_slices

KINDS = ("email", "ip", "card", "phone")
#: Labels of the random field: none, or a kind.
LABELS = len(KINDS) + 1
#: Mentions are described by this many features, each one of ``FEATURES`` values.
SLOTS, FEATURES = 5, 1024
#: Characters between mentions that still count as neighbours.
NEAR = 80
#: Log-odds of no personal data for a form never seen, and for a repeat to have the label of its hub, before training.
NONE_FIRST, REPEATS_AGREE = 5.0, 8.0
#: Messages have settled when none changes by more than this; from this round on, steps shrink so that they do settle.
SETTLED, CALM_FROM = 1e-3, 200
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"[+(]?[0-9](?:[ ().-]{0,2}[0-9])++")
_AT = re.compile(r"@\S+")

Span = tuple[int, int, int]  # kind, start, end


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """The check digit rule of card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their ``@`` so that long words cost no more than short ones."""
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start, after = free + len(before.rstrip(_LOCAL)), at + 1
        free = after
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
            free = after = domain.end()
        at = text.find("@", after)


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by kind and start: leftmost matches that pass their check."""
    spans = [(0, start, end) for start, end in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append((1, *m.span()))
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append((2, *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            spans.append((3, *m.span()))
    return spans


def _mentions(text: str) -> list[tuple[int, int, str]]:
    """Start, end and key of everything that looks like an address or a longer number."""
    found = []
    free = 0
    for m in _AT.finditer(text):
        start = m.start() - len(text[free : m.start()].rsplit(None, 1)[-1]) if text[free : m.start()][-1:].strip() else m.start()
        end = m.start() + len(m[0].rstrip(".,;:!?*#%&$)>\"'"))
        if start < m.start() and end > m.start() + 1:
            found.append((start, end, text[start:end].lower()))
        free = m.end()
    for m in _NUMBER.finditer(text):
        digits = _digits(m[0])
        if len(digits) >= 7:
            found.append((*m.span(), digits[-7:]))  # numbers with the same ending share a key
    return sorted(found)


def _features(text: str, start: int, end: int) -> list[int]:
    """Form and context of a mention, whether or not it begins with a plus sign."""
    mention = text[start:end].lstrip("+(")
    groups = re.findall(r"[0-9]+", mention) if "@" not in mention else []
    before = text[max(0, start - 30) : start].split()
    values = (
        "@" if "@" in mention else "-".join(str(len(g)) for g in groups[:8]),
        re.sub(r"[^ ().-]", "", mention)[:8] if groups else "." in mention.partition("@")[2],
        (sum(map(len, groups)), passes_luhn("".join(groups)), any(len(g) > 3 or int(g) > 255 for g in groups)),
        text[end : end + 1].isalnum() or text[max(0, start - 1) : start].isalnum(),
        before[-1].lower() if before else "",
    )
    return [zlib.crc32(f"{slot}:{value}".encode("utf-8", "replace")) % FEATURES for slot, value in enumerate(values)]


@dataclass
class Graph:
    """The mentions of several texts and the edges between them."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray
    known: np.ndarray  # label that a pattern gives, 0 for none
    edges: np.ndarray  # rows: two neighbours
    first: np.ndarray  # the first mention in the text with the same key; those with the same first one share a hub


def mention_graph(texts: list[str], spans: list[list[Span]]) -> Graph:
    """The mentions of each text, which of them are neighbours, and which share a key."""
    rows, features, edges = [], [], []
    for number, (text, found) in enumerate(zip(texts, spans)):
        first: dict[str, int] = {}
        by_start = sorted((s, e, kind) for kind, s, e in found)
        nearest, reach = 0, []
        for start, end, key in _mentions(text):
            while nearest < len(by_start) and by_start[nearest][0] < end:
                reach.append(by_start[nearest])
                nearest += 1
            reach = [x for x in reach if x[1] > start]
            this = len(rows)
            if this and rows[-1][0] == number and start - rows[-1][2] <= NEAR:
                edges.append((this - 1, this))
            rows.append((number, start, end, reach[0][2] + 1 if reach else 0, first.setdefault(key, this)))
            features.append(_features(text, start, end))
    table = np.array(rows, np.int64).reshape(-1, 5)
    return Graph(
        *table[:, :3].T, np.array(features, np.int64).reshape(-1, SLOTS), table[:, 3],
        np.array(edges, np.int64).reshape(-1, 2), table[:, 4],
    )


@dataclass
class RandomField:
    """Log-potentials: of features by label, and of two labels for neighbours and for a mention and its hub."""

    forms: np.ndarray
    pairs: np.ndarray


def _form_scores(graph: Graph, field: RandomField) -> np.ndarray:
    scores = field.forms[graph.features].sum(axis=1)
    scores[:, 0] += NONE_FIRST
    return scores


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def fit(graph: Graph, rounds: int = 300) -> RandomField:
    """Maximise the pseudo-likelihood: each label given those of the mentions it is tied to.

    Where a pattern finds some mentions of a key and not others, the others'
    labels are what the field is to find out, so they teach nothing.
    """
    prior = np.stack([np.zeros((LABELS, LABELS)), REPEATS_AGREE * np.eye(LABELS)])
    field = RandomField(np.zeros((FEATURES, LABELS)), prior.copy())
    n = len(graph.known)
    if not n:
        return field
    truth = np.eye(LABELS)[graph.known]
    sure = (graph.known > 0) | (_given(graph)[graph.first].sum(axis=1) == 0)
    near = graph.edges[sure[graph.edges].all(axis=1)]
    one, other = np.concatenate([near, near[:, ::-1]]).T
    labels = np.zeros((n, LABELS))
    np.add.at(labels, graph.first[sure], truth[sure])
    labels = labels[graph.first] - truth * sure[:, None]  # of the other mentions with the key
    tied = np.flatnonzero(labels.sum(axis=1))
    hub = labels[tied].argmax(axis=1)
    for _ in range(rounds):
        scores = _form_scores(graph, field)
        np.add.at(scores, one, field.pairs[0, graph.known[other]])
        scores[tied] += field.pairs[1, hub]
        error = (truth - _softmax(scores)) * sure[:, None] / n
        slope = np.zeros_like(field.forms)
        np.add.at(slope, graph.features.ravel(), np.repeat(error, SLOTS, axis=0))
        pair_slope = np.zeros_like(field.pairs)
        np.add.at(pair_slope[0], graph.known[other], error[one])
        np.add.at(pair_slope[1], hub, error[tied])
        pair_slope = (pair_slope + pair_slope.transpose(0, 2, 1)) / 2
        field.forms += 2.0 * (slope - 1e-5 * field.forms)
        field.pairs += 0.5 * (pair_slope - 1e-3 * (field.pairs - prior))
    return field


def _given(graph: Graph) -> np.ndarray:
    """How many mentions of a key have each label by a pattern, in the row of the first mention."""
    given = np.zeros((len(graph.known), LABELS))
    found = graph.known > 0
    np.add.at(given, (graph.first[found], graph.known[found]), 1)
    return given


def beliefs(graph: Graph, field: RandomField) -> np.ndarray:
    """Probability of each label of each mention by loopy message passing; pattern labels are given.

    A hub has one of the labels that patterns give to its mentions, if any.  So a
    repeat gets the same evidence whatever the number of other repeats.
    """
    n = len(graph.known)
    own = _form_scores(graph, field)
    own[graph.known > 0] = np.where(np.eye(LABELS)[graph.known[graph.known > 0]] > 0, 0.0, -50.0)
    hubs = np.flatnonzero(np.bincount(graph.first, minlength=n) > 1)
    given = _given(graph)[hubs]
    allowed = (given > 0) | (given.sum(axis=1, keepdims=True) == 0)
    own = np.concatenate([own, np.where(allowed, 0.0, -1e9)])  # outweighs any number of repeats
    repeats = np.flatnonzero(np.isin(graph.first, hubs))
    a, b = np.concatenate([graph.edges, np.stack([repeats, n + np.searchsorted(hubs, graph.first[repeats])], axis=1)]).T
    kind = np.repeat([0, 1], [len(graph.edges), len(repeats)])
    source, target, kind = np.concatenate([a, b]), np.concatenate([b, a]), np.concatenate([kind, kind])
    back = np.roll(np.arange(len(source)), len(a))  # the same edge the other way
    text = graph.text[np.concatenate([a, a])]
    messages = np.zeros((len(source), LABELS))
    open_, step = np.arange(len(source)), 0.5  # edges of texts whose messages still change
    for turn in itertools.count():
        if not len(open_):
            break
        total = own.copy()
        np.add.at(total, target[open_], messages[open_])
        sent = (total[source[open_]] - messages[back[open_]])[:, :, None] + field.pairs[kind[open_]]
        top = sent.max(axis=1)
        new = top + np.log(np.exp(sent - top[:, None, :]).sum(axis=1))
        change = step * (new - new.max(axis=1, keepdims=True) - messages[open_])
        messages[open_] += change
        moving = np.unique(text[open_[np.abs(change).max(axis=1) > SETTLED]])
        open_ = open_[np.isin(text[open_], moving)]
        step *= 0.99 if turn >= CALM_FROM else 1
    np.add.at(own, target, messages)
    return _softmax(own[:n])


def _all_spans(texts: list[str], field: RandomField, least: float) -> list[list[tuple[int, int, int, bool]]]:
    """(kind, start, end, found by a pattern) of each text, by kind and start."""
    spans = [pattern_spans(t) for t in texts]
    out = [[(*s, True) for s in found] for found in spans]
    graph = mention_graph(texts, spans)
    if len(graph.known):
        chance = beliefs(graph, field)
        label = chance.argmax(axis=1)
        new = (graph.known == 0) & (label > 0) & (chance.max(axis=1) >= least)
        for i in np.flatnonzero(new).tolist():
            out[graph.text[i]].append((int(label[i]) - 1, int(graph.start[i]), int(graph.end[i]), False))
    return [sorted(found) for found in out]


def _with_signs(texts: pa.Array) -> np.ndarray:
    """Rows whose text has a digit or an ``@``; others hold nothing to find."""
    return np.flatnonzero(np.asarray(pc.fill_null(pc.match_substring_regex(texts, "[0-9@]"), False)))


def train(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 5_000) -> RandomField:
    """Train the random field on at most ``sample`` texts with digits or ``@``, chosen by a hash of their ids."""
    able = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).filter(
        F.col("id").isNotNull() & F.col("text").rlike("[0-9@]")
    )
    chosen = able.select("id").orderBy(F.xxhash64("id"), "id").limit(sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = batch.column("text").to_pylist()
            graph = mention_graph(texts, [pattern_spans(t) for t in texts])
            used = np.flatnonzero(np.isin(np.arange(batch.num_rows), graph.text))
            rows = []
            for text in used.tolist():
                at = np.flatnonzero(graph.text == text)
                inside = graph.edges[np.isin(graph.edges[:, 0], at)] - at[0]
                rows.append([x.ravel().tolist() for x in (graph.known[at], graph.features[at], inside, graph.first[at] - at[0])])
            columns = zip(*rows) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(used)).cast(pa.string()), *(pa.array(x, pa.list_(pa.int64())) for x in columns)],
                names=["id", "known", "features", "edges", "first"],
            )

    texts = stored(able.join(F.broadcast(chosen), "id").repartition(8), "pii-sample")  # at most ``sample`` rows
    shape = "id string, known array<long>, features array<long>, edges array<long>, first array<long>"
    rows = texts.mapInArrow(run, shape).orderBy("id").collect()
    sizes = np.cumsum([0, *(len(r["known"]) for r in rows)])
    edges = _stacked([np.array(r["edges"], np.int64).reshape(-1, 2) + n for r, n in zip(rows, sizes)], 2)
    features = _stacked([np.array(r["features"], np.int64).reshape(-1, SLOTS) for r in rows], SLOTS)
    known = _stacked([np.array(r["known"], np.int64).reshape(-1, 1) for r in rows], 1)[:, 0]
    first = _stacked([np.array(r["first"], np.int64).reshape(-1, 1) + n for r, n in zip(rows, sizes)], 1)[:, 0]
    nothing = np.zeros(len(known), np.int64)
    return fit(Graph(nothing, nothing, nothing, features, known, edges, first))


def _stacked(parts: list[np.ndarray], width: int) -> np.ndarray:
    return np.concatenate([np.zeros((0, width), np.int64), *parts])


def find_personal_data(
    docs: DataFrame, field: RandomField, id_col: str = "doc_id", text_col: str = "text", least: float = 0.5
) -> DataFrame:
    """``id`` and ``spans`` of every row, from its whole text.

    A span has its ``kind``, ``start`` and ``end`` in code points (the end is
    exclusive), and ``by_pattern``.  Spans are ordered by kind as in ``KINDS``,
    then by start.  The random field adds mentions with a label of probability
    ``least`` or more that overlap no pattern's span.  Null and empty texts have
    an empty list.
    """
    shape = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())]))
    sent = docs.sparkSession.sparkContext.broadcast(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            spans: list[list[tuple]] = [[] for _ in range(batch.num_rows)]
            rows = _with_signs(batch.column("text"))
            texts = batch.column("text").take(pa.array(rows)).to_pylist()
            for row, found in zip(rows.tolist(), _all_spans(texts, sent.value, least)):
                spans[row] = [(KINDS[kind], *rest) for kind, *rest in found]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, shape)], names=["id", "spans"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        run, "id long, spans array<struct<kind:string,start:long,end:long,by_pattern:boolean>>"
    )


def masked(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    """The text with each stretch of personal data replaced by its kind in brackets."""
    out, at = [], 0
    for start, end, kind in sorted((s, e, k) for k, s, e, _ in spans):
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def mask_personal_data(docs: DataFrame, field: RandomField, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """``docs`` with all columns as they are, but personal data in ``text_col`` masked."""
    sent = docs.sparkSession.sparkContext.broadcast(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col):
            column = batch.column(text_col)
            rows = _with_signs(column)
            texts = column.take(pa.array(rows)).to_pylist()
            new = [masked(t, found) for t, found in zip(texts, _all_spans(texts, sent.value, least))]
            at = np.zeros(batch.num_rows, bool)
            at[rows] = True
            column = pc.replace_with_mask(column, pa.array(at), pa.array(new, column.type))
            yield batch.set_column(batch.schema.get_field_index(text_col), text_col, column)

    return docs.mapInArrow(run, docs.schema)
