"""Token alignment against a plain two-pointer version."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import sentencepiece
from tokenizers import Tokenizer

from ferrule.llm import alignment


def plain_alignment(texts, byte_level, pieces):
    """Groups as text and links of every text, found token by token."""
    symbols = alignment._byte_symbols()
    names = {number: token for token, number in byte_level.get_vocab().items()}

    def piece_bytes(number):
        piece = pieces.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if pieces.is_byte(number) else piece.replace("▁", " ").encode()

    for text in texts:
        a = byte_level.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        sides = [[(i, bytes(symbols[c] for c in names[i])) for i in a], [(i, piece_bytes(i)) for i in b]]
        if not text or any(b"".join(x for _, x in side) != f" {text}".encode() for side in sides):
            yield 0, 0, [], []
            continue
        spans = []
        for side in sides:
            end, found = 0, []
            for number, data in side:
                found.append((end, end := end + len(data), number))
            spans.append(found)
        links = [(x[2], y[2]) for x in spans[0] for y in spans[1] if x[0] < y[1] and y[0] < x[1]]
        start, groups = 0, []
        for end in sorted({x[1] for x in spans[0]} & {y[1] for y in spans[1]}):
            groups.append("|".join(",".join(str(n) for s, e, n in side if start < e <= end) for side in spans))
            start = end
        yield len(a), len(b), groups, links


def test_alignment_equals_plain_version(spark):
    rng = random.Random(8)
    parts = ["don't", " ", "  ", "\n", "été", "中文", "\U0001f600", "12345", "<|endoftext|>", "<s>", "word", "Word", ",", "\t", "▁", " ", "\r\n"]
    texts = [None, "", " ", "a", "same text here", "same text here", "x" * 3000, " " * 12_000 + "end", "▁start"]
    texts += ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 40))) for _ in range(300)]
    folder = os.environ["TOKENIZER_DIR"]
    byte_level = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    plain = list(plain_alignment(texts, byte_level, pieces))
    documents, most = Counter(), defaultdict(int)
    for *_, links in plain:
        documents.update(set(links))
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_a string")
    got = {r.id: r for r in alignment.align_tokens(docs.repartition(3)).collect()}
    assert len(got) == len(texts)
    for i, (n_a, n_b, groups, links) in enumerate(plain):
        written = ";".join(groups)
        assert (got[i].n_a, got[i].n_b, got[i].n_groups, got[i].n_links) == (n_a, n_b, len(groups), len(links)), texts[i]
        assert got[i].groups == written
        assert got[i].groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if groups else "")
        assert got[i].count_sum == sum(documents[pair] for pair in links)
        assert got[i].n_best == sum(documents[pair] == most[pair[0]] for pair in links)


def test_alignment_of_no_texts(spark):
    assert alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string")).count() == 0
