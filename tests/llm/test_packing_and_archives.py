"""Packing, web archives and the whole pipeline."""

from __future__ import annotations

import os
import struct
import zlib
from collections import defaultdict

from tokenizers import Tokenizer

import corpus_pipeline
from ferrule.llm import packing, warc
from ferrule.session import run_folder


def test_packed_pieces_hold_every_token_without_gaps(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    texts = [None, "", "It'S don't A1b! é.É", "x <|endoftext|>Y", "word " * 5000, "same text", "same text", "a  b\u00a0c\n"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, offset string")
    pieces = packing.pack(packing.token_pieces(docs, file)).collect()
    ids, bins = defaultdict(list), defaultdict(list)
    for p in sorted(pieces, key=lambda p: (p.id, p.piece)):
        assert p.start == len(ids[p.id])
        ids[p.id] += struct.unpack(f"<{p.length}I", bytes(p.token_ids))
        bins[p.sequence_id].append((p.offset, p.length))
    for i, text in enumerate(texts):
        assert ids[i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    for held in bins.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 2048
    assert packing.pack(packing.token_pieces(docs.limit(0), file)).count() == 0
    assert sorted(map(str, packing.pack_texts(docs, file).collect())) == sorted(map(str, pieces))
    sums = {(p.id, p.piece): p.ids_crc32 for p in packing.pack_texts(docs, file, with_ids=False).collect()}
    assert sums == {(p.id, p.piece): zlib.crc32(p.token_ids) for p in pieces}


def test_bins_are_filled_as_far_as_possible():
    counts = {7: 1000, 5: 1000, 3: 1000, 1: 10}
    plan = packing.fill_bins(counts, 10)
    used = defaultdict(int)
    for times, combination in plan:
        assert sum(length * n for length, n in combination) <= 10
        for length, n in combination:
            used[length] += times * n
    assert used == counts
    assert sum(times for times, _ in plan) <= 1502


def test_archives_give_back_every_page(spark):
    pages = [(1, "http://a", "<p>é</p>" * 50), (2, None, None), (3, "u\r\nx: y", ""), (4, "u", "same"), (5, "u", "same"), (None, "u", "")]
    pages += [(10 + i, f"http://b/{i}", f"<html>page {i}</html>" * 20) for i in range(1500)]  # more than one archive
    path = f"{run_folder(spark, 'test')}/warc"
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), path)
    records = {r.record_id: r for r in warc.read_archives(spark, path).collect()}
    assert len(records) == len(pages) and not any(r.problem for r in records.values())
    for id_, _, html in pages:
        record = records[f"urn:page:{'' if id_ is None else id_}"]
        payload = (html or "").encode()
        held = records[record.refers_to] if record.record_type == "revisit" else record
        assert bytes(held.payload) == payload and record.payload_bytes == len(payload)
        assert record.payload_digest == warc.base32_sha1(payload)
    assert records["urn:page:4"].refers_to == "urn:page:5" and records["urn:page:2"].refers_to == "urn:page:3"


def test_damaged_archives_are_reported():
    import zstandard

    record = warc._record("urn:page:1", "u", b"text", None, "2024-01-01T00:00:00Z")
    pack = zstandard.ZstdCompressor().compress
    assert [r["problem"] for r in warc.archive_records(pack(record))] == [None]
    damaged = (record.replace(b"text", b"tex"), record.replace(b"WARC/1.1", b"HTTP"), record.replace(b"text", b"taxt"))
    for bad in damaged:  # deliberately corrupted for the test
        (found,) = warc.archive_records(pack(bad))
        assert found["problem"]
    good, cut = warc.archive_records(pack(record) + pack(record)[:-3])
    assert good["problem"] is None and "cut off" in cut["problem"]


def test_pipeline(spark, small):
    packed = corpus_pipeline.run(spark, small)
    documents = spark.read.parquet(os.path.join(small, "documents.parquet"))
    kept = packed.select("doc_id").distinct().count()
    assert 0.6 * documents.count() < kept < documents.count()
    for _, stage in corpus_pipeline.STAGES:
        stage(spark, documents.limit(0), small).count()
