"""Web archives (WARC) compressed with Zstandard: one frame for each record, the dictionary in a leading frame.

Archives are written by Spark's own file writer, so they can go to any store and
a lost task leaves no partial file.  That writer ends every row with a
separator; here it is an empty skippable frame, which readers pass over.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.llm.support import stored

VERSION = b"WARC/1.1"
#: First bytes of a Zstandard frame, of the frame with the dictionary, and a whole empty skippable frame.
FRAME, DICTIONARY = b"\x28\xb5\x2f\xfd", b"\x5d\x2a\x4d\x18"
EMPTY_FRAME = "P*M\x18\0\0\0\0"
#: An archive ends after this many rows or bytes of records, whichever comes first.
ROWS, BYTES = 1_000, 16_000_000
#: Pages that the dictionary is made from, and the bytes taken of each.
SAMPLE, SAMPLE_BYTES = 300, 20_000
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(id_: str, url: str | None, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """A response with its payload, or a revisit that only has the response's headers."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    headers = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{id_}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "").splitlines()),
        "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to:
        headers |= {"WARC-Refers-To": f"<{refers_to}>", "WARC-Profile": REVISIT}
    lines = "".join(f"{k}: {v}\r\n" for k, v in headers.items() if v)
    return VERSION + b"\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _dictionary(pages: DataFrame) -> bytes:
    """A compression dictionary from a few pages; empty if there are too few to learn from."""
    picked = [r["id"] for r in pages.select("id").orderBy(F.xxhash64("id"), "id").limit(SAMPLE).collect()]
    starts = pages.filter(F.col("id").isin(picked)).select(F.substring("payload", 1, SAMPLE_BYTES).alias("start"))
    samples = [_record("urn:page:0", None, bytes(r["start"]), None, "") for r in starts.limit(SAMPLE).collect()]
    try:
        return zstandard.train_dictionary(32_000, samples).as_bytes() if samples else b""
    except zstandard.ZstdError:
        return b""


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    least_revisit_bytes: int = 0,
) -> None:
    """Write a record for every row to new archives under ``path``.

    Among rows with equal payloads of at least ``least_revisit_bytes`` bytes,
    the one with the largest id becomes a response and the others revisits that
    refer to it.  A null payload is empty.  Rows without an id become responses.
    Rows that share the largest id are all responses.  Record ids have the form
    ``urn:page:<id>``.
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    repeated = stored(
        rows.filter(F.octet_length("payload") >= least_revisit_bytes).groupBy("digest")
        .agg(F.max("id").alias("first"), F.count("id").alias("n")).filter(F.col("n") > 1).drop("n"),
        "repeated-payloads",
    )
    refers_to = F.when(F.col("first") != F.col("id"), F.col("first"))
    dictionary = rows.sparkSession.sparkContext.broadcast(_dictionary(rows))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = dictionary.value
        packed = zstandard.ZstdCompressor().compress(known)
        leading = DICTIONARY + struct.pack("<I", len(packed)) + packed if known else None
        compressor = zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(known) if known else None, write_checksum=True
        )
        count = size = 0
        for batch in batches:
            frames: list[bytes | None] = []
            for id_, url, payload, first in zip(*(batch.column(c).to_pylist() for c in ("id", "url", "payload", "first"))):
                if size > BYTES:  # fill the archive up with empty rows, so that the next row begins a new one
                    frames += [None] * (ROWS - count)
                    count = ROWS
                if count in (0, ROWS):
                    frames.append(leading)
                    count, size = 1, 0
                other = None if first is None else f"urn:page:{first}"
                frames.append(compressor.compress(_record(f"urn:page:{'' if id_ is None else id_}", url, payload, other, date)))
                count, size = count + 1, size + len(payload)
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], names=["frame"])

    (
        rows.join(repeated, "digest", "left").select("id", "url", "payload", refers_to.alias("first"))
        .mapInArrow(run, "frame binary").select(F.col("frame").cast("string"))
        .write.option("lineSep", EMPTY_FRAME).option("maxRecordsPerFile", ROWS).option("compression", "none").text(path)
    )


def frame_end(data: bytes, start: int) -> int:
    """Where the Zstandard or skippable frame that begins at ``start`` ends (RFC 8878)."""
    if data[start + 1 : start + 4] == DICTIONARY[1:] and data[start] >> 4 == 5:
        end = start + 8 + struct.unpack_from("<I", data, start + 4)[0]
    elif data[start : start + 4] == FRAME:
        kind = data[start + 4]
        single = kind >> 5 & 1
        content_size = (single, 2, 4, 8)[kind >> 6]
        end = start + 5 + (1 - single) + (0, 1, 2, 4)[kind & 3] + content_size
        last = False
        while not last:
            block = int.from_bytes(data[end : end + 3], "little")
            if end + 3 > len(data):
                raise ValueError("frame is cut off")
            last = bool(block & 1)
            end += 3 + (1 if block >> 1 & 3 == 1 else block >> 3)
        end += 4 * (kind >> 2 & 1)
    else:
        raise ValueError("no Zstandard frame")
    if end > len(data):
        raise ValueError("frame is cut off")
    return end


def parse_record(record: bytes) -> dict:
    """The fields of one record; ValueError if a header or a length is wrong."""
    head, found, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if not found or not version.startswith(b"WARC/1."):
        raise ValueError("no WARC header")
    fields = {}
    for line in lines:
        name, colon, value = line.decode("utf-8", "replace").partition(":")
        if not colon:
            raise ValueError("header line without a colon")
        fields[name.strip().lower()] = value.strip()
    for name in ("warc-type", "warc-record-id", "warc-date", "content-length"):
        if name not in fields:
            raise ValueError(f"no {name}")
    if not fields["content-length"].isdigit() or len(rest) != int(fields["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError("wrong content-length")
    block, kind = rest[:-4], fields["warc-type"]
    payload, size = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        size = len(payload)
        for line in http.split(b"\r\n"):
            name, _, value = line.partition(b":")
            if name.strip().lower() == b"content-length" and value.strip().isdigit():
                size = int(value)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if kind == "revisit":
        payload = None
    elif size != len(payload):
        raise ValueError("payload and its content-length differ")
    elif digest and "sha1:" in fields["warc-payload-digest"] and base32_sha1(payload) != digest:
        raise ValueError("payload and its digest differ")
    return {
        "record_id": fields["warc-record-id"].strip("<>"), "record_type": kind, "uri": fields.get("warc-target-uri"),
        "payload_bytes": size, "payload_digest": digest, "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "payload": payload, "problem": None,
    }


def archive_records(data: bytes) -> Iterator[dict]:
    """The records of one archive in order; a bad one has only ``problem``."""
    decompressor, at = zstandard.ZstdDecompressor(), 0
    while at < len(data):
        try:
            end = frame_end(data, at)
        except ValueError as problem:
            yield {"problem": f"at byte {at}: {problem}"}
            return
        if data[at : at + 4] == DICTIONARY and at == 0:
            known = data[8:end]
            known = zstandard.decompress(known) if known[:4] == FRAME else known
            decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(known))
        elif data[at : at + 4] == FRAME:
            try:
                yield parse_record(decompressor.decompressobj().decompress(data[at:end]))
            except (ValueError, zstandard.ZstdError) as problem:
                yield {"problem": f"at byte {at}: {problem}"}
        at = end


_SCHEMA = (
    "record_id string, record_type string, uri string, payload_bytes long, payload_digest string, refers_to string, "
    "payload binary, problem string"
)


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """One row for each record in the archives under ``path``.

    Headers, lengths and digests are checked; a record that fails has nulls and
    says why in ``problem``, and a file that breaks off ends with such a row.
    ``payload`` is null for revisits, whose size and digest are those of the
    payload they stand for, and everywhere if not asked for.  An archive is read
    whole by one task.
    """
    names = [c.split()[0] for c in _SCHEMA.split(", ")]
    types = {"payload": pa.binary(), "payload_bytes": pa.int64()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r.get(c) for r in rows], types.get(c, pa.string())) for c in names], names=names)

        for batch in batches:
            for content in batch.column("content"):
                rows: list[dict] = []
                size = 0
                for record in archive_records(content.as_py()):
                    size += len(record.get("payload") or b"")
                    rows.append(record if with_payload else record | {"payload": None})
                    if size > BYTES:
                        yield batch_of(rows)
                        rows, size = [], 0
                yield batch_of(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, _SCHEMA)
