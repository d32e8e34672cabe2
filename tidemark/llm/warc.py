"""Writes web pages to dictionary-compressed WARC archives and reads them back.

Each archive opens with a skippable Zstandard frame holding a dictionary that
was trained on its own records; every record is a frame of its own, so single
records stay readable. Pages whose payload occurs elsewhere become revisit
records that name the response holding it.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import new_run_dir, store

# Uncompressed bytes per archive (a longer record has one to itself); dictionary size and bytes it is trained on.
ARCHIVE_BYTES, DICTIONARY_BYTES, TRAINING_BYTES = 32_000_000, 65_536, 2_000_000
# Frame type that the WARC convention for Zstandard reserves for the dictionary.
DICTIONARY_FRAME = 0x184D2A5D
LEVEL = 3
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _field(text: str) -> str:
    """A header value on one line: control characters and spaces are percent-encoded."""
    return "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in text)


def record(page: str, url: str | None, payload: bytes, refers_to: str | None, when: str) -> bytes:
    """A response record, or a revisit record if ``refers_to`` names another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{_field(page)}>", "WARC-Date": when,
        "WARC-Target-URI": _field(url) if url else None, "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Profile": _REVISIT if refers_to is not None else None,
        "WARC-Refers-To": f"<urn:page:{_field(refers_to)}>" if refers_to is not None else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def compressed(records: list[bytes]) -> Iterator[bytes]:
    """The frames of an archive: its dictionary, if the records are enough to train one, then record by record."""
    import zstandard as zstd

    step = max(1, sum(map(len, records)) // TRAINING_BYTES)
    samples = [r[:TRAINING_BYTES // 10] for r in records[::step]]
    try:
        trained = zstd.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstd.ZstdError:  # too few or too short records
        trained = None
    if trained:
        content = trained.as_bytes()
        yield struct.pack("<II", DICTIONARY_FRAME, len(content)) + content
        trained.precompute_compress(level=LEVEL)
    compress = zstd.ZstdCompressor(level=LEVEL, dict_data=trained).compress
    yield from map(compress, records)


def read_archive(stream: io.IOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of each record."""
    import zstandard as zstd

    head = stream.read(8)
    dictionary = None
    if len(head) == 8 and struct.unpack("<I", head[:4])[0] == DICTIONARY_FRAME:
        dictionary = zstd.ZstdCompressionDict(stream.read(struct.unpack("<I", head[4:])[0]))
    else:
        stream.seek(0)
    plain = io.BufferedReader(zstd.ZstdDecompressor(dict_data=dictionary).stream_reader(stream, read_across_frames=True), 1 << 20)
    while plain.readline():
        fields = {}
        while line := plain.readline().strip():
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        yield fields, plain.read(int(fields["content-length"]))
        plain.read(4)


def write_archives(pages: DataFrame, out_dir: str, min_revisit_bytes: int = 0, when: datetime | None = None) -> DataFrame:
    """Archive every row of ``pages`` (``page_id``, ``url``, ``html``); returns ``archive``, ``records`` and ``bytes``.

    Of rows with equal payloads of at least ``min_revisit_bytes`` bytes, that
    with the smallest ``page_id`` is the response and the others revisit it;
    rows sharing that id are all responses, and so are rows without any id to
    refer to. A NULL ``html`` is an empty payload, a NULL ``url`` is left out.
    Files go to ``out_dir``, which all executors must reach, under names that
    are never used twice: only those listed in the result count, as a lost
    task may leave others behind.
    """
    spark = pages.sparkSession
    stamp = (when or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("string").alias("page"), "page_id", "url",
                        F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    digest = F.when(F.octet_length("payload") >= min_revisit_bytes, F.sha1("payload"))
    rows = rows.withColumn("digest", digest)
    shared = rows.select("digest", "page_id").where("digest is not null").groupBy("digest").agg(
        F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").select("digest", "first_id")
    refers = F.when(F.col("page_id").eqNullSafe(F.col("first_id")), None).otherwise(F.col("first_id")).cast("string")
    ready = rows.join(shared, "digest", "left").select("page", "url", "payload", refers.alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store_, folder = fs.FileSystem.from_uri(out_dir)
        store_.create_dir(folder, recursive=True)

        def save(records: list[bytes]) -> pa.RecordBatch:
            name, size = f"pages-{uuid.uuid4().hex}.warc.zst", 0
            with store_.open_output_stream(f"{folder}/{name}", compression=None) as out:
                for frame in compressed(records):
                    size += out.write(frame) or len(frame)
            return pa.record_batch([[f"{out_dir}/{name}"], pa.array([len(records)], pa.int64()), pa.array([size], pa.int64())],
                                   ["archive", "records", "bytes"])

        held, size = [], 0
        for batch in batches:
            for page, url, payload, refers_to in zip(*batch.columns, strict=True):
                held.append(record(page.as_py() or "", url.as_py(), payload.as_py(), refers_to.as_py(), stamp))
                size += len(held[-1])
                if size >= ARCHIVE_BYTES:
                    yield save(held)
                    held, size = [], 0
        if held:
            yield save(held)

    return store(ready.mapInArrow(write, "archive string, records long, bytes long"), new_run_dir(spark, "warc"), "archives")


def read_archives(archives: DataFrame, page_id_type: str = "long") -> DataFrame:
    """The records of the listed archives, payloads included.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_bytes`` and ``payload_digest`` (of the full payload; a response's
    digest is computed from what was read), ``payload`` (NULL for a revisit)
    and ``archive``.
    """
    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload", "archive"]

    def rows(path: str) -> Iterator[tuple]:
        source, inner = fs.FileSystem.from_uri(path)
        with source.open_input_file(inner) as stream:
            for fields, block in read_archive(stream):
                http, _, payload = block.partition(b"\r\n\r\n")
                length = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
                response = fields["warc-type"] == "response"
                page, refers_to = (fields.get(name, "").removeprefix("<urn:page:").removesuffix(">") or None
                                   for name in ("warc-record-id", "warc-refers-to"))
                yield (page, fields.get("warc-target-uri"), fields["warc-type"], refers_to, length,
                       payload_digest(payload) if response else fields["warc-payload-digest"].removeprefix("sha1:"),
                       payload if response else None, path)

    types = [pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary(), pa.string()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                held = []
                for row in rows(path):
                    held.append(row)
                    if len(held) == 1000:
                        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
                        held = []
                if held:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), types)], names)

    # Archives are large, so each is a task of its own.
    spread = archives.select("archive").repartition(max(1, archives.count()))
    found = spread.mapInArrow(read, "page_id string, url string, record_type string, refers_to string, payload_bytes long,"
                                    " payload_digest string, payload binary, archive string")
    return found.withColumns({c: F.col(c).cast(page_id_type) for c in ("page_id", "refers_to")})
