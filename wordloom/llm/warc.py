"""WARC archives with records compressed one by one against a shared dictionary.

Each archive opens with a skippable Zstandard frame that holds a dictionary built
from the archive's own first records; every record after it is a frame of its own,
so a reader can start at any record.  Payloads stored before are written as
revisits that refer to the one full copy.

Tasks write under a new name each time they run and report it; only the reports of
tasks that ended count, so an archive of a lost or repeated task is never read.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.session import fresh_dir

DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
# Bytes of an archive's first records that its dictionary is built from.
SAMPLE_BYTES = 2 << 20
MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 256 << 20


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record; a revisit keeps the HTTP headers, which tell the payload's length, and no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{page_id} {url} {digest}").urn if page_id is None else f"urn:page:{page_id}"
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <{name}>"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {quote(url, safe='%/:?#[]@!$&()*+,;=~')}")
    lines += ["WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    lines.append(f"Content-Length: {len(body)}")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> bytes:
    """A dictionary from sample records; few or tiny samples give an empty one."""
    if len(records) < 16 or sum(map(len, records)) < 8 * DICTIONARY_BYTES:
        return b""
    return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=512, d=8).as_bytes()


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary else zstandard.ZstdCompressor(level=3)


def _write(directory: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(directory)
        store.create_dir(root, recursive=True)
        out, pack, name, written, waiting, waiting_bytes = None, None, "", 0, [], 0
        done: list[str] = []

        def begin() -> None:
            nonlocal out, pack, name, written
            name = f"{uuid.uuid4().hex}.warc.zst"
            out = store.open_output_stream(f"{root}/{name}")
            dictionary = build_dictionary(waiting)
            pack = _compressor(dictionary)
            written = out.write(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)
            for item in waiting:
                written += out.write(pack.compress(item))
            waiting.clear()

        for batch in batches:
            columns = [batch.column(i) for i in range(5)]
            for row in zip(*columns, strict=True):
                page_id, url, html, digest, refers_to = (x.as_py() for x in row)
                item = record(page_id, url, html or b"", digest, refers_to)
                if out is None:
                    waiting.append(item)
                    waiting_bytes += len(item)
                    if waiting_bytes >= SAMPLE_BYTES:
                        begin()
                else:
                    written += out.write(pack.compress(item))
                if written >= ARCHIVE_BYTES:
                    out.close()
                    done.append(name)
                    out, written, waiting_bytes = None, 0, 0
        if waiting:
            begin()
        if out is not None:
            out.close()
            done.append(name)
        yield pa.RecordBatch.from_arrays([pa.array([f"{directory}/{x}" for x in done], type=pa.string())], names=["archive"])

    return run


def write_archives(pages: DataFrame, directory: str) -> DataFrame:
    """Write all pages and return one row per finished ``archive``.

    ``pages`` needs ``page_id``, ``url`` and ``html``.  Of equal payloads of at
    least :data:`MIN_REVISIT_BYTES`, the page with the largest id keeps the full
    copy; repeated rows of that page keep it too.  Pages without id are always
    written in full.  Null html is an empty payload.
    """
    digest = F.sha1(F.coalesce(F.col("html").cast("binary"), F.lit(b"")))
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("binary").alias("html"), digest.alias("digest"))
    large = F.octet_length("html") >= MIN_REVISIT_BYTES
    shared = pages.select(F.col("page_id").cast("bigint").alias("page_id"), digest.alias("same"), F.octet_length("html").alias("n")).where(F.col("n") >= MIN_REVISIT_BYTES)
    shared = shared.groupBy("same").agg(F.max("page_id").alias("full_copy"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(shared, F.col("digest") == F.col("same"), "left")
    refers_to = F.when(large & (F.col("page_id") != F.col("full_copy")), F.col("full_copy"))
    return rows.select("page_id", "url", "html", "digest", refers_to.alias("refers_to")).mapInArrow(_write(directory), "archive string").checkpoint()


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and body of each record of an open archive, read record by record."""
    magic, size = struct.unpack("<II", stream.read(8))
    if magic != DICTIONARY_MAGIC:
        raise ValueError("not a dictionary-compressed archive")
    dictionary = stream.read(size)
    unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)) if dictionary else zstandard.ZstdDecompressor()
    with unpack.stream_reader(stream, read_across_frames=True, closefd=False) as plain:
        held = b""
        while True:
            while (end := held.find(b"\r\n\r\n")) < 0:
                more = plain.read(1 << 16)
                if not more:
                    return
                held += more
            headers = dict(line.split(": ", 1) for line in held[:end].decode().split("\r\n")[1:])
            need = end + 4 + int(headers["Content-Length"]) + 4
            parts, size = [held], len(held)
            while size < need:
                parts.append(plain.read(max(1 << 16, need - size)))
                size += len(parts[-1])
            held = b"".join(parts)
            yield headers, held[end + 4 : need - 4]
            held = held[need:]


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def number(name: str | None) -> int | None:
        return int(name[len("<urn:page:") : -1]) if name and name.startswith("<urn:page:") else None

    for batch in batches:
        for archive in batch.column(0).to_pylist():
            store, path = fs.FileSystem.from_uri(archive)
            rows: list[tuple] = []
            with store.open_input_stream(path) as stream:
                for headers, body in records(stream):
                    http, _, payload = body.partition(b"\r\n\r\n")
                    kind = headers["WARC-Type"]
                    if kind == "response":
                        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
                    else:
                        size, digest = int(http.rsplit(b"Content-Length: ", 1)[1]), headers["WARC-Payload-Digest"].removeprefix("sha1:")
                    rows.append((number(headers["WARC-Record-ID"]), size, digest, kind, number(headers.get("WARC-Refers-To"))))
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_arrays([pa.array(c, type=k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)
                        rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, type=k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the given ``archive`` files, with its payload's length and SHA-1."""
    spread = archives.repartition(max(1, archives.sparkSession.sparkContext.defaultParallelism), "archive")
    return spread.mapInArrow(_read, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write the pages to archives in the shared work folder and read every record back."""
    return read_archives(write_archives(pages, fresh_dir(pages.sparkSession, "warc")))
