"""Web archives: writing pages as WARC records, and reading archives in byte ranges."""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.llm.common import saved, utf8
from revcycle.session import work_dir
from revcycle.sources.tables import read_table

#: Bytes of an archive that one read task takes.
RANGE_BYTES = 16 << 20
#: Bytes after which a writing task starts a new archive.
FILE_BYTES = 1 << 30

_MAGIC = b"\x1f\x8b\x08"
_STEP = 1 << 20
_DATE = "1970-01-01T00:00:00Z"
_ID = "urn:page:"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI; a path without a scheme is local."""
    if path.startswith("file:") or "://" not in path:
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", path)
    return fs.FileSystem.from_uri(path)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header(text: str | None) -> str:
    return re.sub(r"[\r\n]+", " ", text or "")


def record(page_id: object, url: str | None, payload: bytes, refers_to: object = None) -> bytes:
    """One record as a gzip member of its own. A revisit has the HTTP header of the page, with its length, but no
    payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    block = http if revisit else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <{_ID}{'' if page_id is None else page_id}>",
        f"WARC-Date: {_DATE}", *([f"WARC-Target-URI: {_header(url)}"] if url else []), f"WARC-Payload-Digest: sha1:{digest(payload)}",
        *([f"WARC-Refers-To: <{_ID}{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"] if revisit else []),
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write a record for every row of ``pages`` and return the archives (``path``, ``size``, ``records``).

    Of rows with equal payloads of at least ``least_bytes`` bytes, the one with the smallest id is a response and the
    others revisit it; rows that share that id are all responses, and so are rows whose copies have no id. A null
    payload is empty. Each task writes files under names of its own; only those of tasks that succeeded are
    returned, so what a lost task leaves is never read.
    """
    body = F.coalesce(html_col, F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), body.alias("html"), F.sha1(body).alias("sum"))
    copies = rows.filter(F.octet_length("html") >= least_bytes).groupBy("sum").agg(F.min("id").alias("original"), F.count("*").alias("n")).filter("n > 1")
    marked = rows.join(copies.drop("n"), "sum", "left").select(
        "id", "url", "html", F.when(~F.col("id").eqNullSafe(F.col("original")), F.col("original")).alias("original"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        out, done = None, []
        for b in batches:
            for i, payload in enumerate(utf8(b.column(2))):
                if out is None:
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    out, count = store.open_output_stream(f"{root}/{name}", compression=None), 0
                out.write(record(b.column(0)[i].as_py(), b.column(1)[i].as_py(), payload.as_py(), b.column(3)[i].as_py()))
                count += 1
                if out.tell() >= FILE_BYTES:
                    done.append((f"{folder}/{name}", out.tell(), count))
                    out = out.close()
        if out is not None:
            done.append((f"{folder}/{name}", out.tell(), count))
            out.close()
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], ["path", "size", "records"])

    return saved(marked.mapInArrow(write, "path string, size long, records long"))


def records_starting_in(source: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """Decompressed records whose gzip member begins in [start, end); the last may end after it.

    Looks for gzip's magic bytes and takes a place for a record if what follows decompresses to the start of a WARC
    header. After a record the search goes on behind it, so only the first has to be found by trial.
    """
    at, held, base = start, b"", start

    def more() -> bool:
        nonlocal held
        source.seek(base + len(held))
        part = source.read(_STEP)
        held += part
        return bool(part)

    while at < end:
        found = held.find(_MAGIC, at - base)
        if found < 0:
            at = max(at, base + len(held) - len(_MAGIC) + 1)
            held, base = held[at - base:], at
            if not more():
                return
            continue
        at = base + found
        if at >= end:
            return
        held, base = held[found:], at
        member, text, fed = zlib.decompressobj(31), [], 0
        try:
            while not member.eof:
                if fed == len(held) and not more():
                    raise zlib.error("cut off")
                text.append(member.decompress(held[fed:]))
                fed = len(held)
                if not b"WARC/1.".startswith(b"".join(text[:2])[:7]):
                    raise zlib.error("not a record")
        except zlib.error:
            at += 1
            continue
        yield b"".join(text)
        at = base + len(held) - len(member.unused_data)


def parse(text: bytes) -> dict:
    """Fields of a record: id, url, type, payload (null for a revisit), its length and digest, and the id referred to."""
    head, _, block = text.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    number = lambda name: fields.get(name, "").strip("<>").removeprefix(_ID) or None
    revisit = fields["WARC-Type"] == "revisit"
    said = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and (len(payload) != size or digest(payload) != said):
        raise ValueError(f"record {fields['WARC-Record-ID']} does not match its digest")
    return {"id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "payload": None if revisit else payload.decode(), "payload_bytes": size, "payload_digest": said, "refers_to": number("WARC-Refers-To")}


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Records of the archives in ``archives`` (``path``, ``size``), each read by as many tasks as it has ranges. The number of
    tasks is given, as adaptive execution would merge them for the little that the ranges' own rows weigh."""
    schema = "id string, url string, record_type string, payload string, payload_bytes long, payload_digest string, refers_to string"
    kinds = [pa.int64() if part.endswith("long") else pa.string() for part in schema.split(", ")]
    names = [part.split()[0] for part in schema.split(", ")]
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long")))
    ranges = archives.filter("size > 0").select("path", starts.alias("start"))
    tasks = max(1, ranges.count())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for path, start in zip(*(c.to_pylist() for c in b.columns)):
                store, name = _open(path)
                with store.open_input_file(name) as source:
                    rows, size = [], 0
                    for text in records_starting_in(source, start, start + range_bytes):
                        rows.append(parse(text))
                        size += len(text)
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], k) for n, k in zip(names, kinds)], names)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], k) for n, k in zip(names, kinds)], names)

    return ranges.repartitionByRange(tasks, "path", "start").mapInArrow(read, schema)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to web archives in the shared work folder, then read the archives back."""
    archives = write_archives(read_table(spark, folder, "pages"), work_dir(spark, "warc"))
    return read_archives(archives).select(F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                          F.col("refers_to").cast("long").alias("refers_to"))
