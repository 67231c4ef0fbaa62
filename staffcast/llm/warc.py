"""Write web pages as WARC archives, and bring archives into seekable form.

Archives are often one long gzip stream, which can only be read from its start.
The normaliser inflates such a file once, writes every record as a gzip member
of its own and notes each member's place in an index, so that any record can be
read alone afterwards.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import Any, NamedTuple

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffcast.llm.streams import runs, stored
from staffcast.session import scratch_path
from staffcast.sources.tables import read_table

INDEX = "path string, offset long, length long, record_id string, record_type string, url string"
INDEX_COLUMNS = [c.split()[0] for c in INDEX.split(", ")]
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Record(NamedTuple):
    """A WARC record: its header fields by lower-case name, its block, and all its bytes."""

    fields: dict[str, str]
    block: bytes
    raw: bytes


def opened(path: str) -> tuple[FileSystem, str]:
    """The file system of a path or URI, and the path on it."""
    return FileSystem.from_uri(path)


def record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=page_id % 2 ** 64)}>"


def page_of(identifier: str) -> int:
    """The page id that a record id stands for."""
    number = uuid.UUID(identifier.strip("<>").removeprefix("urn:uuid:")).int
    return number - 2 ** 64 if number >= 2 ** 63 else number


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response record, or a revisit without the payload if an equal one is stored elsewhere."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {record_id(page_id)}",
            "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http;msgtype=response",
            f"WARC-Payload-Digest: sha1:{digest(payload)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + " ".join(url.split()))
    if refers_to is not None:
        head += [f"WARC-Refers-To: {record_id(refers_to)}", f"WARC-Profile: {PROFILE}"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def inflated(stream: Any, size: int = 1 << 20) -> Iterator[bytes]:
    """The content of a gzip file of one or more members, piece by piece."""
    unpack = zlib.decompressobj(31)
    while data := stream.read(size):
        while data:
            yield unpack.decompress(data)
            data = unpack.unused_data
            if unpack.eof:
                unpack = zlib.decompressobj(31)


def records(chunks: Iterator[bytes]) -> Iterator[Record]:
    """Cut inflated content into records, holding one at a time."""
    held = bytearray()

    def until(found: Any) -> int:
        while (at := found()) < 0:
            piece = next(chunks, None)
            if piece is None:
                return -1
            held.extend(piece)
        return at

    while True:
        head = until(lambda: held.find(b"\r\n\r\n"))
        if head < 0:
            if held.strip():
                raise ValueError("the archive ends inside a record")
            return
        lines = held[:head].decode("utf-8", "replace").strip().split("\r\n")
        fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
        end = head + 4 + int(fields["content-length"])
        if until(lambda: end + 4 if len(held) >= end + 4 else -1) < 0:
            raise ValueError("the archive ends inside a record")
        yield Record(fields, bytes(held[head + 4:end]), bytes(held[:end + 4]))
        del held[:end + 4]


def write_archives(pages: DataFrame, folder: str, min_revisit: int = 0, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> DataFrame:
    """Write every page as a record, one gzip stream per task, and return the files' ``path``.

    Of pages with equal payloads of at least ``min_revisit`` bytes the one with
    the largest id holds the payload; the others refer to it. Null html is an
    empty payload, null ids get no record.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(html_col, F.lit("")).cast("binary").alias("payload")).where("page_id is not null")
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    heads = rows.where(F.octet_length("payload") >= min_revisit).select("page_id", "digest")
    last = heads.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = heads.join(last, "digest").where("page_id < refers_to").distinct()

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = opened(folder)
        system.create_dir(base)
        name = f"pages-{uuid.uuid4().hex}.warc.gz"
        pack, count = zlib.compressobj(1, zlib.DEFLATED, 31), 0
        with system.open_output_stream(f"{base}/{name}", compression=None) as out:
            for frame in frames:
                for page_id, url, payload, refers_to in frame.itertuples(index=False):
                    out.write(pack.compress(page_record(page_id, url, bytes(payload), None if pd.isna(refers_to) else int(refers_to))))
                    count += 1
            out.write(pack.flush())
        yield pd.DataFrame({"path": [f"{folder}/{name}"] * (count > 0)}, dtype=object)

    joined = rows.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "payload", "refers_to")
    return stored(joined.mapInPandas(write, "path string"), "archives")


def normalise(archives: DataFrame, folder: str, level: int = 6) -> DataFrame:
    """Rewrite gzip archives (``path``) so that each record is a member of its own.

    Files are read as streams, one task for each, holding one record at a
    time. Returns the index: ``path``, ``offset`` and ``length`` of every
    member, with the record's id, type and url.
    """

    def rewrite(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for source in frame["path"]:
                system, base = opened(folder)
                system.create_dir(base)
                target, offset, rows = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, []
                origin, path = opened(source)
                with origin.open_input_stream(path, compression=None) as stream, system.open_output_stream(opened(target)[1], compression=None) as out:
                    for record in records(inflated(stream)):
                        member = gzip.compress(record.raw, level, mtime=0)
                        out.write(member)
                        get = record.fields.get
                        rows.append((target, offset, len(member), get("warc-record-id"), get("warc-type"), get("warc-target-uri")))
                        offset += len(member)
                        if len(rows) == 10_000:
                            yield pd.DataFrame(rows, columns=INDEX_COLUMNS)
                            rows = []
                yield pd.DataFrame(rows, columns=INDEX_COLUMNS)

    files = archives.select("path").repartition(max(1, archives.count()), "path")
    return stored(files.mapInPandas(rewrite, INDEX), "archive-index")


def read_pages(index: DataFrame) -> DataFrame:
    """Read records through the index, each by its own place.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (base32 SHA-1),
    ``record_type`` and ``refers_to``. A stored payload that doesn't match its
    record's digest is an error.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in runs(frames, "path"):
            system, path = opened(part["path"].iloc[0])
            rows = []
            with system.open_input_file(path) as file:
                for offset, length in zip(part["offset"].tolist(), part["length"].tolist()):
                    fields, block, _ = next(records(iter([gzip.decompress(file.read_at(length, offset))])))
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = int(http.lower().partition(b"content-length:")[2].split(b"\r\n")[0])
                    noted = fields["warc-payload-digest"].removeprefix("sha1:")
                    if fields["warc-type"] == "response" and digest(payload) != noted:
                        raise ValueError(f"the payload of {fields['warc-record-id']} differs from its digest")
                    refers_to = fields.get("warc-refers-to")
                    rows.append((page_of(fields["warc-record-id"]), size, noted, fields["warc-type"], page_of(refers_to) if refers_to else None))
            out = pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"])
            yield out.astype({"refers_to": "Int64"})

    return index.select("path", "offset", "length").mapInPandas(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_pages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, make the archives seekable and list their records as read back."""
    out = scratch_path(spark, "warc")
    return read_pages(normalise(write_archives(read_table(spark, folder, "pages"), f"{out}/streams"), f"{out}/records"))
