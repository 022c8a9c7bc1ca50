"""Write web pages to dictionary-compressed WARC archives and read them back.

Every record is a Zstandard frame of its own, so it can be read alone. The
frames share a dictionary built from the archive's own records, which a
skippable frame at the start of the file holds.

Spark writes the files: each row is one frame, and the separator that the text
writer puts after a row is an empty skippable frame, which decoders pass over.
Archives thus reach any file system that Spark writes to, under its commit
protocol, and a lost task leaves no partial file.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimspark.llm.frames import read_table, row_key
from claimspark.session import new_build_id, table_path

# Payloads of fewer bytes are always stored in full.
MIN_REVISIT_BYTES = 100

# The dictionary's size, and the first bytes of an archive's records that it is built from.
DICTIONARY_BYTES = 64 << 10
SAMPLE_BYTES = 8 << 20
LEVEL = 5

# Magic number of the frame that holds the dictionary, and a whole empty frame.
DICTIONARY_MAGIC = 0x184D2A5D
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0).decode("ascii")

READ_BYTES = 1 << 16


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    """One WARC record: the page as an HTTP response, or a revisit that names the record with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if original is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>"]
    if url is not None:
        safe = re.sub(r"[\x00-\x20\x7f]", lambda found: f"%{ord(found[0]):02X}", url)
        head.append(f"WARC-Target-URI: {safe}")
    head += [f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}"]
    if original is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{original}>"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def compressed(records: Iterator[bytes]) -> Iterator[bytes]:
    """The frames of an archive: its dictionary, then each record."""
    sample, size = [], 0
    for item in records:
        sample.append(item)
        size += len(item)
        if size >= SAMPLE_BYTES:
            break
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, sample, k=256, d=8)
    except zstandard.ZstdError:  # too few or too short records to learn from
        trained = zstandard.ZstdCompressionDict(b"".join(sample)[:DICTIONARY_BYTES] or b"\0" * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content = trained.as_bytes()
    yield struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content
    compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=trained, write_checksum=True)
    for item in sample:
        yield compressor.compress(item)
    for item in records:
        yield compressor.compress(item)


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an archive."""
    view, at, decompressor = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        magic, size = struct.unpack_from("<II", view, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if magic == DICTIONARY_MAGIC:
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(bytes(view[at + 8 : at + 8 + size])))
            at += 8 + size
            continue
        frame, parts = decompressor.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ValueError("the archive ends within a record")
            chunk = view[at : at + READ_BYTES]
            parts.append(frame.decompress(chunk))
            at += len(chunk)
        at -= len(frame.unused_data)
        head, _, block = b"".join(parts).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
        yield fields, block[: int(fields["Content-Length"])]


def payload_digest(html: str = "html"):
    """SHA-256 of a payload column in hexadecimal (NULL: that of no bytes)."""
    return F.sha2(F.coalesce(F.col(html), F.lit("")), 256)


def revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """(key, digest, original) of the pages whose payload a page with a smaller page_id holds too."""
    digests = pages.where(F.octet_length("html") >= min_bytes).select("page_id", payload_digest().alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n")
    return digests.join(first, "digest").where("page_id != original").select(row_key("page_id").alias("key"), "digest", "original").distinct()


def write_archives(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> str:
    """Write a record for each row of ``pages`` (page_id, url, html); returns the folder.

    A NULL html is an empty payload. Of equal payloads of at least ``min_bytes``,
    the page with the smallest page_id is stored and the others refer to it.
    Pages without a page_id are stored in full.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(row_key("page_id").alias("key"), payload_digest().alias("digest"), "page_id", "url", "html")
    rows = rows.join(revisits(pages, min_bytes), ["key", "digest"], "left").drop("key")

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in batches:
            for page_id, url, html, digest, original in zip(*(batch.column(name) for name in ("page_id", "url", "html", "digest", "original"))):
                payload = (html.as_py() or "").encode("utf-8", "surrogatepass")
                yield record(page_id.as_py(), url.as_py(), payload, digest.as_py(), original.as_py(), date)

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in compressed(records(batches)):
            yield pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], ["frame"])

    folder = table_path(pages.sparkSession, f"archives/build={new_build_id()}")
    rows.mapInArrow(frames, "frame binary").select(F.col("frame").cast("string")).write.option("lineSep", EMPTY_FRAME).text(folder)
    return folder


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, record_type, payload_bytes, payload_digest, refers_to, payload) of each record.

    Size and digest of a stored payload are those of the bytes read, which must
    agree with the record's own; a revisit has those of the payload it refers to.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = lambda urn: int(text) if (text := urn.removeprefix("<urn:page:").removesuffix(">")) else None
        for batch in batches:
            for archive in batch.column("content"):
                found = []
                for fields, block in read_records(archive.as_py()):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    digest, size = fields["WARC-Payload-Digest"].removeprefix("sha256:"), int(http.rpartition(b": ")[2])
                    stored = fields["WARC-Type"] == "response"
                    if stored and (len(payload), hashlib.sha256(payload).hexdigest()) != (size, digest):
                        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
                    original = None if stored else number(fields["WARC-Refers-To"])
                    found.append((number(fields["WARC-Record-ID"]), fields["WARC-Type"], size, digest, original, payload if stored else None))
                    if len(found) == 1000:
                        yield batch_of(found)
                        found = []
                if found:
                    yield batch_of(found)

    names = ["page_id", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    batch_of = lambda found: pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*found), types)], names)
    schema = "page_id long, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"
    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(rows, schema)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and list what the archives hold."""
    folder = write_archives(read_table(spark, tables_dir, "pages"))
    return read_archives(spark, folder).drop("payload")
