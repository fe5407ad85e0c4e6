"""Web archives (WARC 1.1) whose records are compressed one by one with a shared Zstandard dictionary.

An archive starts with a skippable frame that holds its dictionary, built from its own records, so a
file can be read on its own. Each record is a frame: a reader can start at any of them. Pages
whose payload another page has already are stored as revisits, without the payload.
"""

from __future__ import annotations

import io
import struct
import uuid
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetlake.session import stash

#: Payloads under this many bytes are always stored; a revisit record would be no smaller.
LEAST_SHARED = 100
#: Bytes of an archive's first records that its dictionary is built from, and its size at most.
SAMPLE_BYTES, DICTIONARY_BYTES = 4 << 20, 110 << 10
#: An archive is closed once it has this many bytes; readers share the work by archive.
ARCHIVE_BYTES = 1 << 30
#: Bytes of an archive read at once.
CHUNK_BYTES = 64 << 10
#: Bytes of payload handed to Spark in one go.
READ_BYTES = 8 << 20
LEVEL = 6
#: Magic number of the skippable frame that holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_ARCHIVES = "path string, records long, bytes long"
_RECORDS = pa.schema(
    [
        ("archive", pa.string()),
        ("record_type", pa.string()),
        ("page_id", pa.int64()),
        ("target_uri", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload", pa.binary()),
    ]
)


def with_first_copies(pages: DataFrame) -> DataFrame:
    """(page_id, url, payload, digest, first): ``first`` is the page with the same payload and the smallest id.

    It is null for payloads that only one page has, and for those under LEAST_SHARED bytes. Bodies are moved once.
    A payload with over a thousandth of all copies is matched by broadcast, so no task gets all
    pages that share it; there are at most a thousand of these.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    known = F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))
    shared = (
        rows.where(F.octet_length("payload") >= LEAST_SHARED)
        .groupBy("digest")
        .agg(F.min(known).alias("first"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    shared = stash(shared, "shared-payloads")
    bound = (shared.agg(F.sum("copies")).first()[0] or 0) / 1000
    common = shared.where(F.col("copies") > bound).select("digest", F.col("first").alias("common"))
    rows = rows.join(F.broadcast(common), "digest", "left")
    apart = F.concat(F.lit("-"), F.xxhash64("page_id", "url"))  # matches nothing, and spreads the rows
    rows = rows.withColumn("key", F.when(F.col("common").isNull(), F.col("digest")).otherwise(apart))
    rare = shared.where(F.col("copies") <= bound).select(F.col("digest").alias("key"), "first")
    return rows.join(rare, "key", "left").select("page_id", "url", "payload", "digest", F.coalesce("common", "first").alias("first"))


def _uri(url: str | None) -> str | None:
    """The address with blanks, control and non-ASCII characters escaped, so that it fits a header line."""
    return None if url is None else quote(url, safe="".join(map(chr, range(0x21, 0x7F))))


def _headers(first: str, fields: dict) -> bytes:
    lines = [first, *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return "\r\n".join([*lines, "", ""]).encode()


def _record(row: dict, record_id: uuid.UUID, date: str) -> bytes:
    """A page as a response record, or as a revisit if another page holds its payload."""
    first, payload = row["first"], row["payload"]
    revisit = first is not None and first["page_id"] is not None and first["page_id"] != row["page_id"]
    block = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:uuid:{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _uri(row["url"]),
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "Page-ID": row["page_id"],
    }
    if revisit:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To-Target-URI": _uri(first["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": first["page_id"],
        }
    else:
        block += payload
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}
    return b"".join([_headers("WARC/1.1", fields), block, b"\r\n\r\n"])


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary of what the records have in common; None if they are too few or too small for one."""
    size = min(DICTIONARY_BYTES, sum(map(len, records)) // 8)
    try:
        return zstandard.train_dictionary(size, records, k=1024, d=8, level=LEVEL)
    except zstandard.ZstdError:
        return None


def _write(records: Iterator[bytes], name: Callable[[int], str], files: FileSystem) -> Iterator[tuple[str, int, int]]:
    """Writes archives until the records are used up; yields path, records and bytes of each."""
    for number, first in enumerate(records):
        held, size = [first], len(first)
        while size < SAMPLE_BYTES and (record := next(records, None)) is not None:
            held.append(record)
            size += len(record)
        dictionary, path, count = build_dictionary(held), name(number), 0
        compress = zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_checksum=True).compress
        with files.open_output_stream(path, compression=None) as out:
            if dictionary:
                content = dictionary.as_bytes()
                out.write(struct.pack("<II", DICTIONARY_FRAME, len(content)) + content)
            for record in chain(held, records):
                out.write(compress(record))
                count += 1
                if count >= len(held) and out.tell() >= ARCHIVE_BYTES:
                    break
            size = out.tell()
        yield path, count, size


def write_archives(pages: DataFrame, folder: str, date: datetime | None = None) -> DataFrame:
    """Archives the pages under ``folder``, a path or URI that all executors reach; returns path, records and bytes.

    ``pages`` has page_id, url and html; other columns are left out. The payload is the html in UTF-8, a
    null one empty. Of pages with equal payloads of at least LEAST_SHARED bytes, that with the smallest id keeps it
    and the others refer to it; rows that repeat this id keep it too. A null id never counts
    as the smallest. ``date`` is the date of the records, by default now. Archives that a failed
    attempt of a task leaves behind are not listed in the result.
    """
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    spark = pages.sparkSession
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hadoop)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        stem = f"{root}/pages-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:12]}"
        ids = uuid.uuid5(uuid.NAMESPACE_URL, stem)
        rows = (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows))
        records = (_record(row, uuid.uuid5(ids, str(i)), stamp) for i, row in enumerate(rows))
        for written in _write(records, lambda n: f"{stem}-{n}.warc.zst", files):
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in written], ["path", "records", "bytes"])

    return stash(with_first_copies(pages).mapInArrow(run, _ARCHIVES), "archives")


def archived_records(path: str) -> Iterator[io.BytesIO]:
    """The records of an archive, each decompressed from its own frame."""
    files, name = FileSystem.from_uri(path)
    with files.open_input_file(name) as source:
        magic, size = struct.unpack("<II", source.read(8).ljust(8, b"\0"))
        dictionary = zstandard.ZstdCompressionDict(source.read(size)) if magic == DICTIONARY_FRAME else None
        if not dictionary:
            source.seek(0)
        decompressor, data = zstandard.ZstdDecompressor(dict_data=dictionary), source.read(CHUNK_BYTES)
        while data:
            frame, parts = decompressor.decompressobj(), []
            while not frame.eof:
                if not data:
                    raise EOFError(f"{path} ends within a record")
                parts.append(frame.decompress(data))
                data = frame.unused_data or source.read(CHUNK_BYTES)
            yield io.BytesIO(b"".join(parts))


def _fields(stream: io.BytesIO) -> dict[str, str]:
    """Header lines up to the next empty one, by name; the line before them names the protocol."""
    stream.readline()
    fields = {}
    while line := stream.readline().strip():
        name, _, value = line.decode().partition(":")
        fields[name] = value.strip()
    return fields


def _records(path: str) -> Iterator[dict]:
    for record in archived_records(path):
        fields, http = _fields(record), _fields(record)
        page_id, refers_to = fields.get("Page-ID"), fields.get("Refers-To-Page-ID")
        yield {
            "archive": path,
            "record_type": fields["WARC-Type"],
            "page_id": page_id and int(page_id),
            "target_uri": fields.get("WARC-Target-URI"),
            "refers_to": refers_to and int(refers_to),
            "payload_bytes": int(http["Content-Length"]),
            "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            "payload": record.read().removesuffix(b"\r\n\r\n") if fields["WARC-Type"] == "response" else None,
        }


def read_archives(archives: DataFrame) -> DataFrame:
    """One row for each record of the archives that ``archives`` names by ``path``.

    A revisit has no payload; ``refers_to`` is the id of the page that holds it. payload_bytes and
    payload_digest are those of the full payload, as recorded.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for record in chain.from_iterable(_records(p) for batch in batches for p in batch["path"].to_pylist()):
            held.append(record)
            size += len(record["payload"] or b"")
            if size >= READ_BYTES or len(held) >= 10_000:
                yield pa.RecordBatch.from_pylist(held, _RECORDS)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, _RECORDS)

    columns = "archive string, record_type string, page_id long, target_uri string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    return archives.select("path").repartitionByRange(max(1, archives.count()), "path").mapInArrow(run, columns)
