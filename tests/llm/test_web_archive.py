"""Archives read back against the pages that went in: payloads, revisits, and the file format itself."""

from __future__ import annotations

import hashlib
import struct

import zstandard

from facetlake.llm import web_archive
from facetlake.llm.web_archive import DICTIONARY_FRAME, archived_records, read_archives, write_archives


def _pages() -> list[tuple]:
    """Made-up pages: copies in groups of several sizes, short, empty, null and very long ones."""
    html = [f"<html><body><p>Page {i % 90} of the catalogue</p>{'é' * (i % 90)}<footer>all rights</footer></body></html>" for i in range(300)]
    rows = [(i, f"http://site.example/{i}?q=a b\r\nX: é", h) for i, h in enumerate(html)]
    rows += [(400 + i, "http://site.example/hot", "hot " * 40) for i in range(200)]
    rows += [(700, None, None), (701, "", ""), (702, "u", "x" * 99), (703, "u", "x" * 99), (704, "u", "é" * 50), (705, "u", "é" * 50)]
    rows += [(706, "u", "long " * 400_000), (706, "u", "long " * 400_000), (None, "u", "é" * 50), (None, "v", "alone " * 30), (-5, "w", "x" * 99)]
    return rows


def test_round_trip(spark, tmp_path):
    rows = _pages()
    pages = spark.createDataFrame([(*r, "other") for r in rows], "page_id long, url string, html string, digest string")
    archives = write_archives(pages.repartition(3), str(tmp_path / "archives"))
    got = read_archives(archives).collect()
    bodies = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    owner = {}
    for page_id, body in bodies:
        if len(body) >= 100 and page_id is not None:
            owner[body] = min(page_id, owner.get(body, page_id))
    expected = []
    for page_id, body in bodies:
        first = owner.get(body, page_id)
        refers_to = None if first == page_id else first
        kept = body if refers_to is None else None
        expected.append((page_id, "revisit" if kept is None else "response", refers_to, len(body), hashlib.sha256(body).hexdigest(), kept))
    found = [(r["page_id"], r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"], r["payload"] and bytes(r["payload"])) for r in got]
    order = lambda r: (r[0] is None, r[0] or 0, r[4])
    assert sorted([(*r[:5], r[5] or None) for r in found], key=order) == sorted([(*r[:5], r[5] or None) for r in expected], key=order)
    assert sum(r["records"] for r in archives.collect()) == len(rows)
    uris = {r["page_id"]: r["target_uri"] for r in got}
    assert uris[1] == "http://site.example/1?q=a%20b%0D%0AX:%20%C3%A9" and uris[700] is None


def test_each_record_is_a_frame_of_its_own(spark, tmp_path):
    archives = write_archives(spark.createDataFrame(_pages(), "page_id long, url string, html string"), str(tmp_path))
    path = max(archives.collect(), key=lambda r: r["records"])["path"]
    with open(path, "rb") as file:
        data = file.read()
    magic, size = struct.unpack("<II", data[:8])
    assert magic == DICTIONARY_FRAME
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8 : 8 + size]))
    at, records = 8 + size, []
    while at < len(data):
        frame = reader.decompressobj()
        records.append(frame.decompress(data[at:]))
        at = len(data) - len(frame.unused_data)
    assert all(r.startswith(b"WARC/1.1\r\nWARC-Type: ") and r.endswith(b"\r\n\r\n") for r in records)
    assert [r.read() for r in archived_records(path)] == records


def test_archives_are_closed_at_their_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "SAMPLE_BYTES", 2000)
    monkeypatch.setattr(web_archive, "ARCHIVE_BYTES", 4000)
    written = []

    class Files:
        def open_output_stream(self, path, compression):
            return open(tmp_path / path, "wb")

    records = [f"WARC/1.1 record {i} {hashlib.sha256(str(i).encode()).hexdigest() * 4}".encode() for i in range(200)]
    for path, count, size in web_archive._write(iter(records), lambda n: f"a{n}", Files()):
        assert (tmp_path / path).stat().st_size == size
        written.append(count)
    assert sum(written) == len(records) and len(written) > 3


def test_no_pages(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(none, str(tmp_path))).collect() == []
