"""Archives written and read back, and records recovered from damaged ones."""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid

from dealbook.llm.warc import read_archives, salvage, write_archives
from dealbook.sources.store import workspace_dir

HTML = ["<p>é</p>", "", None, "WARC/1.1\r\nWARC-Type: response\r\n\r\n", "a\r\n\r\nb\n", "x" * 300_000, "<p>é</p>", None,
        "\x00\x1f tail\n\r", "y" * 17_000_000]


def written(spark, rows):
    path = f"{workspace_dir(spark)}/archives/{uuid.uuid4().hex}"
    write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string, digest string"), path,
                   records_per_file=3)
    return path


def test_pages_come_back(spark):
    rows = [(i + 5, None if i == 3 else f"http://a.b/{i} \r\nü", h, "x") for i, h in enumerate(HTML)]
    got = {r.record_id: r for r in read_archives(spark, written(spark, rows)).collect()}
    assert len(got) == len(rows)
    first = {}
    for i, url, html, _ in rows:
        r, payload = got[f"<urn:page:{i}>"], (html or "").encode()
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert r.payload_bytes == len(payload)
        assert r.url == (url and url.replace(" \r\n", "%20%0D%0A"))
        if payload in first:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("revisit", f"<urn:page:{first[payload]}>", b"")
        else:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, payload)
        first.setdefault(payload, i)


def test_pages_without_id(spark):
    rows = [(None, None, "same", "x"), (3, None, "same", "x"), (2, None, "same", "x"), (None, None, "own", "x"),
            (None, None, "own", "x"), (4, None, "one", "x"), (4, None, "one", "x")]
    got = read_archives(spark, written(spark, rows)).collect()
    assert sorted((r.record_id, r.record_type, str(r.refers_to)) for r in got) == [
        ("<urn:page:2>", "response", "None"), ("<urn:page:3>", "revisit", "<urn:page:2>"),
        ("<urn:page:4>", "response", "None"), ("<urn:page:4>", "response", "None"),
        ("<urn:page:>", "response", "None"), ("<urn:page:>", "response", "None"), ("<urn:page:>", "revisit", "<urn:page:2>")]


def test_empty_table(spark):
    assert read_archives(spark, written(spark, [])).collect() == []


def record(n: int, payload: bytes) -> bytes:
    digest = base64.b32encode(hashlib.sha1(payload).digest())
    block = b"HTTP/1.1 200 OK\r\n\r\n" + payload
    return (b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:%d>\r\nWARC-Payload-Digest: sha1:%s\r\n"
            b"Content-Length: %d\r\n\r\n%s\r\n\r\n" % (n, digest, len(block), block))


def test_salvage_goes_on_after_damage():
    """The archives are damaged on purpose for this test."""
    parts = [record(i, b"payload %d WARC/1.0 \x1f\x8b\x08" % i * 20) for i in range(8)]
    for pack in (bytes, gzip.compress):
        packed = [pack(p) for p in parts]
        flipped = bytearray(packed[2])
        flipped[len(flipped) // 2] ^= 0xFF
        data = b"".join([packed[0], packed[1], flipped, packed[3], b"junk", packed[4], packed[5][:50], packed[6],
                         packed[7][:-9]])
        found = list(salvage(data))
        assert [h["warc-record-id"] for _, _, h, _ in found if h] == [f"<urn:page:{i}>" for i in (0, 1, 3, 4, 6)]
        spans = [(a, b) for a, b, _, _ in found]
        assert spans[0][0] == 0 and spans[-1][1] == len(data)
        assert all(x[1] == y[0] for x, y in zip(spans, spans[1:]))  # every byte is in a record or a gap
        assert [b - a for a, b, h, _ in found if not h] == [len(flipped), 4, 50, len(packed[7]) - 9]


def test_member_of_several_records():
    """One of the records is damaged on purpose for this test."""
    parts = [record(i, b"payload %d" % i) for i in range(5)]
    data = gzip.compress(b"".join(parts))
    assert [h["warc-record-id"] for _, _, h, _ in salvage(data)] == [f"<urn:page:{i}>" for i in range(5)]
    parts[2] = parts[2].replace(b"payload 2", b"payload 3")
    found = list(salvage(gzip.compress(b"".join(parts)) + gzip.compress(record(7, b"next"))))
    assert [h and h["warc-record-id"][10:-1] for _, _, h, _ in found] == ["0", "1", None, "3", "4", "7"]
