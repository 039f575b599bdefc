"""Web archives: writing pages as WARC records and reading damaged archives.

Pages are written as response records; a page whose payload equals that of a
page with a smaller id becomes a revisit record that refers to it and carries no
payload. Archives hold a bounded number of WARC 1.1 records, each a gzip member
of its own.

The reader checks every record: its version line, its header, its length, the
blank lines after it and its payload's digest. Where a check fails it searches
for the next valid gzip member or version line, goes on from there, and reports
the bytes it passed over as a gap, so one damaged record costs only itself.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealbook.sources.store import materialize, workspace_dir

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_MARK = re.compile(rb"WARC/1\.|\x1f\x8b\x08")
_EMPTY_MEMBER = gzip.compress(b"", mtime=0)
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 in base 32: each 5 hex digits give 4 of its characters."""
    digits = F.sha1(payload.cast("binary"))

    def character(i: Column) -> Column:
        twenty_bits = F.conv(F.substring(digits, (i / 4).cast("int") * 5 + 1, F.lit(5)), 16, 10).cast("int")
        five_bits = (twenty_bits / F.pow(F.lit(32), 3 - i % 4)).cast("int") % 32
        return F.substring(F.lit(_BASE32), five_bits + 1, F.lit(1))
    return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(31)), character), "")


@F.pandas_udf(T.BinaryType())
def _members(records: pd.Series) -> pd.Series:
    """Each record as a gzip member without its last byte, which is zero: it is
    the top byte of the record's length. Where that is not zero, from 16 MB on,
    an empty member follows."""
    def member(record: bytes) -> bytes:
        packed = gzip.compress(record, 6, mtime=0)
        return (packed if packed[-1] == 0 else packed + _EMPTY_MEMBER)[:-1]
    return records.map(member)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", date: str = "1970-01-01T00:00:00Z",
                   records_per_file: int = 1_000) -> None:
    """Write one record per page into a new folder. A null payload is empty. A page
    without id gets a record whose id names none; it may revisit another's payload. A
    null url is left out of the record; white space and control characters in
    one are percent-encoded. `date` stands for the unknown time of capture."""
    pages = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).alias("url"),
                         F.coalesce(F.col(payload_col), F.lit("")).alias("payload"))
    pages = pages.withColumn("digest", sha1_base32(F.col("payload")))
    # Written first, so that Spark knows their size: few repeated digests go to the
    # pages, and with many it can split a very common one.
    firsts = materialize(pages.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
                         .where("n > 1").drop("n"))
    pages = pages.join(firsts, "digest", "left").withColumn(
        "revisit", F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("page_id")))
    url, nothing = F.col("url"), F.lit("")
    for c in [*range(33), 127]:
        url = F.replace(url, F.lit(chr(c)), F.lit(f"%{c:02X}"))

    def field(name: str, *value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), *[F.lit(v) if isinstance(v, str) else v for v in value], F.lit("\r\n"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    field("Content-Length", F.octet_length("payload").cast("string")), F.lit("\r\n"))
    block = F.concat(http, F.when(F.col("revisit"), "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        F.when(F.col("revisit"), field("WARC-Type", "revisit")).otherwise(field("WARC-Type", "response")),
        field("WARC-Record-ID", "<urn:page:", F.coalesce(F.col("page_id").cast("string"), nothing), ">"),
        field("WARC-Date", date),
        F.coalesce(field("WARC-Target-URI", url), nothing),
        field("WARC-Payload-Digest", "sha1:", F.col("digest")),
        F.when(F.col("revisit"), F.concat(
            field("WARC-Profile", _PROFILE),
            field("WARC-Refers-To", "<urn:page:", F.col("first").cast("string"), ">"))).otherwise(nothing),
        field("Content-Type", "application/http;msgtype=response"),
        field("Content-Length", F.octet_length("block").cast("string")),
        F.lit("\r\n"), F.col("block"), F.lit("\r\n\r\n"))
    # The writer ends each row with the separator, here the last byte of the member.
    (pages.withColumn("block", block).select(_members(record.cast("binary")).cast("string").alias("value"))
     .write.option("maxRecordsPerFile", records_per_file).option("lineSep", "\0").text(path))


def _record(data: bytes, at: int) -> tuple[dict, bytes, int]:
    """The record at a version line: header, block and end. ValueError if a
    check fails."""
    stop = data.find(b"\r\n\r\n", at)
    if stop < 0:
        raise ValueError("header without end")
    version, *lines = data[at:stop].split(b"\r\n")
    if not re.fullmatch(rb"WARC/1\.[01]", version):
        raise ValueError("no version line")
    header = {}
    for line in lines:
        name, colon, value = line.partition(b":")
        if not colon:
            raise ValueError("header line without name")
        name = name.strip().lower().decode("latin-1")
        if name in header and name != "warc-concurrent-to":  # two headers run together
            raise ValueError("header field repeated")
        header[name] = value.strip().decode("utf-8", "replace")
    size = header.get("content-length", "")
    if not size.isdecimal():
        raise ValueError("no length")
    begin, end = stop + 4, stop + 4 + int(size)
    if data[end:end + 4] != b"\r\n\r\n":
        raise ValueError("length does not fit")
    block = data[begin:end]
    digest = header.get("warc-payload-digest", "")
    if header.get("warc-type") == "response" and digest.startswith("sha1:"):
        payload = block.partition(b"\r\n\r\n")[2]
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest[5:]:
            raise ValueError("payload digest differs")
    return header, block, end + 4


def _member(data: bytes, at: int) -> tuple[list[tuple[dict | None, bytes | str]], int]:
    """Records and gaps in the gzip member at `at`, and its end, with the empty
    members after it. ValueError if it holds no valid record."""
    content, end = _unzipped(data, at)
    found = [(header, block) for _, _, header, block in salvage(content)]
    if all(header is None for header, _ in found):
        raise ValueError(found[0][1] if found else "empty gzip member")
    while data.startswith(_EMPTY_MEMBER, end):
        end += len(_EMPTY_MEMBER)
    return found, end


def _unzipped(data: bytes, at: int, step: int = 1 << 16) -> tuple[bytes, int]:
    """Content and end of the gzip member at `at`."""
    unzip, parts = zlib.decompressobj(31), []
    try:
        while not unzip.eof and at < len(data):
            parts.append(unzip.decompress(data[at:at + step]))
            at = min(at + step, len(data))
    except zlib.error as e:
        raise ValueError(f"damaged gzip member: {e}") from None
    if not unzip.eof:
        raise ValueError("gzip member without end")
    return b"".join(parts), at - len(unzip.unused_data)


def salvage(data: bytes) -> Iterator[tuple[int, int, dict | None, bytes | str]]:
    """Records of an archive as (from, to, header, block), and the gaps between
    them as (from, to, None, reason). What lies in one gzip member has the
    bounds of that member."""
    at, gap, reason = 0, None, ""
    while at < len(data):
        try:
            if data.startswith(b"\x1f\x8b", at):
                found, end = _member(data, at)
            else:
                header, block, end = _record(data, at)
                found = [(header, block)]
        except ValueError as e:
            if gap is None:
                gap, reason = at, str(e)
            mark = _MARK.search(data, at + 1)
            at = mark.start() if mark else len(data)
            continue
        if gap is not None:
            yield gap, at, None, reason
            gap = None
        for header, block in found:
            yield at, end, header, block
        at = end
    if gap is not None:
        yield gap, len(data), None, reason


_RECORD = ("file string, start bigint, stop bigint, record_type string, record_id string, refers_to string, "
           "url string, payload_digest string, payload_bytes bigint, payload binary, damage string")


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record and per gap of every archive in a folder.

    A gap has the record_type `gap` and says in `damage` which check failed
    where it begins. payload_bytes is the length of the full payload, which a
    revisit's own block does not hold; without `payloads` their bytes are left
    out. An archive is read as a whole, so it must fit in a task's memory."""
    def rows(file: str, data: bytes):
        for start, stop, header, block in salvage(data):
            if header is None:
                yield file, start, stop, "gap", None, None, None, None, None, None, block
                continue
            http, _, payload = block.partition(b"\r\n\r\n")
            size = re.search(rb"(?im)^content-length: *(\d+)", http)
            yield (file, start, stop, header.get("warc-type"), header.get("warc-record-id"),
                   header.get("warc-refers-to"), header.get("warc-target-uri"),
                   header.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                   int(size[1]) if size else len(payload), payload if payloads else None, None)

    types = [pa.string(), pa.int64(), pa.int64(), *[pa.string()] * 5, pa.int64(), pa.binary(), pa.string()]
    names = [c.split()[0] for c in _RECORD.split(", ")]

    def run(batches):
        for batch in batches:
            for file, content in zip(batch.column("path"), batch.column("content")):
                found = list(rows(file.as_py(), content.as_py()))
                if found:
                    yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), types)], names=names)
    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(run, _RECORD)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every crawled page, then list the archives' records: which pages
    hold their payload and which refer to an equal one."""
    path = f"{workspace_dir(spark)}/archives/{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(f"{source_dir}/pages.parquet"), path)

    def page(column: str) -> Column:
        return F.regexp_extract(column, "<urn:page:(-?[0-9]+)>", 1).try_cast("bigint")
    return read_archives(spark, path, payloads=False).where("record_type != 'gap'").select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page("refers_to").alias("refers_to"))
