"""Write pages to WARC archives and read archives back in splits.

Every record is a gzip member of its own, so an archive can be read from any
member on.  Reading deals byte ranges of the files to tasks.  A task looks
for gzip magic in its range, accepts a candidate only if it decodes to a WARC
header, and from there follows member after member; it owns the records that
start in its range, also when they end beyond it.
"""

from __future__ import annotations

import base64
import hashlib
import sys
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Code from this module runs in Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAGIC = b"\x1f\x8b\x08"
READ = 1 << 20
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "record_id string, record_type string, url string, date string, refers_to string, payload_digest string, "
    "payload_bytes long, payload string"
)


def record_id(page: object) -> str:
    """A record id that names the page."""
    return f"<urn:x-page:{'' if page is None else page}>"


def _member(row) -> bytes:
    """A gzip member with the WARC record of a page, without its last byte,
    which is zero."""
    payload = (row.html or "").encode("utf-8", "replace")
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    lines = [f"WARC-Record-ID: {record_id(row.page)}", f"WARC-Date: {row.date}", f"WARC-Payload-Digest: sha1:{digest}"]
    if row.url is not None:
        lines.append(f"WARC-Target-URI: {' '.join(row.url.split())}")
    head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block = f"{head}Content-Length: {len(payload)}\r\n\r\n".encode()
    if row.revisit:
        lines += ["WARC-Type: revisit", f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: {record_id(row.refers_to)}"]
    else:
        lines.append("WARC-Type: response")
        block += payload
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    record = "WARC/1.1\r\n" + "\r\n".join(lines) + "\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    member = packer.compress(record.encode("utf-8", "replace") + block + b"\r\n\r\n") + packer.flush()
    if member[-1]:
        # Only records of 16 MiB and more; an empty member ends in zero.
        empty = zlib.compressobj(6, zlib.DEFLATED, 31)
        member += empty.compress(b"") + empty.flush()
    return member[:-1]


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        batch = batch.astype(object).where(batch.notna(), None)
        yield pd.DataFrame({"member": [_member(row) for row in batch.itertuples(index=False)]})


def plan_records(
    pages: DataFrame, id_col: str, url_col: str, html_col: str, least_bytes: int, most_broadcast: int = 200_000
) -> DataFrame:
    """``page, url, html, revisit, refers_to``: of pages with equal content of
    at least ``least_bytes`` bytes, the one with the largest id is stored and
    the others refer to it.  Null ids come last; where rows repeat the largest
    id, the first of them by address is stored.  Contents with copies are
    broadcast up to ``most_broadcast`` of them, and joined by shuffle beyond."""
    rows = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    content = F.coalesce("html", F.lit(""))
    # Small pages are never compared, so each gets a place of its own.
    digest = F.when(F.octet_length(content) >= least_bytes, F.sha1(content.cast("binary")))
    rows = rows.withColumn("digest", digest)
    shared = rows.where(F.col("digest").isNotNull()).groupBy(F.col("digest").alias("shared")).agg(
        F.max("page").alias("refers_to"), F.count(F.lit(1)).alias("copies")
    ).where(F.col("copies") > 1).checkpoint()
    if shared.count() <= most_broadcast:
        # Then no page has to move to find out whether it has copies.
        shared = F.broadcast(shared)
    again = F.row_number().over(Window.partitionBy("digest", "page", "shared").orderBy("url")) > 1
    joined = rows.join(shared, F.col("digest") == F.col("shared"), "left")
    # Only rows that share their content can be revisits; the rest skip the numbering.
    single = joined.where(F.col("shared").isNull() | ~F.col("page").eqNullSafe(F.col("refers_to")))
    leading = joined.where(F.col("shared").isNotNull() & F.col("page").eqNullSafe(F.col("refers_to")))
    return single.withColumn("revisit", F.col("shared").isNotNull()).unionByName(leading.withColumn("revisit", again)).select(
        "page", "url", "html", "revisit", "refers_to"
    )


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    least_bytes: int = 1000, date: str = "2024-01-01T00:00:00Z",
) -> None:
    """Write one WARC record per row of ``pages`` to gzip archives in the new
    folder ``folder``.  Null pages have an empty payload.

    Spark's own text writer stores the files, so they land on any file system
    and only once, whatever tasks are retried.  It ends each row with a zero
    byte, which is how every member ends: the top byte of its length.
    """
    planned = plan_records(pages, id_col, url_col, html_col, least_bytes).withColumn("date", F.lit(date))
    # As text, since a null would turn the numbers beside it into fractions.
    planned = planned.withColumns({c: F.col(c).cast("string") for c in ("page", "refers_to")})
    members = planned.mapInPandas(_members, "member binary")
    members.select(F.col("member").cast("string").alias("value")).write.option("lineSep", "\x00").text(folder)


class _Archive:
    """Reads of an archive at any offset, through one block held in memory."""

    def __init__(self, path: str):
        if path.startswith("file:/") and not path.startswith("file://"):
            path = "file://" + path[5:]
        system, name = fs.FileSystem.from_uri(path)
        self.file = system.open_input_file(name)
        self.base, self.block = 0, b""

    def at(self, offset: int, size: int) -> memoryview:
        """Up to ``size`` bytes from ``offset``; fewer only at the end."""
        if not self.base <= offset <= offset + size <= self.base + len(self.block):
            self.base, self.block = offset, self.file.read_at(max(READ, size), offset)
        return memoryview(self.block)[offset - self.base:offset - self.base + size]

    def member(self, offset: int, step: int = 1 << 14) -> tuple[bytes, int] | None:
        """The record in the gzip member at ``offset`` and where the member
        ends; ``None`` if no whole member with a WARC record starts there."""
        unpack, out, at = zlib.decompressobj(31), [], offset
        try:
            while not unpack.eof:
                piece = self.at(at, step)
                if not len(piece):
                    return None
                out.append(unpack.decompress(piece))
                at += len(piece)
                if out[0] and not out[0].startswith(b"WARC/"[:len(out[0])]):
                    return None
        except zlib.error:
            return None
        record = b"".join(out)
        return (record, at - len(unpack.unused_data)) if record.startswith(b"WARC/") else None

    def next_magic(self, offset: int, end: int) -> int | None:
        """The first place from ``offset`` and before ``end`` with gzip magic."""
        while offset < end:
            block = bytes(self.at(offset, min(READ, end - offset + len(MAGIC) - 1)))
            found = block.find(MAGIC)
            if found >= 0:
                return offset + found if offset + found < end else None
            if len(block) < len(MAGIC):
                return None
            offset += len(block) - len(MAGIC) + 1
        return None

    def records(self, start: int, end: int) -> Iterator[bytes]:
        """Records whose members start from ``start`` and before ``end``."""
        at = self.next_magic(start, end)
        while at is not None and at < end:
            found = self.member(at)
            if found:
                yield found[0]
                at = found[1]
            else:
                at = self.next_magic(at + 1, end)


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def parse_record(record: bytes, with_payload: bool = True) -> tuple:
    """The values of ``RECORDS`` of one record.  Of revisits, which store no
    payload, size and digest are those of the page they stand for."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[:int(fields.get("content-length", 0))]
    http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    if fields.get("warc-type") == "revisit":
        size = int(_fields(http).get("content-length", 0))
        digest = base64.b32decode(fields.get("warc-payload-digest", "sha1:").partition(":")[2]).hex()
        text = None
    else:
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
        text = payload.decode("utf-8", "replace") if with_payload else None
    return (fields.get("warc-record-id"), fields.get("warc-type"), fields.get("warc-target-uri"), fields.get("warc-date"),
            fields.get("warc-refers-to"), digest, size, text)


def read_archives(spark: SparkSession, folder: str, split_bytes: int = 32 << 20, with_payload: bool = True) -> DataFrame:
    """One row per record of the gzip WARC files in ``folder``, columns as in
    ``RECORDS``; any member-wise compressed archive will do.

    Each task reads ``split_bytes`` of a file, so one large archive is read
    by many tasks.  Empty folders and files give no rows.
    """
    names = [f.split()[0] for f in RECORDS.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start, end in zip(batch["path"], batch["start"], batch["end"]):
                rows, held = [], 0
                for record in _Archive(path).records(int(start), int(end)):
                    rows.append(parse_record(record, with_payload))
                    held += len(record)
                    if held > 16 << 20:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names)

    files = spark.read.format("binaryFile").load(folder).select("path", "length").where("length > 0")
    ranges = files.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes).cast("long"))).alias("start"))
    ranges = ranges.withColumn("end", F.col("start") + split_bytes)
    return ranges.repartition(max(1, ranges.count()), "path", "start").mapInPandas(read, RECORDS)
