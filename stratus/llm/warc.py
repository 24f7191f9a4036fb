"""Write web pages as WARC archives and read such archives record by record.

Archives hold one gzip member per record. Tasks open them through Arrow's file systems, so
paths may be local to a shared mount or on HDFS, S3 or GCS.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators.groups import with_group_values
from stratus.sources.objects import file_system
from stratus.sources.tables import read_table, scratch_dir, stored

CHUNK = 1 << 20
# How a gzip member starts, and packed bytes that are enough to tell what is in it.
GZIP_HEAD, HEAD_BYTES = b"\x1f\x8b\x08", 4096
# Archives of about this size suit one task each; a larger partition starts another file.
ARCHIVE_BYTES = 1 << 30
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORDS = (
    "archive string, record_id string, record_type string, target_uri string, refers_to string, "
    "payload_bytes long, payload_digest string, digest_ok boolean, payload binary"
)


def _sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(record_id: str, url: str | None, payload: bytes, refers_to: str | None) -> bytes:
    """One gzip member: a response with its payload, or a revisit that names the response."""
    block = HTTP_HEAD + (b"" if refers_to else payload)
    fields = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": url and quote(url, safe="!#$%&'()*+,/:;=?@[]~"),
        "WARC-Refers-To": refers_to and f"<{refers_to}>",
        "WARC-Profile": refers_to and "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Payload-Digest": f"sha1:{_sha1(payload)}",
        "WARC-Block-Digest": f"sha1:{_sha1(block)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v) + "\r\n"
    member = zlib.compressobj(wbits=31)
    return member.compress(head.encode() + block + b"\r\n\r\n") + member.flush()


def write_warc(pages: DataFrame, path: str) -> DataFrame:
    """Write `pages` (record_id, url, payload, refers_to) as archives under `path`.

    A NULL payload is written as an empty one; without pages there are no archives.

    Returns the stored list of finished archives. A repeated task writes under a new name,
    and its earlier file is not on the list, so read exactly the listed files.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = None
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    name = f"{path}/{uuid.uuid4().hex}.warc.gz"
                    system, local = file_system(name)
                    system.create_dir(local.rpartition("/")[0], recursive=True)
                    out, written = system.open_output_stream(local, compression=None), 0
                written += out.write(_record(row.record_id, row.url, row.payload, row.refers_to))
                if written >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pd.DataFrame({"archive": [name], "bytes": [written]})
        if out is not None:
            out.close()
            yield pd.DataFrame({"archive": [name], "bytes": [written]})

    columns = pages.select("record_id", "url", F.coalesce("payload", F.lit(b"")).alias("payload"), "refers_to")
    return stored(columns.mapInPandas(write, "archive string, bytes long"), "archives")


class _Members:
    """The gzip members of a stream, inflated a chunk at a time. A damaged one ends where it breaks."""

    def __init__(self, stream):
        self.stream, self.packed, self.plain, self.member, self.damaged = stream, b"", bytearray(), None, False

    def next_member(self) -> bool:
        """Go to the next member, after `finish`; is there one?"""
        self.packed = self.packed or self.stream.read(CHUNK)
        self.member, self.damaged = zlib.decompressobj(wbits=31), False
        return bool(self.packed)

    def finish(self) -> None:
        """Skip what is left of this member, which also checks its end."""
        self.plain.clear()
        while self._inflate():
            self.plain.clear()

    def _inflate(self) -> bool:
        """Add at most a chunk of plain bytes; False at the end of the member or the file."""
        if self.damaged or self.member.eof:
            return False
        self.packed = self.packed or self.stream.read(CHUNK)
        if not self.packed:
            self.damaged = True
            return False
        try:
            self.plain += self.member.decompress(self.packed, CHUNK)
        except zlib.error:
            self.damaged = True
            self._find_head()
            return False
        self.packed = self.member.unused_data if self.member.eof else self.member.unconsumed_tail
        return True

    def _find_head(self) -> None:
        """Drop packed bytes up to the next member that holds a record."""
        self.packed = self.packed[1:]
        while True:
            at = self.packed.find(GZIP_HEAD)
            # A member's first bytes lie within so many packed ones.
            if at < 0 or len(self.packed) - at < HEAD_BYTES:
                more = self.stream.read(CHUNK)
                self.packed = self.packed[at if at >= 0 else -len(GZIP_HEAD) :] + more
                if more:
                    continue
                at = self.packed.find(GZIP_HEAD)
            if at < 0:
                self.packed = b""
                return
            self.packed = self.packed[at:]
            try:
                if zlib.decompressobj(wbits=31).decompress(self.packed[:HEAD_BYTES], 5) == b"WARC/":
                    return
            except zlib.error:
                pass
            self.packed = self.packed[1:]

    def until(self, mark: bytes) -> bytes:
        """The bytes up to and including `mark`, or all that is left without it."""
        while (at := self.plain.find(mark)) < 0 and self._inflate():
            pass
        return self._take(at + len(mark) if at >= 0 else len(self.plain))

    def exactly(self, n: int) -> Iterator[bytes]:
        """The next n bytes in pieces; fewer if the member ends early."""
        while n > 0 and (self.plain or self._inflate()):
            piece = self._take(min(n, len(self.plain)))
            n -= len(piece)
            yield piece

    def _take(self, n: int) -> bytes:
        taken = bytes(self.plain[:n])
        del self.plain[:n]
        return taken


def read_records(stream, keep_payload: bool = True) -> Iterator[dict]:
    """The records of one archive in order.

    The block is framed by Content-Length. The payload is what follows the HTTP head. A
    response's payload and a record's block are checked against their digests; a record
    that is cut short or altered has digest_ok false, and what can't be read of it is NULL or
    missing. Reading goes on with the next record. A revisit has no payload of its own.
    """
    members = _Members(stream)
    while members.next_member():
        head = members.until(b"\r\n\r\n").decode("utf-8", "replace").split("\r\n")
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head[1:])}
        stated_length = fields.get("content-length", "")
        length = int(stated_length) if stated_length.isdecimal() else 0
        seen, http, kept = 0, bytearray(), []
        block, payload, in_payload, size = hashlib.sha1(), hashlib.sha1(), "application/http" not in fields.get("content-type", ""), 0
        for piece in members.exactly(length):
            block.update(piece)
            seen += len(piece)
            if not in_payload:
                http += piece
                if (at := http.find(b"\r\n\r\n")) < 0:
                    continue
                piece, in_payload = bytes(http[at + 4 :]), True
            payload.update(piece)
            size += len(piece)
            if keep_payload:
                kept.append(piece)
        members.finish()
        revisit = fields.get("warc-type") == "revisit"
        stated = fields.get("warc-payload-digest", "").removeprefix("sha1:")
        found = {"warc-block-digest": base64.b32encode(block.digest()).decode()}
        if not revisit:
            found["warc-payload-digest"] = base64.b32encode(payload.digest()).decode()
        yield {
            "record_id": fields.get("warc-record-id", "").strip("<>") or None,
            "record_type": fields.get("warc-type"),
            "target_uri": fields.get("warc-target-uri"),
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "payload_bytes": None if revisit else size,
            "payload_digest": stated or found.get("warc-payload-digest"),
            "digest_ok": not members.damaged and stated_length.isdecimal() and seen == length and all(fields.get(k, f"sha1:{v}") == f"sha1:{v}" for k, v in found.items()),
            "payload": b"".join(kept) if keep_payload and not revisit else None,
        }


def read_warc(archives: DataFrame, keep_payload: bool = True, batch_bytes: int = 16 << 20) -> DataFrame:
    """The records of the archives listed in the column `archive`, each read by one task.

    Tasks hold a chunk of the file and one batch of records. Without payloads, size and
    digest are still those of the whole payload.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in RECORDS.split(", ")]
        for batch in batches:
            for archive in batch["archive"]:
                system, local = file_system(archive)
                with system.open_input_stream(local, compression=None) as stream:
                    rows, held = [], 0
                    for record in read_records(stream, keep_payload):
                        rows.append(record | {"archive": archive})
                        held += len(record["payload"] or b"") + 500
                        if held >= batch_bytes:
                            yield pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64"})
                            rows, held = [], 0
                    yield pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64"})

    n = max(archives.count(), 1)
    return archives.select("archive").repartition(n).mapInPandas(read, RECORDS)


def _page_urn(page_id: Column) -> Column:
    return F.concat(F.lit("urn:page:"), page_id.cast("string"))


def _page_of(urn: str) -> Column:
    return F.regexp_extract(urn, r"^urn:page:(-?\d+)$", 1).try_cast("long")


def archive_pages(pages: DataFrame, path: str) -> DataFrame:
    """Write one record per page (page_id, url, html); return the list of archives.

    Pages with equal payloads are stored once: that with the largest page_id becomes the
    response and the others revisit it. A NULL html is an empty payload, and empty payloads
    count as equal. Rows that repeat the largest page_id are responses too.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("sha1"))
    grouped = with_group_values(rows, ["sha1"], "page_id", response_id=F.max("page_id"))
    original = F.when(F.col("page_id") != F.col("response_id"), F.col("response_id"))
    records = grouped.select(_page_urn(F.col("page_id")).alias("record_id"), "url", "payload", _page_urn(original).alias("refers_to"))
    return write_warc(records, path)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive the whole `pages` table and report, from the archives, what each page became.

    A revisit's size comes from the response that holds the payload.
    """
    archives = archive_pages(read_table(spark, root, "pages"), scratch_dir(spark, "warc"))
    records = stored(read_warc(archives, keep_payload=False).withColumn("page_id", _page_of("record_id")), "records")
    sized = with_group_values(records, ["payload_digest"], "page_id", full_bytes=F.max("payload_bytes"))
    return sized.select(
        "page_id", F.col("full_bytes").alias("payload_bytes"), "payload_digest", "record_type", _page_of("refers_to").alias("refers_to"), "digest_ok"
    )
