"""Web archives (WARC) packed in ZIP files: writing, and reading records by range."""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import io
import json
import struct
import urllib.parse
import uuid
import zipfile
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm.tables import read_table
from headway.session import job_dir

RECORDS, INDEX = "archive/records.warc.gz", "indexes/records.jsonl"
ARCHIVE_BYTES = 32 << 20
LEAST_REVISITED = 1000

WRITTEN = "path string, n_records long"
RECORD = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
          "payload_digest string, payload string")


def mark_revisits(pages: DataFrame, least: int = LEAST_REVISITED) -> DataFrame:
    """page_id, url, html, digest, and the page whose equal payload each page repeats.

    Of pages with equal payloads of at least ``least`` bytes, the one with the
    largest id keeps the payload (``refers_to`` is null) and the others refer to
    it. Pages without an id are never referred to nor refer to others.
    """
    html = F.coalesce("html", F.lit(""))
    large = (F.octet_length(html) >= least) & F.col("page_id").isNotNull()
    # Pages that cannot be revisits get a key of their own, so they spread evenly.
    own = F.concat(F.lit("own "), F.coalesce(F.col("page_id").cast("string"), F.col("url"), F.lit("")))
    keyed = pages.select("page_id", "url", html.alias("html"), F.sha1(F.encode(html, "UTF-8")).alias("digest"),
                         large.alias("large"), own.alias("own"))
    keepers = keyed.where("large").groupBy("digest").agg(F.max("page_id").alias("keeper"))
    return (keyed.withColumn("key", F.when(F.col("large"), F.col("digest")).otherwise(F.col("own")))
            .join(keepers.withColumnRenamed("digest", "key"), "key", "left")
            .select("page_id", "url", "html", "digest",
                    F.when(F.col("keeper") != F.col("page_id"), F.col("keeper")).alias("refers_to")))


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{uuid.uuid4() if page_id is None else page_id}>"


def _record(page_id: int | None, url: str | None, html: str, digest: str, refers_to: int | None) -> bytes:
    """One gzip member holding a response, or a revisit with the headers of the full response."""
    payload = html.encode()
    block = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
             b"Content-Length: %d\r\n\r\n" % len(payload))
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": _urn(page_id),
              "WARC-Date": dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")}
    if url is not None:
        fields["WARC-Target-URI"] = urllib.parse.quote(url, safe=":/?#[]@!$&'()*+,;=%~")
        if fields["WARC-Target-URI"] != url:  # the address as it was, which the valid one does not give back
            fields["X-Original-Address"] = urllib.parse.quote(url)
    fields["WARC-Payload-Digest"] = "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()
    if refers_to is None:
        block += payload
    else:
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        fields["WARC-Refers-To"] = _urn(refers_to)
    fields["Content-Type"] = "application/http; msgtype=response"
    fields["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", compresslevel=3, mtime=0)


def _packed(records: bytes, index: list[dict]) -> bytes:
    """A ZIP file that stores the records and their index uncompressed, so both can be read by range."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as z:
        z.writestr(RECORDS, records)
        z.writestr(INDEX, "".join(json.dumps(line) + "\n" for line in index))
    return out.getvalue()


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write one WARC record per page into ZIP files under ``folder``; returns their paths.

    A task closes an archive at ``archive_bytes`` and starts the next. Files have
    new names on every attempt and the returned list names only those of the
    attempts that counted, so a task that ran twice leaves no record twice.
    Null html is an empty payload.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, root = FileSystem.from_uri(folder)
        fs.create_dir(root)

        def close() -> pd.DataFrame:
            name = f"{uuid.uuid4().hex}.zip"
            with fs.open_output_stream(f"{root}/{name}") as f:
                f.write(_packed(records.getvalue(), index))
            return pd.DataFrame({"path": [f"{folder}/{name}"], "n_records": [len(index)]})

        records, index = io.BytesIO(), []
        for batch in batches:
            for page_id, url, html, digest, refers_to in batch.itertuples(index=False):
                data = _record(*(None if pd.isna(x) else x for x in (page_id, url)), html, digest,
                               None if pd.isna(refers_to) else refers_to)
                index.append({"offset": records.tell(), "length": len(data)})
                records.write(data)
                if records.tell() >= archive_bytes:
                    yield close()
                    records, index = io.BytesIO(), []
        if index:
            yield close()

    spark, marked = pages.sparkSession, mark_revisits(pages)
    ids = [F.col(c).cast("decimal(20,0)").alias(c) if c in ("page_id", "refers_to") else F.col(c)
           for c in marked.columns]
    marked.select(*ids).mapInPandas(write, WRITTEN).write.parquet(f"{folder}-list")
    return spark.read.parquet(f"{folder}-list")


class Member(NamedTuple):
    """A stored file inside a ZIP archive."""

    start: int
    size: int


def _read(f: BinaryIO, at: int, size: int) -> bytes:
    f.seek(at)
    return f.read(size)


def zip_members(f: BinaryIO, size: int) -> dict[str, Member]:
    """Names and byte ranges of the stored members, from the (ZIP64) central directory."""
    tail_at = max(0, size - 65_557)  # the end record and the longest comment
    tail = _read(f, tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP archive: no end of central directory")
    length, start = struct.unpack("<II", tail[end + 12:end + 20])
    locator = _read(f, tail_at + end - 20, 20) if tail_at + end >= 20 else b""
    if locator[:4] == b"PK\x06\x07":
        record = _read(f, struct.unpack("<Q", locator[8:16])[0], 56)
        length, start = struct.unpack("<QQ", record[40:56])
    directory, at, found = _read(f, start, length), 0, {}
    while at < len(directory):
        method, = struct.unpack("<H", directory[at + 10:at + 12])
        packed, plain, n_name, n_extra, n_comment = struct.unpack("<IIHHH", directory[at + 20:at + 34])
        header, = struct.unpack("<I", directory[at + 42:at + 46])
        name = directory[at + 46:at + 46 + n_name].decode()
        extra = directory[at + 46 + n_name:at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:  # 64-bit values, for those fields only that are full
                large = iter(struct.unpack(f"<{n // 8}Q", extra[4:4 + n // 8 * 8]))
                plain, packed, header = (next(large) if v == 0xFFFFFFFF else v for v in (plain, packed, header))
            extra = extra[4 + n:]
        if method == zipfile.ZIP_STORED:
            found[name] = Member(header, packed)
        at += 46 + n_name + n_extra + n_comment
    for name, (header, packed) in found.items():
        n_name, n_extra = struct.unpack("<HH", _read(f, header + 26, 4))
        found[name] = Member(header + 30 + n_name + n_extra, packed)
    return found


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def parse_record(data: bytes) -> tuple:
    """The RECORD columns of one gzip member."""
    head, _, block = gzip.decompress(data).partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")

    def page(urn: str | None) -> int | None:
        number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number.removeprefix("-").isdigit() else None

    response = fields["WARC-Type"] == "response"
    original = fields.get("X-Original-Address")
    url = fields.get("WARC-Target-URI") if original is None else urllib.parse.unquote(original)
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    if response and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not have the digest in its header")
    return (page(fields["WARC-Record-ID"]), url, fields["WARC-Type"],
            page(fields.get("WARC-Refers-To")), int(_fields(http)["Content-Length"]), digest,
            payload.decode() if response else None)


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of ZIP-packed archives, one row each (columns of RECORD).

    For each ``path``, the directory at the end of the file gives the places of
    the record file and its index, and every record is read by its range;
    nothing is unpacked. The payload of a revisit is null, while its size and
    digest are those of the full payload.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in RECORD.split(", ")]

        def frame(rows: list[tuple]) -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=names)
            return out.astype({"page_id": "Int64", "refers_to": "Int64"})

        for batch in batches:
            for path in batch["path"]:
                fs, name = FileSystem.from_uri(path)
                with fs.open_input_file(name) as f:
                    members = zip_members(f, f.size())
                    rows, held = [], 0
                    for line in _read(f, *members[INDEX]).splitlines():
                        place = json.loads(line)
                        row = parse_record(_read(f, members[RECORDS].start + place["offset"], place["length"]))
                        rows.append(row if with_payload else (*row[:-1], None))
                        held += row[4] if with_payload else 100
                        if held > 16 << 20:
                            yield frame(rows)
                            rows, held = [], 0
                    if rows:
                        yield frame(rows)

    parts = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.select("path").repartition(parts, "path").mapInPandas(read, RECORD)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to archives, read them back and list the records."""
    pages = read_table(spark, data_dir, "pages")
    archives = write_archives(pages, f"{job_dir(spark, 'web-archive')}/archives")
    return read_archives(archives, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
