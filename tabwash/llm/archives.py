"""Web archives in ZIP packages: written from page tables, read by byte ranges.

A package holds a compressed WARC file, ``archive/data.warc.gz``, and an index
of its records, ``indexes/index.cdxj``. Both are stored in the ZIP file without
further compression, so a record is a range of the package's own bytes: the
reader parses the ZIP directory, finds the members' places, and takes each
record from where the index says, without unpacking an archive.
"""

from __future__ import annotations

import io
import json
import re
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabwash.llm.graph import bounded
from tabwash.llm.words import slices
from tabwash.session import materialize, read_table, run_dir

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
# Compressed bytes in a package; a task holds one package while it writes.
PACKAGE = 16_000_000
# Shorter payloads are stored again each time: a reference would save nothing.
LEAST_SHARED = 100

# Signatures and fixed parts of ZIP records, as the format's specification has them.
_END, _END64_AT, _END64, _ENTRY, _LOCAL = b"PK\5\6", b"PK\6\7", b"PK\6\6", b"PK\1\2", b"PK\3\4"
_ZIP64_FIELD = 1


# Reading

Read = Callable[[int, int], bytes]  # (offset, length) -> bytes of a package


def members(read: Read, size: int) -> dict[str, tuple[int, int]]:
    """Offset and length of the data of every stored member, by name.

    ``read`` gives a range of the package's bytes. Handles the 64-bit
    directory, comments, and packages with other data in front. Compressed or
    encrypted members are left out, as their bytes cannot be read in place.
    """
    tail_at = max(0, size - 22 - 0xFFFF)
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(_END)
    while end >= 0 and (len(tail) < end + 22 or end + 22 + struct.unpack_from("<H", tail, end + 20)[0] != len(tail)):
        end = tail.rfind(_END, 0, end)  # the signature may occur in the comment
    if end < 0:
        raise ValueError("not a ZIP package: it has no end of directory")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    end += tail_at
    directory_end = end
    locator = read(end - 20, 20) if end >= 20 else b""
    if locator[:4] == _END64_AT:
        directory_end = struct.unpack_from("<Q", locator, 8)[0]
        if read(directory_end, 4) != _END64:  # data in front moved it; it stands right before its locator
            directory_end = end - 20 - 56
        wide = read(directory_end, 56)
        if wide[:4] != _END64:
            raise ValueError("the ZIP package's 64-bit directory is damaged")
        count, length, start = struct.unpack_from("<QQQ", wide, 32)
    elif count == 0xFFFF or 0xFFFFFFFF in (length, start):
        raise ValueError("the ZIP package lacks its 64-bit directory")
    moved = directory_end - length - start
    directory = read(start + moved, length)
    found, at = {}, 0
    for _ in range(count):
        if directory[at : at + 4] != _ENTRY:
            raise ValueError("the ZIP package's directory is damaged")
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, full, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        local = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46 : at + 46 + name_size].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == _ZIP64_FIELD:  # has those numbers, in this order, that did not fit
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                full, packed, local = (next(wide) if x == 0xFFFFFFFF else x for x in (full, packed, local))
            extra = extra[4 + n :]
        if method == 0 and not flags & 1:
            header = read(local + moved, 30)
            if header[:4] != _LOCAL:
                raise ValueError(f"the ZIP package has no member {name} where its directory says")
            found[name] = local + moved + 30 + sum(struct.unpack_from("<HH", header, 26)), full
        at += 46 + name_size + extra_size + comment_size
    return found


def _headers(data: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields by lower-case name, without the first line, and what follows them."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}, rest


def record(data: bytes) -> dict:
    """One archive record: its header fields, those of the response in it, and the payload (None if it only refers to one)."""
    data = zlib.decompress(data, 31) if data[:2] == b"\x1f\x8b" else data
    fields, rest = _headers(data)
    response, payload = _headers(rest[: int(fields["content-length"])])
    return {"fields": fields, "response": response, "payload": None if fields["warc-type"] == "revisit" else payload}


def records(read: Read, size: int) -> Iterator[dict]:
    """Records of all archives in a package, in the order of its indexes."""
    stored = members(read, size)
    archives = {name.rsplit("/", 1)[-1]: at for name, (at, _) in stored.items() if name.startswith("archive/")}
    for name, (at, length) in stored.items():
        if name.startswith("indexes/"):
            for line in read(at, length).decode().splitlines():
                entry = json.loads(line[line.index("{") :])
                yield record(read(archives[entry["filename"]] + int(entry["offset"]), int(entry["length"])))


def read_packages(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each archive record in the packages of ``folder``.

    ``record_id``, ``record_type`` (response or revisit), ``url``, ``refers_to`` (a
    revisit's original record), ``payload`` (null for a revisit), ``payload_bytes``
    and ``payload_digest`` (bare SHA-256) of the full payload, and ``intact``:
    whether a stored payload has the length and digest that its record states.
    A damaged package is an error.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                view, rows, held = memoryview(content), [], 0
                for found in records(lambda at, n: bytes(view[at : at + n]), len(view)):
                    fields, payload = found["fields"], found["payload"]
                    digest, size = fields["warc-payload-digest"].removeprefix("sha256:"), int(found["response"]["content-length"])
                    rows.append((fields["warc-record-id"].strip("<>"), fields["warc-type"], fields.get("warc-target-uri"),
                                 fields.get("warc-refers-to", "").strip("<>") or None, payload, size, digest,
                                 payload is None or (len(payload), sha256(payload).hexdigest()) == (size, digest)))
                    held += len(payload or b"")
                    if held > PACKAGE:
                        yield pd.DataFrame(rows)
                        rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows)

    schema = "record_id string, record_type string, url string, refers_to string, payload binary, payload_bytes long, payload_digest string, intact boolean"
    return spark.read.format("binaryFile").load(folder).select("content").mapInPandas(run, schema)


# Writing


def _record(kind: str, page: str, url: str | None, payload: bytes, digest: str, first: str | None, date: str) -> bytes:
    """A response with its payload, or a revisit that names the record holding it; compressed by itself."""
    response = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = response if kind == "revisit" else response + payload
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{page}>", "WARC-Date": date, "WARC-Target-URI": url,
              "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http; msgtype=response", "Content-Length": len(body)}
    if kind == "revisit":
        fields |= {"WARC-Refers-To": f"<urn:page:{first}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    pack = zlib.compressobj(6, wbits=31)
    return pack.compress(f"WARC/1.1\r\n{head}\r\n".encode() + body + b"\r\n\r\n") + pack.flush()


def _package(archive: bytes, index: list[str]) -> bytes:
    """ZIP file of both members, stored. Its comment is a line feed."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        package.writestr(ARCHIVE, archive)
        package.writestr(INDEX, "".join(line + "\n" for line in sorted(index)))
        package.comment = b"\n"
    return out.getvalue()


def write_packages(pages: DataFrame, folder: str) -> None:
    """Write an archive record for every row of ``pages`` into ZIP packages under ``folder``, a new path.

    Takes ``page_id``, ``url`` and ``html``; the payload is the html in UTF-8, empty
    for null. Of equal payloads of 100 bytes or more, the page with the
    smallest id is stored as a response, and the others as revisits that refer
    to it; all other pages are responses. Rows that share this smallest id, and
    rows without an id, are responses too. White space and control characters in
    a url are stored percent-encoded. An empty table writes no package.

    Packages are written by Spark's own file output, so an executor that is lost leaves no
    half-written file. Pages stay in the tasks that read them: only ids and
    digests are shuffled, to find equal payloads.
    """
    rows = pages.select(F.col("page_id").cast("string").alias("page"), F.col("page_id").alias("id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2("html", 256))
    shared = (rows.where(F.octet_length("html") >= LEAST_SHARED).groupBy(F.col("digest").alias("of")).agg(F.min("id").alias("first"), F.count("*").alias("n"))
              .where("n > 1 and first is not null").drop("n"))
    rows = rows.join(bounded(materialize(shared), "9"), F.col("digest") == F.col("of"), "left")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        archive, index = bytearray(), []
        for batch in slices(batches, 100):
            for page, url, html, digest, first in batch.itertuples(index=False, name=None):
                url = None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
                kind = "revisit" if first is not None and page is not None and page != first else "response"
                packed = _record(kind, page or "", url, html.encode(), digest, first, date)
                entry = {"url": url, "digest": f"sha256:{digest}", "filename": ARCHIVE.rsplit("/", 1)[-1], "offset": len(archive), "length": len(packed)}
                index.append(f"{url or '-'} {re.sub('[^0-9]', '', date)} {json.dumps(entry)}")
                archive += packed
                if len(archive) >= PACKAGE:
                    yield pd.DataFrame({"package": [_package(bytes(archive), index)]})
                    archive, index = bytearray(), []
        if index:
            yield pd.DataFrame({"package": [_package(bytes(archive), index)]})

    packages = rows.select("page", "url", "html", "digest", F.col("first").cast("string").alias("first")).mapInPandas(run, "package binary")
    # One row makes one file. The text writer copies a string's bytes as they are, and ends the file with the line feed of the comment.
    text = packages.select(F.expr("substring(package, 1, length(package) - 1)").cast("string").alias("value"))
    text.write.option("maxRecordsPerFile", 1).option("lineSep", "\n").text(folder)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Write the page table to archive packages and list the records read back from them."""
    folder = run_dir(spark, "archives")
    write_packages(read_table(spark, tables, "pages"), folder)
    page = lambda name: F.regexp_extract(name, "^urn:page:(.+)$", 1).try_cast("long")
    return read_packages(spark, folder).select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                               page("refers_to").alias("refers_to"), "url", "intact")
