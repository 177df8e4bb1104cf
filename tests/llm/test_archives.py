"""Archive packages: a round trip of pages, and ZIP files as other programs write them."""

from __future__ import annotations

import io
import os
import zipfile
from hashlib import sha256

import pytest

from tabwash.llm import archives
from tabwash.llm.archives import members, read_packages, write_packages
from tabwash.session import run_dir


def ranges(data: bytes):
    return lambda at, n: data[at : at + n]


def zipped(parts: dict[str, bytes], comment: bytes = b"") -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        for name, data in parts.items():
            package.writestr(name, data, zipfile.ZIP_DEFLATED if name == "packed" else zipfile.ZIP_STORED)
        package.comment = comment
    return out.getvalue()


@pytest.mark.parametrize("wide", [False, True])
@pytest.mark.parametrize("front", [b"", b"other data"])
def test_members_are_found_in_place(monkeypatch, wide, front):
    if wide:  # sizes and offsets above the limit take 64 bits
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 1)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    parts = {"archive/a.warc": b"x" * 70_000, "packed": b"y" * 500, "é": b"", "z": b"PK\5\6 in the data"}
    data = front + zipped(parts, b"a comment with PK\5\6 in it, and more")
    found = members(ranges(data), len(data))
    assert {name: data[at : at + n] for name, (at, n) in found.items()} == {n: d for n, d in parts.items() if n != "packed"}


def test_other_files_are_refused():
    for data in (b"", b"PK\5\6", b"no package " * 20):
        with pytest.raises(ValueError):
            members(ranges(data), len(data))


def test_pages_come_back(spark, monkeypatch):
    long, text = "a repeated page " * 20, "ü" * 50
    pages = [(7, "http://x/1", long), (3, "http://x/ 2\r\nX: y", long), (9, None, long), (4, "http://x/3", text), (5, "http://x/3", text), (6, "u", text[1:]),
             (8, "u", text[1:]), (10, "u", None), (11, "u", ""), (12, "u", "<p>\r\n\r\n\x00</p>\n" * 20_000), (None, "u", long), (3, "again", long)]
    folder = run_dir(spark, "archives")
    write_packages(spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string").coalesce(2), folder)
    got = read_packages(spark, folder).collect()
    payloads = {i: (html or "").encode() for i, _, html in pages}
    expected = sorted((str(i or ""), len(payloads[i]), sha256(payloads[i]).hexdigest(), {7: "3", 9: "3", 5: "4"}.get(i)) for i, _, _ in pages)
    short = lambda name: name and name.removeprefix("urn:page:")
    assert sorted((short(r.record_id), r.payload_bytes, r.payload_digest, short(r.refers_to)) for r in got) == expected
    assert all(r.intact and (r.record_type == "revisit") == (r.payload is None) == (r.refers_to is not None) for r in got)
    assert all(r.payload == payloads[int(short(r.record_id) or 3)] for r in got if r.payload is not None)
    assert {r.url for r in got} == {None, "u", "again", "http://x/1", "http://x/%202%0D%0AX:%20y", "http://x/3"}
    names = [n for n in os.listdir(folder.removeprefix("file:")) if n.startswith("part-")]
    assert len(names) == 2 and all(zipfile.ZipFile(os.path.join(folder.removeprefix("file:"), n)).testzip() is None for n in names)


def test_small_packages_and_no_pages(spark, monkeypatch):
    monkeypatch.setattr(archives, "PACKAGE", 1000)
    pages = spark.range(40).selectExpr("id as page_id", "'u' as url", "repeat(sha2(cast(id as string), 512), 9) as html")
    folder = run_dir(spark, "archives")
    write_packages(pages, folder)
    assert read_packages(spark, folder).where("intact").select("record_id").distinct().count() == 40
    folder = run_dir(spark, "archives")
    write_packages(pages.limit(0), folder)
    assert read_packages(spark, folder).count() == 0
