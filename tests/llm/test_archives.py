import base64
import gzip
import hashlib
import json
import zipfile

import pytest

from playbill.llm import archives
from playbill.llm.archives import package_members, read_archives, write_archives

SCHEMA = "page_id long, url string, html string, digest string"


def test_round_trip_with_revisits(spark, scratch_dir):
    texts = ["<p>é</p>", "<p>é</p>", None, "", "long " * 5000, "<p>é</p>", "one\r\n\r\ntwo"]
    pages = spark.createDataFrame([(i, f"http://a.example/ü {i}\n", t, "x") for i, t in enumerate(texts)], SCHEMA)
    packages = write_archives(pages, f"{scratch_dir}/made", package_bytes=200)
    rows = {r["record_id"]: r for r in read_archives(packages, payloads=True, stretch=100).collect()}
    assert len(rows) == len(texts)
    keeper = {}
    for i, text in enumerate(texts):
        keeper[text or ""] = i
    for i, text in enumerate(texts):
        payload = (text or "").encode()
        row = rows[i]
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if keeper[text or ""] == i:
            assert (row["record_type"], row["refers_to"], row["payload"]) == ("response", None, text or "")
        else:
            assert (row["record_type"], row["refers_to"], row["payload"]) == ("revisit", keeper[text or ""], None)


def test_short_payloads_may_stay_whole(spark, scratch_dir):
    pages = spark.createDataFrame([(1, None, "same", ""), (2, None, "same", "")], SCHEMA)
    packages = write_archives(pages, scratch_dir, least_bytes=5)
    assert {r["record_type"] for r in read_archives(packages).collect()} == {"response"}


def test_members_agree_with_the_zip_module(spark, scratch_dir):
    pages = spark.createDataFrame([(i, "http://a.example", "text " * i, "") for i in range(20)], SCHEMA).coalesce(1)
    (row,) = write_archives(pages, scratch_dir).limit(1).collect()
    with open(row["path"], "rb") as file, zipfile.ZipFile(row["path"]) as package:
        size = file.seek(0, 2)
        found = package_members(file, size)
        assert set(found) == set(package.namelist())
        for name, (start, length) in found.items():
            file.seek(start)
            assert file.read(length) == package.read(name)


def test_no_pages(spark, scratch_dir):
    packages = write_archives(spark.createDataFrame([], SCHEMA), scratch_dir)
    assert read_archives(packages).count() == 0


def _foreign_package(path, index_name, index_of):
    """A package as another writer might make it, with made-up records in two archives; returns the payloads by address."""
    made, index = {}, []
    with zipfile.ZipFile(path, "w", zipfile.ZIP_STORED) as package:
        for number in range(2):
            name, data = f"crawl-{number}.warc.gz", b""
            info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:info>\r\nContent-Length: 4\r\n\r\na: b\r\n\r\n"
            data += gzip.compress(info)
            for i in range(30):
                url = f"https://{(i * 7) % 30:02}.example/{number}"
                body = f"<p>{url}</p>".encode() + b"\xff" * (i == 3)
                block = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + body
                head = (
                    f"WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:uuid:{number}-{i}>\r\n"
                    f"WARC-Target-URI: {url}\r\nContent-Length: {len(block)}\r\n\r\n"
                )
                packed = gzip.compress(head.encode() + block + b"\r\n\r\n")
                place = {"url": url, "offset": str(len(data)), "length": str(len(packed)), "filename": name}
                index.append(f"example,{(i * 7) % 30:02})/{number} 20200102030405 {json.dumps(place)}\n")
                made[url] = body
                data += packed
            package.writestr(f"archive/{name}", data)
        package.writestr("pages/pages.jsonl", "{}\n")
        package.writestr(index_name, index_of(("!meta {}\n" + "".join(sorted(index))).encode()))
    return made


@pytest.mark.parametrize("index_name, index_of", [("indexes/index.cdxj", bytes), ("indexes/all.cdx.gz", gzip.compress)])
def test_packages_of_other_writers(spark, scratch_dir, index_name, index_of):
    path = f"{scratch_dir}/other.wacz"
    made = _foreign_package(path, index_name, index_of)
    rows = read_archives(spark.createDataFrame([(path,)], "path string"), payloads=True).collect()
    assert {r["url"]: r["payload"] for r in rows} == {u: b.decode(errors="replace") for u, b in made.items()}
    assert len(rows) == len(made) and {r["record_id"] for r in rows} == {None}
    assert {r["record_uri"] for r in rows} == {f"urn:uuid:{n}-{i}" for n in range(2) for i in range(30)}
    for r in rows:
        assert r["payload_digest"] == base64.b32encode(hashlib.sha1(made[r["url"]]).digest()).decode()
        assert r["payload_bytes"] == len(made[r["url"]])
    # Records side by side in an archive are read together, although the index is sorted by address.
    assert [len(lengths) for _, _, lengths in archives._stretches(path, 1 << 20)] == [30, 30]


def test_directory_with_64_bit_fields(spark, scratch_dir, monkeypatch):
    # Lower limits make the zip module write the fields that large packages need.
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    path = f"{scratch_dir}/wide.wacz"
    made = _foreign_package(path, "indexes/index.cdx", bytes)
    with open(path, "rb") as file:
        raw = file.read()
        assert b"PK\x06\x06" in raw and b"PK\x06\x07" in raw
        for name, (start, length) in package_members(file, len(raw)).items():
            with zipfile.ZipFile(path) as package:
                assert raw[start : start + length] == package.read(name)
    assert read_archives(spark.createDataFrame([(path,)], "path string")).count() == len(made)


def test_package_without_an_index_is_an_error(scratch_dir):
    with zipfile.ZipFile(f"{scratch_dir}/bare.wacz", "w") as package:
        package.writestr("archive/data.warc.gz", b"")
    with pytest.raises(ValueError, match="no stored archive with an index"):
        list(archives._stretches(f"{scratch_dir}/bare.wacz", 100))


def test_one_payload_on_many_pages(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(archives, "PAGES_PER_TASK", 20)
    pages = spark.range(300).selectExpr("id page_id", "'u' url", "if(id % 3 = 0, 'gone', concat('page ', id)) html")
    rows = read_archives(write_archives(pages, scratch_dir)).collect()
    assert len(rows) == 300
    assert {r["record_id"]: r["refers_to"] for r in rows} == {i: 297 if i % 3 == 0 and i != 297 else None for i in range(300)}
