"""Web archives in ZIP packages: writes pages as WARC records and reads them back by byte range.

A package is a ZIP file with two stored members: ``archive/data.warc.gz``, where
each record is a gzip member of its own, and ``indexes/index.cdx``, which gives
every record's place. The reader parses the package's directory, ZIP64 fields
included, finds the archives and indexes inside the file, and reads single
stretches of records from it; nothing is unpacked. It also reads packages of other
writers: several archives of any name, and sorted indexes with keys and times,
compressed or not.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playbill.operators.keys import join_spreading_heavy_keys
from playbill.session import ensure_checkpoint_dir

DATA_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/index.cdx"
#: Compressed bytes of records in one package, and in one stretch that a task reads at once.
PACKAGE_BYTES, STRETCH_BYTES = 64 << 20, 4 << 20
#: Index entries that are put in the order of their archive at once.
SORTED_ENTRIES = 100_000
#: Pages with one payload that a task takes; pages are large, so fewer than of other rows.
PAGES_PER_TASK = 10_000
_RECORD_ID = "urn:page:"
#: Digits of base 32 as Spark's conv() writes them, and as digests are written.
_CONV_DIGITS, _BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def _located(path: str) -> tuple[arrow_fs.FileSystem, str]:
    if path.startswith("file:/") and not path.startswith("file://"):
        path = "file://" + path.removeprefix("file:")
    return arrow_fs.FileSystem.from_uri(path)


def payload_digest(payload: Column) -> Column:
    """Upper-case base32 SHA-1 of a text's UTF-8 bytes."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(payload), at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), _CONV_DIGITS, _BASE32_DIGITS)


def revisits(pages: DataFrame, id_col: str, payload_col: str, least_bytes: int = 0) -> DataFrame:
    """Adds ``digest`` and ``refers_to``: the largest id with an equal payload, if that is another page.

    A null payload is an empty one. Payloads under ``least_bytes`` refer to none.
    """
    known = pages.withColumn(payload_col, F.coalesce(F.col(payload_col), F.lit("")))
    known = known.withColumn("digest", payload_digest(F.col(payload_col)))
    shared = (
        known.where(F.octet_length(payload_col) >= least_bytes)
        .groupBy(F.col("digest").alias("shared_digest"))
        .agg(F.max(id_col).alias("keeper"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1")
    )
    # One payload, such as an error page, may make up a third of all pages.
    shared = shared.withColumnRenamed("shared_digest", "digest")
    return join_spreading_heavy_keys(known, shared, "digest", "left", PAGES_PER_TASK).select(
        *known.columns, F.when(F.col("keeper") != F.col(id_col), F.col("keeper")).alias("refers_to")
    )


def _record(page_id, url: str, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    # A revisit keeps the response's HTTP headers, and so its full length, without the payload.
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{_RECORD_ID}{page_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", quote(url, safe="%/:=&?~#+!$,;'@()*[]")),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", len(block)),
    ]
    if refers_to is not None:
        fields.insert(5, ("WARC-Refers-To", f"<{_RECORD_ID}{refers_to}>"))
        fields.insert(5, ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    pack = zlib.compressobj(1, wbits=31)
    return pack.compress(head.encode() + block + b"\r\n\r\n") + pack.flush()


def _write_package(records: Iterator[tuple], folder: str, limit: int) -> tuple[str, int] | None:
    """Writes records until ``limit`` bytes; (path, number of records), or None if there are none."""
    first = next(records, None)
    if first is None:
        return None
    store, base = _located(folder)
    store.create_dir(base, recursive=True)
    # A fresh name for each attempt: a repeated task never touches another attempt's package.
    name = f"{uuid4().hex}.wacz"
    index, at = io.StringIO(), 0
    with store.open_output_stream(f"{base}/{name}") as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(DATA_MEMBER, "w", force_zip64=True) as data:
            item = first
            while item is not None:
                data.write(packed := _record(*item))
                index.write(f"{item[0]} {json.dumps({'offset': at, 'length': len(packed)})}\n")
                at += len(packed)
                item = next(records, None) if at < limit else None
        lines = index.getvalue()
        package.writestr(INDEX_MEMBER, lines)
    return f"{folder}/{name}", lines.count("\n")


def write_archives(
    pages: DataFrame,
    folder: str,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    least_bytes: int = 0,
    package_bytes: int = PACKAGE_BYTES,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Writes one record per page into packages under ``folder``; returns (path, records) of each package.

    ``folder`` must be storage that every executor reaches. Of pages with equal
    payloads of at least ``least_bytes``, the one with the largest id holds the
    payload and the others revisit it. Packages of lost or repeated tasks may
    stay in the folder, but only listed ones count.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(payload_col).alias("payload"))
    rows = revisits(rows, "id", "payload", least_bytes).select("id", "url", "payload", "digest", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records():
            for batch in batches:
                for i in range(len(batch)):
                    page, url, payload, digest, refers = (column[i].as_py() for column in batch.columns)
                    yield page, url or "", payload.encode(), digest, refers, date

        source = records()
        while (done := _write_package(source, folder, package_bytes)) is not None:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in done], ["path", "records"])

    return rows.mapInArrow(write, "path string, records long").checkpoint()


def package_members(file, size: int) -> dict[str, tuple[int, int]]:
    """Start and length of every stored member of a ZIP file, from its directory at the end."""

    def read(at: int, length: int) -> bytes:
        file.seek(at)
        return file.read(length)

    tail_at = max(0, size - 65_557)  # the end record and its longest comment
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: no end-of-directory record")
    count, length, start = struct.unpack("<HII", tail[end + 10 : end + 20])
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        wide = read(struct.unpack("<Q", tail[end - 12 : end - 4])[0], 56)
        count, length, start = struct.unpack("<QQQ", wide[32:56])
    directory, at, members = read(start, length), 0, {}
    for _ in range(count):
        method, = struct.unpack("<H", directory[at + 10 : at + 12])
        packed, plain, name_n, extra_n, note_n = struct.unpack("<IIHHH", directory[at + 20 : at + 34])
        header, = struct.unpack("<I", directory[at + 42 : at + 46])
        name = directory[at + 46 : at + 46 + name_n].decode()
        extra = directory[at + 46 + name_n : at + 46 + name_n + extra_n]
        while len(extra) >= 4:
            kind, n = struct.unpack("<HH", extra[:4])
            if kind == 1:  # 64-bit values, only for the fields that are full
                values = iter(struct.unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
                plain = next(values) if plain == 0xFFFFFFFF else plain
                packed = next(values) if packed == 0xFFFFFFFF else packed
                header = next(values) if header == 0xFFFFFFFF else header
            extra = extra[4 + n :]
        at += 46 + name_n + extra_n + note_n
        if method == zipfile.ZIP_STORED:
            own_name, own_extra = struct.unpack("<HH", read(header, 30)[26:30])
            members[name] = (header + 30 + own_name + own_extra, packed)
    return members


class _Part(io.RawIOBase):
    """A stretch of an open file as a file of its own."""

    def __init__(self, file, start: int, length: int):
        self.file, self.at, self.end = file, start, start + length

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        self.file.seek(self.at)
        data = self.file.read(min(len(buffer), self.end - self.at))
        buffer[: len(data)] = data
        self.at += len(data)
        return len(data)


def _index_entries(file, members: dict[str, tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Start in the package and length of every record that its indexes list.

    An index line ends in a JSON object with ``offset``, ``length`` and, where there are
    several archives, ``filename``; a sort key and a time may come before it.
    """
    archives = {name.rsplit("/", 1)[-1]: start for name, (start, _) in members.items() if name.endswith(".warc.gz")}
    indexes = [name for name in members if name.endswith((".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz"))]
    if not archives or not indexes:
        raise ValueError(f"no stored archive with an index among the members {sorted(members)}")
    for name in indexes:
        lines = io.BufferedReader(_Part(file, *members[name]), 1 << 20)
        for line in gzip.GzipFile(fileobj=lines) if name.endswith(".gz") else lines:
            at = line.find(b"{")
            if at < 0 or line.startswith(b"!"):  # an empty line, or one about the index itself
                continue
            entry = json.loads(line[at:])
            if "filename" in entry:
                start = archives[entry["filename"].rsplit("/", 1)[-1]]
            elif len(archives) == 1:
                (start,) = archives.values()
            else:
                raise ValueError(f"{name} does not say which of {sorted(archives)} holds a record")
            yield start + int(entry["offset"]), int(entry["length"])


def _stretches(path: str, limit: int) -> Iterator[tuple[str, int, list[int]]]:
    """(path, start, record lengths) of consecutive records of about ``limit`` bytes, by the package's indexes."""
    store, place = _located(path)
    with store.open_input_file(place) as file:
        entries = _index_entries(file, package_members(file, file.size()))
        # Most indexes are sorted by address; neighbours in the archive are read together all the same.
        while some := sorted(islice(entries, SORTED_ENTRIES)):
            start, lengths, size = some[0][0], [], 0
            for at, length in some:
                if lengths and (at != start + size or size >= limit):
                    yield path, start, lengths
                    start, lengths, size = at, [], 0
                lengths.append(length)
                size += length
            yield path, start, lengths


def _number(urn: str | None) -> int | None:
    value = (urn or "").removeprefix(_RECORD_ID)
    return int(value) if value.lstrip("-").isdigit() else None


def _headers(lines: bytes) -> dict[str, str]:
    """Header fields by lower-case name, without the first line; the first of repeated fields counts."""
    out: dict[str, str] = {}
    for line in lines.decode(errors="replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        out.setdefault(name.strip().lower(), value.strip())
    return out


def _parsed(raw: bytes) -> tuple:
    head, _, rest = zlib.decompress(raw, wbits=31).partition(b"\r\n\r\n")
    fields = _headers(head)
    payload, kind = rest[: int(fields["content-length"])], fields["warc-type"]
    uri, refers = (fields.get(name, "").strip("<>") or None for name in ("warc-record-id", "warc-refers-to"))
    http: dict[str, str] = {}
    if payload.startswith(b"HTTP/"):
        top, _, payload = payload.partition(b"\r\n\r\n")
        http = _headers(top)
    length, digest = len(payload), fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if kind == "revisit":
        length = int(http["content-length"]) if "content-length" in http else None
    elif kind == "response":
        own = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        # Writers differ in whether a digest covers a chunked payload as sent or as joined; other hashes have a prefix.
        if digest and ":" not in digest and digest != own and "transfer-encoding" not in http:
            raise ValueError(f"payload of {uri} differs from its digest")
        digest = digest or own
    text = None if kind == "revisit" else payload.decode(errors="replace")
    return _number(uri), fields.get("warc-target-uri"), length, digest, kind, _number(refers), uri, refers, text


_FIELDS = (
    "record_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, "
    "record_uri string, refers_to_uri string"
)


def read_archives(packages: DataFrame, path_col: str = "path", payloads: bool = False, stretch: int = STRETCH_BYTES) -> DataFrame:
    """One row per record of the packages: id, url, payload length and digest, type, and what a revisit refers to.

    ``record_id`` and ``refers_to`` are page ids, null in packages of other writers,
    whose records ``record_uri`` and ``refers_to_uri`` name. ``payloads`` adds the column
    ``payload``, null for revisits, with a mark for bytes that are not UTF-8. Packages
    are first listed into stretches, which then spread over all tasks. A payload that
    differs from its digest raises an error, and so does a package without an index.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                for where, start, lengths in _stretches(path, stretch):
                    columns = [pa.array([where]), pa.array([start]), pa.array([lengths], pa.list_(pa.int64()))]
                    yield pa.RecordBatch.from_arrays(columns, ["path", "start", "lengths"])

    names = [f.split()[0] for f in _FIELDS.split(", ")]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), *[pa.string()] * 3]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, place = _located(row["path"])
                with store.open_input_file(place) as file:
                    file.seek(row["start"])
                    data = file.read(sum(row["lengths"]))
                at, out = 0, []
                for length in row["lengths"]:
                    out.append(_parsed(data[at : at + length]))
                    at += length
                columns = [pa.array(c, t) for c, t in zip(zip(*out), types)]
                shown = names + ["payload"] * payloads
                yield pa.RecordBatch.from_arrays(columns[: len(shown)], shown)

    places = packages.select(path_col).mapInArrow(listed, "path string, start long, lengths array<long>")
    # A fixed number of tasks, about 16 MB each: the listed places are tiny, the bytes they stand for are not.
    tasks = max(packages.sparkSession.sparkContext.defaultParallelism, 4 * packages.count())
    return places.repartition(tasks, "path", "start").mapInArrow(read, _FIELDS + (", payload string" if payloads else ""))
