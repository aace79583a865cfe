"""Conversion of legacy web archives (ARC, versions 1 and 2) to WARC 1.1, and reading of WARC files.

An ARC record is one header line, whose fields the archive's first lines name, and as many bytes as that line declares. Each
becomes a WARC record with an identifier, a timestamp, a type and digests made from what the old record says. Where several
responses have the same payload, one keeps it and the others become revisit records that refer to it.

Files are read and written by Spark, in any file system that it knows. A task handles one archive file at a time and never
moves page contents to another task; archives are commonly kept to some hundred megabytes.
"""

from __future__ import annotations

import gzip
import io
import re
import uuid
from base64 import b32decode, b32encode
from collections.abc import Iterator
from datetime import datetime
from hashlib import sha1
from itertools import islice
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import bound_batches, broadcast_if_small
from strata.session import cut_lineage

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RESPONSE = re.compile(rb"HTTP/\d")
_HEADERS_END = re.compile(rb"\r?\n\r?\n")
_INDEX = ("path string, position long, record_id string, uri string, date string, record_type string, "
          "http_headers map<string, string>, payload_bytes long, payload_digest string")
_RECORD = ("record_id string, record_type string, uri string, date string, refers_to string, "
           "http_headers map<string, string>, payload_bytes long, payload_digest string")


class Capture(NamedTuple):
    """One record of an ARC file: its header fields by lower-case name, and its content."""

    fields: dict[str, str]
    content: bytes


def arc_captures(archive: io.BufferedIOBase) -> Iterator[Capture]:
    """The records of an ARC file after its first one, which describes the file.

    That first record says in its second line which version the file has, and in its third which fields every header line
    has: five in version 1, ten in version 2. The last one is the length. A URL may hold spaces, so fields are split off from
    the right. Lines where a header should stand but that end in no length are skipped; a file that ends early gives its last
    record as far as it goes.
    """
    names = ["url", "ip-address", "archive-date", "content-type", "archive-length"]
    for line in archive:
        parts = line.strip().rsplit(b" ", len(names) - 1)
        if len(parts) != len(names) or not parts[-1].isdigit():
            continue
        content = archive.read(int(parts[-1]))
        if line.startswith(b"filedesc://"):
            described = content.split(b"\n")
            if len(described) > 1 and described[1].strip():
                names = described[1].decode("latin-1").lower().split()
        else:
            yield Capture(dict(zip(names, (part.decode("utf-8", "replace") for part in parts), strict=True)), content)


def _archive(content: bytes) -> io.BufferedIOBase:
    file = io.BytesIO(content)
    return io.BufferedReader(gzip.GzipFile(fileobj=file)) if content.startswith(b"\x1f\x8b") else file


def timestamp(digits: str) -> str:
    """An ARC date such as 20240131235959 as WARC writes it; missing or impossible parts are the earliest possible."""
    parts, spans = [1970, 1, 1, 0, 0, 0], [(0, 4), (4, 6), (6, 8), (8, 10), (10, 12), (12, 14)]
    for k, (start, end) in enumerate(spans):
        try:
            tried = [*parts[:k], int(digits[start:end]), *parts[k + 1:]]
            datetime(*tried)
        except ValueError:
            continue
        parts = tried
    return f"{datetime(*parts).isoformat()}Z"


def _digest(data: bytes) -> str:
    return f"sha1:{b32encode(sha1(data).digest()).decode()}"


def _split_response(content: bytes) -> tuple[bytes, bytes]:
    """The HTTP headers with the empty line after them, and the payload."""
    end = _HEADERS_END.search(content)
    return (content[:end.end()], content[end.end():]) if end else (content, b"")


def _http_headers(head: bytes) -> dict[str, str]:
    lines = (line.partition(b":") for line in head.splitlines()[1:])
    return {name.strip().decode("latin-1").lower(): value.strip().decode("latin-1") for name, colon, value in lines if colon}


def _described(capture: Capture, file: str, place: int) -> tuple[str, str, str, str]:
    """Identifier, address, timestamp and type of a capture's WARC record; the same at every run."""
    url, date = capture.fields["url"], timestamp(capture.fields["archive-date"])
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{file}#{place} {date} {url}")
    return f"urn:uuid:{name}", url, date, "response" if _RESPONSE.match(capture.content) else "resource"


def _record(headers: dict[str, str | None], block: bytes) -> bytes:
    """A WARC record without its last line feed, which the writer adds."""
    named = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return f"WARC/1.1\r\n{named}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r"


def _converted(content: bytes, file: str, revisits: dict[int, dict[str, str]]) -> Iterator[bytes]:
    info = f"software: strata\r\nformat: WARC File Format 1.1\r\ndescription: converted from {file}\r\n".encode()
    yield _record({"WARC-Type": "warcinfo", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, file)}>",
                   "WARC-Date": timestamp("1970"), "WARC-Filename": file, "Content-Type": "application/warc-fields"}, info)
    for place, capture in enumerate(arc_captures(_archive(content))):
        record_id, url, date, record_type = _described(capture, file, place)
        block, payload, original = capture.content, capture.content, revisits.get(place)
        if record_type == "response":
            head, payload = _split_response(block)
            block = head if original else block
        yield _record({
            "WARC-Type": "revisit" if original else record_type, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date,
            "WARC-Target-URI": url, "WARC-IP-Address": capture.fields["ip-address"],
            "WARC-Profile": PROFILE if original else None,
            "WARC-Refers-To": f"<{original['record_id']}>" if original else None,
            "WARC-Refers-To-Target-URI": original["uri"] if original else None,
            "WARC-Refers-To-Date": original["date"] if original else None,
            "WARC-Payload-Digest": _digest(payload), "WARC-Block-Digest": _digest(block),
            "Content-Type": "application/http; msgtype=response" if record_type == "response" else capture.fields["content-type"],
        }, block)


def _rows(schema: str, rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "map<string, string>": pa.map_(pa.string(), pa.string())}
    fields = [field.split(" ", 1) for field in re.split(r", (?=\w+ )", schema)]
    return pa.RecordBatch.from_arrays([pa.array(column, kinds[kind]) for column, (_, kind) in zip(zip(*rows), fields, strict=True)],
                                      names=[name for name, _ in fields])


def _in_batches(schema: str, rows: Iterator[tuple], size: int = 1000) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, size)):
        yield _rows(schema, some)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
            def entries(path: str = path, content: pa.Scalar = content) -> Iterator[tuple]:
                for place, capture in enumerate(arc_captures(_archive(content.as_py()))):
                    described = _described(capture, path.rsplit("/", 1)[-1], place)
                    head, payload = _split_response(capture.content) if described[3] == "response" else (b"", capture.content)
                    yield path, place, *described, list(_http_headers(head).items()), len(payload), sha1(payload).hexdigest()
            yield from _in_batches(_INDEX, entries())


def convert_archives(spark: SparkSession, source: str, target: str, prefer: Column | None = None, min_revisit_bytes: int = 1000) -> None:
    """Write the ARC files in the folder ``source`` as WARC files to the new folder ``target``; both gzipped or, in source, plain.

    Of several responses with an equal payload of ``min_revisit_bytes`` or more, the one with the largest ``prefer`` keeps it;
    by default the latest. ``prefer`` may use uri, date and http_headers (a map by lower-case name); nulls come last and ties
    end by identifier. Captures that are no HTTP response become resource records. An ARC file without captures gives its
    description only.
    """
    archives = spark.read.format("binaryFile").load(source).select("path", "content")
    bound_batches(archives)
    index = cut_lineage(archives.mapInArrow(_index, _INDEX))
    order = F.struct(prefer if prefer is not None else F.col("date"), F.col("date"), F.col("record_id"))
    # Payloads are equal if their length and digest are. Only payloads that occur again are joined back.
    responses = index.where((F.col("record_type") == "response") & (F.col("payload_bytes") >= min_revisit_bytes))
    kept = responses.groupBy("payload_digest", "payload_bytes").agg(
        F.count("*").alias("captures"), F.max_by(F.struct("record_id", "uri", "date"), order).alias("original")).where("captures > 1")
    revisits = cut_lineage(responses.join(kept, ["payload_digest", "payload_bytes"]).where("record_id != original.record_id").groupBy("path").agg(
        F.collect_list(F.struct("position", "original")).alias("revisits")))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content, found in zip(batch.column("path").to_pylist(), batch.column("content"), batch.column("revisits").to_pylist(), strict=True):
                records = _converted(content.as_py(), path.rsplit("/", 1)[-1], {r["position"]: r["original"] for r in found or ()})
                while some := list(islice(records, 50)):
                    yield pa.RecordBatch.from_pydict({"record": some})

    # A file's list of revisits is no longer than the file's own list of captures.
    written = archives.join(broadcast_if_small(revisits, 1000), "path", "left").mapInArrow(convert, "record binary")
    # Spark's text writer passes bytes through as they are.
    written.select(F.col("record").cast("string")).write.option("compression", "gzip").option("lineSep", "\n").text(target)


def _warc(archive: io.BufferedIOBase) -> Iterator[tuple]:
    for line in archive:
        if not line.startswith(b"WARC/"):
            continue
        named = dict(iter(lambda: _named(archive.readline()), ("", "")))
        block = archive.read(int(named["content-length"]))
        record_type, is_http = named["warc-type"], named.get("content-type", "").startswith("application/http")
        head, payload = _split_response(block) if is_http else (b"", block)
        stated = named.get("warc-payload-digest", "").removeprefix("sha1:")
        size, digest = (None, b32decode(stated).hex() if stated else None) if record_type == "revisit" else (len(payload), sha1(payload).hexdigest())
        yield (named["warc-record-id"].strip("<>"), record_type, named.get("warc-target-uri"), named.get("warc-date"),
               named["warc-refers-to"].strip("<>") if "warc-refers-to" in named else None, list(_http_headers(head).items()), size, digest)


def _named(line: bytes) -> tuple[str, str]:
    name, _, value = line.decode("utf-8", "replace").partition(":")
    return name.strip().lower(), value.strip()


def read_warc(spark: SparkSession, source: str) -> DataFrame:
    """The records of the WARC files in a folder, gzipped or plain, without their contents.

    Returns record_id, record_type, uri, date, refers_to, http_headers (by lower-case name), payload_bytes and payload_digest
    (SHA-1 of the payload as it was read, in hex). For revisit records these two are those of the record that they refer to,
    if it is there, and original_headers are its HTTP headers; else the digest is the one that they state, and the length is null.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                yield from _in_batches(_RECORD, _warc(_archive(content.as_py())))

    files = spark.read.format("binaryFile").load(source).select("content")
    bound_batches(files)
    records = cut_lineage(files.mapInArrow(read, _RECORD))
    originals = records.where("record_type != 'revisit'").withColumn("original_headers", F.lit(None).cast("map<string, string>"))
    found = originals.select(F.col("record_id").alias("original"), F.col("payload_bytes").alias("bytes"), F.col("payload_digest").alias("digest"),
                             F.col("http_headers").alias("original_headers"))
    resolved = records.where("record_type = 'revisit'").join(found, F.col("refers_to") == F.col("original"), "left").withColumns({
        "payload_bytes": F.col("bytes"), "payload_digest": F.coalesce("digest", "payload_digest")})
    return originals.unionByName(resolved.select(originals.columns))
