"""Conversion of made-up legacy archives, and reading of what it writes."""

import gzip
import re
from hashlib import sha1

import pytest
from pyspark.sql import functions as F

from strata.llm.archives import convert_archives, read_warc, timestamp

FIELDS = {1: "URL IP-address Archive-date Content-type Archive-length",
          2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}


def _arc(version, captures):
    more = " 200 - - 0 a.arc" if version == 2 else ""
    described = f"{version} 0 Test\n{FIELDS[version]}\n"
    records = [f"filedesc://a.arc 0.0.0.0 20200101000000 text/plain{more} {len(described)}\n{described}".encode()]
    for url, date, kind, content in captures:
        records.append(f"{url} 192.0.2.7 {date} {kind}{more} {len(content)}\n".encode() + content)
    return b"\n".join(records) + b"\n"


def _page(name, payload):
    return f"HTTP/1.1 200 OK\r\nX-Name: {name}\r\n\r\n".encode() + payload


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("archives")
    source = root / "arc"
    source.mkdir()
    large, binary = b"<p>x</p>\n" * 200, bytes(range(256)) * 8
    first = [("http://a.test/one two", "20200102030405", "text/html", _page("1", large)), ("http://a.test/2", "20200102030406", "text/html", _page("2", b"short")),
             ("http://a.test/3", "2020", "image/png", _page("3", binary)), ("dns:a.test", "20200102030405", "text/dns", b"20200102030405\na.test 1 IN A 192.0.2.7\n"),
             ("http://a.test/4", "20200102030405", "text/html", _page("4", b"WARC/1.1\r\nhttp://x 1 2 3 4\n\r\n"))]
    second = [("http://b.test/5", "20190102030405", "text/html", _page("5", large)), ("http://b.test/6", "20210102030405", "text/html", _page("6", b"short")),
              ("http://b.test/7", "20210102030405", "text/html", _page("7", b"")), ("http://b.test/8", "20180102030405", "text/html", _page("8", large))]
    (source / "first.arc").write_bytes(_arc(1, first))
    (source / "second.arc.gz").write_bytes(gzip.compress(_arc(2, second)[:90]) + gzip.compress(_arc(2, second)[90:]))
    (source / "third.arc").write_bytes(_arc(1, []))
    # This one ends within its only record.
    (source / "fourth.arc").write_bytes(_arc(1, [("http://c.test/9", "20200102030405", "text/html", _page("9", b"0123456789"))])[:-6])
    convert_archives(spark, str(source), str(root / "latest"))
    convert_archives(spark, str(source), str(root / "named"), prefer=F.col("http_headers")["x-name"].cast("long"))
    return root, {"1": large, "2": b"short", "3": binary, "4": b"WARC/1.1\r\nhttp://x 1 2 3 4\n\r\n", "5": large, "6": b"short", "7": b"", "8": large, "9": b"01234"}


def test_every_capture_comes_back(spark, folders):
    root, payloads = folders
    records = read_warc(spark, str(root / "latest")).collect()
    pages = {row["http_headers"]["x-name"]: row for row in records if row["record_type"] in ("response", "revisit")}
    assert {name: (row["payload_bytes"], row["payload_digest"]) for name, row in pages.items()} == {
        name: (len(payload), sha1(payload).hexdigest()) for name, payload in payloads.items()}
    # Of the three large pages the latest keeps its payload.
    assert {name for name, row in pages.items() if row["record_type"] == "revisit"} == {"5", "8"}
    assert all(pages[name]["refers_to"] == pages["1"]["record_id"] and pages[name]["original_headers"]["x-name"] == "1" for name in "58")
    assert (pages["1"]["uri"], pages["3"]["date"]) == ("http://a.test/one two", "2020-01-01T00:00:00Z")
    assert sorted(row["record_type"] for row in records if "x-name" not in row["http_headers"]) == ["resource", *["warcinfo"] * 4]
    assert len({row["record_id"] for row in records}) == len(records) == 14


def test_preference_decides_who_keeps_the_payload(spark, folders):
    root, _ = folders
    kept = read_warc(spark, str(root / "named")).where("record_type = 'revisit'").select("http_headers.x-name", "original_headers.x-name").collect()
    assert sorted(tuple(row) for row in kept) == [("1", "8"), ("5", "8")]


def test_files_hold_well_formed_records(folders):
    root, _ = folders
    for path in (root / "latest").glob("*.gz"):
        data = gzip.decompress(path.read_bytes())
        while data:
            head, _, rest = data.partition(b"\r\n\r\n")
            length = int(re.search(rb"\r\nContent-Length: (\d+)$", head)[1])
            assert head.startswith(b"WARC/1.1\r\n") and rest[length:length + 4] == b"\r\n\r\n"
            data = rest[length + 4:]


@pytest.mark.parametrize(("digits", "date"), [
    ("20240229235958", "2024-02-29T23:59:58Z"), ("20230229", "2023-02-01T00:00:00Z"), ("199913", "1999-01-01T00:00:00Z"),
    ("", "1970-01-01T00:00:00Z"), ("never", "1970-01-01T00:00:00Z"), ("20240131256199", "2024-01-31T00:00:00Z")])
def test_timestamps(digits, date):
    assert timestamp(digits) == date
