"""Test ARC-to-WARC conversion by converting handcrafted files and reading them back."""

import base64
import gzip
import hashlib
import uuid

import pytest

from basketcast.llm import arc, warc
from basketcast.llm.archive_files import compress_gzip_member
from tests.support import collect_rows

# All captures here, including the corrupt ones, are synthetic.
HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: caf\xe9\r\n\r\n"
FAKE_RECORD_HEADERS = b"\nhttp://decoy.invalid/ 192.0.2.9 19990101000000 text/html 5\n\r\n\r\nWARC/1.1\r\n"
LARGE_PAYLOAD = (FAKE_RECORD_HEADERS + bytes(range(256)) * 4)[:1000]
HUGE_PAYLOAD = b"long " * 1_000_000


def record(url, timestamp, content, version=1, media_type="text/html"):
    v2_fields = " 200 - - 0 crawl.arc" if version == 2 else ""
    header = f"{url} 192.0.2.1 {timestamp} {media_type}{v2_fields} {len(content)}\n"
    return header.encode() + content + b"\n"


def description(version):
    content = f"{version} 0 Example\nURL IP-address Archive-date\n".encode()
    return record(
        f"filedesc://v{version}.arc", 19960923142103, content, version, "text/plain"
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("crawl")
    (folder / "arc").mkdir()
    v1_records = [
        description(1),
        record("http://a.invalid/later", 20010203040506, HTTP_HEADER + LARGE_PAYLOAD),
        record(
            "http://a.invalid/with space",
            199611041421,
            HTTP_HEADER + LARGE_PAYLOAD[1:],
            1,
            "text/html; x=1",
        ),
        b"stray bytes\n",
        record("http://a.invalid/empty", 19961399000000, HTTP_HEADER),
        record(
            "dns:a.invalid",
            19961104142103,
            b"a.invalid. 60 IN A 192.0.2.1",
            1,
            "text/dns",
        ),
        record("ftp://a.invalid/file", 19961104142103, LARGE_PAYLOAD, 1, "no-type"),
        record("http://a.invalid/cut", 19961104142103, HTTP_HEADER + b"0123456789")[
            :-5
        ],
    ]
    v2_records = [
        description(2),
        record(
            "http://b.invalid/first", 19970101000000, HTTP_HEADER + LARGE_PAYLOAD, 2
        ),
        *[
            record(
                "http://b.invalid/copy", 19980101000000, HTTP_HEADER + LARGE_PAYLOAD, 2
            )
        ]
        * 2,
        record(
            "http://b.invalid/small",
            19980101000000,
            b"HTTP/1.0 200\n\n" + LARGE_PAYLOAD[1:],
            2,
        ),
        record("http://b.invalid/huge", 19980101000000, HTTP_HEADER + HUGE_PAYLOAD, 2),
    ]
    (folder / "arc/v1.arc").write_bytes(b"".join(v1_records))
    (folder / "arc/v2.arc.gz").write_bytes(b"".join(map(gzip.compress, v2_records)))
    (folder / "arc/empty.arc").touch()
    arc.convert_to_warc(spark, str(folder / "arc"), str(folder / "warc"))
    return folder


@pytest.fixture(scope="module")
def records(spark, folder):
    warc_df = warc.read_warc(spark, str(folder / "warc"))
    warc_df = warc_df.withColumn("server", warc.get_http_header("server"))
    return collect_rows(warc.resolve_revisits(warc_df, {"original_url": "url"}))


def test_record_types_payloads_and_revisits(records):
    actual = [
        (r["url"], r["record_type"], r["payload"], r["original_url"]) for r in records
    ]
    assert sorted(row for row in actual if row[0]) == [
        ("dns:a.invalid", "response", b"a.invalid. 60 IN A 192.0.2.1", None),
        ("ftp://a.invalid/file", "resource", LARGE_PAYLOAD, None),
        ("http://a.invalid/cut", "response", b"012345", None),
        ("http://a.invalid/empty", "response", b"", None),
        ("http://a.invalid/later", "revisit", b"", "http://b.invalid/first"),
        ("http://a.invalid/with%20space", "response", LARGE_PAYLOAD[1:], None),
        *[("http://b.invalid/copy", "revisit", b"", "http://b.invalid/first")] * 2,
        ("http://b.invalid/first", "response", LARGE_PAYLOAD, None),
        ("http://b.invalid/huge", "response", HUGE_PAYLOAD, None),
        ("http://b.invalid/small", "response", LARGE_PAYLOAD[1:], None),
    ]
    without_url = sorted((row[1], row[2].split()[0]) for row in actual if not row[0])
    assert without_url == [
        ("metadata", b"stray"),
        ("warcinfo", b"1"),
        ("warcinfo", b"2"),
    ]


def test_populates_derived_fields(records):
    by_name = {row["url"].rpartition("/")[2]: row for row in records if row["url"]}
    dates = [by_name[name]["date"] for name in ("later", "with%20space", "empty")]
    assert dates == [
        "2001-02-03T04:05:06Z",
        "1996-11-04T14:21:00Z",
        "1970-01-01T00:00:00Z",
    ]
    assert by_name["later"]["payload_digest"] == hashlib.sha1(LARGE_PAYLOAD).hexdigest()
    assert (by_name["later"]["http_head"], by_name["later"]["server"]) == (
        HTTP_HEADER,
        "café",
    )
    assert [name for name, row in by_name.items() if row["truncated"]] == ["cut"]
    ids = {uuid.UUID(row["record_id"].strip("<>")) for row in records}
    assert len(ids) == len(records) and {record_id.version for record_id in ids} == {5}


def test_ids_are_deterministic_and_offsets_point_to_headers(spark, folder, records):
    arc_df = arc.read_arc(spark, str(folder / "arc"))
    rerun_rows = arc.to_warc_records(arc_df).select("record_id").collect()
    assert {row.record_id for row in rerun_rows} == {
        row["record_id"] for row in records
    }
    arc_bytes = (folder / "arc/v1.arc").read_bytes()
    for url, offset in (
        arc_df.filter("version = 1").select("url", "offset").dropna().collect()
    ):
        assert arc_bytes[offset:].startswith(url.encode())


def test_output_is_standard_gzipped_warc(folder, records):
    contents = [
        gzip.decompress(file.read_bytes()) for file in folder.glob("warc/*.warc.gz")
    ]
    assert all(
        data.startswith(b"WARC/1.1\r\n") and data.endswith(b"\r\n\r\n")
        for data in contents
    )
    assert sum(data.count(b"\r\nWARC-Record-ID: ") for data in contents) == len(records)
    digest = b"WARC-Payload-Digest: sha1:" + base64.b32encode(
        hashlib.sha1(LARGE_PAYLOAD).digest()
    )
    assert sum(data.count(digest) for data in contents) == 5


def test_corrupt_warc_record_raises(spark, folder, tmp_path):
    warc_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in folder.glob("warc/*.warc.gz")
    )
    (tmp_path / "damaged.warc").write_bytes(
        warc_bytes.replace(b"long long", b"long lung", 1)
    )
    with pytest.raises(Exception, match="is damaged"):
        warc.read_warc(spark, str(tmp_path)).count()


def test_empty_crawl_produces_empty_archive(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    arc.convert_to_warc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    assert warc.read_warc(spark, str(tmp_path / "warc")).count() == 0


def test_gzip_members_of_any_length_end_with_separator():
    for content in (b"", bytes(1 << 24)):
        member = compress_gzip_member(content, 1)
        assert member[-1] == 0 and gzip.decompress(member) == content
