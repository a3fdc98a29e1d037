"""Convert web crawls from the legacy ARC format, versions 1 and 2, to WARC.

An ARC record is a header line ending in a content length, followed by that many bytes. The first
record of a file is a `filedesc` block, whose content declares the version of subsequent headers.
"""

import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    regexp_replace,
    replace,
    rpad,
    sha1,
    substring_index,
    when,
)

from basketcast.llm import warc
from basketcast.llm.archive_files import read_records, split_http_response

# Version 2 has five more fields: result code, checksum, location, offset and file name. Old
# crawlers left spaces in URLs and content types, so the pattern is anchored on the IP address and
# the timestamp.
_HEADER_PREFIX = (
    rb"(?P<url>\S.*?) (?P<ip_address>\S+) (?P<stamp>\d{12,17}) (?P<media_type>\S.*?) "
)
HEADER_PATTERNS = {
    1: re.compile(_HEADER_PREFIX + rb"(?P<length>\d{1,10})\r?\n"),
    2: re.compile(
        _HEADER_PREFIX + rb"(?:\d+|-) \S+ \S+ (?:\d+|-) \S+ (?P<length>\d{1,10})\r?\n"
    ),
}

# Maximum header line length. Unreadable bytes are reported in chunks of about this size.
MAX_LINE_BYTES = 1 << 16

RECORD_SCHEMA = pa.schema(
    [
        ("archive", pa.string()),
        ("offset", pa.int64()),
        ("version", pa.int32()),
        ("url", pa.string()),
        ("ip_address", pa.string()),
        ("stamp", pa.string()),
        ("media_type", pa.string()),
        ("http_head", pa.binary()),
        ("payload", pa.binary()),
        ("problem", pa.string()),
    ]
)


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped ARC files into a DataFrame with `RECORD_SCHEMA` plus a `file` column.

    `archive` is the name in the version block, and `offset` is in uncompressed bytes. Malformed
    data is kept: a record shorter than its declared length has `problem` set to "truncated", and
    bytes outside any record become rows with `problem` set to "unreadable". Empty files produce no
    rows.
    """
    return read_records(spark, path, _parse_records, RECORD_SCHEMA)


def to_warc_records(arc_df: DataFrame) -> DataFrame:
    """Map ARC records to the WARC record schema.

    A version block becomes `warcinfo`, an HTTP or DNS response `response`, other content `resource`
    and unreadable bytes `metadata`. Invalid dates default to the Unix epoch. Record ids are
    name-based UUIDs derived from the file name, offset, URL and payload, so they are deterministic
    across runs.
    """
    url = col("url")
    is_http = F.length("http_head") > 0
    is_filedesc = url.startswith("filedesc:")
    record_type = (
        when(col("problem") == "unreadable", "metadata")
        .when(is_filedesc, "warcinfo")
        .when(is_http | url.startswith("dns:"), "response")
        .otherwise("resource")
    )
    content_type = (
        when(is_http, "application/http; msgtype=response")
        .when(col("media_type").contains("/"), col("media_type"))
        .otherwise("application/octet-stream")
    )
    key = concat_ws(
        " ", substring_index("file", "/", -1), "offset", url, "payload_digest"
    )
    null_string = lit(None).cast("string")
    fields = {
        "record_type": record_type,
        "record_id": _to_uuid_urn(key),
        "date": _to_iso_date(col("stamp")),
        "url": when(~is_filedesc, replace(url, lit(" "), lit("%20"))),
        "ip_address": when(~col("ip_address").isin("-", "0.0.0.0"), col("ip_address")),
        "refers_to": null_string,
        "profile": null_string,
        "truncated": when(col("problem") == "truncated", "unspecified"),
        "content_type": content_type,
    }
    hashed_df = arc_df.withColumn("payload_digest", sha1("payload"))
    return hashed_df.withColumns(fields).select(warc.RECORD.names)


def convert_to_warc(
    spark: SparkSession,
    source: str,
    target: str,
    rank: Column | None = None,
    min_revisit_bytes: int = 1000,
) -> None:
    """Convert the ARC files under `source` to WARC files in the new directory `target`.

    Responses with identical payloads of at least `min_revisit_bytes` are deduplicated: the one with
    the lowest `rank` keeps its payload and the rest become revisit records. `rank` is an expression
    over the columns of `warc.RECORD`. By default, the earliest response keeps its payload.
    """
    records_df = to_warc_records(read_arc(spark, source))
    rank = col("date") if rank is None else rank
    warc.write_warc(
        warc.deduplicate_payloads(records_df, rank, min_revisit_bytes), target
    )


def _to_uuid_urn(name: Column) -> Column:
    return regexp_replace(
        sha1(name),
        "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).*$",
        "<urn:uuid:$1-$2-5$3-8$4-$5>",
    )


def _to_iso_date(timestamp: Column) -> Column:
    iso = regexp_replace(
        rpad(timestamp, 14, "0"), "(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6"
    )
    valid_iso = when(iso.try_cast("timestamp_ntz").isNotNull(), iso)
    return concat(valid_iso.otherwise("1970-01-01T00:00:00"), lit("Z"))


def _parse_records(stream: BinaryIO) -> Iterator[tuple[dict, int]]:
    context = {"archive": None, "version": 1}
    offset = 0
    unparsed = b""
    while True:
        line = stream.readline(MAX_LINE_BYTES)
        is_filedesc = line.startswith(b"filedesc:")
        versions = (2, 1) if is_filedesc else (context["version"],)
        header = next(
            filter(
                None, (HEADER_PATTERNS[version].fullmatch(line) for version in versions)
            ),
            None,
        )
        if header or not line or len(unparsed) >= MAX_LINE_BYTES:
            if unparsed.strip():
                bad_record = {
                    "offset": offset - len(unparsed),
                    "payload": unparsed,
                    "problem": "unreadable",
                }
                yield context | bad_record, len(unparsed)
            unparsed = b""
        if not line:
            return
        if not header:
            unparsed = unparsed + line
            offset = offset + len(line)
            continue

        fields = {
            name: value.decode(errors="replace")
            for name, value in header.groupdict().items()
        }
        content = _read_up_to(stream, int(fields["length"]))
        if is_filedesc:
            context = {
                "archive": fields["url"],
                "version": 2 if content.startswith(b"2 ") else 1,
            }
        fields["http_head"], fields["payload"] = split_http_response(content)
        fields["problem"] = (
            "truncated" if len(content) < int(fields["length"]) else None
        )
        yield context | fields | {"offset": offset}, len(content)
        offset += len(line) + len(content)


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to `length` bytes in chunks, so a corrupt length cannot over-allocate memory."""
    chunks = []
    while length and (chunk := stream.read(min(length, 1 << 20))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
