"""Read and write WARC 1.1 archives (ISO 28500), storing duplicate payloads as revisit records."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    decode,
    lit,
    nullif,
    regexp_extract,
    struct,
    when,
)

from basketcast.llm.archive_files import (
    compress_gzip_member,
    read_records,
    split_http_response,
    write_gzip_members,
)
from basketcast.operators.lookup import join_lookup

# Maps record columns to WARC header fields.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "url": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "truncated": "WARC-Truncated",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

RECORD = pa.schema(
    dict.fromkeys(HEADER_FIELDS, pa.string())
    | dict.fromkeys(["http_head", "payload"], pa.binary())
)

_CONTROL_CHARS = re.compile(r"[\x00-\x1f]")


def write_warc(
    records: DataFrame,
    path: str,
    compression_level: int = 3,
    records_per_file: int = 20_000,
) -> None:
    """Write rows with the `RECORD` schema to a new directory, one gzip member per record.

    `payload_digest` must be a hex-encoded SHA-1. Null header fields are omitted, and a null
    `http_head` or `payload` is written as empty.
    """

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = batch.slice(start, 1000).to_pylist()
                yield pa.record_batch(
                    {
                        "member": [
                            compress_gzip_member(
                                _serialize_record(row), compression_level
                            )
                            for row in rows
                        ]
                    }
                )

    members = records.select(RECORD.names).mapInArrow(
        serialize_batches, "member binary"
    )
    write_gzip_members(members, path, ".warc.gz", records_per_file)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into the `RECORD` columns plus a source `file` column.

    SHA-1 digests are returned as hex. An incomplete record or a block digest mismatch raises an
    error.
    """
    return read_records(spark, path, _parse_records, RECORD)


def deduplicate_payloads(records: DataFrame, rank: Column, min_bytes: int) -> DataFrame:
    """Convert responses with duplicate payloads of at least `min_bytes` to revisit records.

    The response with the lowest `rank` is kept as the original, with ties going to the lowest
    record id. Grouping uses digests rather than payloads, and only duplicates are joined back.
    """
    is_eligible = (col("record_type") == "response") & (
        F.length("payload") >= min_bytes
    )
    keyed_df = records.withColumn("shared", when(is_eligible, col("payload_digest")))
    original_id = F.min(struct(rank, "record_id"))["record_id"].alias("original")
    digest_groups = (
        keyed_df.filter(is_eligible)
        .groupBy("shared")
        .agg(original_id, count("*").alias("n"))
    )
    joined_df = join_lookup(
        keyed_df,
        digest_groups.filter("n > 1").drop("n"),
        ["shared"],
        spread_by="record_id",
    )
    revisit_values = {
        "record_type": lit("revisit"),
        "refers_to": col("original"),
        "profile": lit(IDENTICAL_PAYLOAD_PROFILE),
        "payload": lit(b""),
    }
    is_duplicate = col("original") != col("record_id")
    updates = {
        name: when(is_duplicate, value).otherwise(col(name))
        for name, value in revisit_values.items()
    }
    return joined_df.withColumns(updates).drop("shared", "original")


def resolve_revisits(records: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add `columns` ({alias: source column}) to each revisit from the record it references."""
    referenced_ids = records.select(col("refers_to").alias("record_id")).distinct()
    aliased_columns = [col(name).alias(new_name) for new_name, name in columns.items()]
    originals = records.join(referenced_ids, "record_id", "left_semi")
    originals = originals.select(col("record_id").alias("refers_to"), *aliased_columns)
    return join_lookup(records, originals, ["refers_to"], spread_by="record_id")


def get_http_header(name: str) -> Column:
    """Extract a header value from the `http_head` column, or null if it is missing or empty."""
    pattern = rf"(?im)^{re.escape(name)}:[ \t]*([^\r\n]*)"
    return nullif(
        regexp_extract(decode("http_head", "ISO-8859-1"), pattern, 1), lit("")
    )


def _format_sha1_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def _digest_to_hex(digest: str) -> str:
    algorithm, _, value = digest.partition(":")
    if algorithm.lower() != "sha1":
        return digest
    return (
        value.lower()
        if len(value) == 40
        else base64.b32decode(value, casefold=True).hex()
    )


def _serialize_record(record: dict) -> bytes:
    block = (record["http_head"] or b"") + (record["payload"] or b"")
    fields = {
        field: record[name]
        for name, field in HEADER_FIELDS.items()
        if record[name] is not None
    }
    if record["payload_digest"]:
        fields[HEADER_FIELDS["payload_digest"]] = _format_sha1_digest(
            bytes.fromhex(record["payload_digest"])
        )
    fields["WARC-Block-Digest"] = _format_sha1_digest(hashlib.sha1(block).digest())
    fields["Content-Length"] = str(len(block))
    lines = (
        _CONTROL_CHARS.sub(lambda match: quote(match[0]), f"{k}: {v}")
        for k, v in fields.items()
    )
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"


def _parse_records(stream: BinaryIO) -> Iterator[tuple[dict, int]]:
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:60]!r}")
        header = b""
        while (line := stream.readline()).strip(b"\r\n"):
            header += line
        unfolded = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace"))
        pairs = (line.partition(":") for line in unfolded.split("\n"))
        fields = {name.lower(): value.strip(" \t\r") for name, _, value in pairs}
        record = {
            name: fields.get(field.lower()) for name, field in HEADER_FIELDS.items()
        }

        length = int(fields["content-length"])
        digest = fields.get("warc-block-digest", "")
        block = stream.read(length)
        is_sha1 = digest.lower().startswith("sha1:")
        if (
            len(block) < length
            or is_sha1
            and _digest_to_hex(digest) != hashlib.sha1(block).hexdigest()
        ):
            raise ValueError(f"the WARC record {record['record_id']} is damaged")
        is_http = (record["content_type"] or "").startswith("application/http")
        record["http_head"], record["payload"] = (
            split_http_response(block) if is_http else (b"", block)
        )
        record["payload_digest"] = record["payload_digest"] and _digest_to_hex(
            record["payload_digest"]
        )
        yield record, length
