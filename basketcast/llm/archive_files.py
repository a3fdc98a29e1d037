"""Read record files with Spark's binary file source and write them with its text sink.

Both work on any file system Spark supports, and output files appear only if their task commits.
"""

import gzip
import io
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, substring
from pyspark.sql.pandas.types import from_arrow_schema

from basketcast.sources.files import Folder

BATCH_BYTES = 4 << 20

GZIP_MAGIC = b"\x1f\x8b"

# Parses a decompressed stream into (record, approximate size in bytes) pairs.
Parser = Callable[[BinaryIO], Iterator[tuple[dict, int]]]


def read_records(
    spark: SparkSession, path: str, parse: Parser, schema: pa.Schema
) -> DataFrame:
    """Parse every plain or gzipped file under `path`, one task per file, adding a `file` column.

    A task loads the raw file, up to Spark's limit of 2 GB, and decompresses it record by record.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, int]]:
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
                if stream.peek(2).startswith(GZIP_MAGIC):
                    stream = gzip.GzipFile(fileobj=stream)
                yield from (
                    (record | {"file": file_path}, size)
                    for record, size in parse(stream)
                )

    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    schema = schema.append(pa.field("file", pa.string()))
    return files_df.select("path", "content").mapInArrow(
        lambda batches: _batch_records(parse_files(batches), schema),
        from_arrow_schema(schema),
    )


def compress_gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record as a standalone gzip member, ensuring the output ends in a zero byte.

    A member ends with the most significant byte of its uncompressed size, which is zero below
    16 MB. For larger records, an empty member is appended.
    """
    member = gzip.compress(record, level, mtime=0)
    return member + gzip.compress(b"", mtime=0) if member[-1] else member


def write_gzip_members(
    df: DataFrame, path: str, suffix: str, max_records_per_file: int = 0
) -> None:
    """Concatenate a single column of `compress_gzip_member` values into files in a new directory.

    The text sink writes bytes unchanged and appends a line separator, which here supplies each
    member's trailing zero byte. Files hold at most `max_records_per_file` members (0 means no
    limit) and are renamed with `suffix` once all are complete.
    """
    member = df[df.columns[0]]
    unterminated = substring(member, 1, length(member) - 1).cast("string")
    writer = df.select(unterminated).write.option(
        "maxRecordsPerFile", max_records_per_file
    )
    writer.mode("errorifexists").text(path, compression="none", lineSep="\0")
    folder = Folder(df.sparkSession, path)
    for name in folder.names():
        folder.rename(name, name.removesuffix(".txt") + suffix)


def split_http_response(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers and payload. Non-HTTP content is returned as payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    stream = io.BytesIO(block)
    while stream.readline().strip(b"\r\n"):
        pass
    return block[: stream.tell()], stream.read()


def _batch_records(
    records: Iterable[tuple[dict, int]], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes = [], 0
    for record, size in records:
        buffer.append(record)
        buffer_bytes += size + 256
        if buffer_bytes >= BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
