"""Parse, read and write WARC (ISO 28500) records as raw bytes."""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from io import BytesIO
from itertools import batched
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_END = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 6
_RECORDS_PER_BATCH = 256


class Record(NamedTuple):
    """A WARC record with lowercase field names. ``header`` holds all bytes before the payload, including HTTP headers."""

    fields: dict[str, str]
    header: bytes
    payload: bytes


def parse_records(stream: BinaryIO) -> Iterator[Record]:
    """Yield records from an uncompressed stream. Raise ``ValueError`` on a malformed or truncated record."""
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        lines = [version]
        while lines[-1].strip():
            lines.append(stream.readline())
        field_parts = (
            line.decode("utf-8", "replace").partition(":") for line in lines[1:-1]
        )
        fields = {name.lower(): value.strip() for name, _, value in field_parts}
        if not fields.get("content-length", "").isdecimal():
            raise ValueError(
                f"record {fields.get('warc-record-id')} has no valid Content-Length"
            )
        block = stream.read(int(fields["content-length"]))
        if stream.read(len(RECORD_END)) != RECORD_END:
            raise ValueError(
                f"record {fields.get('warc-record-id')} does not end where its length says"
            )
        is_http = fields.get("content-type", "").lower().startswith("application/http")
        *http_header, payload = block.partition(b"\r\n\r\n") if is_http else (block,)
        yield Record(fields, b"".join(lines + http_header), payload)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files into one row per record: ``record_id``, ``header`` and ``payload``.

    A task loads each stored file into memory (2 GB at most) and decompresses it one record at a time.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (
            value.as_py() for batch in batches for value in batch["content"]
        ):
            stream = (
                gzip.open(BytesIO(content))
                if content.startswith(_GZIP_MAGIC)
                else BytesIO(content)
            )
            for records in batched(parse_records(stream), _RECORDS_PER_BATCH):
                fields, headers, payloads = zip(*records)
                ids = [
                    record_fields.get("warc-record-id", "") for record_fields in fields
                ]
                yield pa.record_batch(
                    {"record_id": ids, "header": headers, "payload": payloads}
                )

    contents = spark.read.format("binaryFile").load(path).select("content")
    return contents.mapInArrow(
        parse_batches, "record_id string, header binary, payload binary"
    )


def write_warc(records: DataFrame, path: str, compressed: bool = True) -> None:
    """Write the binary ``record`` column to a new directory, one WARC file per task, skipping nulls.

    Each record is compressed as a separate gzip member so that readers can seek to any record.
    Spark's text writer passes bytes through unchanged, and its commit protocol makes retries safe.
    It appends a line separator, so those bytes are stripped from each row first. Files get a ``.txt`` extension.
    """
    non_null_records = records.select("record").filter("record IS NOT NULL")
    if compressed:
        non_null_records.select(
            F.arrow_udf(_gzip_without_final_byte, "binary")("record").cast("string")
        ).write.text(path, lineSep="\0")
    else:
        bodies = non_null_records.selectExpr(
            f"CAST(substring(record, 1, length(record) - {len(RECORD_END)}) AS STRING)"
        )
        bodies.write.text(path, lineSep=RECORD_END.decode())


def _gzip_without_final_byte(records: pa.Array) -> pa.Array:
    """Gzip each record and strip the trailing zero byte.

    A gzip member ends with the high byte of its uncompressed size. If that is nonzero, an empty member is appended.
    """
    empty_member = gzip.compress(b"", mtime=0)
    members = (
        gzip.compress(record.as_py(), _GZIP_LEVEL, mtime=0) for record in records
    )
    return pa.array(
        [(member + empty_member if member[-1] else member)[:-1] for member in members],
        pa.binary(),
    )
