"""A content-addressed archive of WARC records.

The archive consists of two Parquet tables. ``payloads`` stores deduplicated payloads, keyed by their
SHA-256 ``address``. ``headers`` stores the exact bytes that precede the payload in each record.
Joining them reconstructs the records byte for byte and verifies each payload against its address.
"""

from __future__ import annotations

from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from hashlib import sha1
from io import BytesIO
from string import ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from askline.functions.sql import text
from askline.llm.heavy_hitters import with_group_totals
from askline.llm.scratch import stored, write_table
from askline.llm.warc_files import RECORD_END, parse_records
from askline.operators.frames import aggregate, with_columns, select_columns, union
from askline.operators.lookup import Lookup

_PAGE_URN = "urn:askline:page:"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INDEX_SCHEMA = "record_id string, record_type string, url string, refers_to string, payload_bytes long, payload_digest string"


@dataclass(frozen=True)
class Archive:
    """A WARC archive stored under ``root``. Writing requires a root with no existing archive."""

    spark: SparkSession
    root: str

    @classmethod
    def of_records(cls, records: DataFrame, root: str) -> Archive:
        """Create an archive from rows of ``record_id``, ``header`` and ``payload``, as returned by ``read_warc``.

        A revisit record without a payload inherits the address of the record it refers to, if that is in
        the input. Null payloads are treated as empty, and rows with a null header are dropped. Duplicate records
        are preserved; if records with different payloads share an id, revisits resolve to the lowest address.
        """
        addressed = _with_content_address(
            records.where("header IS NOT NULL"), "payload", "record_id", "header"
        )
        is_revisit = f"length(payload) = 0 AND {_header_field('WARC-Type')} = 'revisit'"
        original_id = (
            f"IF({is_revisit}, nullif({_header_field('WARC-Refers-To')}, ''), NULL)"
        )
        with stored(
            select_columns(
                addressed, "record_id", "header", "address", original=original_id
            )
        ) as metadata:
            targets = metadata.where("original IS NULL AND record_id IS NOT NULL")
            originals = aggregate(
                with_columns(targets, original="record_id"),
                ["original"],
                revisited="min(address)",
            )
            resolved = Lookup.of(originals).join(
                metadata.where("original IS NOT NULL"), ["original"]
            )
            revisits = with_columns(resolved, address="coalesce(revisited, address)")
            headers = with_columns(
                union([metadata.where("original IS NULL"), revisits]),
                inline="original IS NULL",
            )
            return cls._write(
                headers.select("record_id", "header", "address", "inline"),
                addressed,
                root,
            )

    @classmethod
    def of_pages(
        cls, pages: DataFrame, root: str, captured_at: datetime | None = None
    ) -> Archive:
        """Create an archive from rows of ``page_id``, ``url`` and ``html``. ``captured_at`` defaults to now.

        Among pages with identical payloads, the smallest id (nulls last) becomes the response record and the
        rest become revisit records. Null html is treated as an empty payload, and a null URL falls back to a URN.
        Rows are deduplicated on all three columns. Empty input produces an empty archive.
        Each page is a single record regardless of length and is never truncated.
        """
        addressed = _with_content_address(
            pages, "CAST(html AS BINARY)", "page_id", "url"
        )
        urn = f"concat('{_PAGE_URN}', coalesce(CAST(page_id AS STRING), 'none'))"
        metadata = select_columns(
            addressed,
            "page_id",
            "address",
            record_id=f"concat('<', {urn}, ':', hex(xxhash64(url, address)), '>')",
            uri=f"coalesce({_percent_encode_whitespace('url')}, {urn})",
            size="length(payload)",
            sha1="sha1(payload)",
        )
        with stored(metadata.distinct()) as metadata:
            first_page = (
                "min(struct(page_id IS NULL AS unnumbered, page_id, record_id, uri))"
            )
            ranked = with_columns(
                with_group_totals(metadata, "address", first=first_page),
                inline="record_id = first.record_id",
            )
            headers = select_columns(
                ranked,
                "record_id",
                f"{_page_header(captured_at)} AS header",
                "address",
                "inline",
            )
            return cls._write(headers, addressed, root)

    def records(self) -> DataFrame:
        """Return ``record_id``, the reconstructed ``record`` and its ``payload`` (the referenced one for a revisit).

        The job fails if a payload is missing or does not match the digest it is stored under.
        The join is salted to spread the records of a very frequent payload across tasks.
        """
        headers, payloads = (
            self.spark.read.parquet(f"{self.root}/{name}")
            for name in ("headers", "payloads")
        )
        valid_payloads = Lookup(
            payloads.where("sha2(payload, 256) = address"), small=False
        )
        payload_or_error = "coalesce(payload, raise_error(concat('payload ', address, ' is missing or damaged')))"
        joined = with_columns(
            valid_payloads.join(headers, ["address"]), payload=payload_or_error
        )
        record = f"concat(header, IF(inline, payload, X''), X'{RECORD_END.hex()}')"
        return select_columns(joined, "record_id", "payload", record=record)

    def index(self) -> DataFrame:
        """Reconstruct and parse every record, returning the metadata a WARC reader would see.

        The columns are ``record_id``, ``record_type``, ``url``, ``refers_to``, and the
        ``payload_bytes`` and base32 SHA-1 ``payload_digest`` of the payload as read back.
        """
        schema = StructType.fromDDL(_INDEX_SCHEMA)
        arrow_schema = to_arrow_schema(schema)

        def index_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pairs = zip(batch["record"], batch["payload"])
                yield pa.RecordBatch.from_pylist(
                    [
                        _build_index_entry(*(value.as_py() for value in pair))
                        for pair in pairs
                    ],
                    arrow_schema,
                )

        return (
            self.records().select("record", "payload").mapInArrow(index_batches, schema)
        )

    @classmethod
    def _write(cls, headers: DataFrame, payloads: DataFrame, root: str) -> Archive:
        """Write payloads before headers so that no committed header references a missing payload.

        Duplicate payloads are combined map-side, before the shuffle.
        """
        write_table(
            payloads.select("address", "payload").dropDuplicates(["address"]),
            f"{root}/payloads",
        )
        write_table(headers, f"{root}/headers")
        return cls(headers.sparkSession, root)


def extract_page_id(record_id: str) -> str:
    """Build a SQL expression that extracts the page id from a record id generated by ``Archive.of_pages``."""
    return f"try_cast(regexp_extract({record_id}, '{_PAGE_URN}(-?[0-9]+):') AS BIGINT)"


def _with_content_address(df: DataFrame, payload: str, *columns: str) -> DataFrame:
    return with_columns(
        select_columns(df, *columns, payload=f"coalesce({payload}, X'')"),
        address="sha2(payload, 256)",
    )


def _header_field(name: str) -> str:
    """Build a SQL expression that extracts a single-token WARC field from ``header``.

    It evaluates to an empty string if the field is absent. HTTP headers are not searched.
    """
    warc_fields = r"substring_index(decode(header, 'ISO-8859-1'), '\r\n\r\n', 1)"
    value = rf"regexp_extract({warc_fields}, r'(?i)\n{name}:[ \t]*(\S+)')"
    return f"CAST(encode({value}, 'ISO-8859-1') AS STRING)"


def _page_header(captured_at: datetime | None) -> str:
    """Build a SQL expression for a page's WARC and HTTP headers, omitting null fields."""
    date = text(
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    http_header = f"format_string({text(_HTTP_HEADER)}, size)"
    fields = {
        "WARC-Type": "IF(inline, 'response', 'revisit')",
        "WARC-Record-ID": "record_id",
        "WARC-Date": date,
        "WARC-Target-URI": "uri",
        "WARC-Payload-Digest": f"concat('sha1:', {_hex_to_base32('sha1')})",
        "WARC-Profile": f"IF(inline, NULL, '{_REVISIT_PROFILE}')",
        "WARC-Refers-To": "IF(inline, NULL, first.record_id)",
        "WARC-Refers-To-Target-URI": "IF(inline, NULL, first.uri)",
        "WARC-Refers-To-Date": f"IF(inline, NULL, {date})",
        "Content-Type": "'application/http; msgtype=response'",
        "Content-Length": f"length({http_header}) + IF(inline, size, 0)",
    }
    lines = ", ".join(f"concat('{name}: ', {value})" for name, value in fields.items())
    return rf"CAST(concat_ws('\r\n', 'WARC/1.1', {lines}, '', {http_header}) AS BINARY)"


def _hex_to_base32(sha1_hex: str) -> str:
    """Build a SQL expression that converts 40 hexadecimal digits, ten at a time, to RFC 4648 base32."""
    parts = ", ".join(
        f"lpad(conv(substring({sha1_hex}, {start}, 10), 16, 32), 8, '0')"
        for start in range(1, 41, 10)
    )
    return f"translate(concat({parts}), '{digits}{ascii_uppercase[:22]}', '{ascii_uppercase}234567')"


def _percent_encode_whitespace(url: str) -> str:
    """Build a SQL expression that percent-encodes spaces, tabs and line breaks in a URL to prevent header injection."""
    for character in " \t\r\n":
        url = f"replace({url}, chr({ord(character)}), '%{ord(character):02X}')"
    return url


def _build_index_entry(record: bytes, full_payload: bytes) -> dict:
    ((fields, _, payload),) = parse_records(BytesIO(record))
    if fields.get("warc-type") == "revisit":
        payload = full_payload
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_bytes": len(payload),
        "payload_digest": b32encode(sha1(payload).digest()).decode(),
    }
