import gzip
import zlib
from base64 import b32encode
from hashlib import sha1
from io import BytesIO

import pytest
from pyspark.errors import PySparkException

from askline.llm.warc_archive import Archive, extract_page_id
from askline.llm.warc_files import parse_records, read_warc, write_warc
from askline.operators.frames import with_columns, create_local_df
from tests.llm.corpora import sort_rows

PAGE_SCHEMA = "page_id bigint, url string, html string, payload string, address string"
# Synthetic pages. One URL and one body contain WARC syntax to test header and record injection.
PAGES = [
    *(
        (page_id, f"http://example.org/{page_id}", "<p>hot é</p>")
        for page_id in range(100, 40, -1)
    ),
    (None, "http://example.org/unnumbered", "<p>hot é</p>"),
    (-5, None, None),
    (2, "http://example.org/a b\r\nWARC-Type: revisit", "x\r\n\r\nWARC/1.1\r\n\r\n"),
    (3, "http://example.org/empty", ""),
    *[(4, "http://example.org/long", "<p>" * 400_000)] * 2,
]


def record(
    record_id: int,
    record_type: str,
    block: bytes,
    content_type: str = "application/http; msgtype=response",
) -> bytes:
    fields = f"warc-type:{record_type}\r\nWARC-Record-ID:  <urn:x:{record_id}>\r\nX-Note: é\r\nContent-Type: {content_type}"
    return (
        f"WARC/1.0\r\n{fields}\r\nContent-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def test_archive_preserves_payloads_and_stores_duplicates_as_revisits(
    spark, tmp_path, tight_limits
):
    archive = Archive.of_pages(
        create_local_df(spark, PAGES, PAGE_SCHEMA), str(tmp_path)
    )
    expected = []
    for page_id, _, html in set(PAGES):
        payload = (html or "").encode()
        canonical_id = min(
            other_id
            for other_id, _, body in PAGES
            if other_id is not None and (body or "") == (html or "")
        )
        type_and_ref = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        expected.append(
            (
                page_id,
                len(payload),
                b32encode(sha1(payload).digest()).decode(),
                *type_and_ref,
            )
        )
    select_exprs = (
        extract_page_id("record_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        extract_page_id("refers_to"),
    )
    assert sort_rows(archive.index().selectExpr(*select_exprs)) == sort_rows(expected)
    assert spark.read.parquet(f"{tmp_path}/payloads").count() == 4
    for row in archive.records().collect():
        ((fields, _, _),) = parse_records(BytesIO(row.record))
        assert (
            fields["warc-payload-digest"]
            == f"sha1:{b32encode(sha1(row.payload).digest()).decode()}"
        )


def test_external_records_round_trip_byte_for_byte(spark, tmp_path):
    binary = bytes(range(256)) + b"\r\n\r\n"
    records = [
        record(1, "warcinfo", b"software: made up", "application/warc-fields"),
        record(2, "response", b"HTTP/1.1 200 OK\r\nServer: a\r\n\r\n" + binary),
        record(3, "response", b"HTTP/1.0 200 Fine\r\n\r\n" + binary),
        record(4, "resource", b"", "text/plain"),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "plain.warc").write_bytes(b"".join(records[:2]))
    (tmp_path / "in" / "packed.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[2:]))
    )
    archive = Archive.of_records(
        read_warc(spark, f"{tmp_path}/in"), f"{tmp_path}/archive"
    )
    assert spark.read.parquet(f"{archive.root}/payloads").count() == 3
    write_warc(archive.records().orderBy("record_id"), f"{tmp_path}/out")
    part_files = sorted((tmp_path / "out").glob("part-*"))
    assert b"".join(
        gzip.decompress(path.read_bytes()) for path in part_files
    ) == b"".join(records)

    headers_df, payloads_df = (
        spark.read.parquet(f"{archive.root}/{name}") for name in ("headers", "payloads")
    )
    headers_df.write.parquet(f"{tmp_path}/damaged/headers")
    # The payloads are deliberately corrupted.
    with_columns(payloads_df, payload="X'00'").write.parquet(
        f"{tmp_path}/damaged/payloads"
    )
    with pytest.raises(PySparkException, match="missing or damaged"):
        Archive(spark, f"{tmp_path}/damaged").records().collect()


@pytest.mark.parametrize("compressed", [True, False])
def test_revisit_payloads_resolve_after_export_and_import(spark, tmp_path, compressed):
    archive = Archive.of_pages(
        create_local_df(spark, PAGES, PAGE_SCHEMA), f"{tmp_path}/first"
    )
    write_warc(archive.records(), f"{tmp_path}/files", compressed)
    imported = Archive.of_records(
        read_warc(spark, f"{tmp_path}/files"), f"{tmp_path}/second"
    )
    assert sort_rows(imported.records()) == sort_rows(archive.records())


def test_orphaned_revisit_is_preserved_with_empty_payload(spark, tmp_path):
    header = record(1, "revisit\r\nWARC-Refers-To: <urn:x:0>", b"").removesuffix(
        b"\r\n\r\n"
    )
    rows = [("<urn:x:1>", header, None), ("<urn:x:0>", None, b"no header")]
    df = create_local_df(spark, rows, "record_id string, header binary, payload binary")
    archive = Archive.of_records(df, str(tmp_path))
    assert sort_rows(archive.records()) == [("<urn:x:1>", b"", header + b"\r\n\r\n")]


def test_each_exported_record_is_a_separate_gzip_member(spark, tmp_path):
    records = [
        record(record_id, "resource", b"a" * size, "text/plain")
        for record_id, size in enumerate((5, 2**24, 0))
    ]
    write_warc(
        create_local_df(spark, zip([*records, None]), "record binary").coalesce(1),
        f"{tmp_path}/out",
    )
    (path,) = (tmp_path / "out").glob("part-*")
    members, remaining = [], path.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert [sha1(member).digest() for member in members if member] == [
        sha1(record_bytes).digest() for record_bytes in records
    ]


@pytest.mark.parametrize(
    "content", [b"<html>", record(1, "resource", b"abc")[:-5], b"WARC/1.1\r\n"]
)
def test_malformed_file_raises_value_error(content):
    with pytest.raises(ValueError):
        list(parse_records(BytesIO(content)))


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert (
        Archive.of_pages(create_local_df(spark, [], PAGE_SCHEMA), str(tmp_path))
        .index()
        .isEmpty()
    )
