import csv
import io
import random
from collections import Counter
from pathlib import Path

import pytest

from askline.operators.frames import create_local_df
from askline.plans.ingestion import ingest_exports
from askline.quality.profile import infer_types
from askline.queries import inputs
from askline.schemas import ADVERT_SCHEMA, SCRAPE_SCHEMA
from askline.sources.incremental import BatchTable, KeyedTable
from askline.sources.scrape_files import (
    file_quality,
    write_landing_files,
    parse_landing_records,
    read_landing_files,
    split_records,
    cast_records,
)
from askline.sources.scrapes import export_scrape, read_scrape
from askline.sources.workspace import shared_folder, stage
from tests.builders import NAN, collect_column, rows, scrape

HEADER = ",".join(ADVERT_SCHEMA)
# Synthetic values chosen to stress a CSV parser.
EDGE_CASE_TEXTS = [
    "a\r\nb",
    "a\rb",
    "\n",
    " a\t",
    '"',
    'a""',
    '"a",b',
    "a\\",
    '\\"',
    "#",
    "\ufeffa",
    "\0",
    "شقة 😀",
    "null",
]


def record(**cells: str) -> str:
    return ",".join(cells.get(name, "") for name in ADVERT_SCHEMA)


def exports(spark, *texts: str):
    return create_local_df(spark, enumerate(texts), "file_id bigint, csv_text string")


def reference_parse_csv(text: str) -> list[list[str]]:
    return [
        cells
        for cells in csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""))
        if cells
    ][1:]


def test_parsed_cells_match_stdlib_csv_parser(spark, small_dir):
    rng, buffer = random.Random(3), io.StringIO()
    table = [
        [rng.choice([*EDGE_CASE_TEXTS, ""]) for _ in ADVERT_SCHEMA] for _ in range(40)
    ]
    csv.writer(buffer, quoting=csv.QUOTE_ALL).writerows(
        [list(ADVERT_SCHEMA), *table, ['x""' * 50_000] * 2]
    )
    texts = [
        buffer.getvalue(),
        *collect_column(inputs.exports(spark, small_dir), "csv_text", "file_id"),
    ]
    expected = [
        (file_id, record_no, cells, len(cells) != len(ADVERT_SCHEMA))
        for file_id, text in enumerate(texts)
        for record_no, cells in enumerate(
            reference_parse_csv(text) if file_id else [*table, ['x""' * 50_000] * 2],
            start=1,
        )
    ]
    records_df = split_records(exports(spark, *texts)).filter("record_no IS NOT NULL")
    assert rows(records_df, "file_id", "record_no", "cells", "malformed") == expected


def test_malformed_records_are_quarantined_with_file_and_record_number(spark, outputs):
    valid_record = record(listing_id="ok", title='5" pipe')
    texts = [
        f"\ufeff{HEADER}\r\n\r\n{valid_record}\r\n{valid_record},\r\nshort\r\n \r\n{valid_record}",
        f'{HEADER}\n{valid_record}\n{valid_record},"never closed\n{valid_record}\n',
        f"{HEADER.replace('title', 'name')}\n{valid_record}\n",
        f"{HEADER}\n",
        "",
    ]
    write_landing_files(exports(spark, *texts), outputs.path("landed"))
    originals = {
        path: path.read_bytes() for path in Path(outputs.path("landed")).rglob("part-*")
    }
    records_df = ingest_exports(outputs.path("landed"), outputs)
    assert rows(outputs.read("adverts"), "file_id", "record_no", "title") == [
        (file_id, record_no, '5" pipe')
        for file_id, record_no in [(0, 1), (0, 5), (1, 1)]
    ]
    assert rows(outputs.read("quarantine"), "file_id", "record_no") == [
        (0, 2),
        (0, 3),
        (0, 4),
        (1, 2),
        (2, 1),
    ]
    assert set(rows(records_df.filter("malformed"), "bad_cells", *ADVERT_SCHEMA)) == {
        (0, *[None] * len(ADVERT_SCHEMA))
    }
    assert len(originals) == len(texts) and all(
        path.read_bytes() == content for path, content in originals.items()
    )
    quality_df = file_quality(cast_records(split_records(exports(spark, *texts))))
    counts_per_file = rows(
        quality_df, "file_id", "records", "malformed_records", "missing_price"
    )
    assert counts_per_file == [
        (0, 5, 3, 2),
        (1, 2, 1, 1),
        (2, 1, 1, 0),
        (3, 0, 0, 0),
        (4, 0, 0, 0),
    ]


def test_block_reads_match_whole_file_reads(spark, tmp_path, tiny_file_blocks):
    rng = random.Random(5)
    valid_record = record(title='"a ""b""\r\n\n,c"', town='5" pipe')
    # Fuzz input with quotes opening and closing at arbitrary positions.
    noise = [
        "".join(
            rng.choices(['"', '""', ",", ",", "\n", "\r\n", "\r", "a", "é"], k=3_000)
        )
        for _ in range(6)
    ]
    texts = [
        *(f"{HEADER}\n{text}" for text in noise),
        f"\ufeff\r\n{HEADER}\r\n"
        + f"{valid_record}\r\n\r\n" * 60
        + record(title='"' + "long\n\n" * 900 + '"'),
        f'{HEADER}\n{valid_record}\n"never closed\r\n' + "line\n" * 700,
        f"\ufeff\ufeff{HEADER}\n{valid_record}\r",
        f"{HEADER}\n\n",
        "\r\n\n",
    ]
    for index, text in enumerate(texts):
        (tmp_path / f"export {index}.csv").write_bytes(text.encode())
    whole_df, mixed_df, block_df = (
        read_landing_files(spark.read, str(tmp_path), limit)
        for limit in (10**6, 1_000, 0)
    )
    assert (
        whole_df.count()
        == len(texts)
        < block_df.select("file", "block").distinct().count() / 3
    )
    expected = Counter(map(repr, parse_landing_records(whole_df).collect()))
    assert sum("malformed=False" in row for row in expected) == 62
    for landing_df in (mixed_df, block_df):
        assert (
            Counter(map(repr, parse_landing_records(landing_df).collect())) == expected
        )


def test_cast_failures_are_counted_as_bad_cells(spark):
    valid = record(
        price_egp="-1.5e3",
        lat=".5",
        images_count="+7",
        is_premium="TRUE",
        agent_id="7.0.0",
        town=" A ",
    )
    invalid = record(
        price_egp="3d",
        lat="nan",
        lon=" 1",
        images_count="2147483648",
        is_premium="yes",
        agent_id='""',
    )
    typed_df = cast_records(
        split_records(exports(spark, f"{HEADER}\n{valid}\n{invalid}"))
    )
    assert rows(
        typed_df,
        "bad_cells",
        "price_egp",
        "lat",
        "images_count",
        "is_premium",
        "agent_id",
        "town",
    ) == [
        (0, -1500, 0.5, 7, True, "7.0", " A "),
        (5, None, None, None, None, None, None),
    ]


def test_types_are_inferred_from_all_non_empty_cells(spark):
    first = record(
        lat="1",
        lon="+2",
        furnished=" YES",
        video_url="HTTP://a",
        title="1",
        rera="None",
    )
    second = record(
        lat="1e3", lon="nan", furnished="false", video_url="https://b", title="no"
    )
    inferred_df = infer_types(
        split_records(exports(spark, f"{HEADER}\n{first}\n{second}\nmalformed"))
    )
    assert rows(
        inferred_df.filter("inferred_type <> 'string'"), "column_name", "inferred_type"
    ) == [
        ("furnished", "boolean"),
        ("lat", "float"),
        ("lon", "integer"),
        ("video_url", "url"),
    ]
    assert [sum(row[1:7]) for row in inferred_df.collect()] == [2] * len(ADVERT_SCHEMA)


def test_scrape_round_trips_through_csv(spark, tmp_path):
    adverts_df = scrape(
        spark,
        (
            {"title": text, "scraped_at": text, "lat": 0.1 + 0.2}
            for text in EDGE_CASE_TEXTS
        ),
    )
    export_scrape(adverts_df, str(tmp_path), "deduplicated")
    assert rows(read_scrape(spark, str(tmp_path)).drop("source_used")) == rows(
        adverts_df
    )


def test_read_scrape_handles_crlf_and_lf_line_endings(spark, tmp_path):
    df = scrape(
        spark,
        (
            {"title": text, "scraped_at": text}
            for text in ["plain", "a\r\nb", "a\nb,"] * 2
        ),
    )
    (tmp_path / "raw").mkdir()
    for name, line_ending, file_rows in (
        ("dos", "\r\n", df.collect()[:3]),
        ("unix", "\n", df.collect()[3:]),
    ):
        with (tmp_path / "raw" / f"{name}.csv").open(
            "w", encoding="utf-8-sig", newline=""
        ) as file:
            csv.writer(file, lineterminator=line_ending).writerows(
                [SCRAPE_SCHEMA, *file_rows]
            )
    assert rows(read_scrape(spark, str(tmp_path)).drop("source_used")) == rows(df)


def test_deduplicated_source_is_preferred_only_when_complete(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="none of the sources"):
        read_scrape(spark, str(tmp_path))
    adverts_df = scrape(
        spark,
        [
            {"title": "", "price_egp": NAN, "agent_id": "7.0"},
            {"price_egp": float("-inf")},
        ],
    )
    export_scrape(adverts_df, str(tmp_path), "raw")
    export_scrape(adverts_df.filter("source_order = 0"), str(tmp_path), "deduplicated")
    columns = ("source_used", "title", "price_egp", "agent_id")
    assert rows(read_scrape(spark, str(tmp_path)), *columns) == [
        ("deduplicated", None, None, "7")
    ]
    (tmp_path / "deduplicated" / "_SUCCESS").unlink()
    fallback_df = read_scrape(spark, str(tmp_path))
    assert rows(fallback_df, "source_used", "price_egp") == [
        ("raw", float("-inf")),
        ("raw", None),
    ]


@pytest.mark.parametrize("source", ["raw", "deduplicated"])
def test_export_limits_records_per_file(spark, tmp_path, tight_limits, source):
    titles = [f"Flat {n}\nwith a view" for n in range(60)]
    export_scrape(
        scrape(spark, [{"title": title} for title in titles]).coalesce(1),
        str(tmp_path),
        source,
    )
    actual = (
        read_scrape(spark, str(tmp_path))
        .selectExpr("title", "input_file_name() AS file")
        .collect()
    )
    assert max(Counter(row.file for row in actual).values()) <= 25
    assert sorted(row.title for row in actual) == sorted(titles)


def test_published_csv_distinguishes_null_from_empty_string(spark, outputs):
    df = create_local_df(
        spark, enumerate([None, "", *EDGE_CASE_TEXTS]), "id int, name string"
    )
    outputs.write_csv("names", df.limit(1))
    outputs.write_csv("names", df, ["id DESC"])
    assert outputs.read_csv("names").collect() == df.collect()[::-1]


def test_tables_without_success_marker_are_not_read(spark, outputs):
    outputs.write("numbers", spark.range(3))
    Path(outputs.path("numbers/_SUCCESS")).unlink()
    with pytest.raises(FileNotFoundError):
        outputs.read("numbers")
    table = BatchTable(spark, outputs.path("batches"), "id bigint")
    assert table.read().count() == 0
    for batch_id in (0, 1, 1):
        table.write(batch_id, spark.range(batch_id + 1))
    assert table.read().count() == 3
    Path(max(Path(table.path).iterdir()) / "_SUCCESS").unlink()
    assert (table.read().count(), table.next_batch()) == (1, 1)


def test_upsert_keeps_latest_row_per_key_across_snapshots(spark, outputs):
    table = KeyedTable(spark, outputs.root, ["id"], max_pending=2)
    expected = {}
    for batch_id, keys in [
        (0, [1, 2, 3]),
        (1, [2, 4]),
        (2, [2, 5]),
        (2, [2, 5]),
        (3, [1, 6]),
    ]:
        table.upsert(
            batch_id,
            create_local_df(
                spark, ((key, batch_id) for key in keys), "id int, version int"
            ),
        )
        expected |= dict.fromkeys(keys, batch_id)
        assert rows(table.read()) == sorted(expected.items())
    assert table.snapshots.batches() == [2]


def test_staged_tables_are_written_to_shared_folder(spark):
    assert all(
        shared_folder(spark).removeprefix("file:") in path
        for path in stage(spark.range(3)).inputFiles()
    )


def test_landing_uses_one_task_per_shard_and_one_file_per_export(spark, tmp_path):
    num_partitions = spark.sparkContext.defaultParallelism + 1
    write_landing_files(
        spark.range(0, 130, 1, num_partitions).selectExpr(
            "id AS file_id", "string(id) AS csv_text"
        ),
        str(tmp_path),
    )
    landing_files = list(tmp_path.glob("shard=*/file_id=*/*"))
    assert sorted(path.read_bytes() for path in landing_files) == sorted(
        b"%d\n" % file_id for file_id in range(130)
    )
    shard_tasks = {
        (path.parents[1].name, path.name.split("-")[1]) for path in landing_files
    }
    assert len(shard_tasks) == len({shard for shard, _ in shard_tasks})
