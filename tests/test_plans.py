import csv
from pathlib import Path

import pytest

from askline.__main__ import main
from askline.config import Settings
from askline.models.manifest import Manifest
from askline.operators.frames import with_columns, create_local_df
from askline.plans import market_run
from askline.plans.assurance import check_run
from askline.plans.decisions import LOG_COLUMNS, RunCounts, record_decisions
from askline.plans.market_run import (
    LISTING_TABLES,
    is_complete,
    run_market,
    tables_of_last_run,
)
from askline.plans.monitoring import report_drift
from askline.plans.preparation import deduplicate, was_deduplicated
from askline.plans.refresh import (
    CurrentListings,
    ExclusionLog,
    location_changes,
    publish_location_summary,
)
from askline.plans.valuations import match_subjects, value_subjects
from askline.schemas import ADVERT_SCHEMA, PERSONAL_PREFIXES
from askline.sources import files
from askline.sources.incremental import KeyedTable
from askline.sources.tables import Outputs, read_csv, write_csv
from tests.builders import (
    collect_column,
    make_timestamp,
    rescrapes,
    rows,
    scrape,
    subjects,
    generate_advert_overrides,
)
from tests.comparison import assert_same_table

COUNTS = RunCounts(
    final_rows=12_345,
    excluded_rows=7,
    recovered_area_rows=2,
    fitted_rows=10_000,
    test_rows=2_345,
)


@pytest.fixture(scope="module")
def adverts(spark):
    overrides = generate_advert_overrides(300)
    edge_cases = [
        {"category": "rent"},
        {"listing_type": "project_recommendation"},
        {"area_value": 2.0, "title": "90 sqm"},
    ]
    return scrape(spark, overrides + overrides[:20] + edge_cases)


@pytest.fixture(scope="module")
def unbroken(adverts, tmp_path_factory):
    return run_market(adverts, str(tmp_path_factory.mktemp("run")), model="baseline")


def file_mtimes(directory: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def crash(*_, **__):
    raise OSError("a failure made up for the test")


def test_precomputed_matches_are_reused_and_give_same_valuations(
    spark, unbroken, outputs, tmp_path, monkeypatch
):
    input_dfs = subjects(spark, [{}, {"area_sqm": 95.0}]), unbroken.read("market_mart")
    expected_outputs = Outputs(spark, str(tmp_path / "in_one_go"))
    value_subjects(*input_dfs, unbroken.path("model"), expected_outputs)
    matches = match_subjects(*input_dfs, outputs)
    monkeypatch.setattr("askline.plans.valuations.nearest_listings", crash)
    value_subjects(*input_dfs, unbroken.path("model"), outputs, matches=matches)
    assert outputs.read("comparables").count() == 16
    for name in ("valuations", "comparables"):
        assert_same_table(
            outputs.read(name).toArrow(), expected_outputs.read(name).toArrow()
        )


def test_run_publishes_consistent_tables_without_pii(adverts, unbroken):
    assert is_complete(unbroken)
    assert all(row.passed for row in check_run(adverts, unbroken).collect())
    assert not all(
        row.passed
        for row in check_run(adverts.filter("source_order > 0"), unbroken).collect()
    )
    assert not [
        name
        for name in unbroken.read("market_mart").columns
        if name.startswith((*PERSONAL_PREFIXES, "descr"))
    ]
    expected_counts = {
        "source_rows": 302,
        "final_rows": 301,
        "excluded_rows": 1,
        "recovered_area_rows": 1,
    }
    assert unbroken.read_json("preparation.json") == expected_counts
    assert "| listings | 301 |" in unbroken.read_text("report.md")
    assert [row.list_rank for row in unbroken.read_csv("tier_summary").collect()] == [
        1,
        2,
        3,
        4,
    ]


def test_run_limits_codegen_method_size_and_restores_session_config(
    spark, adverts, outputs, monkeypatch
):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    observed_values = []
    monkeypatch.setattr(
        market_run,
        "deduplicate",
        lambda *_: observed_values.append(spark.conf.get(conf_key)),
    )
    run_market(adverts, outputs.root, model="baseline", stop_after="deduplicate")
    assert observed_values == ["8000"] and spark.conf.get(conf_key, None) is None


def test_restart_after_training_reuses_data_split(
    adverts, unbroken, outputs, monkeypatch
):
    run_market(adverts, outputs.root, model="baseline", stop_after="train")
    monkeypatch.setattr("askline.models.split.draw_groups", crash)
    run_market(adverts, outputs.root, model="baseline")
    assert_same_table(
        outputs.read("market_mart").toArrow(), unbroken.read("market_mart").toArrow()
    )


def test_failed_run_resumes_and_matches_uninterrupted_run(
    spark, adverts, unbroken, outputs, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(market_run, "opportunities", crash)
        run_market(adverts, outputs.root, model="baseline")
    assert not is_complete(outputs)
    Path(outputs.path("market_mart/part-torn.parquet")).write_text("half a file")
    mtimes_before = {
        name: file_mtimes(outputs.path(name))
        for name in ("deduplicated_listings", "model")
    }

    run_market(adverts, outputs.root, model="baseline")
    assert is_complete(outputs)
    assert all(
        file_mtimes(outputs.path(name)) == mtimes
        for name, mtimes in mtimes_before.items()
    )
    for name in LISTING_TABLES[3:]:
        assert_same_table(outputs.read(name).toArrow(), unbroken.read(name).toArrow())

    run_market(adverts, outputs.root, model="baseline")
    assert_same_table(
        outputs.read("market_mart").toArrow(), unbroken.read("market_mart").toArrow()
    )
    assert read_csv(spark, outputs.path("decision_log")).count() == 12


def test_run_without_training_uses_only_saved_model(spark, adverts, outputs):
    with pytest.raises(FileNotFoundError, match="manifest"):
        run_market(adverts, outputs.root, retrain=False)
    run_market(adverts, outputs.root, model="baseline", stop_after="train")
    mtimes_before = file_mtimes(outputs.path("model"))
    new_scrape_df = scrape(
        spark, [{"price_egp": 1e6}, {"price_egp": 9e7}, {"town": "Newtown"}]
    )
    mart_df = run_market(new_scrape_df, outputs.root, retrain=False).read("market_mart")
    assert file_mtimes(outputs.path("model")) == mtimes_before
    assert all(row.passed for row in check_run(new_scrape_df, outputs).collect())
    assert collect_column(mart_df, "data_split") == [None] * 3
    assert collect_column(mart_df, "pricing_status")[:2] == [
        "Underpriced",
        "Overpriced",
    ]
    assert len(set(collect_column(mart_df, "predicted_fair_price")[:2])) == 1
    assert collect_column(mart_df, "model_support_count")[2] == 0


def test_corrupt_model_is_retrained_and_report_excludes_stale_tables(
    spark, adverts, outputs
):
    outputs.write_csv(
        "model_comparison",
        create_local_df(spark, [["of an earlier run"]], "model string"),
    )
    run_market(adverts, outputs.root, model="baseline", stop_after="train")
    mtimes_before = file_mtimes(outputs.path("cleaned_listings"))
    for part_file in Path(outputs.path("model/medians")).glob("part-*"):
        part_file.write_text("deliberately corrupted")
    run_market(adverts, outputs.root, model="baseline")
    assert (
        is_complete(outputs)
        and file_mtimes(outputs.path("cleaned_listings")) == mtimes_before
    )
    assert "earlier run" not in outputs.read_text(
        "report.md"
    ) and "model_comparison" not in tables_of_last_run(outputs)

    strict_settings = Settings.from_json('{"cleaning": {"max_area": 300}}')
    with pytest.warns(UserWarning, match="max_area"):
        run_market(adverts, outputs.root, retrain=False, settings=strict_settings)
    assert "| max_area | 2000.0 | 300 |" in outputs.read_text("report.md")


def test_manifest_records_model_metadata(spark, unbroken, outputs, capsys):
    manifest = Manifest.load(spark, unbroken.path("model"))
    mart_df = unbroken.read("market_mart")
    assert manifest.split_sizes == {
        f"{split}_rows": size
        for split, size in mart_df.groupBy("data_split").count().collect()
    }
    assert manifest.test_metrics["mae_egp"] == pytest.approx(
        unbroken.read_csv("test_metrics").first().mae_egp
    )
    assert manifest.changed_cleaning(Settings()) == {}
    assert main(["describe", "--root", unbroken.root, "--egp-per-usd", "50"]) == 0
    assert (
        f"mae_usd          {manifest.test_metrics['mae_egp'] / 50}"
        in capsys.readouterr().out
    )
    outputs.write_text("manifest.json", '{"kind": "base')
    with pytest.raises(FileNotFoundError, match="unreadable"):
        Manifest.load(spark, outputs.root)


def test_drift_is_reported_by_utc_week(spark, unbroken, outputs):
    sunday = "2025-09-15T01:00:00+03:00"
    monday = "2025-09-15T00:00:00"
    data = [
        (1, sunday, "Ashby"),
        (1, sunday, "Ashby"),
        (2, monday, "Newtown"),
        (3, monday, "Ashby"),
        (4, "?", "ashby"),
    ]
    train_row = unbroken.read("market_mart").filter("data_split = 'train'").first()
    location = {
        "district": train_row.district,
        "subdistrict": train_row.submarket_or_compound,
    }
    rescrapes_df = rescrapes(
        spark,
        (
            dict(zip(("rescrape_id", "scraped_at", "town"), row), **location)
            for row in data
        ),
    )
    report_df = report_drift(
        unbroken.path("model"),
        unbroken.read("cleaned_listings").limit(0),
        rescrapes_df,
        outputs,
    )
    assert rows(report_df, "period", "records", "unseen_level_share", "mape_ratio") == [
        ("2025-09-08", 1, 0, None),
        ("2025-09-15", 2, 0.5, None),
        ("undated", 1, 1, None),
    ]


def test_run_from_csv_exports_matches_run_from_scrape(
    spark, adverts, unbroken, outputs, tmp_path
):
    records = [
        ["" if value is None else value for value in row]
        for row in adverts.select(*ADVERT_SCHEMA).collect()
    ]
    exports = {
        1: (records[:100], "\r\n"),
        2: ([["torn"], *records[100:]], "\n"),
        3: (records[:100], "\n"),
    }
    for file_id, (file_records, line_ending) in exports.items():
        (partition_dir := tmp_path / "exports" / f"file_id={file_id}").mkdir(
            parents=True
        )
        with (partition_dir / "export.csv").open(
            "w", encoding="utf-8-sig", newline=""
        ) as file:
            csv.writer(file, lineterminator=line_ending).writerows(
                [ADVERT_SCHEMA, *file_records]
            )
    assert (
        main(
            [
                "run",
                "--exports",
                f"{tmp_path}/exports",
                "--root",
                outputs.root,
                "--model",
                "baseline",
            ]
        )
        == 0
    )
    assert rows(outputs.read("quarantine"), "file_id", "record_no") == [(2, 1)]
    mart_df = outputs.read("market_mart").join(
        outputs.read("record_origins"), "source_order"
    )
    assert rows(
        mart_df.filter("listing_id IN ('L0', 'L100')"), "file_id", "record_no"
    ) == [(1, 1), (2, 2)]
    assert_same_table(
        *(
            run.read("market_mart").drop("source_order").toArrow()
            for run in (outputs, unbroken)
        )
    )


def test_incomplete_run_is_not_resumed_with_different_scrape(spark, outputs):
    for price in (1e6, 2e6):
        run_market(
            scrape(spark, [{"price_egp": price}]),
            outputs.root,
            stop_after="deduplicate",
        )
        assert collect_column(outputs.read("deduplicated_listings"), "price_egp") == [
            price
        ]


def test_new_run_does_not_scan_input_before_first_stage(adverts, outputs, monkeypatch):
    unreadable_df = with_columns(
        adverts, description="string(raise_error('a failure made up for the test'))"
    )
    monkeypatch.setattr(market_run, "deduplicate", lambda *_: None)
    run_market(unreadable_df, outputs.root, stop_after="deduplicate")
    assert list(outputs.read_json("run_state.json")["tables"]) == ["deduplicate"]


def test_deduplication_digest_includes_dropped_adverts(spark, outputs, either_size):
    overrides = [{}, {}, {"listing_type": "project_recommendation"}]
    scrape_df = scrape(spark, overrides)
    assert deduplicate(scrape_df, outputs).count() < len(
        overrides
    ) and was_deduplicated(scrape_df, outputs)
    assert not was_deduplicated(
        with_columns(scrape_df, title="IF(source_order = 2, 'edited', title)"), outputs
    )
    assert deduplicate(scrape_df.limit(0), outputs).isEmpty() and was_deduplicated(
        scrape_df.limit(0), outputs
    )


def test_cli_checks_run_and_values_subjects(spark, adverts, unbroken, outputs, capsys):
    outputs.write("scrape", adverts)
    outputs.write("subjects", subjects(spark, [{}, {"area_sqm": 5.0}]))
    assert (
        main(["check", "--root", unbroken.root, "--parquet", outputs.path("scrape")])
        == 0
    )
    path_args = ["--root", unbroken.root, "--output", outputs.root]
    assert main(["value", "--subjects", outputs.path("subjects"), *path_args]) == 0
    assert "valued 1 subjects" in capsys.readouterr().out
    assert [
        row.line_no for row in outputs.read_csv("valuation_report").collect()
    ] == list(range(9))
    assert rows(outputs.read("rejected_subjects"), "subject_id") == [(1,)]


def test_cli_ingests_unpartitioned_export_directory(spark, outputs, tmp_path):
    exports_dir = tmp_path / "exports"
    exports_dir.mkdir()
    padding = "," * (len(ADVERT_SCHEMA) - 1)
    for name in ("a", "b"):
        (exports_dir / f"{name}.csv").write_text(
            f"{','.join(ADVERT_SCHEMA)}\n{name}1{padding}\ntorn\n{name}2{padding}",
            "utf-8-sig",
        )
    assert (
        main(["ingest", "--exports", str(exports_dir), "--output", outputs.root]) == 0
    )
    assert collect_column(outputs.read("scrape"), "source_order") == [1, 3, 4, 6]
    assert "".join(collect_column(outputs.read("scrape"), "listing_id")) in (
        "a1a2b1b2",
        "b1b2a1a2",
    )


def test_record_decisions_creates_log_and_is_idempotent(spark, outputs):
    log_df = record_decisions(spark, outputs.root, COUNTS)
    assert (
        rows(log_df, "resulting_shape", "appended")
        == [("12,345 analytical rows", True)] * 12
    )
    mtimes_before = file_mtimes(outputs.root)
    assert (
        rows(record_decisions(spark, outputs.root, COUNTS), "appended")
        == [(False,)] * 12
    )
    assert file_mtimes(outputs.root) == mtimes_before


def test_decision_log_schema_evolution_preserves_existing_rows(spark, outputs):
    existing_rows = [
        ("D008", ""),
        ("D008", "kept\nas is"),
        ("d009", None),
        (None, "no id"),
    ]
    write_csv(
        create_local_df(spark, existing_rows, "decision_id string, notes string"),
        outputs.root,
    )
    record_decisions(spark, outputs.root, COUNTS)
    log_df = read_csv(spark, outputs.root)
    assert (tuple(log_df.columns), log_df.count()) == (LOG_COLUMNS, 4 + 11)
    assert rows(log_df.filter("phase = ''"), "decision_id", "notes") == existing_rows


@pytest.mark.parametrize("moves_before_crash", [None, 0, 1, 2])
def test_decision_log_preserves_manual_edits(
    spark, tmp_path, monkeypatch, moves_before_crash
):
    csv_text = 'decision_id,Owner (e.g. me),notes\r\nD001,Sam,KEEP THIS\r\nD008,,"two\r\nlines, ""quoted"""\r\n'
    (tmp_path / "journal.csv").write_bytes(csv_text.encode("utf-8-sig"))
    (tmp_path / "later.csv").write_text("notes,decision_id\nanother,D002")
    if moves_before_crash is not None:
        side_effects = iter([*[files.move] * moves_before_crash, crash])
        with monkeypatch.context() as patch, pytest.raises(OSError):
            patch.setattr(files, "move", lambda *args: next(side_effects)(*args))
            record_decisions(spark, str(tmp_path), COUNTS)
    assert record_decisions(spark, str(tmp_path), COUNTS).count() == 3 + 11
    assert rows(
        read_csv(spark, str(tmp_path)).filter("phase = ''"),
        "decision_id",
        "`Owner (e.g. me)`",
        "notes",
    ) == [
        ("D001", "Sam", "KEEP THIS"),
        ("D002", "", "another"),
        ("D008", None, 'two\r\nlines, "quoted"'),
    ]


def sightings(spark):
    later = "2025-09-05T00:00:00"
    earlier = "2025-08-01T00:00:00"
    data = [
        (1, "L0", later, "Brook"),
        (1, "L0", later, "Brook"),
        (2, "L0", earlier, "Stale"),
        (3, "L1", "timeout", "Stale"),
        (4, "L2", "2025-09-01T00:00:00", "Stale"),
        (5, "L2", "2025-09-01T00:00:00Z", "Brook"),
        (6, "New", None, "Cliff"),
        (7, "", later, "Stale"),
    ]
    return rescrapes(
        spark,
        (
            dict(zip(("rescrape_id", "listing_id", "scraped_at", "town"), row))
            for row in data
        ),
    )


@pytest.mark.parametrize(
    "batches",
    [["true", "true"], ["rescrape_id > 4", "rescrape_id % 2 = 1", "rescrape_id < 5"]],
)
def test_merges_are_order_independent_and_recover_from_failure(
    spark, outputs, monkeypatch, batches
):
    current = CurrentListings(outputs)
    current.start(scrape(spark, [{"town": "Dale"}, {}, {}, {"listing_id": None}]))
    before_df = publish_location_summary(current, outputs)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "upsert", crash)
        current.merge(sightings(spark))
    for predicate in batches:
        CurrentListings(Outputs(spark, outputs.root)).merge(
            sightings(spark).filter(predicate)
        )
    assert rows(current.read(), "listing_id", "origin", "origin_id", "sightings") == [
        ("L0", "rescrape", 1, 3),
        ("L1", "raw", 1, 2),
        ("L2", "rescrape", 5, 3),
        ("New", "rescrape", 6, 1),
    ]
    assert rows(current.quarantined(), "origin", "origin_id") == [
        ("raw", 3),
        ("rescrape", 7),
    ]
    changes = rows(
        location_changes(before_df, publish_location_summary(current, outputs)),
        "town",
        "listings_before",
        "listings",
    )
    assert changes == [
        ("Ashby", 2, 1),
        ("Brook", 0, 2),
        ("Cliff", 0, 1),
        ("Dale", 1, 0),
    ]
    assert rows(outputs.read_csv("location_summary"), "town") == [
        ("Ashby",),
        ("Brook",),
        ("Cliff",),
    ]


@pytest.mark.parametrize(
    "runs", [["true", "true"], ["rescrape_id > 1", "rescrape_id = 1"]]
)
def test_exclusion_log_keeps_first_failure_per_advert(spark, outputs, runs):
    log = ExclusionLog(outputs)
    log.start(
        scrape(
            spark, [{"category": "rent"}, {"category": "rent", "listing_id": None}, {}]
        )
    )
    data = [
        (1, "L2", 11, 0),
        (2, "L2", 10, 23),
        (2, "L2", 10, 23),
        (3, "L2", 10, 1),
        (4, "L0", 10, 1),
        (5, None, 10, 1),
    ]
    invalid_adverts = (
        {
            "rescrape_id": i,
            "listing_id": key,
            "received_at": make_timestamp(*ts),
            "price_egp": 0.0,
        }
        for i, key, *ts in data
    )
    rescrapes_df = rescrapes(spark, invalid_adverts)
    for predicate in runs:
        log.append(rescrapes_df.filter(predicate))
    assert rows(log.read(), "origin", "origin_id", "string(run_date)") == [
        ("raw", 0, None),
        ("raw", 1, None),
        ("rescrape", 2, "2025-09-10"),
    ]
