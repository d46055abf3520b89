from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from askline.market.cleaning import clean_listings
from askline.models.fair_price import FairPriceModel
from askline.models.split import assign_split
from askline.operators.frames import create_local_df
from askline.queries import inputs, streams
from askline.schemas import ADVERT_SCHEMA
from askline.sources.scrape_files import file_quality, split_records, cast_records
from askline.sources.workspace import stage
from askline.streaming import jobs
from askline.valuation import facts
from tests.builders import rescrapes, rows, scrape, subjects, generate_advert_overrides

FIRST_BATCH = [
    {"rescrape_id": 1, "listing_id": "A"},
    {"rescrape_id": 2, "category": "rent"},
]
# A redelivery of the first record, a late-arriving repost that outranks it, and an advert from a later day.
SECOND_BATCH = [
    FIRST_BATCH[0],
    {
        "rescrape_id": 3,
        "listing_id": "B",
        "images_count": 9,
        "scraped_at": "2025-09-02T01:00:00+03:00",
    },
    *[{"rescrape_id": 4, "price_egp": 5e6, "scraped_at": "2025-09-03T00:00:00"}] * 2,
]
EXPECTED_OUTCOMES = [
    (
        jobs.ListingCleaning,
        ["rescrape_id", "outcome"],
        [(1, "kept"), (2, "not_sale_listing"), (3, "kept"), (4, "kept")],
    ),
    (jobs.RepostRemoval, ["rescrape_id", "group_size"], [(2, 1), (3, 2), (4, 1)]),
    (
        jobs.DailyMarket,
        ["day(scrape_date)", "sightings", "distinct_listings"],
        [(1, 2, 2), (3, 1, 0)],
    ),
]


@pytest.fixture(scope="module")
def market(spark):
    return stage(
        assign_split(
            stage(clean_listings(scrape(spark, generate_advert_overrides(200))))
        )
    )


@pytest.fixture(scope="module")
def model_path(market, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("model"))
    FairPriceModel.fit_baseline(market).save(path, market)
    return path


def run_with_crash_recovery(job_factory, first_df, second_df, third_df):
    """Crash a job after its second batch is written but before Spark commits it, then restart and return the result."""
    job_factory().replay([first_df])
    failing_job = job_factory()
    write_batch = failing_job.write_batch

    def write_then_crash(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        raise OSError("a failure made up for the test")

    failing_job.write_batch = write_then_crash
    with pytest.raises(StreamingQueryException):
        failing_job.replay([second_df])
    return job_factory().replay([third_df])


@pytest.mark.parametrize(("job_type", "columns", "expected"), EXPECTED_OUTCOMES)
def test_replaying_uncommitted_batch_is_idempotent(
    spark, outputs, job_type, columns, expected
):
    batches = (
        rescrapes(spark, records)
        for records in (FIRST_BATCH, SECOND_BATCH, FIRST_BATCH + SECOND_BATCH)
    )
    assert (
        rows(run_with_crash_recovery(lambda: job_type(outputs), *batches), *columns)
        == expected
    )


def test_each_rescrape_is_scored_once_after_crash(spark, outputs, model_path):
    batches = (
        rescrapes(spark, records)
        for records in (FIRST_BATCH, SECOND_BATCH, FIRST_BATCH + SECOND_BATCH)
    )
    scored_df = run_with_crash_recovery(
        lambda: jobs.ListingScoring(outputs, model_path), *batches
    )
    assert rows(scored_df, "rescrape_id", "predicted_fair_price > 0") == [
        (1, True),
        (3, True),
        (4, True),
    ]


def test_each_file_is_ingested_once_after_crash(spark, outputs):
    export_rows = (
        (n, "\n".join([",".join(ADVERT_SCHEMA), *["torn"] * n])) for n in (1, 2, 3)
    )
    batches = (
        create_local_df(spark, [row], "file_id bigint, csv_text string")
        for row in export_rows
    )
    quality_df = run_with_crash_recovery(
        lambda: jobs.ExportIngestion(outputs), *batches
    )
    assert rows(quality_df, "file_id", "malformed_records") == [(1, 1), (2, 2), (3, 3)]


def test_each_subject_is_valued_once_and_price_ranks_are_built_once_per_job(
    spark, outputs, model_path, market
):
    batches = (
        subjects(spark, [{"subject_id": n, "area_sqm": area}])
        for n, area in enumerate([90.0, 80.0, 5.0])
    )
    with patch.object(facts, "PriceRanks", wraps=facts.PriceRanks) as price_ranks_spy:
        valuations_df = run_with_crash_recovery(
            lambda: jobs.SubjectValuation(outputs, model_path, market), *batches
        )
    assert rows(valuations_df, "subject_id", "market_tier IS NOT NULL") == [
        (0, True),
        (1, True),
        (2, False),
    ]
    # Three job instances processed four batches, including the retry.
    assert price_ranks_spy.call_count == 3


def test_batch_reads_only_affected_date_partitions(spark, outputs):
    job = jobs.DailyMarket(outputs)
    job.replay([rescrapes(spark, FIRST_BATCH)])
    (earlier_day_file,) = Path(outputs.path("sightings")).rglob("part-*")
    earlier_day_file.write_text("deliberately corrupted")
    assert rows(
        job.replay([rescrapes(spark, SECOND_BATCH[2:])]),
        "day(scrape_date)",
        "sightings",
    ) == [(1, 1), (3, 1)]


def test_streaming_file_quality_matches_batch(spark, small_dir):
    expected_df = file_quality(
        cast_records(split_records(inputs.exports(spark, small_dir)))
    )
    assert rows(streams.stream_scrape_files(spark, small_dir)) == rows(expected_df)


def test_large_export_is_streamed_by_line_without_whole_file_read(
    spark, outputs, tiny_file_blocks
):
    header = ",".join(ADVERT_SCHEMA)
    advert = '"two\nlines"' + "," * (len(ADVERT_SCHEMA) - 1)
    export_rows = [
        (1, f"{header}\n{advert}\n"),
        (2, f"{header}\n" + f"{advert}\n" * 80 + "short\n"),
    ]
    job = jobs.ExportIngestion(outputs)
    job.deliver(create_local_df(spark, export_rows, "file_id bigint, csv_text string"))
    job.catch_up()
    assert rows(job.result(), "file_id", "records", "malformed_records") == [
        (1, 1, 0),
        (2, 81, 1),
    ]
    writer = job.stream().writeStream.format("noop").trigger(availableNow=True)
    query = writer.start(checkpointLocation=outputs.path("scan"))
    query.awaitTermination()
    assert sorted(
        source.numInputRows for source in query.recentProgress[0].sources
    ) == [1, 162]


def test_file_listing_does_not_launch_one_task_per_file(spark, outputs):
    num_files = 40 + 4 * spark.sparkContext.defaultParallelism
    job = jobs.ExportIngestion(outputs)
    queries = []
    Path(job.inbox).mkdir(parents=True)
    for n in range(num_files):
        Path(job.inbox, f"{n}.csv").write_text(",".join(ADVERT_SCHEMA))
    original_start = job.start
    original_conf = spark.conf.getAll
    with patch.object(
        job,
        "start",
        lambda **trigger: queries.append(original_start(**trigger)) or queries[0],
    ):
        job.catch_up()
    tracker = spark.sparkContext.statusTracker()
    query_jobs = map(
        tracker.getJobInfo, tracker.getJobIdsForGroup(str(queries[0].runId))
    )
    stages = (
        tracker.getStageInfo(stage_id)
        for job_info in query_jobs
        for stage_id in job_info.stageIds
    )
    assert max(stage_info.numTasks for stage_info in stages if stage_info) < num_files
    assert job.result().count() == num_files and spark.conf.getAll == original_conf
