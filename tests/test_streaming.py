"""Tests that streaming results match batch results despite crashes and out-of-order files."""

import os
import time
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from starmart.sources.files import write_csv, write_parquet
from starmart.sources.tables import read_input, split_by_landing
from starmart.streaming.inbox import Inbox
from starmart.streaming.marts import (
    CityMonthPremiums,
    DailyIndustryRatings,
    Leaderboard,
)
from starmart.streaming.tables import CleanReviews, CurrentCompanies, FeedHealth
from starmart.warehouse.derived import Derived
from starmart.warehouse.gold import build_company_timeline
from tests.support import (
    assert_same_rows,
    run_named_sql,
    delivered,
    feed,
    fail_before_commit,
    collect_tuples,
)

# Query name -> (job class, static inputs, source feeds, folder whose commit is interrupted).
JOBS = {
    "stream_clean_reviews": (CleanReviews, ["known"], ["review_feed"], "reviews"),
    "stream_current_companies": (CurrentCompanies, [], ["company_feed"], "companies"),
    "stream_feed_health": (
        FeedHealth,
        ["known"],
        ["review_feed", "policy_feed"],
        "counts",
    ),
    "stream_rating_by_industry": (
        DailyIndustryRatings,
        ["timeline"],
        ["review_feed"],
        "totals",
    ),
    "stream_premium_by_city_month": (
        CityMonthPremiums,
        ["timeline"],
        ["policy_feed"],
        "totals",
    ),
    "stream_top_companies": (Leaderboard, ["timeline"], ["review_feed"], "leaderboard"),
}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_batch_after_crashes_and_backdated_files(
    spark, awkward_data, tmp_path, name
):
    job_class, static_inputs, feeds, interrupted_folder = JOBS[name]
    tables = Derived.over(spark, awkward_data)

    class FailAfterCommitJob(job_class):
        def absorb(self, batch, batch_no):
            super().absorb(batch, batch_no)
            raise InterruptedError("stopped after the commit")

    def write_delivery(index, days_old=0):
        for source in feeds:
            df = read_input(spark, awkward_data, source)
            df = split_by_landing(df, date(2025, 1, 1), date(2025, 5, 1))[index]
            write = write_csv if source == "policy_feed" else write_parquet
            write(df.coalesce(1), f"{tmp_path}/{source}/{index}")
            for path in (tmp_path / source / str(index)).iterdir():
                os.utime(path, (time.time() - days_old * 86400,) * 2)

    def run_job(cls):
        job = cls(
            spark,
            f"{tmp_path}/job",
            *(getattr(tables, table) for table in static_inputs),
        )
        formats = {
            source: "csv" if source == "policy_feed" else "parquet" for source in feeds
        }
        inboxes = (
            Inbox(spark, f"{tmp_path}/{src}", src, fmt) for src, fmt in formats.items()
        )
        return job.catch_up(*(inbox.watch(files_per_batch=1) for inbox in inboxes))

    write_delivery(2)
    assert run_job(job_class).count() > 0
    write_delivery(0)
    with pytest.raises(StreamingQueryException, match="before the commit"):
        with fail_before_commit(interrupted_folder):
            run_job(job_class)
    with pytest.raises(StreamingQueryException, match="after the commit"):
        run_job(FailAfterCommitJob)
    write_delivery(1, days_old=60)
    assert_same_rows(run_job(job_class), run_named_sql(name, awkward_data))
    assert_same_rows(run_job(job_class), run_named_sql(name, awkward_data))


@pytest.mark.parametrize(
    "name", ["stream_premium_by_city_month", "stream_top_companies"]
)
def test_restart_with_changed_company_timeline_recomputes_mart(
    spark, awkward_data, tmp_path, name
):
    job_class, _, (source,), _ = JOBS[name]
    tables = Derived.over(spark, awkward_data)
    early_observations, _ = split_by_landing(tables.observations, date(2024, 11, 1))
    timelines = {
        "early": build_company_timeline(early_observations),
        "whole": tables.timeline,
    }
    deliveries = split_by_landing(tables.feeds[source], date(2025, 3, 1))

    def run_job(timeline_name):
        job = job_class(spark, f"{tmp_path}/job", timelines[timeline_name])
        return sorted(
            collect_tuples(
                job.catch_up(Inbox(spark, f"{tmp_path}/inbox", source).watch())
            )
        )

    write_parquet(deliveries[0], f"{tmp_path}/inbox/0")
    run_job("early")
    write_parquet(deliveries[1], f"{tmp_path}/inbox/1")
    recomputed = run_job("whole")
    assert_same_rows(recomputed, run_named_sql(name, awkward_data))
    assert run_job("early") not in ([], recomputed)


def test_streaming_mart_expires_superseded_totals(spark, awkward_data, tmp_path):
    class ZeroRetentionRatings(DailyIndustryRatings):
        retained_batches = 0

    tables = Derived.over(spark, awkward_data)
    for index in range(3):
        df = tables.feeds["review_feed"].filter(f"pmod(hash(seq), 3) = {index}")
        write_parquet(df.coalesce(1), f"{tmp_path}/inbox/{index}")
    stream = Inbox(spark, f"{tmp_path}/inbox", "review_feed").watch(files_per_batch=1)
    result_df = ZeroRetentionRatings(
        spark, f"{tmp_path}/job", tables.timeline
    ).catch_up(stream)
    assert_same_rows(
        result_df, run_named_sql("stream_rating_by_industry", awkward_data)
    )
    months = [folder.name for folder in tmp_path.glob("job/*/totals/*/_part=*")]
    assert len(months) == len(set(months)) and any(
        tmp_path.glob("job/*/totals/*/_EXPIRED_*")
    )


def test_trailing_window_moves_back_when_latest_review_is_retracted(
    spark, inputs, tmp_path
):
    companies = delivered(("C000001", "Alder", "Farming", "Ashby", "2020-01-01"))
    timeline = Derived.over(spark, inputs(company_feed=companies)).timeline
    job = Leaderboard(spark, f"{tmp_path}/job", timeline)

    def process_reviews(first_seq, *reviews):
        records = (
            (event_id, "C000001", rating, day, "web")
            for event_id, rating, day in reviews
        )
        rows = delivered(*records, first_seq=first_seq)
        write_parquet(feed(spark, "review_feed", rows), f"{tmp_path}/inbox/{first_seq}")
        return collect_tuples(
            job.catch_up(Inbox(spark, f"{tmp_path}/inbox", "review_feed").watch())
        )

    expected = [(1, "C000001", "Alder", 4.0, 5)]
    assert (
        process_reviews(1, *((f"E{n}", "4", "2025-01-01") for n in range(5)))
        == expected
    )
    assert process_reviews(10, ("anchor", "5", "2025-06-01")) == []
    assert process_reviews(20, ("anchor", "withdrawn", "2025-06-01")) == expected


def test_replay_emits_multiple_batches_and_requires_empty_inbox(
    spark, awkward_data, tmp_path
):
    df = read_input(spark, awkward_data, "company_feed")
    inbox = Inbox(spark, f"{tmp_path}/inbox", "company_feed")
    job = CurrentCompanies(spark, f"{tmp_path}/job")
    query = job.start(inbox.replay(df, 3), every="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    batch_sizes = [
        batch.numInputRows for batch in query.recentProgress if batch.numInputRows
    ]
    assert (len(batch_sizes), sum(batch_sizes)) == (3, df.count())
    with pytest.raises(FileExistsError):
        inbox.replay(df, 3)
