"""Test the streaming jobs on a synthetic feed with out-of-order events, duplicates and mid-batch failures."""

import random
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from lobbygraph.queries import feed_sql, rounds
from lobbygraph.schema import EVENT_SCHEMA
from lobbygraph.sources.keyed_table import KeyedTable
from lobbygraph.sources.tables import create_small_table
from lobbygraph.streaming.hourly_matches import HourlyMatches
from lobbygraph.streaming.ingest import ExportIngest
from lobbygraph.streaming.job import TicketJob
from lobbygraph.streaming.queue_state import BucketDegrees, HeadCandidates, QueueState
from lobbygraph.streaming.rolling_matches import RollingMatches
from lobbygraph.streaming.wait_times import WaitTimes
from tests import brute_force
from tests.comparison import as_tuples, assert_same_rows, run_sql
from tests.samples import make_player_line, rows, write_text

START = datetime(2025, 3, 7, tzinfo=UTC)


def generate_edge_case_events() -> list[tuple]:
    rng = random.Random(2)

    def generate_timestamp() -> datetime:
        return START + timedelta(minutes=15 * rng.randrange(20))

    events = [
        (
            event_id,
            rng.randrange(220),
            rng.choice(
                ["join"] * 6 + ["update"] * 2 + ["leave", "leave", "JOIN", None]
            ),
            generate_timestamp() if rng.random() < 0.95 else None,
            generate_timestamp(),
            rng.choice(["east"] * 5 + ["west", "west", "East ", None]),
            str(rng.randrange(9)),
            rng.choice(["1", "2", "2", "2.5", "3", "4", "30", '"?"']),
            str(rng.randrange(200)),
            rng.choice([None, '"?"', "400", "900", "1300", "5000", ""]),
        )
        for event_id in range(600)
    ]
    events += rng.sample(events, 60)
    rng.shuffle(events)
    return events


@pytest.fixture(scope="module")
def whole_feed(spark, tmp_path_factory) -> str:
    feed_dir = tmp_path_factory.mktemp("feed")
    create_small_table(spark, generate_edge_case_events(), EVENT_SCHEMA).write.parquet(
        f"{feed_dir}/queue_events.parquet"
    )
    return str(feed_dir)


@pytest.fixture(autouse=True)
def short_ticket_ranges(monkeypatch) -> None:
    monkeypatch.setattr(TicketJob, "ticket_range_bits", 6)


def process_events(job, events: list[tuple]) -> None:
    create_small_table(job.spark, events, EVENT_SCHEMA).write.mode("append").parquet(
        job.feed
    )
    job.catch_up()


def stopping_after_store(kind_of_job):
    """Return a job subclass that fails after writing a batch but before Spark commits it."""

    class FailingJob(kind_of_job):
        def store(self, batch_df, batch_id):
            super().store(batch_df, batch_id)
            raise OSError("stopped")

    return FailingJob


def stopping_between_tables(kind_of_job):
    """Return a job subclass that fails after writing a batch's tickets but before refreshing its view."""

    class FailingJob(kind_of_job):
        def refresh(self, batch_id):
            raise OSError("stopped")

    return FailingJob


def replay_feed(spark, kind_of_job, base_dir):
    events = generate_edge_case_events()
    paths = (f"{base_dir}/feed", f"{base_dir}/job")
    batches = (events[:300], events[300:640], events[640:])
    for batch_events, inject_failure in zip(
        batches, (stopping_after_store, stopping_between_tables, None)
    ):
        create_small_table(spark, batch_events, EVENT_SCHEMA).write.mode(
            "append"
        ).parquet(paths[0])
        if inject_failure:
            with pytest.raises(StreamingQueryException, match="stopped"):
                inject_failure(kind_of_job)(spark, *paths).catch_up()
        kind_of_job(spark, *paths).catch_up()
    return kind_of_job(spark, *paths).result().toArrow()


@pytest.mark.parametrize(
    ("kind_of_job", "sql"),
    [
        (QueueState, feed_sql.STREAM_QUEUE_STATE),
        (BucketDegrees, feed_sql.STREAM_BUCKET_DEGREES),
        (HeadCandidates, feed_sql.STREAM_HEAD_CANDIDATES),
        (HourlyMatches, feed_sql.STREAM_HOURLY_MATCHES),
        (WaitTimes, feed_sql.STREAM_WAIT_TIMES),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_streaming_result_matches_batch_sql(
    spark, tmp_path, whole_feed, kind_of_job, sql
):
    assert_same_rows(
        replay_feed(spark, kind_of_job, tmp_path), run_sql(sql, whole_feed)
    )


def test_rolling_matches_equal_hourly_simulation(spark, tmp_path, whole_feed):
    assert as_tuples(
        replay_feed(spark, RollingMatches, tmp_path)
    ) == brute_force.simulate_rolling_lobbies(whole_feed)


def test_duplicate_only_batch_leaves_lobbies_unchanged(spark, tmp_path, whole_feed):
    job = RollingMatches(spark, f"{tmp_path}/feed", f"{tmp_path}/job")
    for _ in range(2):
        create_small_table(spark, generate_edge_case_events(), EVENT_SCHEMA).write.mode(
            "append"
        ).parquet(job.feed)
    job.catch_up(maxFilesPerTrigger="1")
    assert all(changes_df.isEmpty() for changes_df in job.lobbies.changed_by(1))
    assert as_tuples(job.result().toArrow()) == brute_force.simulate_rolling_lobbies(
        whole_feed
    )


def test_log_is_append_only_for_ordered_feed(spark, tmp_path, whole_feed):
    job = RollingMatches(spark, f"{tmp_path}/feed", f"{tmp_path}/job")
    log_rows = []
    events = sorted(generate_edge_case_events(), key=lambda event: event[4])
    for batch_id, batch_events in enumerate(
        (events[:200], events[200:230], events[230:450], events[450:])
    ):
        process_events(job, batch_events)
        retracted_df, added_df = job.lobbies.changed_by(batch_id)
        assert retracted_df.isEmpty()
        log_rows += as_tuples(added_df.toArrow())
    expected = brute_force.simulate_rolling_lobbies(whole_feed)
    assert (
        sorted(log_rows)
        == [row for row in expected if row[2] <= events[-1][4]]
        != expected
    )
    assert as_tuples(job.result().toArrow()) == expected


@pytest.mark.parametrize(
    "kind_of_job",
    [BucketDegrees, HeadCandidates, HourlyMatches, RollingMatches, WaitTimes],
)
def test_batch_prunes_partitions_with_only_older_tickets(
    spark, tmp_path, monkeypatch, kind_of_job
):
    def make_event(ticket_id: int, event_type: str, day: int, pool: str) -> tuple:
        timestamp = START + timedelta(days=day)
        return (
            2 * ticket_id + (event_type == "leave"),
            ticket_id,
            event_type,
            timestamp,
            timestamp,
            pool,
            "1",
            "4",
            "50",
            "500",
        )

    job = kind_of_job(spark, f"{tmp_path}/feed", f"{tmp_path}/job")
    event_types = ["join"] if issubclass(kind_of_job, QueueState) else ["join", "leave"]
    history = [
        make_event(ticket_id, event_type, 0, "west")
        for ticket_id in range(300)
        for event_type in event_types
    ]
    if kind_of_job is RollingMatches:
        history += [
            make_event(ticket_id, "join", 0, f"matched pool {ticket_id % 5}")
            for ticket_id in range(300, 340)
        ]
    process_events(job, [*history, make_event(900, "join", 1, "east")])

    original_read = KeyedTable._read
    tickets_read = set()

    def spy_read(table: KeyedTable, paths):
        df = original_read(table, paths)
        if "ticket_id" in table.columns:
            tickets_read.update(row.ticket_id for row in df.collect())
        return df

    monkeypatch.setattr(KeyedTable, "_read", spy_read)
    process_events(job, [make_event(901, "join", 1, "east")])
    assert tickets_read == {900, 901}


def test_draining_hourly_queues_matches_per_round_simulation(spark, whole_feed):
    assert as_tuples(
        rounds.drain_hourly_queues(spark, whole_feed).toArrow()
    ) == brute_force.simulate_hourly_queues(whole_feed)


def test_ingest_drops_one_header_per_export_across_batch_boundaries(spark, tmp_path):
    paths = (f"{tmp_path}/feed", f"{tmp_path}/job")
    write_text(
        tmp_path / "feed/a.csv",
        [
            make_player_line("header"),
            make_player_line(1) + "\r",
            make_player_line(1),
            "",
            make_player_line(2, hours=""),
        ],
    )
    with pytest.raises(StreamingQueryException, match="stopped"):
        stopping_after_store(ExportIngest)(spark, *paths).catch_up()
    write_text(tmp_path / "feed/b c/part-1", [make_player_line(4)])
    write_text(tmp_path / "feed/b c/part-0", ["header", make_player_line(3)])
    job = ExportIngest(spark, *paths)
    job.catch_up(maxFilesPerTrigger="1")

    assert rows(job.result()) == [
        ("a.csv", "", "field_count"),
        *[("a.csv", make_player_line(1), "ok")] * 2,
        ("a.csv", make_player_line(2, hours=""), "unusable"),
        ("b c", make_player_line(3), "ok"),
        ("b c", make_player_line(4), "ok"),
    ]
