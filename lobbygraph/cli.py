"""Matchmaking by random walk with restart: prepare a queue, match its players, follow a live feed."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from lobbygraph.jobs import matching, pools, preparation
from lobbygraph.jobs.resumable import ResumableRun
from lobbygraph.jobs.stored_queue import StoredQueue
from lobbygraph.models.fairness import with_learned_weights
from lobbygraph.queries.catalog import get_all_queries
from lobbygraph.session import build_session
from lobbygraph.settings import WalkSettings
from lobbygraph.streaming.hourly_matches import HourlyMatches
from lobbygraph.streaming.ingest import ExportIngest
from lobbygraph.streaming.queue_state import BucketDegrees, HeadCandidates, QueueState
from lobbygraph.streaming.rolling_matches import RollingMatches
from lobbygraph.streaming.wait_times import WaitTimes

STREAMS = {
    "ingest-exports": ExportIngest,
    "queue-state": QueueState,
    "bucket-degrees": BucketDegrees,
    "head-candidates": HeadCandidates,
    "hourly-matches": HourlyMatches,
    "rolling-matches": RollingMatches,
    "wait-times": WaitTimes,
}


def prepare(spark: SparkSession, args: Namespace) -> None:
    """Turn a folder of exports into a numbered queue file."""
    preparation.prepare_queue(spark, args.exports, args.queue, args.quarantine)


def replicate(spark: SparkSession, args: Namespace) -> None:
    """Make a long queue file for load tests by repeating the first exported players."""
    preparation.prepare_replicated_queue(
        spark, args.exports, args.queue, args.quarantine, args.passes, args.block
    )


def match_round(spark: SparkSession, args: Namespace) -> None:
    """Match the head of a queue file, and write the match and the renumbered rest."""
    matching.run_round(
        spark,
        args.queue,
        args.output,
        args.matches,
        args.quarantine,
        args.partners,
        _build_walk_settings(args),
    )


def match_rounds(spark: SparkSession, args: Namespace) -> None:
    """Play rounds on a queue file, and print the folder with the match log and the rest."""
    print(
        matching.run_rounds(
            spark,
            args.queue,
            args.work,
            args.rounds,
            args.partners,
            _build_walk_settings(args),
        ).folder
    )


def match_exports(spark: SparkSession, args: Namespace) -> None:
    """Go from raw exports to a match log in one run, and print its folder."""
    print(
        matching.run_from_exports(
            spark,
            args.exports,
            args.work,
            args.rounds,
            args.partners,
            _build_walk_settings(args),
        ).folder
    )


def resume(spark: SparkSession, args: Namespace) -> None:
    """Play rounds on a Parquet table of players, storing each; run it again to go on after a stop."""
    run = ResumableRun(spark, args.work)
    if not run.has_begun:
        run.begin(
            spark.read.parquet(args.players), args.partners, _build_walk_settings(args)
        )
    run.play_until(args.rounds)
    print(f"{run.rounds_finished} rounds finished")


def store(spark: SparkSession, args: Namespace) -> None:
    """Start a stored queue from a Parquet table of players."""
    StoredQueue(spark, args.store).create(spark.read.parquet(args.players))


def append(spark: SparkSession, args: Namespace) -> None:
    """Add the exports that a stored queue has not taken in yet to its back."""
    print(
        f"{len(StoredQueue(spark, args.store).append_exports(args.exports))} new exports"
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a Parquet table of updates, cancellations and outside matches into a stored queue."""
    merged = StoredQueue(spark, args.store).merge_changes(
        spark.read.parquet(args.changes)
    )
    print("merged" if merged else "no new changes")


def lobbies(spark: SparkSession, args: Namespace) -> None:
    """Fill lobbies in every pool from a Parquet table of ticket events, and write their log."""
    pools.fill_lobbies(
        spark.read.parquet(args.events),
        args.log,
        args.rounds,
        args.partners,
        _build_walk_settings(args),
    )


def drain(spark: SparkSession, args: Namespace) -> None:
    """Pair off each pool's hourly arrivals in a Parquet table of ticket events, and write the log."""
    pools.match_hourly_arrivals(
        spark.read.parquet(args.events), args.log, _build_walk_settings(args)
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a folder of tables, and write its result as Parquet."""
    get_all_queries()[args.name](spark, args.data).write.parquet(args.output)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over the files in a feed folder, from where it last stopped."""
    job = STREAMS[args.job](spark, args.feed, args.work, _build_walk_settings(args))
    options = (
        {"maxFilesPerTrigger": str(args.files_per_batch)}
        if args.files_per_batch
        else {}
    )
    job.start(args.interval, **options).awaitTermination()


def _build_walk_settings(args: Namespace) -> WalkSettings:
    settings = WalkSettings.from_dict(
        json.loads(args.settings.read_text()) if args.settings else {}
    )
    if args.weights is None:
        return settings
    attributes = with_learned_weights(
        SparkSession.active().read.parquet(args.weights), settings.attributes
    )
    return WalkSettings(attributes, settings.beta, settings.steps)


def build_parser() -> ArgumentParser:
    walk = ArgumentParser(add_help=False)
    walk.add_argument(
        "--settings", type=Path, help="JSON file with attributes, beta and steps"
    )
    walk.add_argument(
        "--weights",
        help="table of learned weights, to use in place of the attributes' own",
    )
    match = ArgumentParser(add_help=False, parents=[walk])
    match.add_argument(
        "--partners", type=int, default=1, help="players to match with each head"
    )
    rounds = ArgumentParser(add_help=False, parents=[match])
    rounds.add_argument("--rounds", type=int, default=1, help="matches to make")

    parser = ArgumentParser(prog="lobbygraph", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable, paths: Sequence[str], *options: ArgumentParser
    ) -> ArgumentParser:
        name = action.__name__.replace("_", "-")
        added = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__, parents=list(options)
        )
        for path in paths:
            added.add_argument(f"--{path}", required=True, metavar="PATH")
        added.set_defaults(action=action)
        return added

    command(prepare, ["exports", "queue", "quarantine"])
    replication = command(replicate, ["exports", "queue", "quarantine"])
    replication.add_argument(
        "--passes", type=int, default=2000, help="times to go over the exports"
    )
    replication.add_argument(
        "--block", type=int, default=1000, help="players after which a pass ends"
    )
    command(match_round, ["queue", "output", "matches", "quarantine"], match)
    command(match_rounds, ["queue", "work"], rounds)
    command(match_exports, ["exports", "work"], rounds)
    command(resume, ["players", "work"], rounds)
    command(store, ["players", "store"])
    command(append, ["store", "exports"])
    command(merge, ["store", "changes"])
    command(lobbies, ["events", "log"], rounds)
    command(drain, ["events", "log"], walk)
    command(query, ["data", "output"]).add_argument(
        "name", choices=get_all_queries(), metavar="name", help="%(choices)s"
    )
    streaming = command(stream, ["feed", "work"], walk)
    streaming.add_argument("job", choices=STREAMS)
    streaming.add_argument(
        "--interval",
        help="keep running and look for files this often, as in '1 minute'",
    )
    streaming.add_argument(
        "--files-per-batch",
        type=int,
        help="work off a backlog in batches of this many files",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("lobbygraph").setLevel(logging.INFO)
    args.action(build_session(), args)
