"""Pure Python reference implementation of matching that evaluates every vertex, edge, step and round."""

from collections import defaultdict
from datetime import UTC, datetime, timedelta

from lobbygraph.queries.feed_sql import USABLE_ARRIVALS, USABLE_ENTRIES
from lobbygraph.settings import DEFAULT_SETTINGS
from tests.comparison import run_sql


def compute_walk_scores(queue: dict, sources=None, settings=DEFAULT_SETTINGS) -> dict:
    """Return the random walk score of each reached ``(kind, id)`` vertex. ``queue`` maps priorities to bucket tuples."""
    sources = sources or [min(queue)]
    bucket_members = defaultdict(list)
    for priority, buckets in queue.items():
        for bucket in zip(settings.kinds, buckets):
            bucket_members[bucket].append(priority)

    scores = {("player", source): 1 / len(sources) for source in sources}
    for _ in range(settings.steps):
        next_scores = defaultdict(
            float,
            {
                ("player", source): (1 - settings.beta) / len(sources)
                for source in sources
            },
        )
        for (kind, vertex_id), score in scores.items():
            if kind == "player":
                for bucket, weight in zip(
                    zip(settings.kinds, queue[vertex_id]), settings.weights
                ):
                    next_scores[bucket] += settings.beta * score * weight
            else:
                for priority in bucket_members[kind, vertex_id]:
                    next_scores["player", priority] += (
                        settings.beta * score / len(bucket_members[kind, vertex_id])
                    )
        scores = next_scores
    return dict(scores)


def rank_candidates(
    queue: dict, sources=None, settings=DEFAULT_SETTINGS
) -> list[tuple]:
    """Return candidates as ``(priority, score)`` tuples, highest score first."""
    sources = sources or [min(queue)]
    scores = compute_walk_scores(queue, sources, settings).items()
    candidates = [
        (vertex_id, score)
        for (kind, vertex_id), score in scores
        if kind == "player" and vertex_id not in sources
    ]
    return sorted(
        candidates,
        key=lambda candidate: (-round(candidate[1] * len(queue), 9), candidate[0]),
    )


def play(
    queue: dict, partners: int = 1, rounds: int | None = None, settings=DEFAULT_SETTINGS
) -> list[list]:
    """Run matching rounds and return each round's members in seat order."""
    queue, matches = dict(queue), []
    while queue and len(matches) != rounds:
        matches.append(
            [
                min(queue),
                *[
                    priority
                    for priority, _ in rank_candidates(queue, settings=settings)[
                        :partners
                    ]
                ],
            ]
        )
        for priority in matches[-1]:
            del queue[priority]
    return matches


def simulate_hourly_queues(data_dir: str) -> list[tuple]:
    """Match each hourly queue of a feed until it is empty and return ``(pool, hour, round, target, partner)`` rows."""
    queues = defaultdict(dict)
    for ticket in run_sql(USABLE_ARRIVALS, data_dir).to_pylist():
        queues[ticket["pool_name"], _truncate_to_hour(ticket["event_time"])][
            _priority_key(ticket, "event_time")
        ] = _get_buckets(ticket)
    return sorted(
        (*key, round_no, match[0][-1], match[1][-1] if match[1:] else None)
        for key, queue in queues.items()
        for round_no, match in enumerate(play(queue), start=1)
    )


def simulate_rolling_lobbies(data_dir: str) -> list[tuple]:
    """Fill one lobby per pool at the end of each hour with a join and return ``(ticket, pool, time, seat)`` rows."""
    tickets, assignments = run_sql(USABLE_ENTRIES, data_dir).to_pylist(), {}
    for pool, hour in sorted(
        {
            (ticket["pool_name"], _truncate_to_hour(ticket["received_at"]))
            for ticket in tickets
        }
    ):
        queue = {
            _priority_key(ticket, "received_at"): _get_buckets(ticket)
            for ticket in tickets
            if ticket["pool_name"] == pool and ticket["ticket_id"] not in assignments
            if _truncate_to_hour(ticket["received_at"]) <= hour
            and (not ticket["left_at"] or _truncate_to_hour(ticket["left_at"]) > hour)
        }
        for match in play(queue, partners=9, rounds=1):
            assignments |= {
                ticket_id: (pool, hour + timedelta(hours=1), seat)
                for seat, (*_, ticket_id) in enumerate(match)
            }
    return sorted(
        (ticket_id, *assignment) for ticket_id, assignment in assignments.items()
    )


def _truncate_to_hour(timestamp: datetime) -> datetime:
    return timestamp.replace(minute=0, second=0, microsecond=0, tzinfo=UTC)


def _priority_key(ticket: dict, time_col: str) -> tuple:
    return (
        ticket[time_col].replace(tzinfo=None),
        ticket["event_id"],
        ticket["ticket_id"],
    )


def _get_buckets(ticket: dict) -> tuple:
    return ticket["mmr_bucket"], ticket["ping_bucket"], ticket["hrs_bucket"]
