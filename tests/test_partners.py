"""Test batched walks (sharded scan and threshold search) against individual brute-force walks."""

import random

import pytest

from lobbygraph.operators import partners, rematches
from lobbygraph.operators.bucket_graph import BucketGraph
from lobbygraph.operators.pairing import pair_by_buckets
from tests import brute_force
from tests.samples import make_mixed_queue, players, rows, table

QUEUE = {
    **make_mixed_queue(7),
    500: (2000, 2000, 2000),
    501: (3000, 3001, 3002),
    502: (3003, 3004, 3002),
}
RANKINGS = {
    priority: brute_force.rank_candidates(QUEUE, [priority]) for priority in QUEUE
}


def create_requests_df(spark, parties: dict):
    request_rows = [
        (request_id, priority)
        for request_id, members in parties.items()
        for priority in members
    ]
    return table(spark, request_rows, "request_id bigint, priority bigint")


def close(expected: list[tuple]) -> list:
    return [
        tuple(pytest.approx(v, rel=1e-11) if isinstance(v, float) else v for v in row)
        for row in expected
    ]


def test_finds_best_partner_for_every_player(spark, any_limits):
    best = {
        priority: (ranking or [(None, None)])[0]
        for priority, ranking in RANKINGS.items()
    }
    expected = [
        (priority, *best[priority], best.get(best[priority][0], (None,))[0] == priority)
        for priority in sorted(best)
    ]
    assert rows(
        partners.best_partners(BucketGraph(players(spark, QUEUE))).drop("queue")
    ) == close(expected)


def test_approximate_partners_all_satisfy_score_bound(spark, any_limits):
    actual = rows(
        partners.find_approximate_partners(
            BucketGraph(players(spark, QUEUE)), 0.9
        ).drop("queue")
    )
    assert [priority for priority, _ in actual] == sorted(QUEUE)
    for priority, partner in actual:
        ranking = RANKINGS[priority]
        assert (
            dict(ranking)[partner] >= 0.9 * ranking[0][1]
            if ranking
            else partner is None
        )


def test_same_signature_partner_within_bound_skips_walk(spark, any_limits):
    # Player 0 is the exact best partner: it shares player 1's rare buckets and has a rare latency.
    queue = {0: (1, 9, 1), 1: (1, 1, 1), 2: (1, 1, 1)} | {
        n: (2, 1, 2) for n in range(3, 300)
    }
    assert brute_force.rank_candidates(queue, [1])[0][0] == 0
    assert (
        dict(
            rows(
                partners.find_approximate_partners(
                    BucketGraph(players(spark, queue)), 0.5
                ).drop("queue")
            )
        )[1]
        == 2
    )


def test_requests_ignore_duplicate_and_unknown_players(spark):
    requesters = sorted(QUEUE)[::4] + [500, 501]
    graph = BucketGraph(players(spark, QUEUE))
    targets_df = partners.get_requesting_players(
        graph.players,
        create_requests_df(spark, {1: requesters, 2: [*requesters, None, 9999]}),
    )
    expected = [
        (target, rank, *candidate)
        for target in sorted(set(requesters))
        for rank, candidate in enumerate(RANKINGS[target][:5], start=1)
    ]
    assert rows(
        partners.find_requested_matches(graph, targets_df).drop("queue")
    ) == close(expected)


def test_party_matches_return_top_non_members(spark, any_limits):
    rng = random.Random(3)
    same_signature_players = sorted(
        priority for priority, buckets in QUEUE.items() if buckets == (2, 1, 0)
    )
    parties = {
        request_id: rng.sample(sorted(QUEUE), rng.randint(1, 4))
        for request_id in range(12)
    }
    parties |= {
        20: same_signature_players[:2],
        21: same_signature_players[:1],
        22: sorted(QUEUE)[3:],
        23: [501, 502],
        24: [500, 501],
    }
    graph = BucketGraph(players(spark, QUEUE))
    actual_df = partners.find_party_matches(
        graph,
        partners.get_request_members(graph.players, create_requests_df(spark, parties)),
    )

    expected = [
        (request_id, rank, *candidate)
        for request_id, members in parties.items()
        for rank, candidate in enumerate(
            brute_force.rank_candidates(QUEUE, members)[:5], start=1
        )
    ]
    assert rows(actual_df.drop("queue")) == close(expected)


def test_skips_rematches_at_any_ranking_depth(spark):
    rng = random.Random(5)
    accounts = {
        priority: rng.choice(["guest", None, "", *[f"id{priority}"] * 30])
        for priority in QUEUE
    }
    distinct_accounts = sorted({account for account in accounts.values() if account})
    matches = [
        distinct_accounts[5:],
        ["", "guest", distinct_accounts[1]],
        distinct_accounts[:2],
        distinct_accounts[:2],
    ]
    history = [
        (1, round_no, account)
        for round_no, match in enumerate(matches)
        for account in match
    ]
    players_df = players(spark, QUEUE).join(
        table(spark, accounts.items(), "priority bigint, game_id string"), "priority"
    )
    actual_df = rematches.find_matches_without_rematch(
        BucketGraph(players_df),
        players_df,
        table(spark, history, "log_id bigint, round_no bigint, game_id string"),
    )

    def can_match(account_a: str | None, account_b: str | None) -> bool:
        return not (
            account_a
            and account_b
            and (
                account_a == account_b
                or any({account_a, account_b} <= set(match) for match in matches)
            )
        )

    expected = [
        (
            priority,
            *next(
                (
                    candidate
                    for candidate in RANKINGS[priority]
                    if can_match(accounts[priority], accounts[candidate[0]])
                ),
                (None, None),
            ),
        )
        for priority in sorted(QUEUE)
    ]
    assert rows(actual_df.drop("queue")) == close(expected)


def test_bulk_pairing_passes_unpaired_players_to_next_stage(spark):
    queue = {
        1: (1, 1, 1),
        20_000: (1, 1, 1),
        30_000: (1, 1, 1),
        4: (1, 1, 2),
        5: (1, 2, 3),
        6: (1, 3, 3),
        7: (2, 3, 3),
    }
    assert rows(pair_by_buckets(players(spark, queue), 3).drop("queue")) == [
        (1, 20_000, 1),
        (4, 30_000, 2),
        (5, 6, 3),
        (6, 5, 3),
        (7, None, None),
        (20_000, 1, 1),
        (30_000, 4, 2),
    ]
