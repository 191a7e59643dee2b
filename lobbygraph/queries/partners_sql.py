"""Brute-force DuckDB SQL equivalents of ``queries.partners`` that score all players in every walk."""

from lobbygraph.queries.common_sql import (
    BUCKETS,
    HEAD_WALK_CTES,
    MATCH_LOG_CTES,
    PLAYERS_CTE,
)

# Players with identical buckets form a group, keyed by its minimum priority (``twins``). ``affinity``
# holds the score of a player in group ``twins`` for a walk from a different player in group ``origin``.
_AFFINITY_CTES = f"""{HEAD_WALK_CTES},
twinned AS MATERIALIZED (
    SELECT priority, nullif(game_id, '') AS account, min(priority) OVER same AS twins,
           count(*) OVER same AS twin_count, row_number() OVER (same ORDER BY priority) AS twin_no
    FROM players WINDOW same AS (PARTITION BY {BUCKETS})),
twin_edge AS MATERIALIZED (
    SELECT 'player' AS kind, twins AS id, m.kind AS dst_kind, bucket AS dst_id, 0.8 * importance AS weight
    FROM players_member m JOIN twinned USING (priority) WHERE twin_no = 1
    UNION ALL
    SELECT kind, bucket, 'player', twins, 0.8::DOUBLE * twin_count / degree
    FROM players_member JOIN twinned USING (priority) WHERE twin_no = 1
    UNION ALL
    SELECT 'restart', twins, kind, bucket, 0.8 * importance
    FROM players_member JOIN twinned USING (priority) WHERE twin_no = 1
    UNION ALL
    SELECT 'restart', twins, 'restart', twins, 0 FROM twinned WHERE twin_no = 1),
twin_walk AS (
    SELECT twins AS origin, 0 AS step, 'restart' AS kind, twins AS id, 1::DOUBLE AS mass
    FROM twinned WHERE twin_no = 1
    UNION ALL
    SELECT origin, step + 1, dst_kind, dst_id, if(dst_kind = 'restart', 0.2, sum(mass * weight))
    FROM twin_walk JOIN twin_edge USING (kind, id) WHERE step < 10
    GROUP BY origin, step, dst_kind, dst_id),
affinity AS MATERIALIZED (
    SELECT origin, twins, mass / twin_count AS score, (SELECT count(*) FROM players) AS size
    FROM twin_walk JOIN twinned ON id = priority WHERE step = 10 AND kind = 'player')"""

TWIN_GROUP_IDS = f"WITH RECURSIVE {_AFFINITY_CTES} SELECT priority, twins FROM twinned"

TWIN_GROUP_SCORES = (
    f"WITH RECURSIVE {_AFFINITY_CTES} SELECT origin, twins, score FROM affinity"
)

_ORDER_BY_SCORE = "ORDER BY round(score * size, 9) DESC, c.priority"

REQUESTED_MATCHES = f"""
WITH RECURSIVE {_AFFINITY_CTES}
SELECT t.priority AS target_priority, row_number() OVER (PARTITION BY t.priority {_ORDER_BY_SCORE})::INT AS place,
       c.priority, score
FROM twinned t JOIN affinity a ON origin = t.twins
JOIN twinned c ON c.twins = a.twins AND c.priority <> t.priority
WHERE t.priority IN (SELECT priority FROM match_requests) AND c.twin_no <= 6
QUALIFY place <= 5"""

PARTY_MATCHES = f"""
WITH RECURSIVE {_AFFINITY_CTES},
party AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY request_id) AS members
    FROM (SELECT DISTINCT request_id, priority, twins FROM match_requests JOIN twinned USING (priority))),
mean AS (
    SELECT request_id, members, a.twins, size, sum(score) / members AS score
    FROM party p JOIN affinity a ON origin = p.twins GROUP BY request_id, members, a.twins, size)
SELECT m.request_id, row_number() OVER (PARTITION BY m.request_id {_ORDER_BY_SCORE})::INT AS place,
       c.priority, score
FROM mean m JOIN twinned c ON c.twins = m.twins AND twin_no <= members + 5
ANTI JOIN party p ON p.request_id = m.request_id AND p.priority = c.priority
QUALIFY place <= 5"""

MATCHES_WITHOUT_REMATCH = f"""
WITH RECURSIVE {_AFFINITY_CTES}, {MATCH_LOG_CTES},
target AS (SELECT * FROM twinned WHERE priority IN (SELECT priority FROM match_requests)),
seated AS (SELECT DISTINCT log_id, round_no, game_id FROM logged),
barred AS MATERIALIZED (
    SELECT a.game_id AS one, b.game_id AS other FROM seated a JOIN seated b USING (log_id, round_no)
    UNION SELECT account, account FROM target),
best AS (
    SELECT t.priority, min((-round(score * size, 9), c.priority, score)) AS choice
    FROM target t JOIN affinity a ON origin = t.twins
    JOIN twinned c ON c.twins = a.twins AND c.priority <> t.priority
    ANTI JOIN barred ON one = t.account AND other = c.account
    GROUP BY t.priority)
SELECT priority AS target_priority, choice[2] AS partner_priority, choice[3] AS score
FROM target LEFT JOIN best USING (priority)"""

BEST_PARTNER_FOR_ALL = f"""
WITH RECURSIVE {_AFFINITY_CTES},
best AS MATERIALIZED (
    SELECT t.priority, min((-round(score * size, 9), c.priority, score)) AS choice
    FROM twinned t JOIN affinity a ON origin = t.twins
    JOIN twinned c ON c.twins = a.twins AND c.priority <> t.priority
    WHERE c.twin_no <= 2 GROUP BY t.priority)
SELECT p.priority, own.choice[2] AS partner_priority, own.choice[3] AS score,
       coalesce(theirs.choice[2] = p.priority, false) AS mutual
FROM players p LEFT JOIN best own USING (priority) LEFT JOIN best theirs ON theirs.priority = own.choice[2]"""


def _build_pairing_stage_ctes(stage: int, source: str, partition_keys: str) -> str:
    return f"""
stage{stage} AS MATERIALIZED (
    SELECT priority, {BUCKETS}, {stage} AS stage,
           if(row_number() OVER line % 2 = 1, lead(priority) OVER line, lag(priority) OVER line) AS partner
    FROM {source} WINDOW line AS (PARTITION BY {partition_keys} ORDER BY priority)),
left{stage} AS (SELECT * FROM stage{stage} WHERE partner IS NULL)"""


BULK_PAIR_BY_BUCKETS = f"""
WITH {PLAYERS_CTE}, {_build_pairing_stage_ctes(1, "players", BUCKETS)}, {_build_pairing_stage_ctes(2, "left1", "mmr_bucket, ping_bucket")},
{_build_pairing_stage_ctes(3, "left2", "mmr_bucket")}
SELECT priority, partner AS partner_priority, stage
FROM (FROM stage1 UNION ALL FROM stage2 UNION ALL FROM stage3) WHERE partner IS NOT NULL
UNION ALL SELECT priority, NULL, NULL FROM left3"""
