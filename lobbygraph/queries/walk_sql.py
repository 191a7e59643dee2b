"""DuckDB SQL equivalents of ``queries.walk``."""

from lobbygraph.queries.common_sql import (
    BUCKETS,
    HEAD_WALK_CTES,
    PLAYERS_CTE,
    bucket_sql,
    parse_number_sql,
    parse_number_or_zero_sql,
    build_walk_ctes,
)

WALK_SCORES = f"""
WITH RECURSIVE {HEAD_WALK_CTES} SELECT kind || id AS node, kind, id, score FROM players_walk WHERE step = 10"""

CANDIDATE_SCORES = (
    f"WITH RECURSIVE {HEAD_WALK_CTES} SELECT priority, score FROM players_ranked"
)

CUSTOM_ATTRIBUTE_WALK = f"""
WITH RECURSIVE {PLAYERS_CTE},
wider AS MATERIALIZED (
    SELECT *, {bucket_sql("speed", 20)} AS apm_bucket, {bucket_sql("years_old", 5)} AS age_bucket
    FROM (SELECT *, {parse_number_sql("apm")} AS speed, {parse_number_or_zero_sql("age")} AS years_old FROM players)
    WHERE speed IS NOT NULL AND years_old IS NOT NULL),
{build_walk_ctes("wider", {"mmr": "0.3", "ping": "0.3", "hrs": "0.1", "apm": "0.2", "age": "0.1"})}
SELECT priority, score FROM wider_ranked"""

TOP_MATCHES = f"""
WITH RECURSIVE {HEAD_WALK_CTES} SELECT place, priority, score FROM players_ranked WHERE place <= 100"""

MATCH_MEMBERS = f"""
WITH RECURSIVE {HEAD_WALK_CTES}
SELECT priority, is_target, game_id
FROM (SELECT head AS priority, true AS is_target FROM players_head
      UNION ALL SELECT priority, false FROM players_ranked WHERE place = 1)
JOIN players USING (priority)"""

PROFILE_SWEEP = f"""
WITH RECURSIVE {PLAYERS_CTE},
valid AS (
    SELECT * FROM walk_profiles
    WHERE isfinite(mmr_width) AND isfinite(ping_width) AND isfinite(hrs_width)
      AND least(mmr_width, ping_width, hrs_width, mmr_weight, ping_weight, hrs_weight) > 0
      AND abs(mmr_weight + ping_weight + hrs_weight - 1) <= 1e-9
      AND beta > 0 AND beta < 1 AND steps >= 1 AND top_k >= 1),
copies AS MATERIALIZED (
    SELECT profile_id AS queue, priority, valid.*, {bucket_sql("mmr", "mmr_width")} AS mmr_bucket,
           {bucket_sql("ping", "ping_width")} AS ping_bucket, {bucket_sql("hrs", "hrs_width")} AS hrs_bucket
    FROM players, valid),
{build_walk_ctes("copies", {"mmr": "mmr_weight", "ping": "ping_weight", "hrs": "hrs_weight"}, "beta", "steps")}
SELECT profile_id, place, priority, score
FROM copies_ranked JOIN valid ON queue = profile_id WHERE place <= top_k"""

SIGNATURE_GROUPS = f"""
WITH RECURSIVE {HEAD_WALK_CTES}
SELECT {BUCKETS}, count(*) AS players, min(priority) AS first_priority,
       coalesce(sum(score), 0) AS total_score
FROM players LEFT JOIN (SELECT id AS priority, score FROM players_walk WHERE step = 10 AND kind = 'player')
USING (priority) GROUP BY ALL"""

SCORE_BREAKDOWN = f"""
WITH RECURSIVE {HEAD_WALK_CTES},
parts AS (
    SELECT priority, kind, coalesce(0.8::DOUBLE * score / degree, 0) AS part,
           bool_or(priority = head) OVER (PARTITION BY kind, bucket) AS shared
    FROM players_member JOIN players_head USING (queue)
    LEFT JOIN (SELECT kind, id AS bucket, score FROM players_walk WHERE step = 9) USING (kind, bucket))
SELECT priority, sum(part) FILTER (kind = 'mmr') AS from_mmr, sum(part) FILTER (kind = 'ping') AS from_ping,
       sum(part) FILTER (kind = 'hrs') AS from_hrs, (count(*) FILTER (shared))::INT AS shared_buckets
FROM parts SEMI JOIN players_ranked USING (priority) GROUP BY ALL"""

WALK_STEP_TRACE = f"""
WITH RECURSIVE {HEAD_WALK_CTES},
moves AS (
    SELECT step, kind, id, coalesce(score, 0) AS score, coalesce(earlier, 0) AS earlier
    FROM players_walk FULL JOIN (SELECT step + 1 AS step, kind, id, score AS earlier FROM players_walk)
    USING (step, kind, id) WHERE step BETWEEN 1 AND 10)
SELECT step AS step_no, count(*) FILTER (score > 0) AS reached,
       fsum(score) FILTER (kind = 'player') AS player_mass,
       sum(score) FILTER (kind = 'player' AND id = head) AS target_score,
       fsum(abs(score - earlier)) AS moved,
       first(id ORDER BY round(score * size, 9) DESC, id)
           FILTER (kind = 'player' AND id <> head AND score > 0) AS leader_priority
FROM moves, players_head GROUP BY step"""

WALK_TO_CONVERGENCE = f"""
WITH RECURSIVE {PLAYERS_CTE}, {build_walk_ctes("players", steps="220")}
SELECT id AS priority, sum(score) FILTER (step = 220) AS limit_score,
       coalesce(sum(score) FILTER (step = 10), 0) AS ten_step_score
FROM players_walk WHERE kind = 'player' GROUP BY id"""
