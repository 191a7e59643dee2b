"""DuckDB reference queries for ``queries.features``."""

from lobbygraph.queries.common_sql import (
    BUCKETS,
    HEAD_WALK_CTES,
    PLAYERS_CTE,
    parse_number_sql,
    parse_number_or_zero_sql,
)
from lobbygraph.schema import PLAYER_FIELDS

FILL_MISSING = f"""
SELECT priority, total_hours, {parse_number_or_zero_sql("total_hours")} AS hrs,
       CASE WHEN total_hours IS NULL OR total_hours = '"?"' THEN 'filled'
            WHEN hrs IS NULL THEN 'unreadable' ELSE 'given' END AS status
FROM waiting_players"""

SELECT_FEATURES = f"WITH {PLAYERS_CTE} SELECT priority, mmr, ping, hrs FROM players"

BUCKETIZE = f"WITH {PLAYERS_CTE} SELECT priority, {BUCKETS} FROM players"

QUEUE_HEAD = f"""
WITH {PLAYERS_CTE}
SELECT priority, 'player' || priority AS node, mmr, ping, hrs FROM players ORDER BY priority LIMIT 1"""

EXACT_BUCKET_ACCOUNTS = f"""
WITH RECURSIVE {HEAD_WALK_CTES}
SELECT kind, bucket, count(*) AS degree, count(DISTINCT game_id) AS accounts
FROM players_member JOIN players USING (priority) GROUP BY ALL"""

FIELD_CORRELATIONS = f"""
WITH fields AS (
    SELECT unnest({list(PLAYER_FIELDS[1:])}) AS name, unnest(range(19)) AS field
), cells AS (
    SELECT priority, field, {parse_number_sql("text")} AS value
    FROM (SELECT priority, unnest([{", ".join(PLAYER_FIELDS[1:])}]) AS text, unnest(range(19)) AS field
          FROM waiting_players)
), ranks AS (
    SELECT priority, field,
           rank() OVER (PARTITION BY field ORDER BY value) + (count(*) OVER (PARTITION BY field, value) - 1) / 2 AS rank
    FROM cells WHERE value IS NOT NULL
), pairs AS (
    SELECT a.field AS one, b.field AS other, count(*) AS both_known,
           CASE WHEN min(a.rank) < max(a.rank) AND min(b.rank) < max(b.rank)
                THEN corr(a.rank, b.rank) END AS correlation
    FROM ranks a JOIN ranks b ON a.priority = b.priority AND a.field < b.field
    GROUP BY ALL
)
SELECT a.name AS field_a, b.name AS field_b, coalesce(both_known, 0) AS both_known, correlation
FROM fields a JOIN fields b ON a.field < b.field LEFT JOIN pairs ON one = a.field AND other = b.field"""
