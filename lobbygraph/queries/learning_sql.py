"""DuckDB SQL equivalent of the only ``queries.learning`` query that needs no model."""

from lobbygraph.queries.common_sql import MATCH_LOG_CTES, valid_players_sql

MATCH_QUALITY = f"""
WITH {MATCH_LOG_CTES},
closeness AS (
    SELECT log_id, round_no, count(*) AS members,
           max(mmr) - min(mmr) AS mmr_spread, max(ping) - min(ping) AS ping_spread,
           max(hrs) - min(hrs) AS hrs_spread, count(DISTINCT mmr_bucket) = 1 AS same_mmr,
           count(DISTINCT ping_bucket) = 1 AS same_ping, count(DISTINCT hrs_bucket) = 1 AS same_hrs
    FROM ({valid_players_sql("logged")}) GROUP BY log_id, round_no HAVING count(*) >= 2),
votes AS (
    SELECT log_id, round_no, count(fair) AS cast_votes, avg(fair::INT) AS fair_share
    FROM (SELECT DISTINCT * FROM match_ratings) GROUP BY ALL)
SELECT closeness.*, coalesce(cast_votes, 0) AS ratings, fair_share
FROM closeness LEFT JOIN votes USING (log_id, round_no)"""
