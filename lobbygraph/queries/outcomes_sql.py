"""DuckDB SQL equivalents of the deterministic results in ``queries.outcomes``."""

from lobbygraph.queries.common_sql import MATCH_LOG_CTES, valid_players_sql
from lobbygraph.queries.partners_sql import BEST_PARTNER_FOR_ALL

AUDIT_MATCH_RUNS = f"""
WITH {MATCH_LOG_CTES},
rounds AS (
    SELECT log_id, round_no - (line = '')::INT AS round_no, count(*) FILTER (len(fields) = 20) AS members,
           count(*) FILTER (line <> '' AND len(fields) <> 20) AS bad_lines, bool_or(line = '') AS ended,
           list(line ORDER BY line) FILTER (len(fields) = 20) AS line_up,
           list(fields[1]) FILTER (len(fields) = 20 AND fields[1] <> '') AS accounts
    FROM log_lines GROUP BY ALL)
SELECT log_id, round_no, members, bad_lines,
       if(members > 0, nullif(min(round_no) OVER (PARTITION BY log_id, line_up), round_no), NULL) AS repeats_round,
       CASE WHEN bad_lines > 0 THEN 'damaged' WHEN members = 0 THEN 'failed' WHEN NOT ended THEN 'unclosed'
            WHEN repeats_round IS NOT NULL THEN 'repeated' WHEN members = 1 THEN 'alone'
            WHEN list_unique(accounts) < len(accounts) THEN 'same_account' ELSE 'ok' END AS verdict
FROM rounds"""

LOBBY_MEMBERS = f"""
WITH {MATCH_LOG_CTES}
SELECT log_id, round_no, seat, game_id, mmr FROM ({valid_players_sql("logged")})
QUALIFY count(*) OVER (PARTITION BY log_id, round_no) > 1"""


def _distance_sql(other_alias: str) -> str:
    factors = {"mmr": "0.45", "ping": "0.45 / 25", "hrs": "0.1 / 500"}
    return " + ".join(
        f"{factor} * abs(p.{column} - {other_alias}.{column})"
        for column, factor in factors.items()
    )


BASELINE_DISTANCES = f"""
WITH numbered AS MATERIALIZED (
    SELECT priority, mmr, ping, hrs, row_number() OVER (ORDER BY priority) - 1 AS place
    FROM ({valid_players_sql("waiting_players")})),
nearest AS (
    SELECT p.priority, min({_distance_sql("other")}) AS nearest_distance
    FROM numbered p JOIN numbered other ON p.priority <> other.priority GROUP BY ALL)
SELECT p.priority, {_distance_sql("walked")} AS walk_distance, {_distance_sql("beside")} AS first_come_distance,
       nearest_distance
FROM numbered p JOIN ({BEST_PARTNER_FOR_ALL}) best ON best.priority = p.priority
LEFT JOIN numbered walked ON walked.priority = best.partner_priority
LEFT JOIN numbered beside ON beside.place = xor(p.place, 1)
LEFT JOIN nearest ON nearest.priority = p.priority"""
