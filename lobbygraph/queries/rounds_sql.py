"""DuckDB SQL equivalents of the ``queries.rounds`` queries with a fixed number of rounds."""

from lobbygraph.queries.common_sql import (
    EXPORT_CTES,
    VALIDATED_QUEUE_CTES,
    PLAYERS_CTE,
    POOL_CTES,
    rounds,
    valid_players_sql,
)

_QUEUED_CTES = f"""{VALIDATED_QUEUE_CTES},
queued AS MATERIALIZED (SELECT 0 AS queue, * FROM ({valid_players_sql("judged_queue")}) WHERE verdict = 'ok')"""

_COMPACTED_PRIORITY = """q.priority - (
    SELECT count(*) FROM seats gone
    WHERE gone.priority < q.priority AND coalesce(gone.round_no < s.round_no, true))"""

MATCH_ROUND = f"""
WITH RECURSIVE {_QUEUED_CTES}, {rounds("queued", 1, 1)}
SELECT q.priority AS old_priority, if(seat IS NULL, 'output', 'matches') AS destination,
       if(seat IS NULL, player_line || ',' || ({_COMPACTED_PRIORITY}), player_line) AS out_line
FROM queued q LEFT JOIN seats s USING (priority)"""

MATCH_ROUNDS = f"""
WITH RECURSIVE {_QUEUED_CTES}, {rounds("queued", 3, 1)}
SELECT q.priority AS first_priority, round_no, coalesce(seat = 0, false) AS is_target,
       {_COMPACTED_PRIORITY} AS last_priority, player_line
FROM queued q LEFT JOIN seats s USING (priority)"""

EXPORTS_TO_MATCHES = f"""
WITH RECURSIVE {EXPORT_CTES}, queued AS (SELECT 0 AS queue, * FROM ({valid_players_sql("exported")})),
{rounds("queued", 3, 1)}
SELECT row_number() OVER (ORDER BY round_no, priority NULLS LAST) AS line_no, round_no,
       player_line AS log_line
FROM (SELECT round_no, priority, player_line FROM seats JOIN exported USING (priority)
      UNION ALL SELECT DISTINCT round_no, NULL, '' FROM seats)"""

RESUME_MATCH_ROUNDS = f"""
WITH RECURSIVE {PLAYERS_CTE}, {rounds("players", 4, 1)}
SELECT q.priority AS first_priority, game_id, round_no, if(seat IS NULL, {_COMPACTED_PRIORITY}, NULL) AS priority
FROM players q LEFT JOIN seats s USING (priority)"""

POOL_LOBBY_ROUNDS = f"""
WITH RECURSIVE {POOL_CTES}, {rounds("pools", 5, 9)}
SELECT ticket_id, pool_name, round_no, seat FROM seats JOIN pools USING (queue, priority)"""
