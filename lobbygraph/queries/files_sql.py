"""DuckDB reference queries for ``queries.files``."""

from lobbygraph.queries.common_sql import (
    EXPORT_CTES,
    FIELDS,
    VALIDATED_QUEUE_CTES,
    MATCH_LOG_CTES,
)

READ_PLAYERS = f"WITH {EXPORT_CTES} SELECT file_id, {FIELDS} FROM exported"

READ_QUEUE = f"WITH {VALIDATED_QUEUE_CTES} SELECT {FIELDS}, priority FROM split_queue WHERE priority IS NOT NULL"

VALIDATE_QUEUE = (
    f"WITH {VALIDATED_QUEUE_CTES} SELECT line_id, verdict, priority FROM judged_queue"
)

WRITE_QUEUE = f"""
SELECT priority,
       array_to_string([coalesce(field, '') FOR field IN [{FIELDS}]], ',') || ',' || priority AS queue_line
FROM waiting_players WHERE NOT regexp_matches(concat({FIELDS}), '[,\\r\\n]')"""

PREPARE_QUEUE = f"WITH {EXPORT_CTES} SELECT priority, player_line || ',' || priority AS queue_line FROM exported"

REPLICATE_QUEUE = f"""
WITH RECURSIVE {EXPORT_CTES},
passes AS (
    SELECT 0 AS pass_no, 0::BIGINT AS counter, count(*) AS available, least(count(*), 1000) AS emitted
    FROM exported
    UNION ALL
    SELECT pass_no + 1, counter + emitted, available, least(available, 1000 - (counter + emitted) % 1000)
    FROM passes WHERE pass_no < 1999)
SELECT counter + source_priority AS priority, pass_no, source_priority
FROM (SELECT *, unnest(range(emitted)) AS source_priority FROM passes)"""

READ_MATCH_LOG = f"""
WITH {MATCH_LOG_CTES}
SELECT log_id, round_no, seat, closed, game_id, league_index, action_latency, total_hours FROM logged"""

WRITE_MATCHES = f"""
WITH {MATCH_LOG_CTES}
SELECT row_number() OVER (ORDER BY log_id, old_round, seat NULLS LAST) AS line_no,
       dense_rank() OVER (ORDER BY log_id, old_round) AS round_no, player_line AS log_line
FROM (SELECT log_id, round_no AS old_round, seat, player_line FROM logged
      UNION ALL SELECT DISTINCT log_id, round_no, NULL, '' FROM logged)"""
