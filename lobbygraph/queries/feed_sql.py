"""DuckDB reference queries for ``queries.feed``, computed over the entire feed in a single batch."""

from lobbygraph.queries.common_sql import (
    ARRIVALS_CTE,
    EXPORT_CTES,
    POOL_CTES,
    WAITING_TICKETS_CTE,
    parse_number_sql,
    parse_number_or_zero_sql,
    valid_players_sql,
    build_walk_ctes,
)

ASSIGN_PRIORITY = f"""
WITH {ARRIVALS_CTE}
SELECT ticket_id, pool_name, event_time AS joined_at,
       row_number() OVER (ORDER BY event_time, event_id) - 1 AS priority,
       row_number() OVER (PARTITION BY pool_name ORDER BY event_time, event_id) - 1 AS pool_priority
FROM arrivals"""

STREAM_QUEUE_STATE = f"WITH {WAITING_TICKETS_CTE} SELECT * FROM waiting"

STREAM_BUCKET_DEGREES = f"""
WITH RECURSIVE {POOL_CTES}, {build_walk_ctes("pools")}
SELECT DISTINCT queue AS pool_name, kind, bucket, degree FROM pools_member"""

STREAM_HEAD_CANDIDATES = f"""
WITH RECURSIVE {POOL_CTES}, {build_walk_ctes("pools")}
SELECT c.pool_name, place, t.ticket_id AS target_ticket, c.ticket_id, score
FROM pools_ranked JOIN pools c USING (queue, priority) JOIN pools_head USING (queue)
JOIN pools t ON t.priority = head WHERE place <= 10"""

STREAM_HOURLY_MATCHES = f"""
WITH RECURSIVE {ARRIVALS_CTE},
hours AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY pool_name, hour_start) AS queue,
           row_number() OVER (ORDER BY event_time, event_id) AS priority
    FROM (SELECT *, to_timestamp(floor(epoch_us(event_time) / 3600000000) * 3600) AS hour_start
          FROM ({valid_players_sql("arrivals")}) WHERE pool_name IS NOT NULL)),
{build_walk_ctes("hours")}
SELECT t.pool_name, t.hour_start, size AS players, t.ticket_id AS target_ticket,
       c.ticket_id AS partner_ticket, score
FROM hours_head h JOIN hours t ON t.priority = head
LEFT JOIN (SELECT * FROM hours_ranked WHERE place = 1) r ON r.queue = h.queue
LEFT JOIN hours c ON c.priority = r.priority"""

STREAM_WAIT_TIMES = f"""
WITH {ARRIVALS_CTE},
waits AS (
    SELECT pool_name, mmr_bucket,
           (SELECT min(epoch_us(e.event_time) - epoch_us(a.event_time)) / 1e6 FROM queue_events e
            WHERE e.ticket_id = a.ticket_id AND e.event_type = 'leave' AND e.event_time >= a.event_time) AS wait
    FROM ({valid_players_sql("arrivals")}) a WHERE pool_name IS NOT NULL)
SELECT pool_name, mmr_bucket, count(*) AS arrivals, count(wait) AS departed,
       avg(wait) AS mean_wait_seconds, max(wait) AS max_wait_seconds
FROM waits GROUP BY ALL"""

STREAM_INGEST_EXPORTS = f"""
WITH {EXPORT_CTES}
SELECT file_id, line AS player_line,
       CASE WHEN len(fields) <> 20 THEN 'field_count'
            WHEN {parse_number_sql("fields[2]")} IS NULL OR {parse_number_sql("fields[14]")} IS NULL
                 OR {parse_number_or_zero_sql("fields[5]")} IS NULL THEN 'unusable'
            ELSE 'ok' END AS verdict
FROM export_lines"""

USABLE_ARRIVALS = f"WITH {ARRIVALS_CTE} SELECT * FROM ({valid_players_sql('arrivals')}) WHERE pool_name IS NOT NULL"

USABLE_ENTRIES = f"""
WITH entries AS (
    SELECT * FROM queue_events WHERE event_type = 'join'
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY received_at, event_id) = 1)
SELECT *, (SELECT min(received_at) FROM queue_events e
           WHERE e.ticket_id = t.ticket_id AND e.event_type = 'leave') AS left_at
FROM ({valid_players_sql("entries")}) t WHERE pool_name IS NOT NULL"""
