"""Shared SQL fragments for the DuckDB reference queries used in tests.

These are deliberately naive: a regular expression to parse numbers, one matrix entry per edge,
one multiplication per step and one random walk per round.
"""

from collections.abc import Mapping

from lobbygraph.schema import PLAYER_FIELDS

FIELDS = ", ".join(PLAYER_FIELDS)
BUCKETS = "mmr_bucket, ping_bucket, hrs_bucket"
DEFAULT_WEIGHTS = {"mmr": "0.45", "ping": "0.45", "hrs": "0.1"}
NUMBER_PATTERN = "[ ]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ ]*"
LINE = "CASE WHEN ends_with(line_text, chr(13)) THEN left(line_text, -1) ELSE line_text END"
SPLIT_FIELDS = ", ".join(
    f"fields[{n}] AS {name}" for n, name in enumerate(PLAYER_FIELDS, start=1)
)


def parse_number_sql(text: str) -> str:
    value = f"TRY_CAST(trim({text}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{NUMBER_PATTERN}') AND abs({value}) < 1e15 THEN {value} END"


def parse_number_or_zero_sql(text: str) -> str:
    return f"""CASE WHEN {text} IS NULL OR {text} = '"?"' THEN 0 ELSE {parse_number_sql(text)} END"""


def bucket_sql(value: str, width: str | int) -> str:
    quotient = f"{value} / {width}"
    return (
        f"(floor({quotient})::BIGINT + ({quotient} - floor({quotient}) >= 0.5)::BIGINT)"
    )


def valid_players_sql(source_table: str) -> str:
    """Build a query for the valid rows of ``source_table``, with their three features and buckets."""
    return f"""
    SELECT *, {bucket_sql("mmr", 1)} AS mmr_bucket, {bucket_sql("ping", 25)} AS ping_bucket,
           {bucket_sql("hrs", 500)} AS hrs_bucket
    FROM (SELECT *, {parse_number_sql("league_index")} AS mmr, {parse_number_sql("action_latency")} AS ping,
                 {parse_number_or_zero_sql("total_hours")} AS hrs
          FROM {source_table})
    WHERE mmr IS NOT NULL AND ping IS NOT NULL AND hrs IS NOT NULL"""


def build_walk_ctes(
    players_table: str,
    weights: Mapping[str, str] = DEFAULT_WEIGHTS,
    beta: str = "0.8",
    steps: str = "10",
) -> str:
    """Build CTEs, prefixed with ``players_table``, that rank each queue's candidates by random walk with restart."""
    memberships_sql = " UNION ALL ".join(
        f"""SELECT queue, priority, '{kind}' AS kind, {kind}_bucket AS bucket,
                   {weight}::DOUBLE AS importance FROM {players_table}"""
        for kind, weight in weights.items()
    )
    return f"""
{players_table}_head AS MATERIALIZED (
    SELECT queue, min(priority) AS head, count(*) AS size,
           min({beta})::DOUBLE AS damping, min({steps}) AS last_step
    FROM {players_table} GROUP BY queue),
{players_table}_member AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY queue, kind, bucket) AS degree FROM ({memberships_sql})),
{players_table}_edge AS MATERIALIZED (
    SELECT queue, 'player' AS src_kind, priority AS src_id, kind AS dst_kind, bucket AS dst_id,
           damping * importance AS weight
    FROM {players_table}_member JOIN {players_table}_head USING (queue)
    UNION ALL
    SELECT queue, kind, bucket, 'player', priority, damping / degree
    FROM {players_table}_member JOIN {players_table}_head USING (queue)),
{players_table}_matrix AS MATERIALIZED (
    SELECT * FROM {players_table}_edge
    UNION ALL
    SELECT DISTINCT queue, src_kind, src_id, 'player', head, 1 - damping
    FROM {players_table}_edge JOIN {players_table}_head USING (queue)),
{players_table}_walk AS (
    SELECT queue, 0 AS step, last_step, 'player' AS kind, head AS id, 1::DOUBLE AS score
    FROM {players_table}_head
    UNION ALL
    SELECT w.queue, step + 1, last_step, dst_kind, dst_id, fsum(score * weight)
    FROM {players_table}_walk w JOIN {players_table}_matrix m
      ON w.queue = m.queue AND kind = src_kind AND id = src_id
    WHERE step < last_step GROUP BY ALL),
{players_table}_ranked AS MATERIALIZED (
    SELECT queue, id AS priority, score,
           row_number() OVER (PARTITION BY queue ORDER BY round(score * size, 9) DESC, id)::INT AS place
    FROM {players_table}_walk JOIN {players_table}_head USING (queue, last_step)
    WHERE step = last_step AND kind = 'player' AND id <> head)"""


def rounds(players_table: str, round_count: int, partner_count: int) -> str:
    """Build CTEs ending in ``seats``, which holds the round and seat of each matched player."""
    ctes = [
        f"round1 AS MATERIALIZED (SELECT queue, priority, {BUCKETS} FROM {players_table})"
    ]
    for n in range(1, round_count + 1):
        ctes.append(
            f"""{build_walk_ctes(f"round{n}")},
seats{n} AS MATERIALIZED (
    SELECT queue, head AS priority, {n} AS round_no, 0 AS seat FROM round{n}_head
    UNION ALL
    SELECT queue, priority, {n}, place FROM round{n}_ranked WHERE place <= {partner_count}),
round{n + 1} AS MATERIALIZED (SELECT * FROM round{n} ANTI JOIN seats{n} USING (queue, priority))"""
        )
    all_seats_sql = " UNION ALL ".join(
        f"SELECT * FROM seats{n}" for n in range(1, round_count + 1)
    )
    return ", ".join([*ctes, f"seats AS MATERIALIZED ({all_seats_sql})"])


PLAYERS_CTE = f"players AS MATERIALIZED (SELECT 0 AS queue, * FROM ({valid_players_sql('waiting_players')}))"
HEAD_WALK_CTES = f"{PLAYERS_CTE}, {build_walk_ctes('players')}"

EXPORT_CTES = f"""
export_lines AS (
    SELECT file_id, line_id, {LINE} AS line, string_split(line, ',') AS fields
    FROM player_lines QUALIFY line_id > min(line_id) OVER (PARTITION BY file_id)),
exported AS MATERIALIZED (
    SELECT file_id, line AS player_line, {SPLIT_FIELDS},
           row_number() OVER (ORDER BY file_id, line_id) - 1 AS priority
    FROM export_lines WHERE len(fields) = 20)"""

VALIDATED_QUEUE_CTES = f"""
split_queue AS (
    SELECT line_id, line, fields, {SPLIT_FIELDS},
           CASE WHEN len(fields) = 21 AND regexp_full_match(fields[21], '[0-9]{{1,18}}')
                THEN TRY_CAST(fields[21] AS BIGINT) END AS priority
    FROM (SELECT line_id, {LINE} AS line, string_split(line, ',') AS fields FROM queue_lines)),
checked_queue AS (
    SELECT *, CASE WHEN len(fields) <> 21 THEN 'field_count'
                   WHEN priority IS NULL THEN 'bad_priority'
                   WHEN {parse_number_sql("league_index")} IS NULL THEN 'bad_league'
                   WHEN {parse_number_sql("action_latency")} IS NULL THEN 'bad_latency'
                   WHEN {parse_number_or_zero_sql("total_hours")} IS NULL THEN 'bad_hours' END AS fault
    FROM split_queue),
judged_queue AS MATERIALIZED (
    SELECT *, array_to_string(fields[1:20], ',') AS player_line,
           CASE WHEN fault IS NOT NULL THEN fault
                WHEN row_number() OVER (PARTITION BY fault, priority ORDER BY line, line_id) > 1
                THEN 'repeated_priority' ELSE 'ok' END AS verdict
    FROM checked_queue)"""

MATCH_LOG_CTES = f"""
log_lines AS (
    SELECT *, 1 + count(*) FILTER (line = '') OVER (PARTITION BY log_id ORDER BY line_id) AS round_no,
           coalesce(line_id < max(line_id) FILTER (line = '') OVER (PARTITION BY log_id), false) AS closed
    FROM (SELECT log_id, line_id, {LINE} AS line, string_split(line, ',') AS fields
          FROM match_log_lines)),
logged AS MATERIALIZED (
    SELECT log_id, round_no, closed, line AS player_line, {SPLIT_FIELDS},
           row_number() OVER (PARTITION BY log_id, round_no ORDER BY line_id)::INT AS seat
    FROM log_lines WHERE len(fields) = 20)"""

ARRIVALS_CTE = """
arrivals AS MATERIALIZED (
    SELECT * FROM queue_events WHERE event_type = 'join' AND event_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY event_time, event_id) = 1)"""

WAITING_TICKETS_CTE = """
waiting AS MATERIALIZED (
    SELECT ticket_id, min(event_time) FILTER (event_type = 'join') OVER ticket AS joined_at,
           pool_name, game_id, league_index, action_latency, total_hours
    FROM queue_events WHERE event_time IS NOT NULL AND event_type IN ('join', 'update', 'leave')
    WINDOW ticket AS (PARTITION BY ticket_id)
    QUALIFY joined_at IS NOT NULL AND NOT bool_or(event_type = 'leave') OVER ticket
        AND row_number() OVER (PARTITION BY ticket_id ORDER BY event_time DESC, event_id DESC) = 1)"""

POOL_CTES = f"""{WAITING_TICKETS_CTE},
pools AS MATERIALIZED (
    SELECT pool_name AS queue, row_number() OVER (ORDER BY joined_at, ticket_id) AS priority, *
    FROM ({valid_players_sql("waiting")}) WHERE pool_name IS NOT NULL)"""
