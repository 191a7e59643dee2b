"""DuckDB SQL equivalents of ``queries.upkeep``."""

from lobbygraph.queries.common_sql import EXPORT_CTES, FIELDS

_MATCHED = "(SELECT priority FROM queue_changes WHERE change_type = 'matched')"

MATCH_RECORDS = (
    f"SELECT {FIELDS} FROM waiting_players SEMI JOIN {_MATCHED} USING (priority)"
)

REMOVE_MATCHED = f"SELECT priority, {FIELDS} FROM waiting_players ANTI JOIN {_MATCHED} USING (priority)"

_RANKED_PLAYERS = (
    "(SELECT *, row_number() OVER (ORDER BY priority) AS place FROM waiting_players)"
)
_COMPACTED_PRIORITY_COLUMNS = "w.priority AS old_priority, w.priority - place + row_number() OVER (ORDER BY place) AS priority"

COMPACT_PRIORITIES = f"SELECT {_COMPACTED_PRIORITY_COLUMNS} FROM {_RANKED_PLAYERS} w ANTI JOIN {_MATCHED} USING (priority)"

PRIORITY_GAPS = """
SELECT lag(priority, 1, -1) OVER (ORDER BY priority) + 1 AS gap_start, priority - 1 AS gap_end,
       priority - gap_start AS missing
FROM waiting_players WHERE priority >= 0 QUALIFY missing > 0"""

APPEND_ARRIVALS = f"""
WITH {EXPORT_CTES}
SELECT priority, NULL::BIGINT AS file_id, game_id, league_index, action_latency, total_hours
FROM waiting_players
UNION ALL
SELECT priority + (SELECT coalesce(max(priority) + 1, 0) FROM waiting_players), file_id,
       game_id, league_index, action_latency, total_hours
FROM exported"""


def _merge_field_sql(field: str) -> str:
    return f"""coalesce(
    (SELECT first(c.{field} ORDER BY changed_at DESC NULLS LAST, change_id DESC) FROM queue_changes c
     WHERE c.priority = w.priority AND change_type = 'update' AND c.{field} IS NOT NULL),
    w.{field}) AS {field}"""


MERGE_QUEUE_CHANGES = f"""
SELECT {_COMPACTED_PRIORITY_COLUMNS}, game_id, {_merge_field_sql("league_index")}, {_merge_field_sql("action_latency")}, {_merge_field_sql("total_hours")}
FROM {_RANKED_PLAYERS} w
ANTI JOIN (SELECT priority FROM queue_changes WHERE change_type IN ('cancel', 'matched')) USING (priority)"""
