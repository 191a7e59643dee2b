"""Schemas of the records that the library reads and writes."""

# Player record fields, in the order they appear in a line of text.
PLAYER_FIELDS = (
    "game_id",
    "league_index",
    "age",
    "hours_per_week",
    "total_hours",
    "apm",
    "select_by_hotkeys",
    "assign_to_hotkeys",
    "unique_hotkeys",
    "minimap_attacks",
    "minimap_right_clicks",
    "number_of_pacs",
    "gap_between_pacs",
    "action_latency",
    "actions_in_pac",
    "total_map_explored",
    "workers_made",
    "unique_units_made",
    "complex_units_made",
    "complex_abilities_used",
)

# Fields are kept as strings so that a record can be written back exactly as it was read.
PLAYER_SCHEMA = ", ".join(f"{name} string" for name in PLAYER_FIELDS)

# Fields used for matching by default. Updates and tickets also carry these fields.
MATCHED_FIELDS = ("league_index", "action_latency", "total_hours")

# Sentinel for a missing value. The double quotes are part of the marker.
UNKNOWN_MARKER = '"?"'

# Schema of a join, update or leave event in the live stream.
EVENT_SCHEMA = (
    "event_id bigint, ticket_id bigint, event_type string, event_time timestamp, "
    "received_at timestamp, pool_name string, game_id string, league_index string, "
    "action_latency string, total_hours string"
)
