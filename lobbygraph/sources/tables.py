"""Schemas and helpers for the Parquet tables in a matchmaking data folder."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lobbygraph.schema import EVENT_SCHEMA, PLAYER_SCHEMA

TABLE_SCHEMAS = {
    "waiting_players": f"priority bigint, {PLAYER_SCHEMA}",
    "player_lines": "line_id bigint, file_id bigint, line_text string",
    "queue_lines": "line_id bigint, line_text string",
    "queue_changes": (
        "change_id bigint, priority bigint, change_type string, changed_at timestamp, "
        "league_index string, action_latency string, total_hours string"
    ),
    "queue_events": EVENT_SCHEMA,
    "match_requests": "request_id bigint, priority bigint",
    "match_log_lines": "line_id bigint, log_id bigint, line_text string",
    "match_ratings": "rating_id bigint, log_id bigint, round_no bigint, rated_at timestamp, fair boolean",
    "matrix_cells": "row_index bigint, col_index bigint, cell_value double",
    "vector_cells": "row_index bigint, vector_no int, cell_value double",
    "walk_profiles": (
        "profile_id bigint, profile_name string, mmr_width double, ping_width double, "
        "hrs_width double, mmr_weight double, ping_weight double, hrs_weight double, "
        "beta double, steps int, top_k int"
    ),
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def create_small_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame, e.g. for a model or report. Uses Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    columns = [
        pa.array([row[index] for row in rows], field.type)
        for index, field in enumerate(arrow_schema)
    ]
    return spark.createDataFrame(
        pa.table(columns, schema=arrow_schema), spark_schema
    ).coalesce(1)
