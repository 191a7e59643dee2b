"""DuckDB reference queries for ``queries.graph``."""

from lobbygraph.queries.common_sql import HEAD_WALK_CTES

_EDGE_ENDPOINTS = "src_kind || src_id AS src, dst_kind || dst_id AS dst"

ATTRIBUTE_EDGES = f"""
WITH RECURSIVE {HEAD_WALK_CTES} SELECT {_EDGE_ENDPOINTS}, src_kind, dst_kind, src_id FROM players_edge"""

ADJACENCY = f"""
WITH RECURSIVE {HEAD_WALK_CTES},
listed AS (
    SELECT {_EDGE_ENDPOINTS}, count(*) OVER (PARTITION BY src_kind, src_id) AS degree,
           row_number() OVER (PARTITION BY src_kind, src_id ORDER BY dst_kind, dst_id) - 1 AS n
    FROM players_edge)
SELECT src AS node, (n // 1000)::INT AS page_no, degree, list(dst ORDER BY n) AS neighbors
FROM listed GROUP BY ALL"""

TRANSITION_WEIGHTS = f"WITH RECURSIVE {HEAD_WALK_CTES} SELECT {_EDGE_ENDPOINTS}, weight FROM players_edge"

ADD_RESTART = f"""
WITH RECURSIVE {HEAD_WALK_CTES} SELECT {_EDGE_ENDPOINTS}, sum(weight) AS weight FROM players_matrix GROUP BY ALL"""

SEED_VECTOR = f"""
WITH RECURSIVE {HEAD_WALK_CTES}
SELECT request_id, 'player' || priority AS node, 1 / count(*) OVER (PARTITION BY request_id) AS mass
FROM (SELECT DISTINCT request_id, priority FROM match_requests JOIN players USING (priority))"""

_ADJACENT_BUCKETS_CTE = """
touching AS MATERIALIZED (
    SELECT DISTINCT a.kind, a.bucket, b.kind AS to_kind, b.bucket AS to_bucket
    FROM players_member a JOIN players_member b USING (priority))"""

HOPS_FROM_HEAD = f"""
WITH RECURSIVE {HEAD_WALK_CTES}, {_ADJACENT_BUCKETS_CTE},
reach AS (
    SELECT kind, bucket, 1 AS hops FROM players_member JOIN players_head ON priority = head
    UNION
    SELECT to_kind, to_bucket, hops + 1 FROM reach JOIN touching USING (kind, bucket)
    WHERE hops <= (SELECT count(DISTINCT (kind, bucket)) FROM touching)),
nearest AS (
    SELECT priority, min(CASE WHEN priority = head THEN 0 ELSE hops END) AS hops
    FROM players_member JOIN players_head USING (queue)
    LEFT JOIN (SELECT kind, bucket, min(hops) AS hops FROM reach GROUP BY ALL) USING (kind, bucket)
    GROUP BY ALL)
SELECT priority, hops, coalesce(hops <= 5, false) AS in_reach FROM nearest"""

QUEUE_COMPONENTS = f"""
WITH RECURSIVE {HEAD_WALK_CTES}, {_ADJACENT_BUCKETS_CTE},
reach AS (
    SELECT kind, bucket, min(priority) AS origin FROM players_member GROUP BY ALL
    UNION
    SELECT to_kind, to_bucket, origin FROM reach JOIN touching USING (kind, bucket)),
named AS (SELECT bucket AS mmr_bucket, min(origin) AS component FROM reach WHERE kind = 'mmr' GROUP BY ALL)
SELECT priority, component, count(*) OVER (PARTITION BY component) AS component_size
FROM players JOIN named USING (mmr_bucket)"""


def _power_iteration_sql(steps: int) -> str:
    return f"""
WITH RECURSIVE product AS (
    SELECT 0 AS step, row_index, vector_no, cell_value FROM vector_cells WHERE isfinite(cell_value)
    UNION ALL
    SELECT step + 1, m.row_index, vector_no, sum(m.cell_value * p.cell_value)
    FROM product p JOIN matrix_cells m ON m.col_index = p.row_index
    WHERE step < {steps} AND isfinite(m.cell_value) GROUP BY ALL)
SELECT row_index, vector_no, cell_value FROM product WHERE step = {steps}"""


SPARSE_MATMUL = _power_iteration_sql(1)
MATRIX_POWER_ITERATION = _power_iteration_sql(10)


def _build_restart_step_ctes(step: int) -> str:
    return f"""
moved{step} AS MATERIALIZED (
    SELECT c.row_index, vector_no, 0.8 * chance * mass AS mass
    FROM walk{step - 1} w JOIN chances c ON col_index = w.row_index),
walk{step} AS MATERIALIZED (
    SELECT row_index, vector_no, sum(mass) AS mass
    FROM (FROM moved{step} UNION ALL
          SELECT row_index, vector_no, mass * (1 - coalesce(passed_on, 0))
          FROM walk0
          LEFT JOIN (SELECT vector_no, sum(mass) AS passed_on FROM moved{step} GROUP BY ALL) USING (vector_no))
    GROUP BY ALL)"""


RANDOM_WALK_WITH_RESTART = f"""
WITH chances AS MATERIALIZED (
    SELECT row_index, col_index, sum(cell_value) / sum(sum(cell_value)) OVER (PARTITION BY col_index) AS chance
    FROM matrix_cells WHERE isfinite(cell_value) GROUP BY row_index, col_index HAVING sum(cell_value) > 0),
walk0 AS MATERIALIZED (
    SELECT row_index, vector_no, sum(cell_value) / sum(sum(cell_value)) OVER (PARTITION BY vector_no) AS mass
    FROM vector_cells WHERE isfinite(cell_value) GROUP BY row_index, vector_no HAVING sum(cell_value) > 0),
{",".join(_build_restart_step_ctes(step) for step in range(1, 11))}
SELECT row_index, vector_no, mass AS score FROM walk10"""
