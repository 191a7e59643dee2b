"""Queries that build edge lists and matrices for the waiting-player graph and multiply stored matrices."""

from pyspark.sql import DataFrame, SparkSession

from lobbygraph.operators import connectivity, graph, matrix
from lobbygraph.operators.features import to_players
from lobbygraph.operators.partners import get_request_members
from lobbygraph.queries.inputs import build_queue_graph, waiting_players
from lobbygraph.sources.tables import load_table


def attribute_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edges between players and their buckets, in both directions."""
    return graph.attribute_edges(to_players(waiting_players(spark, data_dir))).drop(
        "queue"
    )


def adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex's degree and adjacency list, in pages of 1000 neighbors."""
    return graph.adjacency(
        to_players(waiting_players(spark, data_dir)), page_size=1000
    ).drop("queue")


def index_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign contiguous matrix indices to the vertices."""
    return graph.index_vertices(build_queue_graph(spark, data_dir)).drop("queue")


def encode_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge with its matrix coordinates."""
    return graph.encoded_attribute_edges(build_queue_graph(spark, data_dir)).drop(
        "queue"
    )


def transition_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edge with its damped transition probability."""
    return graph.compute_transition_weights(build_queue_graph(spark, data_dir)).select(
        "src", "dst", "weight"
    )


def add_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full transition matrix, including a restart edge from every vertex to the queue head."""
    return graph.add_restart(build_queue_graph(spark, data_dir)).select(
        "src", "dst", "weight"
    )


def seed_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seed vector for each request's random walk."""
    players_df = to_players(waiting_players(spark, data_dir))
    return graph.seed_vector(
        get_request_members(players_df, load_table(spark, data_dir, "match_requests"))
    )


def hops_from_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's shortest-path distance from the queue head, counting one hop per shared bucket."""
    return connectivity.hops_from_head(build_queue_graph(spark, data_dir)).drop("queue")


def queue_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected component of each player."""
    return connectivity.components(build_queue_graph(spark, data_dir)).drop("queue")


def sparse_matmul(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply the stored matrix by each stored vector."""
    return matrix.sparse_matmul(
        *_load_matrix_and_vectors(spark, data_dir)
    ).withColumnRenamed("col_index", "vector_no")


def matrix_power_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored vector after ten multiplications by the stored matrix."""
    return matrix.power_iteration(
        *_load_matrix_and_vectors(spark, data_dir), steps=10
    ).withColumnRenamed("col_index", "vector_no")


def random_walk_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a ten-step random walk with restart from each stored vector, using the stored matrix as the graph."""
    scores_df = matrix.restarting_walk(
        *_load_matrix_and_vectors(spark, data_dir), beta=0.8, steps=10
    )
    return scores_df.toDF("row_index", "vector_no", "score")


def _load_matrix_and_vectors(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    vectors_df = load_table(spark, data_dir, "vector_cells").withColumnRenamed(
        "vector_no", "col_index"
    )
    return load_table(spark, data_dir, "matrix_cells"), vectors_df
