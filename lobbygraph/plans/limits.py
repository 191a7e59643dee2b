"""Size thresholds at which operators switch strategy. They affect results only via k-means' random initialization."""

from pyspark.sql import SparkSession

BROADCAST_ROWS_KEY = "spark.lobbygraph.broadcastRows"
TASK_ROWS_KEY = "spark.lobbygraph.taskRows"


def get_max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows that may be broadcast."""
    return int(spark.conf.get(BROADCAST_ROWS_KEY, "500000"))


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows that a single task may process."""
    return int(spark.conf.get(TASK_ROWS_KEY, "1000000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before adaptive execution coalesces small ones."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))
