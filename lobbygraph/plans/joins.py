"""Join helpers that broadcast tables within a size limit and salt hot keys otherwise."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from lobbygraph.plans.limits import (
    get_max_broadcast_rows,
    get_shuffle_partitions,
    get_max_task_rows,
)
from lobbygraph.plans.lineage import checkpoint_with_count
from lobbygraph.plans.projections import unique_column_name

# Any key outside the 10,000 most frequent accounts for less than 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000
# Target rows per task when each row is expensive to process.
ROWS_PER_BUSY_TASK = 50_000
# The row limits assume rows of at most this size.
NARROW_ROW_BYTES = 128
# Fewer rows than this are not worth splitting between tasks.
MIN_ROWS_PER_TASK = 100


def fits_broadcast(table: DataFrame, most_rows: int) -> bool:
    return most_rows <= get_max_broadcast_rows(table.sparkSession)


def effective_row_count(table: DataFrame, most_rows: int) -> int:
    """Return the larger of ``most_rows`` and a materialized table's size in narrow rows, to allow for long strings.

    The table is not scanned if ``most_rows`` already exceeds the broadcast limit.
    """
    if not fits_broadcast(table, most_rows):
        return most_rows
    size_bytes = table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return max(most_rows, size_bytes // NARROW_ROW_BYTES)


def broadcast_if_small(table: DataFrame, most_rows: int) -> DataFrame:
    """Add a broadcast hint if ``most_rows``, a guaranteed upper bound on the row count, is within the limit."""
    return broadcast(table) if fits_broadcast(table, most_rows) else table


def coalesce_if_small(table: DataFrame, most_rows: int) -> DataFrame:
    """Coalesce a table known to be small to one partition, so grouping it needs no shuffle."""
    return (
        table.coalesce(1)
        if most_rows <= get_max_task_rows(table.sparkSession)
        else table
    )


def repartition_across_cores(
    rows: DataFrame, keys: Sequence[str], most_rows: int | None = None
) -> DataFrame:
    """Repartition ``rows`` by ``keys`` across all cores, regardless of its size in bytes.

    Use for small, compute-heavy inputs that adaptive execution would coalesce into one task.
    """
    spark = rows.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    if most_rows is not None:
        num_partitions = min(
            num_partitions,
            max(spark.sparkContext.defaultParallelism, most_rows // ROWS_PER_BUSY_TASK),
        )
    return rows.repartition(num_partitions, *keys)


def repartition_if_few_files(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a table with fewer input files than cores, so expensive downstream passes use every core."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores, *keys)
        if 0 < len(rows.inputFiles()) < num_cores
        else rows
    )


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    most_rows: int,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, whose join keys may be heavily skewed, to a table of at most ``most_rows`` rows.

    A small table is broadcast. Otherwise each hot key is salted across as many tasks
    as it needs, and only the table's rows for those keys are replicated.
    """
    if fits_broadcast(table, most_rows):
        return rows.join(broadcast(table), list(keys), how)
    return HotKeySalter(rows, keys).join(rows, table, how)


def count_and_skew_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Checkpoint and count a table of unknown size, then join to it with ``skew_join``."""
    table, row_count = checkpoint_with_count(table)
    return skew_join(rows, table, keys, row_count, how)


def target_rows_per_task(spark: SparkSession, rows: int) -> int:
    """Return the target maximum rows per shuffle task, given a total row count of ``rows``."""
    return min(
        get_max_task_rows(spark),
        max(rows // get_shuffle_partitions(spark), MIN_ROWS_PER_TASK),
    )


class HotKeySalter:
    """Detects hot keys in ``rows`` and salts them to spread a skewed join across tasks.

    Join the ``salted`` rows to the ``replicated`` other side using the ``on`` columns. With no hot
    keys, this is a plain join. If the keys are already counted, pass that table as ``rows`` and its
    count column as ``count_col``. A key is hot if it has more than ``per_task`` rows, which defaults
    to the configured maximum rows per task.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        count_col: str | None = None,
        per_task: int | None = None,
    ) -> None:
        per_task = max(per_task or get_max_task_rows(rows.sparkSession), 1)
        self._salt, self._hot_key, self._salt_count = (
            unique_column_name(rows, name) for name in ("salt", "hot_key", "salts")
        )
        # Wrap the key in a struct for null-safe equality, since null is often the hottest value.
        self._key = struct(*keys)
        row_count = count("*") if count_col is None else F.sum(count_col)
        salt_counts = rows.groupBy(self._key.alias(self._hot_key)).agg(
            ceil(row_count / per_task).alias(self._salt_count)
        )
        hot_keys = salt_counts.filter(col(self._salt_count) > 1)
        top_keys, num_keys = checkpoint_with_count(
            hot_keys.orderBy(desc(self._salt_count)).limit(MAX_HOT_KEYS)
        )
        self._hottest = broadcast(top_keys) if num_keys else None
        self.on = list(keys) if self._hottest is None else [*keys, self._salt]

    def salted(self, rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Assign each row one of its key's salts by hashing the ``by`` columns, or by default the row's content.

        Salts must be deterministic across task retries, or rows would be lost or duplicated. The default
        therefore excludes floating-point columns, whose low-order bits depend on summation order.
        """
        hash_cols = by or [
            name
            for name, dtype in rows.dtypes
            if "double" not in dtype and "float" not in dtype
        ]
        return self._with_salt(rows, pmod(xxhash64(*hash_cols), self._salts()))

    def replicated(self, table: DataFrame) -> DataFrame:
        """Replicate each row once for every salt of its key."""
        return self._with_salt(table, explode(sequence(lit(0), self._salts() - 1)))

    def join(
        self,
        rows: DataFrame,
        table: DataFrame,
        how: str = "inner",
        by: Sequence[str] = (),
    ) -> DataFrame:
        return (
            self.salted(rows, by)
            .join(self.replicated(table), self.on, how)
            .drop(self._salt)
        )

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        if self._hottest is None:
            return df
        with_salt_counts = df.join(
            self._hottest, self._key == col(self._hot_key), "left"
        )
        return with_salt_counts.withColumn(self._salt, salt).drop(
            self._hot_key, self._salt_count
        )

    def _salts(self) -> Column:
        return coalesce(self._salt_count, lit(1))
