"""Test helpers for building small queues, records and files. All player data is synthetic."""

import random
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lobbygraph.plans.lineage import new_scratch_path
from lobbygraph.schema import PLAYER_FIELDS, PLAYER_SCHEMA
from lobbygraph.sources.tables import create_small_table

# (league, latency, hours) for six players, covering rounding ties, missing hours and an unmatchable outlier.
SAMPLE_PLAYERS = [
    ("5", "40.0", "3000"),
    ("5", "62.5", "250"),
    ("4", "45.0", '"?"'),
    ("5", "37.5", "200"),
    ("3", "75.0", "400"),
    ("8", "150.0", "10000"),
]


def make_player_fields(
    game_id, league="4", latency="50", hours="500", **overrides
) -> list:
    values = {
        "game_id": str(game_id),
        "league_index": league,
        "action_latency": latency,
        "total_hours": hours,
    }
    return [{**values, **overrides}.get(name, "0") for name in PLAYER_FIELDS]


def make_player_line(*args, **kwargs) -> str:
    return ",".join(make_player_fields(*args, **kwargs))


def table(spark, records, schema: str) -> DataFrame:
    """Create a DataFrame with multiple partitions so tests cannot rely on row order."""
    return create_small_table(spark, list(records), schema).repartition(3)


def create_players_df(spark, fields_by_priority: dict) -> DataFrame:
    """Create a players DataFrame from a mapping of priority to the 20 player fields."""
    return table(
        spark,
        [(priority, *values) for priority, values in fields_by_priority.items()],
        f"priority bigint, {PLAYER_SCHEMA}",
    )


def create_sample_players_df(spark) -> DataFrame:
    return create_players_df(
        spark,
        {
            priority: make_player_fields(f"p{priority}", *values)
            for priority, values in enumerate(SAMPLE_PLAYERS)
        },
    )


def players(spark, *queues: dict) -> DataFrame:
    """Create a DataFrame of player signatures from {priority: buckets} mappings, numbering queues from 0."""
    records = [
        (queue_id, priority, list(buckets))
        for queue_id, queue in enumerate(queues)
        for priority, buckets in queue.items()
    ]
    return table(spark, records, "queue int, priority bigint, signature array<bigint>")


def make_chain_queue(length: int) -> dict:
    """Build a queue where adjacent players share one bucket and other pairs share none."""
    return {n: (n // 2 + 1, (n + 1) // 2 + 1, n) for n in range(length)}


def make_mixed_queue(seed: int, size: int = 60) -> dict:
    """Build a random queue of densely connected, sparsely connected and isolated players.

    About a third of the players share one signature. Priorities are non-contiguous.
    """
    rng = random.Random(seed)

    def sample_signature(priority: int) -> tuple:
        draw = rng.random()
        if draw < 0.33:
            return (2, 1, 0)
        if draw < 0.75:
            return (rng.randint(1, 3), rng.randint(-1, 2), rng.randint(0, 3))
        if draw < 0.95:
            return (rng.randint(3, 14), rng.randint(2, 14), rng.randint(3, 20))
        return (1000 + priority,) * 3

    return {
        priority: sample_signature(priority)
        for priority in rng.sample(range(-20, 4 * size), size)
    }


def write_text(path: Path, lines: list[str]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{text}\n" for text in lines).encode())
    return str(path)


def read_parts(output_dir) -> list[str]:
    """Read the lines of all part files in a Spark output directory, in file path order."""
    return (
        b"".join(part.read_bytes() for part in sorted(Path(output_dir).rglob("part-*")))
        .decode()
        .split("\n")[:-1]
    )


def run_with_scratch_folder(
    spark, query, data_dir: str, prefix: str
) -> tuple[DataFrame, str]:
    """Run a query and return its result and the single scratch directory it created with the given prefix."""
    scratch_root = Path(new_scratch_path(spark, prefix).removeprefix("file:")).parent
    existing_dirs = set(scratch_root.glob(f"{prefix}-*"))
    result_df = query(spark, data_dir)
    [new_dir] = set(scratch_root.glob(f"{prefix}-*")) - existing_dirs
    return result_df, str(new_dir)


def rows(df: DataFrame, *columns) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    collected = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, collected),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the session so far."""
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver").totalShuffleWrite()
