"""Jobs that match all pools at once, reading ticket events and writing a match log.

Rounds are appended to the log in batches, so completed batches survive an interruption.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lobbygraph.operators import tickets
from lobbygraph.operators.rounds import play_round_batches
from lobbygraph.plans.lineage import materialize_batches, materialize
from lobbygraph.settings import DEFAULT_SETTINGS, WalkSettings


def fill_lobbies(
    events_df: DataFrame,
    log_path: str,
    rounds: int = 5,
    partners: int = 9,
    settings: WalkSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fill one lobby per pool per round from the waiting tickets and return the persisted log."""
    players_df = materialize(
        tickets.pool_players(
            tickets.get_ticket_states(events_df).filter("waiting"), settings.attributes
        )
    )
    columns = [
        "priority.ticket_id",
        col("queue").alias("pool_name"),
        col("round_no").cast("int"),
        "seat",
    ]
    batches = play_round_batches(players_df, rounds, partners, settings)
    return materialize_batches(
        (seats_df.select(*columns) for seats_df in batches), log_path
    )


def match_hourly_arrivals(
    events_df: DataFrame, log_path: str, settings: WalkSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Pair the arrivals within each pool and hour over successive rounds and return the persisted log."""
    players_df = materialize(
        tickets.hourly_players(tickets.get_arrivals(events_df), settings.attributes)
    )
    columns = [
        "pool_name",
        "hour_start",
        col("round_no").cast("int"),
        "target_ticket",
        "partner_ticket",
    ]
    batches = play_round_batches(players_df, settings=settings)
    return materialize_batches(
        (tickets.hourly_pairs(seats_df).select(*columns) for seats_df in batches),
        log_path,
    )
