"""Post-match analysis: run audits, team balancing, baseline comparisons and partner suggestions."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lobbygraph.functions.text import extract_fields
from lobbygraph.operators import audit, baselines
from lobbygraph.operators.features import select_features
from lobbygraph.operators.suggestions import suggest_strangers
from lobbygraph.operators.teams import balance_teams
from lobbygraph.plans.lineage import new_scratch_path, materialize
from lobbygraph.queries.inputs import load_match_history, waiting_players
from lobbygraph.schema import MATCHED_FIELDS
from lobbygraph.sources.match_log import read_match_log
from lobbygraph.sources.tables import load_table

LOGGER = logging.getLogger(__name__)


def audit_match_runs(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return an audit verdict for each logged round and write per-log verdict counts to ``folder``."""
    verdicts = audit.audit_rounds(load_table(spark, data_dir, "match_log_lines"))
    folder = folder or new_scratch_path(spark, "audit-report")
    audit.count_rounds_by_verdict(verdicts).write.parquet(folder)
    LOGGER.info("the rounds of each log by verdict are in %s", folder)
    return verdicts


def balance_lobby_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the valid members of each logged match into two teams, minimizing the skill difference."""
    members = read_match_log(load_table(spark, data_dir, "match_log_lines"))
    records = members.select(
        *audit.ROUND_KEYS,
        "seat",
        *extract_fields(col("player_line"), ["game_id", *MATCHED_FIELDS])
    )
    member_columns = [*audit.ROUND_KEYS, "seat", "game_id"]
    return balance_teams(
        select_features(records, keep=member_columns).select(*member_columns, "mmr"),
        audit.ROUND_KEYS,
    )


def evaluate_against_baselines(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return each player's distance to their random-walk, first-come and nearest-neighbor partners.

    Mean distances are written to ``folder``.
    """
    comparison = materialize(
        baselines.compare_with_baselines(waiting_players(spark, data_dir))
    )
    means = materialize(
        baselines.mean_distances(comparison),
        folder or new_scratch_path(spark, "baseline-report"),
    )
    LOGGER.info("mean distances: %s", means.first().asDict())
    return comparison


def suggest_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the top five new partners for each logged account, using a random walk over match history."""
    return suggest_strangers(
        load_match_history(spark, data_dir, ["game_id"]), audit.ROUND_KEYS
    )
