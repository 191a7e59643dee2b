"""Account recommendations based on shared match history.

Accounts and matches form a bipartite graph, with one random walk with restart per account. All
walks are computed together by backward propagation: each step sets a vertex's scores to the mean of
its neighbours' scores. Averaging never amplifies error, so pruning scores below a threshold adds at
most that much error per step for any account. Since a vertex's scores sum to at most 1, only a
bounded number remain after pruning. The cost is therefore linear in the edge count, not quadratic.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    greatest,
    inline,
    least,
    lit,
    sort_array,
    struct,
)

from lobbygraph.plans.joins import (
    HotKeySalter,
    target_rows_per_task,
    skew_join,
    effective_row_count,
)
from lobbygraph.plans.lineage import materialize_step, materialize
from lobbygraph.plans.ordering import top_n_per_group, with_row_numbers
from lobbygraph.settings import DEFAULT_SETTINGS, WalkSettings


def suggest_strangers(
    members: DataFrame,
    match: Sequence[str],
    k: int = 5,
    tolerance: float = 0.001,
    settings: WalkSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each ``game_id`` with its ``matches`` count and up to ``k`` ``suggested_ids`` by descending ``scores``.

    ``members`` has a row per ``game_id`` and match, and ``match`` lists the non-null match key columns.
    Null and empty ids are dropped, and accounts are deduplicated within a match. Only accounts that
    share no match with the target are suggested. Scores, including omitted ones, are never overestimated
    and are underestimated by less than ``tolerance``. Only ``beta`` and ``steps`` are read from ``settings``.
    """
    if k < 1 or tolerance <= 0:
        raise ValueError("k and the tolerance must be positive")

    def build_suggestions() -> DataFrame:
        graph = _MatchHistoryGraph(members, match)
        top_k = top_n_per_group(
            graph.unmet(graph.scores(settings, tolerance)),
            ["account"],
            [desc("score"), "other"],
            k,
        )
        game_ids = graph.accounts.select(col("account").alias("other"), "game_id")
        with_ids = skew_join(
            materialize(top_k),
            game_ids,
            ["other"],
            effective_row_count(game_ids, game_ids.count()),
        )
        ranked_list = sort_array(collect_list(struct("place", "game_id", "score")))
        per_account = graph.accounts.join(
            with_ids.groupBy("account").agg(ranked_list.alias("best")),
            "account",
            "left",
        )
        suggested_ids, scores = (
            coalesce(f"best.{field}", array()) for field in ("game_id", "score")
        )
        return per_account.select(
            "game_id",
            "matches",
            suggested_ids.alias("suggested_ids"),
            scores.alias("scores"),
        )

    return materialize_step(members.sparkSession, build_suggestions)


class _MatchHistoryGraph:
    """Bipartite graph of accounts and matches, with ``accounts`` numbered by ascending match count."""

    def __init__(self, members: DataFrame, match: Sequence[str]) -> None:
        valid_members = members.filter(col("game_id") != "").select(
            "game_id", struct(*match).alias("match")
        )
        edges = materialize(valid_members.distinct())
        rows_per_task = target_rows_per_task(members.sparkSession, edges.count())
        match_counts = materialize(
            edges.groupBy("game_id").agg(count("*").alias("matches"))
        )
        self.accounts = materialize(
            with_row_numbers(match_counts, ["matches", "game_id"], "account")
        )
        match_sizes = materialize(
            edges.groupBy("match").agg(count("*").alias("members"))
        )
        self._hubs = HotKeySalter(self.accounts, ["account"], "matches", rows_per_task)
        self._crowds = HotKeySalter(match_sizes, ["match"], "members", rows_per_task)
        indexed_edges = (
            HotKeySalter(match_counts, ["game_id"], "matches", rows_per_task)
            .join(edges, self.accounts)
            .drop("game_id")
        )
        self._links = materialize(self._crowds.join(indexed_edges, match_sizes))

    def scores(self, settings: WalkSettings, tolerance: float) -> DataFrame:
        """Score each ``other`` account in the walk from each ``account``, pruning negligible scores."""
        beta = settings.beta
        prune_threshold = tolerance * (1 - settings.beta)

        def build_self_scores(score: float) -> DataFrame:
            return self.accounts.select(
                "account", col("account").alias("other"), lit(score).alias("score")
            )

        def sum_and_prune(messages: DataFrame, vertex_col: str) -> DataFrame:
            sums = (
                messages.groupBy(vertex_col, "other")
                .agg(F.sum("score").alias("score"))
                .filter(col("score") >= prune_threshold)
            )
            return materialize(
                sums.groupBy(vertex_col).agg(
                    collect_list(struct("other", "score")).alias("scores")
                )
            )

        def propagate(
            scores: DataFrame, src_salter: HotKeySalter, dst_col: str, degree_col: str
        ) -> DataFrame:
            messages = src_salter.join(self._links, scores).select(
                dst_col, degree_col, inline("scores")
            )
            return messages.select(
                dst_col, "other", (beta * col("score") / col(degree_col)).alias("score")
            )

        # After an odd number of steps, all probability mass on account vertices has restarted at least once.
        account_scores = sum_and_prune(
            build_self_scores(1 - beta if settings.steps % 2 else 1.0), "account"
        )
        for _ in range(settings.steps // 2):
            match_scores = sum_and_prune(
                propagate(account_scores, self._hubs, "match", "members"), "match"
            )
            account_messages = propagate(
                match_scores, self._crowds, "account", "matches"
            )
            account_scores = sum_and_prune(
                account_messages.union(build_self_scores(1 - beta)), "account"
            )
        return account_scores.select("account", inline("scores"))

    def unmet(self, scores: DataFrame) -> DataFrame:
        """Keep account pairs that share no match. Only the account with fewer matches needs to be expanded."""
        pair_cols = {
            "rarer": least("account", "other"),
            "commoner": greatest("account", "other"),
        }
        candidates = scores.filter(col("account") != col("other")).withColumns(
            pair_cols
        )
        distinct_pairs = (
            candidates.select(*pair_cols)
            .distinct()
            .withColumnRenamed("rarer", "account")
        )
        edges = self._links.select("match", col("account").alias("commoner"))
        shared_matches = self._hubs.join(self._links, distinct_pairs).join(
            edges, ["match", "commoner"], "left_semi"
        )
        return candidates.join(
            shared_matches.select(col("account").alias("rarer"), "commoner"),
            list(pair_cols),
            "left_anti",
        ).drop(*pair_cols)
