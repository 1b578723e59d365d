"""Rank each user's offers by historical activity and evaluate rankings against later taps."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    avg,
    col,
    count,
    desc,
    element_at,
    least,
    lit,
    log2,
    when,
)

from offermill.columns import FEATURES, OFFER, PAIR_KEY, USER
from offermill.frames import aggregate_to_rows, rank_within_group, drop_null_rows
from offermill.functions.values import null_to_zero
from offermill.logs import EventLogs
from offermill.operators.activity import aggregate_pair_history
from offermill.windows import Windows

RANK = "offer_rank"


def rank_by_history(
    logs: EventLogs, windows: Windows = Windows(), top_k: int = 3
) -> DataFrame:
    """Return each user's ``top_k`` offers by most payments, then most taps, then fewest prints."""
    prints_col, taps_col, pays_col, _ = FEATURES
    history_df = aggregate_pair_history(logs, windows.anchored(logs.prints))
    sort_order = [desc(pays_col), desc(taps_col), asc(prints_col), asc(OFFER)]
    ranked_df = rank_within_group(history_df, [USER], sort_order, RANK, top_k)
    return ranked_df.select(USER, RANK, OFFER, prints_col, taps_col, pays_col)


def evaluate_ranking(
    ranking_df: DataFrame, taps_df: DataFrame, cutoffs: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Compute hit rate, recall, reciprocal rank and NDCG at each cutoff, averaged over users.

    ``ranking_df`` has an ``offer_rank`` per user and offer, and ``taps_df`` defines the relevant
    offers. Every user with a relevant offer is evaluated; users without a ranking score 0.
    """
    relevant_df = drop_null_rows(taps_df.select(*PAIR_KEY), *PAIR_KEY).distinct()
    relevant_ranks_df = relevant_df.join(
        ranking_df.select(*PAIR_KEY, RANK), list(PAIR_KEY), "left"
    )

    def build_user_metrics(cutoff: int) -> list[Column]:
        hit_rank = when(col(RANK) <= cutoff, col(RANK))
        dcg = null_to_zero(F.sum(1 / log2(hit_rank + 1)))
        return [count(hit_rank).alias(f"hits_{cutoff}"), dcg.alias(f"gain_{cutoff}")]

    user_metrics_df = relevant_ranks_df.groupBy(USER).agg(
        count("*").alias("relevant"),
        F.min(RANK).alias("best_rank"),
        *(metric for cutoff in cutoffs for metric in build_user_metrics(cutoff)),
    )

    def build_mean_metrics(cutoff: int) -> dict[str, Column]:
        hits = col(f"hits_{cutoff}")
        ideal_dcgs = list(
            accumulate(1 / math.log2(rank + 1) for rank in range(1, cutoff + 1))
        )
        ideal_dcg = element_at(
            lit(ideal_dcgs), least("relevant", lit(cutoff)).cast("int")
        )
        return {
            "cutoff": lit(cutoff),
            "user_count": count("*"),
            "hit_rate": avg((hits > 0).cast("int")),
            "recall": avg(hits / col("relevant")),
            "mrr": avg(when(hits > 0, 1 / col("best_rank")).otherwise(0.0)),
            "ndcg": avg(col(f"gain_{cutoff}") / ideal_dcg),
        }

    return aggregate_to_rows(user_metrics_df, map(build_mean_metrics, cutoffs))
