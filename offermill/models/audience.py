"""Lookalike audiences for an offer's buyers, using a random walk on the user-offer tap graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, desc, lit, when

from offermill.columns import OFFER, PAIR_KEY, USER
from offermill.frames import drop_null_rows
from offermill.models.iteration import cache_by_user, user_sum
from offermill.operators.skew import LookupTable
from offermill.storage.scratch import materialize


def get_most_purchased_offer(pays: DataFrame) -> str | None:
    """Return the offer with the most distinct buyers, breaking ties by ascending name."""
    buyers = (
        drop_null_rows(pays, *PAIR_KEY)
        .groupBy(OFFER)
        .agg(count_distinct(USER).alias("buyers"))
    )
    top_row = buyers.orderBy(desc("buyers"), OFFER).first()
    return top_row[OFFER] if top_row else None


def compute_lookalike_scores(
    taps: DataFrame,
    pays: DataFrame,
    offer: str | None = None,
    iterations: int = 10,
    restart_prob: float = 0.15,
) -> DataFrame:
    """Score every user with taps by personalized PageRank seeded from the buyers of ``offer``.

    ``offer`` defaults to the most purchased one. Its buyers with at least one tap are the seeds and
    split a total score of 1. Each iteration propagates scores evenly from users to the offers they
    tapped and back, and returns the fraction ``restart_prob`` to the seeds.
    """
    offer = get_most_purchased_offer(pays) if offer is None else offer
    buyers = pays.where(col(OFFER) == lit(offer)).select(
        USER, lit(True).alias("is_seed")
    )
    tap_pairs = (
        drop_null_rows(taps.select(*PAIR_KEY), *PAIR_KEY)
        .distinct()
        .join(buyers.distinct(), USER, "left")
        .withColumns(
            {"is_seed": col("is_seed").isNotNull(), "offers": user_sum(lit(1))}
        )
    )
    with cache_by_user(tap_pairs) as edges:
        seed_count = edges.where("is_seed").select(USER).distinct().count()
        initial_score = when(col("is_seed"), 1 / max(seed_count, 1)).otherwise(0.0)
        contribution = avg(col("score") / col("offers")).alias("returned")
        score = (1 - restart_prob) * user_sum("returned") + restart_prob * initial_score
        scored = edges.withColumn("score", initial_score)
        for _ in range(iterations):
            offer_contributions = LookupTable.of(
                scored.groupBy(OFFER).agg(contribution)
            )
            scored = offer_contributions.attach_to(edges, [OFFER]).withColumn(
                "score", score
            )
        user_scores = scored.groupBy(USER, "is_seed").agg(F.max("score").alias("score"))
        return materialize(user_scores, "lookalikes")
