"""Rank offers with a Bradley-Terry model of user choices among offers shown on the same day."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, inline, lit, split, to_date

from offermill.columns import DAY, EVENT_KEY, LOG, OFFER, PAIR_KEY, TIME, USER
from offermill.frames import cached, create_literal_df, record, drop_null_rows
from offermill.functions.values import null_to_zero
from offermill.logs import is_from_log, stack_logs
from offermill.operators.cooccurrence import (
    ITEM_NO,
    build_catalog,
    generate_item_pairs,
    count_cooccurrences,
    build_basket_bitmasks,
)
from offermill.storage.scratch import materialize

# Pseudocount of wins for each offer over every other offer, which keeps all strengths positive.
PRIOR_WINS = 0.5

# The fit has converged when every per-coordinate Newton update is smaller than this.
_TOLERANCE = 1e-10


class LikelihoodDerivatives(NamedTuple):
    """Per-offer log-likelihood derivatives with respect to the log strengths.

    ``surplus`` is the gradient (observed minus expected wins). ``variance`` is the diagonal of the
    negative Hessian (the variance of the wins). ``response`` is the negative Hessian times a given
    direction (the directional derivative of the expected wins).
    """

    surplus: np.ndarray
    variance: np.ndarray
    response: np.ndarray


def offer_strengths(prints: DataFrame, taps: DataFrame) -> DataFrame:
    """Return each printed offer's ``wins``, ``losses`` and maximum-likelihood ``strength``.

    For each user and day, every shown offer that was tapped beats every one that was not.
    Strengths sum to 1, and offer i beats offer j with probability ``s_i / (s_i + s_j)``.

    The logs are aggregated to one count per offer pair, and those counts stay distributed. Each
    pass collects only per-offer totals. Raises `ArithmeticError` if the fit does not converge.
    """
    valid_events = drop_null_rows(
        stack_logs({"prints": prints, "taps": taps}), *EVENT_KEY
    )
    events = materialize(
        valid_events.select(LOG, *PAIR_KEY, to_date(TIME).alias(DAY)), "choices"
    )
    catalog = build_catalog(events.where(is_from_log("prints")), OFFER)
    indexed_events = catalog.attach_to(events, [OFFER]).where(col(ITEM_NO).isNotNull())
    daily_masks = build_basket_bitmasks(
        indexed_events,
        [USER, DAY],
        {"shown": is_from_log("prints"), "tapped": is_from_log("taps")},
    )
    winner_mask = col("shown").bitwiseAND(col("tapped"))
    loser_mask = col("shown").bitwiseXOR(winner_mask)
    comparisons = materialize(
        count_cooccurrences(
            daily_masks, [USER, DAY], winner_mask, loser_mask, catalog.row_count
        ),
        "duels",
    )

    with cached(_with_prior(comparisons, catalog.row_count)) as wins:
        log_strengths = solve_log_strengths(
            partial(_compute_derivatives, wins), catalog.row_count
        )
    strengths = np.exp(log_strengths - np.logaddexp.reduce(log_strengths))
    strengths_df = create_literal_df(
        prints.sparkSession, enumerate(strengths), f"{ITEM_NO} bigint, strength double"
    )
    return (
        catalog.rows.join(strengths_df, ITEM_NO)
        .join(_count_wins_and_losses(comparisons), ITEM_NO, "left")
        .select(
            OFFER,
            null_to_zero("wins").alias("wins"),
            null_to_zero("losses").alias("losses"),
            "strength",
        )
    )


def solve_log_strengths(
    derivatives_fn: Callable[[np.ndarray, np.ndarray], LikelihoodDerivatives],
    offer_count: int,
    most_steps: int = 1000,
) -> np.ndarray:
    """Solve for the log strengths where observed and expected wins match, using Newton's method.

    The log-likelihood is concave, so a step improves it if the directional derivative at its end
    is non-negative. So does a step that changes no pairwise log-strength difference by more than
    1. A backtracking line search halves any other step.
    """
    log_strengths = np.zeros(offer_count)
    if offer_count < 2:
        return log_strengths
    derivatives = derivatives_fn(log_strengths, log_strengths)
    for _ in range(most_steps):
        if np.abs(derivatives.surplus / derivatives.variance).max() < _TOLERANCE:
            return log_strengths
        step = _newton_step(partial(derivatives_fn, log_strengths), derivatives)
        while (
            derivatives := derivatives_fn(log_strengths + step, step)
        ).surplus @ step < 0 and np.ptp(step) > 1:
            step /= 2
        log_strengths = log_strengths + step
    raise ArithmeticError(f"the strengths did not settle in {most_steps} steps")


def _newton_step(
    derivatives_fn: Callable[[np.ndarray], LikelihoodDerivatives],
    derivatives: LikelihoodDerivatives,
) -> np.ndarray:
    """Approximate the Newton step using Jacobi-preconditioned conjugate gradients."""
    # The gradient sums to 0 up to rounding error. Remove that error, as no step can change the sum.
    residual = (
        derivatives.surplus
        - derivatives.variance * derivatives.surplus.sum() / derivatives.variance.sum()
    )
    step = np.zeros(len(residual))
    direction = residual / derivatives.variance
    initial_norm_sq = norm_sq = residual @ direction
    for _ in residual:
        hessian_product = derivatives_fn(direction).response
        step_size = norm_sq / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        previous_norm_sq = norm_sq
        norm_sq = residual @ (residual / derivatives.variance)
        if norm_sq < 1e-4 * initial_norm_sq:
            break
        direction = (
            residual / derivatives.variance + norm_sq / previous_norm_sq * direction
        )
    return step - step.mean()


def _count_wins_and_losses(comparisons: DataFrame) -> DataFrame:
    count = col("baskets")
    zero = lit(0).cast("bigint")
    outcomes = array(
        record(item_no=col("left_no"), wins=count, losses=zero),
        record(item_no=col("right_no"), wins=zero, losses=count),
    )
    totals = (F.sum(name).alias(name) for name in ("wins", "losses"))
    return comparisons.select(inline(outcomes)).groupBy(ITEM_NO).agg(*totals)


def _with_prior(comparisons: DataFrame, offer_count: int) -> DataFrame:
    pairs = generate_item_pairs(comparisons.sparkSession, offer_count)
    directed_pairs = pairs.union(pairs.select("right_no", "left_no"))
    wins = comparisons.unionByName(
        directed_pairs.withColumn("baskets", lit(PRIOR_WINS))
    )
    return materialize(
        wins.groupBy("left_no", "right_no").agg(F.sum("baskets").alias("wins"))
    )


def _compute_derivatives(
    wins: DataFrame, log_strengths: np.ndarray, direction: np.ndarray
) -> LikelihoodDerivatives:
    """Compute the derivatives in one pass over ``wins``, where the left offer is the winner."""

    def pairwise_diff(values: np.ndarray) -> Column:
        array_col = split(lit(",".join(map(repr, values.tolist()))), ",").cast(
            "array<double>"
        )
        return (
            array_col[col("left_no").cast("int")]
            - array_col[col("right_no").cast("int")]
        )

    gradient = col("wins") / (1 + exp("lead"))
    variance = gradient / (1 + exp(-col("lead")))
    hessian_product = variance * col("shift")
    contributions = array(
        record(
            item_no=col("left_no"),
            surplus=gradient,
            variance=variance,
            response=hessian_product,
        ),
        record(
            item_no=col("right_no"),
            surplus=-gradient,
            variance=variance,
            response=-hessian_product,
        ),
    )
    totals = (
        wins.withColumns(
            {"lead": pairwise_diff(log_strengths), "shift": pairwise_diff(direction)}
        )
        .select(inline(contributions))
        .groupBy(ITEM_NO)
        .agg(*(F.sum(name).alias(name) for name in LikelihoodDerivatives._fields))
        .toArrow()
        .sort_by(ITEM_NO)
    )
    return LikelihoodDerivatives(
        *(totals[name].to_numpy() for name in LikelihoodDerivatives._fields)
    )
