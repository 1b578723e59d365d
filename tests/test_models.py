"""Test model fits against brute-force references and predictions against held-out events."""

from collections import Counter
from datetime import timedelta
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from offermill import Windows
from offermill.columns import DATASET_COLUMNS, DATASET_SCHEMA, FEATURES
from offermill.frames import create_literal_df
from offermill.models import queries
from offermill.models.click import ClickModel
from offermill.models.ranker import rank_shown_offers
from offermill.models.recommend import recommend
from offermill.models.segments import segment_by_taps
from offermill.models.spend import forecast_spend
from offermill.models.strengths import (
    LikelihoodDerivatives,
    solve_log_strengths,
    offer_strengths,
)
from offermill.plans.expected_sql import FLAT_DATASET, RAW_DATASET, earlier_dataset
from offermill.session import run_concurrently
from offermill.sources.expected_sql import RAW_EVENTS, json_field
from offermill.sources.folder import load_feed
from offermill.streaming.queries import stream_score_prints
from tests.support import assert_same_rows, make_log, make_logs, fetch_sql_rows

JOIN_KEYS = ["user", "offer", "day"]


def load_events(data_dir):
    """Load the prints, taps and pays in a data directory as pandas DataFrames."""
    position = json_field("event_data", "position")
    columns = f'log_name, user_id, value_prop_id, "timestamp", amount, {position}'
    sql = f"SELECT {columns} FROM ({RAW_EVENTS})"
    events = pd.DataFrame(
        fetch_sql_rows(data_dir, sql), columns=["log", *JOIN_KEYS, "amount", "position"]
    )
    return (events[events["log"] == name] for name in ("prints", "taps", "pays"))


def with_click_labels(prints, taps):
    clicks = taps[JOIN_KEYS].dropna().drop_duplicates().assign(clicked=1)
    return (
        prints.dropna(subset=JOIN_KEYS)
        .merge(clicks, how="left", on=JOIN_KEYS)
        .fillna({"clicked": 0})
    )


def to_pandas(df):
    return df.toArrow().to_pandas()


def auc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels == 1].mean() - (positives + 1) / 2) / (
        len(labels) - positives
    )


def log_loss(scores, labels):
    return -np.mean(np.log(np.where(labels == 1, scores, 1 - scores)))


@pytest.mark.parametrize("folder", ["medium_dir", "unruly_dir"])
def test_click_weights_minimize_regularized_log_loss(spark, request, folder):
    folder = request.getfixturevalue(folder)
    dataset = pd.DataFrame(fetch_sql_rows(folder, RAW_DATASET), columns=DATASET_COLUMNS)
    features = dataset[list(FEATURES)].to_numpy(float)
    labels = dataset["clicked"].to_numpy()
    inputs = np.c_[
        np.ones(len(features)), np.sign(features) * np.log1p(np.abs(features))
    ]
    penalty = np.diag([0] + [0.0005] * 4)

    def objective(weights):
        return (
            log_loss(1 / (1 + np.exp(-inputs @ weights)), labels)
            + weights @ penalty @ weights
        )

    optimal_weights = np.zeros(5)
    for _ in range(30):
        probs = 1 / (1 + np.exp(-inputs @ optimal_weights))
        gradient = (
            inputs.T @ (probs - labels) / len(labels) + 2 * penalty @ optimal_weights
        )
        optimal_weights -= np.linalg.solve(
            inputs.T * (probs * (1 - probs)) @ inputs / len(labels) + 2 * penalty,
            gradient,
        )

    terms = (
        to_pandas(queries.train_click_model(spark, folder))
        .set_index("term")
        .loc[["intercept", *FEATURES]]
    )
    assert objective(terms["weight"].to_numpy()) - objective(optimal_weights) < 1e-6
    assert set(zip(terms["training_rows"], terms["training_clicks"])) == {
        (len(labels), labels.sum())
    }


def test_single_class_model_has_null_weights_and_predicts_one_half(spark, tmp_path):
    dataset = create_literal_df(
        spark, [("u", "a", None, 1, 1, 0, 0, 0.0)], DATASET_SCHEMA
    )
    ClickModel.fit(dataset).save(spark, str(tmp_path / "model.json"))
    model = ClickModel.load(spark, str(tmp_path / "model.json"))
    assert {row[1:] for row in model.terms(spark).collect()} == {(None, 1, 1)}
    assert dataset.select(model.probability()).first()[0] == 0.5


def test_scores_never_reach_zero_or_one(spark):
    model = ClickModel(-500.0, {"id": 5000.0})
    assert all(
        0 < score < 1
        for (score,) in spark.range(2).select(model.probability()).collect()
    )


def test_scores_and_backtest_beat_constant_baseline_on_held_out_prints(
    spark, medium_dir
):
    scored = to_pandas(queries.score_recent_prints(spark, medium_dir))
    folds = to_pandas(queries.backtest_click_model(spark, medium_dir)).sort_values(
        "fold"
    )
    labels = [
        np.array([row[3] for row in fetch_sql_rows(medium_dir, earlier_dataset(8 * n))])
        for n in range(4)
    ]
    for fold, test, train in zip(
        folds.itertuples(), labels[:3], labels[1:], strict=True
    ):
        assert (fold.train_rows, fold.test_rows, fold.test_clicks) == (
            len(train),
            len(test),
            test.sum(),
        )
        assert fold.baseline_log_loss == pytest.approx(
            log_loss((train.sum() + 1) / (len(train) + 2), test)
        )
        assert fold.auc >= 0.58 and fold.model_log_loss < fold.baseline_log_loss
    assert auc(scored["score"], scored["clicked"]) == pytest.approx(
        folds["auc"].iloc[0], abs=1e-4
    )
    assert log_loss(scored["score"], scored["clicked"]) == pytest.approx(
        folds["model_log_loss"].iloc[0], abs=1e-5
    )


def test_streaming_scores_cover_recent_prints_and_predict_clicks(spark, medium_dir):
    scored = stream_score_prints(spark, medium_dir).collect()
    dataset = fetch_sql_rows(medium_dir, FLAT_DATASET)
    assert_same_rows(
        [row[:-1] for row in scored], [row[:3] + row[4:] for row in dataset]
    )
    label_by_key = {row[:3]: row[3] for row in dataset}
    labels = pd.Series([label_by_key[row[:3]] for row in scored])
    assert auc(pd.Series([row["score"] for row in scored]), labels) >= 0.55


def test_ranker_ranks_clicked_offers_higher(spark, medium_dir):
    ranked = to_pandas(queries.learn_offer_ranking(spark, medium_dir))
    prints, taps, _ = load_events(medium_dir)
    recent = with_click_labels(
        prints[prints["day"] >= prints["day"].max() - timedelta(days=7)], taps
    )
    expected = {
        (row.user, row.day.date(), row.offer, row.clicked)
        for row in recent.itertuples()
    }
    assert_same_rows(ranked.iloc[:, :4].itertuples(index=False), expected)

    group_keys = ["user_id", "event_day"]
    sorted_df = ranked.sort_values(["score", "value_prop_id"], ascending=[False, True])
    assert (
        sorted_df.groupby(group_keys).cumcount() + 1 == sorted_df["offer_rank"]
    ).all()
    comparisons = ranked[ranked["clicked"] == 1].merge(
        ranked[ranked["clicked"] == 0], on=group_keys
    )
    assert (comparisons["offer_rank_x"] < comparisons["offer_rank_y"]).mean() > 0.58


@pytest.mark.parametrize(
    ("predict", "outcome"),
    [(rank_shown_offers, "clicked"), (forecast_spend, "actual_amount")],
)
def test_recent_outcomes_do_not_leak_into_predictions(
    spark, unruly_dir, predict, outcome
):
    logs = load_feed(spark, unruly_dir)
    masked_logs = logs.where(Windows().anchored(logs.prints).past())._replace(
        prints=logs.prints
    )
    jobs = [
        lambda feed=feed: predict(feed).drop(outcome, "offer_rank").collect()
        for feed in (logs, masked_logs)
    ]
    assert_same_rows(*run_concurrently(spark, jobs), tolerance=1e-5)


def test_recommendations_match_dense_reference(spark, unruly_dir, as_if_large):
    prints, taps, pays = load_events(unruly_dir)
    events = pd.concat([taps, pays]).dropna(subset=JOIN_KEYS)
    events = events[events["day"] < prints["day"].max() - timedelta(days=7)]
    counts = pd.crosstab(events["user"], events["offer"])
    normalized = (counts > 0) / np.sqrt((counts > 0).sum())
    scores = (np.log1p(counts) @ (normalized.T @ normalized)).mask(counts > 0)
    actual_df = to_pandas(queries.recommend_offers(spark, unruly_dir)).sort_values(
        "offer_rank"
    )
    assert set(actual_df["user_id"]) == set(scores.index)
    for user, user_recs in actual_df.groupby("user_id"):
        assert list(user_recs["score"]) == pytest.approx(
            list(scores.loc[user].nlargest(5))
        )
        assert list(user_recs["score"]) == pytest.approx(
            list(scores.loc[user, user_recs["value_prop_id"]])
        )


def test_users_without_related_offers_still_get_top_k_recommendations(spark):
    taps = [(f"u{i}", f"{i:03d}", "01-01") for i in range(100, 170)]
    taps += [("busy", f"{i:03d}", "01-01") for i in range(63)]
    recommendations = recommend(
        make_logs(spark, taps=taps), Windows("2024-02-01"), top=2
    )
    expected = [
        ("busy", 1, "100", 0.0),
        ("busy", 2, "101", 0.0),
        ("u169", 1, "000", 0.0),
        ("u169", 2, "001", 0.0),
    ]
    assert_same_rows(
        recommendations.where(col("user_id").isin("busy", "u169")), expected
    )


def test_recommendations_beat_popularity_baseline_on_held_out_taps(spark, medium_dir):
    prints, taps, pays = load_events(medium_dir)
    end = prints["day"].max()
    events = pd.concat([taps, pays]).dropna(subset=JOIN_KEYS)
    offers_by_user = (
        events[events["day"] < end - timedelta(days=7)]
        .groupby("user")["offer"]
        .agg(set)
    )
    user_counts = Counter(offer for offers in offers_by_user for offer in offers)
    by_popularity = sorted(user_counts, key=lambda offer: (-user_counts[offer], offer))
    baseline = {
        (user, offer)
        for user, user_offers in offers_by_user.items()
        for offer in [offer for offer in by_popularity if offer not in user_offers][:5]
    }
    held_out_taps = taps[taps["day"].between(end - timedelta(days=7), end)]
    tapped = set(zip(held_out_taps["user"], held_out_taps["offer"]))
    recommended = {
        (row[0], row[2])
        for row in queries.recommend_offers(spark, medium_dir).collect()
    }
    assert len(recommended) == len(baseline)
    assert len(recommended & tapped) > 1.3 * len(baseline & tapped)


def test_spend_forecast_beats_mean_baseline(spark, medium_dir):
    forecast = to_pandas(queries.predict_recent_spend(spark, medium_dir)).set_index(
        "user_id"
    )
    prints, taps, pays = load_events(medium_dir)
    events = pd.concat([prints, taps, pays])
    age_days = (prints["day"].max() - events["day"]).dt.days
    recent_spend = (
        events[age_days.between(0, 7)]
        .groupby("user")["amount"]
        .sum()
        .reindex(forecast.index, fill_value=0)
    )
    actual = forecast["actual_amount"]
    predicted = forecast["predicted_amount"]
    assert set(forecast.index) == set(events[age_days.between(8, 21)]["user"].dropna())
    assert np.allclose(actual, recent_spend) and predicted.min() >= 0
    assert actual.rank().corr(predicted.rank()) >= 0.3
    assert (actual - predicted).abs().mean() < (actual - actual.mean()).abs().mean()


def test_segments_are_compact_and_centroid_distances_are_exact(spark, medium_dir):
    users = (
        to_pandas(queries.segment_users(spark, medium_dir))
        .set_index("user_id")
        .sort_index()
    )
    _, taps, _ = load_events(medium_dir)
    counts = pd.crosstab(taps["user"], taps["offer"])
    profiles = counts.div(counts.sum(axis=1), axis=0)
    centroids = profiles.groupby(users["segment"]).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert (users["tap_count"] == counts.sum(axis=1)).all()
    assert set(users["segment"]) == set(range(6))
    assert np.allclose(
        users["distance"], distances[np.arange(len(users)), users["segment"]]
    )
    assert np.mean(distances.argmin(axis=1) == users["segment"]) >= 0.95
    assert (users["distance"] ** 2).sum() <= 0.93 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_identical_profiles_share_a_segment_with_few_users(spark):
    taps = make_log(spark, [("u", "a", None), ("v", "a", None), ("v", "a", None)])
    assert_same_rows(segment_by_taps(taps), [("u", 1, 0, 0.0), ("v", 2, 0, 0.0)])


def test_click_factors_match_iterative_scaling_reference(spark, unruly_dir):
    prints, taps, _ = load_events(unruly_dir)
    labelled_df = with_click_labels(prints.dropna(subset="position"), taps)
    factors = pd.DataFrame(1.0, labelled_df.index, ["offer", "position", "user"])
    for _, dim in product(range(10), factors):
        exposure = (
            factors.drop(columns=dim)
            .prod(axis=1)
            .groupby(labelled_df[dim])
            .transform("sum")
        )
        factors[dim] = (1 + labelled_df.groupby(dim)["clicked"].transform("sum")) / (
            1 + exposure
        )
    expected = [
        (
            dim,
            member,
            len(group),
            int(group["clicked"].sum()),
            float(factors[dim][group.index[0]]),
        )
        for dim in factors
        for member, group in labelled_df.groupby(dim)
    ]
    assert_same_rows(queries.fit_click_factors(spark, unruly_dir), expected)


def test_lookalike_scores_match_dense_personalized_pagerank(spark, unruly_dir):
    _, taps, pays = load_events(unruly_dir)
    adjacency = pd.crosstab(taps["user"], taps["offer"]) > 0
    buyers = pays.dropna(subset=["user", "offer"]).groupby("offer")["user"].agg(set)
    is_seed = adjacency.index.isin(buyers[buyers.map(len).idxmax()])
    matrix = adjacency.to_numpy(float)
    scores = restart_probs = is_seed / is_seed.sum()
    for _ in range(10):
        scores = (
            0.85 * matrix @ (scores / matrix.sum(axis=1) @ matrix / matrix.sum(axis=0))
            + 0.15 * restart_probs
        )
    expected = zip(adjacency.index, is_seed.tolist(), scores.tolist())
    assert_same_rows(queries.expand_offer_audience(spark, unruly_dir), expected)


def test_offer_strengths_reproduce_observed_win_counts(spark, unruly_dir):
    logs = load_feed(spark, unruly_dir)
    fitted = to_pandas(offer_strengths(logs.prints, logs.taps)).set_index(
        "value_prop_id"
    )
    prints, taps, _ = load_events(unruly_dir)
    labelled_df = with_click_labels(prints, taps).drop_duplicates(JOIN_KEYS)
    comparisons = labelled_df[labelled_df["clicked"] == 1].merge(
        labelled_df[labelled_df["clicked"] == 0], on=["user", "day"]
    )
    wins = pd.crosstab(comparisons["offer_x"], comparisons["offer_y"])
    wins = wins.reindex(
        index=fitted.index, columns=fitted.index, fill_value=0
    ).to_numpy()
    assert set(fitted.index) == set(labelled_df["offer"])
    assert (wins.sum(axis=1) == fitted["wins"]).all() and (
        wins.sum(axis=0) == fitted["losses"]
    ).all()

    strength = fitted["strength"].to_numpy()
    smoothed = wins + 0.5 * (1 - np.eye(len(wins)))
    win_probs = strength[:, None] / (strength[:, None] + strength)
    assert strength.sum() == pytest.approx(1)
    assert ((smoothed + smoothed.T) * win_probs).sum(axis=1) == pytest.approx(
        smoothed.sum(axis=1), rel=1e-6
    )


def test_strengths_converge_when_each_offer_always_beats_the_next():
    wins = 1e12 * np.eye(60, k=1) + 0.5 * (1 - np.eye(60))

    def compute_derivatives(log_strengths, direction):
        win_probs = np.exp(
            -np.logaddexp(0, log_strengths[None, :] - log_strengths[:, None])
        )
        variance = (wins + wins.T) * win_probs * win_probs.T
        hessian_product = variance * (direction[:, None] - direction)
        return LikelihoodDerivatives(
            *np.sum(
                [wins * win_probs.T - wins.T * win_probs, variance, hessian_product],
                axis=2,
            )
        )

    with pytest.raises(ArithmeticError, match="did not settle"):
        solve_log_strengths(compute_derivatives, 60, most_steps=3)
    log_strengths = solve_log_strengths(compute_derivatives, 60)
    win_probs = np.exp(
        -np.logaddexp(0, log_strengths[None, :] - log_strengths[:, None])
    )
    assert (wins * win_probs.T).sum(axis=1) == pytest.approx(
        (wins.T * win_probs).sum(axis=1)
    )


def test_strengths_stay_accurate_with_over_a_thousand_offers(spark):
    num_offers, first_offer_wins = 1100, 2000
    comparisons = [(user, user, user + 1) for user in range(num_offers - 1)]
    comparisons += [(-user, 0, 1) for user in range(1, first_offer_wins)]
    prints = [
        (f"u{user}", f"{offer:04}", "01-01")
        for user, *pair in comparisons
        for offer in pair
    ]
    fitted = offer_strengths(make_log(spark, prints), make_log(spark, prints[::2]))
    strength = np.array([row["strength"] for row in sorted(fitted.collect())])
    wins = np.eye(num_offers, k=1) + 0.5 * (1 - np.eye(num_offers))
    wins[0, 1] += first_offer_wins - 1
    expected = (
        (wins + wins.T) * strength[:, None] / (strength[:, None] + strength)
    ).sum(axis=1)
    assert expected == pytest.approx(wins.sum(axis=1), rel=1e-8)


def test_single_offer_has_strength_one(spark):
    events = make_log(spark, [("u", "a", "01-01")])
    assert_same_rows(offer_strengths(events, events), [("a", 0, 0, 1.0)])


def test_empty_logs_produce_no_predictions(spark, empty_dir):
    models = [
        queries.score_recent_prints,
        queries.backtest_click_model,
        queries.learn_offer_ranking,
        queries.recommend_offers,
        queries.predict_recent_spend,
        queries.segment_users,
        queries.fit_click_factors,
        queries.fit_offer_strengths,
        queries.expand_offer_audience,
    ]
    jobs = [lambda model=model: model(spark, empty_dir).collect() for model in models]
    assert run_concurrently(spark, jobs) == [[]] * len(models)
