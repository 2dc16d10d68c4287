"""Validate the trained models against a reference fit or by their accuracy on held-out data."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptide.plans.ads.anomalies import compute_fraud_scores
from shoptide.plans.items.forecast import forecast_views
from shoptide.plans.orders import risk
from shoptide.sources import feeds, stored
from tests.made_up import MIDNIGHT
from tests.support import frame, rows_of


def area_under_curve(scores, labels) -> float:
    pairwise_diffs = np.subtract.outer(
        np.asarray(scores[labels]), np.asarray(scores[~labels])
    )
    return np.mean((pairwise_diffs > 0) + 0.5 * (pairwise_diffs == 0))


@pytest.mark.parametrize(
    "views",
    [
        {
            (item, hour): (item * hour + item**2) % 7
            for item in range(15)
            for hour in (0, 3, 4, 5, 6)
        },
        {(1, 4): 2, (2, 4): 2, (1, 5): 7, (3, 5): 1},
        {(1, 5): 3},
    ],
    ids=["one best fit", "many equal fits", "nothing to learn from"],
)
def test_forecast_matches_minimum_norm_least_squares_fit(spark, views):
    views = {key: count for key, count in views.items() if count}
    latest_hour = max(hour for _, hour in views)
    features = {
        (item, hour): (1, count, views.get((item, hour - 1), 0))
        for (item, hour), count in views.items()
    }
    train_keys = [key for key in views if key[1] < latest_hour]
    design_matrix = np.array([features[key] for key in train_keys]).reshape(-1, 3)
    weights = np.linalg.pinv(design_matrix) @ np.array(
        [views.get((item, hour + 1), 0) for item, hour in train_keys]
    )
    expected = [
        (item, *row[1:], weights @ row)
        for (item, hour), row in sorted(features.items())
        if hour == latest_hour
    ]

    rows = [
        (item, "pv", hour * 3600 + n)
        for (item, hour), count in views.items()
        for n in range(count)
    ]
    rows += [(1, "buy", 10**6), (None, "pv", 10**6), (1, "pv", None)]
    actual = rows_of(
        forecast_views(frame(spark, "item_id bigint, behavior string, ts bigint", rows))
    )
    assert np.array(actual) == pytest.approx(np.array(expected))


def test_timeout_risk_model_beats_base_rate_and_can_be_reloaded(
    spark, data_dir, tmp_path
):
    input_dir = str(data_dir / "sf0.01")
    model_path = str(tmp_path / "model")
    tables = ("order_log", "trade_changes")
    sources = [stored.source(input_dir, table) for table in tables]
    scored = risk.timeout_risk_job(spark, *sources, model_path).toPandas()
    orders_df = risk.build_labelled_orders(
        *[stored.records(spark, input_dir, table) for table in tables]
    )
    rescored = risk.score_orders_job(spark, *sources, model_path, str(tmp_path)).join(
        orders_df.drop("amount"), "order_id"
    )
    rescored = rescored.toPandas().set_index("order_id")
    holdout_mask = rescored.create_ts > rescored.create_ts.max() - 12 * 3600

    assert set(scored.order_id) == set(rescored.index[holdout_mask])
    assert list(rescored.risk[scored.order_id]) == pytest.approx(list(scored.risk))
    assert scored.risk.between(0, 1).all()
    assert (
        area_under_curve(scored.risk, scored.timed_out)
        >= area_under_curve(scored.amount, scored.timed_out) - 0.03
    )
    base_rate = rescored.timed_out[~holdout_mask].mean()
    assert np.mean((scored.risk - scored.timed_out) ** 2) < np.mean(
        (base_rate - scored.timed_out) ** 2
    )


def test_timeout_risk_is_low_when_training_data_has_no_timeouts(spark):
    orders_df = spark.range(40).select(
        F.lit(MIDNIGHT).alias("create_ts"), F.lit(5.0).alias("amount")
    )
    model = risk.train_risk_model(orders_df.withColumn("timed_out", F.lit(False)))
    assert 0 < risk.score(model, orders_df).first().risk < 0.05


def test_fraud_scores_flag_bots_within_click_limit(spark):
    # Synthetic clicks with four bots: bursty, slow on one ad, spread across ads, and over the click limit.
    rng = random.Random(0)
    human_clicks = [
        (user, rng.randrange(30), rng.randrange(80_000))
        for user in range(300)
        for _ in range(1 + int(rng.expovariate(0.25)))
    ]
    bot_clicks = [
        *[(-1, 7, 600 + n // 2) for n in range(40)],
        *[(-2, 7, n * 800) for n in range(100)],
        *[(-3, n % 90, n * 100) for n in range(700)],
        *[(-4, 7, n) for n in range(101)],
    ]
    clicks = [*human_clicks, *bot_clicks, (None, 1, 1)]
    rows = [
        (seq, user, ad, None, None, MIDNIGHT + ts)
        for seq, (user, ad, ts) in enumerate(clicks)
    ]
    scores = {
        row.user_id: row
        for row in compute_fraud_scores(
            frame(spark, feeds.AD_CLICK.schema, rows)
        ).collect()
    }

    assert scores.keys() == set(range(-3, 300))
    assert {user: row.reason for user, row in scores.items() if row.suspicious} == {
        -1: "most_in_a_minute",
        -2: "most_on_one_ad",
        -3: "most_in_a_day",
    }
