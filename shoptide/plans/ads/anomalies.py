"""Anomaly scores for users who click unusually but stay within the daily limit.

Each user is summarized by a few measures that click bots inflate. The baseline for a measure is fitted
from its median and upper spread across all users, which are robust to a minority of bots. A user's
score is the L2 norm of their deviations above the baselines, in units of that spread.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptide.functions.times import MINUTE, floor_to
from shoptide.plans.ads.analysis import DAILY_LIMIT_KEYS, DAILY_LIMIT, prepare_clicks
from shoptide.session import truncate_lineage

MEASURES = ("most_in_a_day", "most_on_one_ad", "most_in_a_minute", "most_ads_in_a_day")
ANOMALY_THRESHOLD = 5.0

# One standard deviation above the median of a normal distribution.
_UPPER_QUANTILE = 0.84
# Most users have identical small counts, so floor the spread at the log ratio of three clicks to two.
_MIN_SPREAD = math.log(1.5)


@dataclass(frozen=True)
class Baseline:
    """The median and upper spread of a measure on a log scale."""

    middle: float
    spread: float

    def excess(self, measure: str) -> Column:
        return F.greatest((F.log(measure) - self.middle) / self.spread, F.lit(0.0))


def build_click_profiles(clicks: DataFrame) -> DataFrame:
    """Aggregate total ``clicks`` and ``MEASURES`` per user. ``most_in_a_minute`` counts clicks on a single ad."""
    per_minute = (
        prepare_clicks(clicks)
        .groupBy(*DAILY_LIMIT_KEYS, floor_to("ts", MINUTE))
        .count()
    )
    per_ad = per_minute.groupBy(*DAILY_LIMIT_KEYS).agg(
        F.sum("count").alias("clicks"), F.max("count").alias("in_a_minute")
    )
    per_day = per_ad.groupBy("user_id", "day").agg(
        F.sum("clicks").alias("in_a_day"),
        F.max("clicks").alias("on_one_ad"),
        F.max("in_a_minute").alias("in_a_minute"),
        F.count("*").alias("ads_in_a_day"),
    )
    max_exprs = [
        F.max(measure.removeprefix("most_")).alias(measure) for measure in MEASURES
    ]
    return per_day.groupBy("user_id").agg(F.sum("in_a_day").alias("clicks"), *max_exprs)


def fit_baselines(profiles: DataFrame) -> dict[str, Baseline]:
    """Fit a baseline for each measure from approximate quantiles of its logarithm."""
    quantiles = profiles.agg(
        *[F.percentile_approx(F.log(name), [0.5, _UPPER_QUANTILE]) for name in MEASURES]
    ).first()
    bounds = [pair or (0.0, 0.0) for pair in quantiles]
    return {
        name: Baseline(median, max(upper - median, _MIN_SPREAD))
        for name, (median, upper) in zip(MEASURES, bounds)
    }


def score_profiles(
    profiles: DataFrame,
    baselines: dict[str, Baseline],
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Add the anomaly ``score``, a ``suspicious`` flag and a ``reason`` naming the most anomalous measure."""
    z_scores = {name: baseline.excess(name) for name, baseline in baselines.items()}
    score = F.sqrt(sum(z_score**2 for z_score in z_scores.values()))
    top_measure = F.greatest(
        *[
            F.struct(value.alias("by"), F.lit(name).alias("name"))
            for name, value in z_scores.items()
        ]
    )
    return profiles.withColumns(
        {
            "score": score,
            "suspicious": score >= threshold,
            "reason": F.when(score > 0, top_measure["name"]),
        }
    )


def compute_fraud_scores(clicks: DataFrame, limit: int = DAILY_LIMIT) -> DataFrame:
    """Fit baselines on the users who never exceed the daily limit, then score those users."""
    profiles = truncate_lineage(
        build_click_profiles(clicks).filter(F.col("most_on_one_ad") <= limit)
    )
    return score_profiles(profiles, fit_baselines(profiles))
