"""Entry points that run the journey analyses on a folder of stored feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.functions.times import DAY, MINUTE
from shoptide.operators.patterns import Step
from shoptide.plans.journeys import analysis, jobs
from shoptide.plans.logins.analysis import FAIL_CONDITION, SUCCESS_CONDITION
from shoptide.session import new_scratch_dir, new_scratch_locations
from shoptide.sources import stored

ONBOARDING_STEPS = (
    Step("signup", "event_type = 'signup'"),
    Step("view", "event_type = 'view'"),
    Step("click", "event_type = 'click'", strict=True),
)


def purchase_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Find views followed by an add-to-cart and then a purchase of the same item within an hour."""
    return analysis.find_purchase_sequences(
        stored.records(spark, folder, "behavior_log")
    )


def cart_timeout_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Find items added to the cart and not purchased within 15 minutes."""
    return jobs.cart_timeout_job(
        spark,
        stored.source(folder, "behavior_log"),
        *new_scratch_locations(spark),
        finish=True,
    )


def pattern_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Report each failed login's match progress: two consecutive failures, then a success, within a minute."""
    match_results = jobs.final_pattern_job(
        spark,
        "login",
        stored.source(folder, "login_log"),
        *new_scratch_locations(spark),
        keys=["user_id"],
        steps={
            "fail": FAIL_CONDITION,
            "fail_again": FAIL_CONDITION,
            "success": SUCCESS_CONDITION,
        },
        within=MINUTE,
        strict=["fail_again"],
        required=["event_type"],
        finish=True,
    )
    return match_results.select(
        "seq", "user_id", "steps_matched", "outcome", "ended_ts"
    )


def event_sequence_match(spark: SparkSession, folder: str) -> DataFrame:
    """Report match progress for each signup in ``events``: a view directly followed by a click, within a day."""
    events = spark.read.parquet(f"{folder}/events.parquet").select(
        "event_id", "user_id", "event_type", "ts"
    )
    match_results = jobs.sequence_job(
        events.filter(F.isnotnull("event_type")),
        new_scratch_dir(spark),
        keys=["user_id"],
        steps=ONBOARDING_STEPS,
        within=DAY,
        time="ts",
        ties=["event_id", "event_type"],
        unique=False,
    )
    return match_results.select("event_id", "user_id", "steps_matched", "outcome")
