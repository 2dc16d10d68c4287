"""Queries that run the deadline board and alert jobs on a folder of stored feeds."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.plans.alerts import board, jobs
from shoptide.session import new_scratch_locations
from shoptide.sources import stored


def deadline_board_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unmatched create, cart, payment and receipt events, each marked as waiting or expired."""
    sources = [
        stored.source(folder, table)
        for table in ("order_log", "receipt_log", "behavior_log")
    ]
    return board.deadline_board_job(spark, *sources, *new_scratch_locations(spark))


def order_deadline_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders not paid within 15 minutes, and payments with no open order."""
    return jobs.order_alerts_job(
        spark,
        stored.source(folder, "order_log"),
        *new_scratch_locations(spark),
        finish=True
    )


def login_burst_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return one alert per burst of rapid failed logins on an account."""
    return jobs.login_alerts_job(
        spark,
        stored.source(folder, "login_log"),
        *new_scratch_locations(spark),
        finish=True
    )


def payment_gap_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the payments and receipts that were not matched by their deadline."""
    sources = stored.source(folder, "order_log"), stored.source(folder, "receipt_log")
    return jobs.payment_alerts_job(
        spark, *sources, *new_scratch_locations(spark), finish=True
    )
