"""Entry points that run the login analyses on a folder of stored feeds."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.plans.logins import analysis, attacks, jobs
from shoptide.session import new_scratch_locations
from shoptide.sources import stored


def login_fail_timer_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return one warning per two-second episode with multiple failures and no success."""
    return jobs.login_timer_job(
        spark, stored.source(folder, "login_log"), *new_scratch_locations(spark)
    )


def login_fail_immediate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return a warning for every failure that directly follows another within two seconds."""
    return jobs.login_immediate_job(
        spark, stored.source(folder, "login_log"), *new_scratch_locations(spark)
    )


def login_fail_pattern_job(spark: SparkSession, folder: str) -> DataFrame:
    """Match two consecutive failures within two seconds, with a three-second watermark delay for out-of-order attempts."""
    return jobs.login_pattern_job(
        spark, stored.source(folder, "login_log"), *new_scratch_locations(spark)
    )


def login_takeover_sequence(spark: SparkSession, folder: str) -> DataFrame:
    """Detect likely account takeovers: three failures directly followed by a success, all within a minute."""
    return analysis.detect_account_takeovers(stored.records(spark, folder, "login_log"))


def login_fail_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Group consecutive rapid failures into incidents and flag those that ended in a successful login."""
    return analysis.find_fail_incidents(stored.records(spark, folder, "login_log"))


def login_alert_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the warnings raised in arrival order with those raised in event-time order."""
    return analysis.audit_alert_ordering(stored.records(spark, folder, "login_log"))


def login_spray_by_ip(spark: SparkSession, folder: str) -> DataFrame:
    """Find IP addresses with failed logins on ten or more accounts within five minutes."""
    return attacks.detect_password_spraying(stored.records(spark, folder, "login_log"))


def login_attack_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Group attacked accounts into rings connected by shared IP addresses."""
    return attacks.find_attack_rings(stored.records(spark, folder, "login_log"))


def risky_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return users with click-fraud or login warnings, along with their sales totals."""
    tables = ("ad_click_log", "login_log", "trade_changes")
    return attacks.find_risky_users(
        *[stored.records(spark, folder, table) for table in tables]
    )
