"""Payment queries over a folder of stored feeds."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.plans.payments import analysis, jobs
from shoptide.session import new_scratch_locations
from shoptide.sources import stored
from shoptide.sources.readers import Source


def _get_sources(folder: str) -> tuple[Source, Source]:
    return stored.source(folder, "order_log"), stored.source(folder, "receipt_log")


def _read_feeds(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return stored.records(spark, folder, "order_log"), stored.records(
        spark, folder, "receipt_log"
    )


def _read_valid_records(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    orders, receipts = _read_feeds(spark, folder)
    return analysis.filter_valid_payments(orders), analysis.filter_valid_receipts(
        receipts
    )


def payment_reconcile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile payments and receipts one-to-one into matches, unmatched payments and unmatched receipts."""
    return jobs.reconcile_job(
        spark, *_get_sources(folder), *new_scratch_locations(spark), finish=True
    )


def payment_interval_join_job(spark: SparkSession, folder: str) -> DataFrame:
    """Join each payment to every receipt for the same transaction from one second before to five seconds after."""
    return jobs.interval_join_job(
        spark, *_get_sources(folder), *new_scratch_locations(spark)
    )


def late_receipt_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Return the state of each transaction after all of its payments and receipts have arrived."""
    return jobs.ledger_job(spark, *_get_sources(folder), *new_scratch_locations(spark))


def unmatched_pays(spark: SparkSession, folder: str) -> DataFrame:
    """Return the payments with no receipt within the time tolerance."""
    return analysis.unmatched_pays(*_read_valid_records(spark, folder))


def unmatched_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the receipts with no payment within the time tolerance."""
    return analysis.unmatched_receipts(*_read_valid_records(spark, folder))


def reconciliation_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Count receipts per payment channel and day whose payment is within tolerance, outside it or missing."""
    return analysis.summarise_by_channel(*_read_valid_records(spark, folder))


def order_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order's settlement status, based on its create, payment and receipt events."""
    return analysis.compute_settlement_status(*_read_feeds(spark, folder))


def double_paid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return orders paid with more than one transaction, which are candidates for a refund."""
    orders, receipts = _read_feeds(spark, folder)
    return analysis.find_double_payments(
        analysis.filter_valid_payments(orders), receipts
    )
