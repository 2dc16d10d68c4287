"""Entry points that run the order analyses on a folder of stored feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide.plans.orders import analysis, jobs, risk
from shoptide.session import new_scratch_dir, new_scratch_locations
from shoptide.sources import stored


def order_timeout_job(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each create event as paid or timed out, based on whether a payment follows within 15 minutes."""
    return jobs.order_timeout_job(
        spark,
        stored.source(folder, "order_log"),
        *new_scratch_locations(spark),
        finish=True,
    )


def order_status_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return one status per order: paid, paid late, never paid, or paid without a create event."""
    return jobs.order_status_job(
        spark,
        stored.source(folder, "order_log"),
        *new_scratch_locations(spark),
        finish=True,
    )


def labelled_print_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the print job on the raw order lines and return each output line with its paid or timeout label."""
    output_dir = new_scratch_dir(spark)
    jobs.print_orders_job(
        spark,
        stored.source(folder, "csv_lines"),
        output_dir,
        destination=f"{output_dir}/printed",
    )
    lines = spark.read.text(f"{output_dir}/printed").toDF("line")
    return lines.select(F.substring_index("line", "> ", 1).alias("label"), "line")


def open_orders_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Count the orders awaiting payment at each minute boundary."""
    return analysis.compute_backlog(stored.records(spark, folder, "order_log"))


def pay_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly payment latency percentiles."""
    return analysis.compute_pay_latency_percentiles(
        stored.records(spark, folder, "order_log")
    )


def order_timeout_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the timeout probability of each order from the last twelve hours."""
    sources = stored.source(folder, "order_log"), stored.source(folder, "trade_changes")
    return risk.timeout_risk_job(spark, *sources, model=new_scratch_dir(spark))
