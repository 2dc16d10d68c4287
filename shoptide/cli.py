"""Command-line interface for running jobs, querying stored feeds and inspecting tables.

Each job's CLI arguments are derived from its function signature, so the two stay in sync.
"""

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptide import plans
from shoptide.plans.ads import jobs as ads
from shoptide.plans.alerts import board
from shoptide.plans.alerts import jobs as alerts
from shoptide.plans.ingest import jobs as ingest
from shoptide.plans.ingest import landing
from shoptide.plans.items import jobs as items
from shoptide.plans.journeys import jobs as journeys
from shoptide.plans.logins import jobs as logins
from shoptide.plans.orders import jobs as orders
from shoptide.plans.orders import risk
from shoptide.plans.pages import jobs as pages
from shoptide.plans.payments import jobs as payments
from shoptide.plans.promotion import jobs as promotion
from shoptide.plans.sales import history, replicas
from shoptide.plans.sales import jobs as sales
from shoptide.plans.traffic import jobs as traffic
from shoptide.plans.traffic import visits, warehouse
from shoptide.session import build_session, new_scratch_dir
from shoptide.sinks.console import (
    format_labelled_line,
    print_lines,
    print_rows,
    format_row,
)
from shoptide.sinks.tables import Table
from shoptide.streaming.job import trigger

JOBS = (
    ingest.ingest_job,
    landing.landing_job,
    ingest.strict_validation_job,
    ingest.publish_job,
    ingest.deduplicate_job,
    items.hot_items_job,
    items.hot_items_sql_job,
    items.behavior_sql_job,
    pages.hot_pages_job,
    pages.live_pages_job,
    pages.late_requests_job,
    traffic.page_views_job,
    traffic.unique_visitors_job,
    traffic.bitmap_visitors_job,
    traffic.estimated_visitors_job,
    visits.sessions_job,
    warehouse.traffic_merge_job,
    warehouse.visitor_summary_job,
    ads.ad_clicks_job,
    ads.ad_blacklist_job,
    ads.billable_clicks_job,
    promotion.market_channel_job,
    logins.login_timer_job,
    logins.login_immediate_job,
    logins.login_pattern_job,
    orders.order_timeout_job,
    orders.order_status_job,
    orders.print_orders_job,
    risk.timeout_risk_job,
    risk.score_orders_job,
    payments.reconcile_job,
    payments.interval_join_job,
    payments.ledger_job,
    sales.business_metrics_job,
    sales.sales_windows_job,
    sales.registrations_job,
    sales.running_sales_job,
    replicas.user_table_job,
    history.user_history_job,
    history.users_as_of,
    replicas.trade_table_job,
    replicas.net_sales_job,
    journeys.cart_timeout_job,
    journeys.pattern_job,
    journeys.final_pattern_job,
    board.deadline_board_job,
    alerts.order_alerts_job,
    alerts.login_alerts_job,
    alerts.payment_alerts_job,
)


def get_registered_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public query functions of every ``plans`` subpackage, keyed by name."""
    queries = {}
    for subpackage in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"{plans.__name__}.{subpackage.name}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


def query(
    spark: SparkSession, name: str, folder: str, *, save: str | None = None
) -> DataFrame:
    """Run a query on a directory of stored feeds, optionally writing Parquet to the new directory ``save``."""
    result = get_registered_queries()[name](spark, folder)
    if save is None:
        return result
    result.write.parquet(save)
    return spark.read.schema(result.schema).parquet(save)


def show(spark: SparkSession, table: str) -> DataFrame:
    """Show the current rows of a job's output table."""
    return Table.open(spark, table).read()


def follow(spark: SparkSession, table: str, *, every: str | None = None) -> None:
    """Print the rows written to a table, labelled with its name. With ``every``, keep polling at that interval."""
    source = Table.open(spark, table)
    stream_df = source.stream()
    lines_df = stream_df.select(
        format_labelled_line(F.lit(source.layout.name), format_row(stream_df))
    )
    writer = lines_df.writeStream.foreachBatch(
        lambda batch_df, _: print_lines(batch_df)
    )
    writer.trigger(**trigger(every)).start(
        checkpointLocation=new_scratch_dir(spark)
    ).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shoptide",
        description="Web shop analytics on Spark. Lengths of time are in seconds. @FILE reads arguments, one per line.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for function in (*JOBS, query, show, follow):
        description = inspect.getdoc(function)
        command = subparsers.add_parser(
            function.__name__.removesuffix("_job").replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.set_defaults(function=function, preview=None)
        if inspect.signature(function).return_annotation is not None:
            command.add_argument(
                "--preview",
                type=int,
                metavar="ROWS",
                help="print only so many rows of the result",
            )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            argument = command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_get_argument_options(parameter),
            )
            if function is query and parameter.name == "name":
                argument.choices, argument.metavar, argument.help = (
                    sorted(get_registered_queries()),
                    "NAME",
                    "%(choices)s",
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(build_parser().parse_args(argv))
    function = args.pop("function")
    preview = args.pop("preview")
    result = function(build_session(f"shoptide {function.__name__}"), **args)
    if result is not None:
        print_rows(result, preview)


class _NamedValues(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        if not all("=" in value for value in values):
            parser.error(f"{option_string} takes NAME=VALUE pairs")
        setattr(namespace, self.dest, dict(value.split("=", 1) for value in values))


def _get_argument_options(parameter: inspect.Parameter) -> dict:
    if get_origin(parameter.annotation) is Mapping:
        options = {"nargs": "+", "action": _NamedValues, "metavar": "NAME=VALUE"}
    elif get_origin(parameter.annotation) is Sequence:
        options = {"nargs": "+"}
    elif parameter.annotation is bool:
        options = {"action": "store_true"}
    else:
        options = {
            "type": (
                int
                if int in (parameter.annotation, *get_args(parameter.annotation))
                else str
            )
        }
    if parameter.default is parameter.empty:
        return options | {"required": True}
    return options | {"default": parameter.default, "help": "default: %(default)s"}
