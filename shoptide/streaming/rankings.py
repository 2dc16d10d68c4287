"""Output tables for ranking jobs: the ranked entries and a human-readable report for each window."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from shoptide.functions.times import MILLIS
from shoptide.session import cached
from shoptide.sinks.tables import Layout
from shoptide.streaming.job import Job

REPORTS_LAYOUT = Layout(
    "reports", "window_end bigint, report string", key=("window_end",)
)


def build_ranking_layout(item_schema: str) -> Layout:
    """Build the ``rankings`` table spec from an item DDL schema such as ``"url string"``."""
    schema = f"window_end bigint, row_num int, {item_schema}, cnt bigint"
    return Layout(
        "rankings",
        schema,
        key=("window_end", "row_num"),
        time="window_end",
        per_second=MILLIS,
    )


class RankingTables:
    """A job's ``rankings`` table and the ``reports`` table derived from it by ``render``."""

    def __init__(
        self, job: Job, item_schema: str, render: Callable[[DataFrame], DataFrame]
    ):
        self.rankings = job.table(build_ranking_layout(item_schema))
        self.reports = job.table(REPORTS_LAYOUT)
        self._render = render

    def replace(
        self, ranked_df: DataFrame, existing_df: DataFrame, batch_id: int
    ) -> None:
        """Replace the entries in ``existing_df`` with ``ranked_df`` and upsert reports for the changed windows."""
        with cached(ranked_df):
            self.rankings.replace(ranked_df, batch_id, existing_df)
            changed_df = ranked_df.join(
                self.rankings.batch(batch_id), "window_end", "left_semi"
            )
            self.reports.upsert(self._render(changed_df), batch_id)
