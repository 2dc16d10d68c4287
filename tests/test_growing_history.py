"""Check that a small batch reads the same number of rows from a job's tables regardless of history length."""

import pytest

from shoptide.functions.times import DAY
from shoptide.plans.orders.jobs import order_status_job
from shoptide.plans.pages.jobs import hot_pages_job
from shoptide.plans.sales.jobs import business_metrics_job
from shoptide.plans.sales.replicas import net_sales_job
from shoptide.plans.traffic.visits import sessions_job
from shoptide.sinks.tables import Table
from shoptide.sources.feeds import BEHAVIOR, ORDER
from tests.made_up import (
    LINE_SCHEMA,
    MESSAGE_SCHEMA,
    MIDNIGHT,
    make_access_log_line,
    make_cdc_message,
    make_trade_record,
)
from tests.support import JobHarness, checked_ahead


def trades(timestamps):
    return MESSAGE_SCHEMA, [
        (ts, make_cdc_message("INSERT", make_trade_record(ts // DAY, "1", ts)))
        for ts in timestamps
    ]


JOBS = {
    "net_sales": (net_sales_job, lambda timestamps: [trades(timestamps)]),
    "business_metrics": (
        business_metrics_job,
        lambda timestamps: [(MESSAGE_SCHEMA, []), trades(timestamps)],
    ),
    "hot_pages": (
        hot_pages_job,
        lambda timestamps: [
            (LINE_SCHEMA, [(ts, make_access_log_line(ts, "/")) for ts in timestamps])
        ],
    ),
    "order_status": (
        order_status_job,
        lambda timestamps: [
            (ORDER.schema, [(ts, ts, "create", "", ts) for ts in timestamps])
        ],
    ),
    "sessions": (
        sessions_job,
        lambda timestamps: [
            (BEHAVIOR.schema, [(ts, 1, 1, 1, "pv", ts) for ts in timestamps])
        ],
    ),
}


@pytest.fixture(scope="module")
def measured(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("history")
    log_calls = []
    original_log = Table.log

    def log_spy(table, before, *period):
        df = original_log(table, before, *period)
        log_calls.append((table.location.path, before, df))
        return df

    def count_rows_read(name: str, history_days: int) -> int:
        (job, make_inputs), harness = JOBS[name], JobHarness(
            spark, root / f"{name}-{history_days}-days"
        )
        harness.run(
            job, *make_inputs([MIDNIGHT - DAY * day for day in range(history_days)])
        )
        start = len(log_calls)
        harness.run(job, *make_inputs([MIDNIGHT + 1]))
        return sum(
            df.count()
            for path, before, df in log_calls[start:]
            if before == 1 and str(harness.folder) in path
        )

    def check(name):
        assert count_rows_read(name, 2) == count_rows_read(name, 20)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "log", log_spy)
        with checked_ahead(request, check) as checks:
            yield checks


@pytest.mark.parametrize("name", JOBS)
def test_rows_read_per_batch_do_not_grow_with_history(measured, name):
    measured[name].result()
