"""Compare every query that has an exact expected result against its reference SQL."""

import pytest

from shoptide.cli import get_registered_queries
from tests.streaming_cases import CASES
from tests.support import assert_tables_equal, checked_ahead, plain_sql, run_sql

EXACT_QUERIES = {
    name: query for name, query in get_registered_queries().items() if plain_sql(query)
}


@pytest.fixture(scope="module")
def on_stored_feeds(request, spark, data_dir):
    def check(name):
        dataset_dir = data_dir / "sf0.001"
        assert_tables_equal(
            EXACT_QUERIES[name](spark, str(dataset_dir)),
            run_sql(dataset_dir, plain_sql(EXACT_QUERIES[name])),
        )

    with checked_ahead(request, check) as checks:
        yield checks


@pytest.fixture(scope="module")
def on_crowded_feeds(request, spark, crowded):
    def check(name):
        expected = run_sql(crowded, plain_sql(EXACT_QUERIES[name]))
        assert expected.num_rows
        assert_tables_equal(EXACT_QUERIES[name](spark, str(crowded)), expected)

    with checked_ahead(request, check) as checks:
        yield checks


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql_on_stored_feeds(on_stored_feeds, name):
    on_stored_feeds[name].result()


# Streaming jobs are tested against these feeds in test_restarts.
@pytest.mark.parametrize("name", [name for name in EXACT_QUERIES if name not in CASES])
def test_query_matches_reference_sql_on_dense_feeds(on_crowded_feeds, name):
    on_crowded_feeds[name].result()
