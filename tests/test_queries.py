"""Verify that each query with a SQL equivalent returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from company_sync.queries.catalogue import QUERIES
from company_sync.queries.statements import build_statement, list_statement_names
from tests.support import CLUSTER_LIKE_CONF, Companies, assert_matches_sql

QUERIES_WITH_SQL = sorted(set(QUERIES) & list_statement_names())


def run_selected(request, spark, data_dir):
    """Run the queries for a class's selected tests concurrently, since a single query leaves most cores idle."""

    def check_query(name):
        return assert_matches_sql(
            QUERIES[name](spark, data_dir), build_statement(name), data_dir
        )

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(check_query, name) for name in query_names}


@pytest.fixture(scope="class")
def on_tangled_rows(request, spark, tangle_folder):
    return run_selected(request, spark, tangle_folder)


@pytest.fixture(scope="class")
def on_samples_without_broadcasts(request, spark, samples):
    session = spark.newSession()
    for key, value in CLUSTER_LIKE_CONF.items():
        session.conf.set(key, value)
    return run_selected(request, session, str(samples / "sf0.001"))


@pytest.fixture(scope="class")
def on_empty_extracts(request, spark, tmp_path_factory):
    return run_selected(
        request, spark, Companies().write(tmp_path_factory.mktemp("empty"))
    )


class TestTangledRows:
    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_sql(self, on_tangled_rows, name):
        assert on_tangled_rows[name].result() > 0
