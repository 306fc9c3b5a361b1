"""Check that each query with a SQL definition matches it on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from orderloom.catalog import discover_queries
from orderloom.definitions import list_definition_names
from tests.support import DuckDBReference, assert_same_rows

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since a single query barely uses one core on data this small."""

    def run_query(name: str, data_dir: str, coalesce_partitions: bool):
        session = spark.newSession()
        session.conf.set(
            "spark.sql.adaptive.coalescePartitions.enabled", coalesce_partitions
        )
        return QUERIES[name](session, data_dir).toArrow()

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = [(params["name"], params["dataset"]) for params in selected_params]
    pool = ThreadPoolExecutor(5)
    yield {
        (name, dataset): pool.submit(
            run_query, name, request.getfixturevalue(dataset), dataset != "awkward_dir"
        )
        for name, dataset in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name in list_definition_names()]
)
@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir", "empty_dir"])
def test_query_matches_sql_definition(request, results, name, dataset):
    expected = DuckDBReference(request.getfixturevalue(dataset)).result(name)
    actual = results[name, dataset].result()
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
    assert actual.num_rows > 0 or dataset != "awkward_dir"
