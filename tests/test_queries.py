"""Compare queries with their SQL on sample, edge-case (with large-data config) and empty inputs."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.awkward import build_edge_case_tables, write_tables
from tests.builders import LARGE_DATA_CONF
from tests.compare import assert_matches_sql
from weightbook.queries.registry import QUERIES, has_equivalent_sql
from weightbook.session import preferring

QUERIES_WITH_SQL = [name for name in QUERIES if has_equivalent_sql(name)]


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, spark, sample_dir, tmp_path_factory) -> Iterator[str]:
    if request.param == "sample":
        yield sample_dir
    elif request.param == "empty":
        yield write_tables(tmp_path_factory.mktemp("empty"), {})
    else:
        with preferring(spark, LARGE_DATA_CONF):
            yield write_tables(
                tmp_path_factory.mktemp("awkward"), build_edge_case_tables()
            )


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir) -> Iterator[dict[str, Future]]:
    """Run the selected queries concurrently, since one small query leaves most cores idle."""

    def compare_with_sql(name: str) -> None:
        assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)

    tests = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    selected = {item.callspec.params["name"] for item in tests}
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(compare_with_sql, name)
        for name in QUERIES_WITH_SQL
        if name in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(comparisons, name):
    comparisons[name].result()
