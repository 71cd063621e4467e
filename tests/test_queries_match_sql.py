"""Test every exact query against its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerline.queries.catalog import all_queries, plain_sql
from ledgerline.sources.tables import INPUT_TABLES
from tests.awkward_tables import write_edge_case_tables
from tests.support import assert_same_table, run_sql, write_table

QUERIES, SQL = all_queries(), plain_sql()
APPROXIMATE_QUERIES = [name for name in QUERIES if name not in SQL]
DISALLOWED_PLAN_OPERATORS = (
    "CartesianProduct",
    "NestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(edge_case_dir)
    for name, schema in INPUT_TABLES.items():
        write_table(empty_dir / f"{name}.parquet", [], schema)
    return {
        "sample": data_root / "sf0.01",
        "awkward": edge_case_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Yield a future per selected case. Cases run concurrently, as small queries leave most cores idle."""

    def run_query(name: str, dataset: str):
        result_df = QUERIES[name](spark, str(folders[dataset]))
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert not [
            operator for operator in DISALLOWED_PLAN_OPERATORS if operator in plan
        ]
        return result_df.toArrow()

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(results, folders, name, tables):
    assert_same_table(
        results[name, tables].result(), run_sql(folders[tables], SQL[name])
    )
