"""Check each query that has reference SQL against it on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import sensorlake
from sensorlake.catalog import all_queries
from sensorlake.operators.joins import BROADCAST_LIMIT_SETTING
from sensorlake.plain_sql import load_statement
from tests.awkward_data import generate_edge_case_tables
from tests.builders import settings, write_data_folder
from tests.compare import assert_same_rows, run_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = sorted(
    QUERIES.keys()
    & {path.stem for path in Path(sensorlake.__file__).parent.glob("*/sql/*.sql")}
)
QUERIES_WITH_RUN_TIMESTAMP = {"stream_bronze_to_silver"}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty", "unbroadcast"])
def scenario(request, spark):
    """Yield the scenario name with its Spark config applied.

    "unbroadcast" reuses the edge-case tables with broadcast joins disabled to exercise the
    large-table code paths. It also disables ANSI mode.
    """
    overrides = {
        BROADCAST_LIMIT_SETTING: -1,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.ansi.enabled": False,
    }
    with settings(spark, overrides if request.param == "unbroadcast" else {}):
        yield request.param


@pytest.fixture(scope="module")
def data_dir(scenario, sample_data, tmp_path_factory) -> Path:
    if scenario == "sample":
        return sample_data / "sf0.01"
    return write_data_folder(
        tmp_path_factory.mktemp(scenario),
        {} if scenario == "empty" else generate_edge_case_tables(),
    )


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future for each selected query, keyed by query name.

    Queries run concurrently because a single query leaves most cores idle.
    """

    def run_query(name: str):
        return QUERIES[name](spark, str(data_dir)).toArrow()

    selected_tests = [
        item
        for item in request.session.items
        if item.function is test_query_equals_its_sql
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run_query, name)
        for name in sorted({item.callspec.params["name"] for item in selected_tests})
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_equals_its_sql(results, data_dir, name):
    result = results[name].result()
    if name in QUERIES_WITH_RUN_TIMESTAMP:
        assert result["ingested_at"].null_count == 0
        result = result.drop_columns("ingested_at")
    assert_same_rows(result, run_sql(load_statement(name), data_dir))
