from collections.abc import Callable

import pyarrow as pa
import pytest

from ordermill.session import build_session
from ordermill.sources.tables import SCHEMAS, TableCatalog, create_local_df
from tests.support.awkward import write_edge_case_tables
from tests.support.running import QueryRunner
from tests.support.tables import connect_duckdb, get_sample_folder


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="check the queries on this folder under TEST_DATA_DIR, such as sf0.01",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        # On small tables the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def rules(spark):
    return TableCatalog(spark, get_sample_folder()).rules(
        "carriers", "codes", "addresses"
    )


@pytest.fixture(scope="session")
def layout(rules):
    return rules.layout


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that creates a DataFrame with the schema of the named input table."""
    return lambda name, rows: create_local_df(spark, rows, SCHEMAS[name])


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory) -> str:
    dataset = request.config.getoption("--tables", None)
    return (
        str(get_sample_folder(dataset))
        if dataset
        else write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
    )


@pytest.fixture(scope="session")
def run_query(request, spark, data_dir) -> QueryRunner:
    """Return a runner that caches query results on `data_dir`. The selected tests' `query` parameters run up front."""
    runner = QueryRunner(spark, data_dir)
    test_params = (
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    )
    runner.prepare(params["query"] for params in test_params if "query" in params)
    return runner


@pytest.fixture(scope="session")
def result_of(run_query) -> Callable[[str], pa.Table]:
    return lambda name: run_query(name).result


@pytest.fixture(scope="session")
def duck(data_dir):
    return connect_duckdb(data_dir)
