import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark import cloudpickle

import tests
from shelfwork.queries import all_queries
from shelfwork.session import build_session
from tests.odd_tables import ROW_BUILDERS
from tests.support import Tables, write_table

# Exercise large-input code paths on small tables: no broadcast joins, and many tasks and batches.
LARGE_INPUT_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}

# Pickle by value so that transports defined in tests can be shipped to executors.
cloudpickle.register_pickle_by_value(tests)


def pytest_addoption(parser):
    parser.addoption(
        "--sample", default="sf0.01", help="folder of sample tables in TEST_DATA_DIR"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.default.parallelism": "2",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        # Use a non-UTC zone to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("shelfwork-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override session settings for one test."""
    original_conf = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    configure(LARGE_INPUT_SETTINGS)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plans_so_far(spark, plan_of, monkeypatch):
    """Capture the query plans of a result and of every DataFrame written or checkpointed so far."""
    plans, df_class = [], type(spark.range(0))

    def capture_plan(action):
        def wrapper(df):
            if df.sparkSession is spark:
                plans.append(plan_of(df))
            return action(df)

        return wrapper

    monkeypatch.setattr(df_class, "write", property(capture_plan(df_class.write.fget)))
    monkeypatch.setattr(df_class, "checkpoint", capture_plan(df_class.checkpoint))
    return lambda result: "".join([plan_of(result), *plans])


@pytest.fixture(scope="session")
def sample(pytestconfig):
    name = pytestconfig.getoption("--sample", "sf0.01")
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    for name, build_rows in ROW_BUILDERS.items():
        write_table(data_dir / f"{name}.parquet", name, build_rows())
    return Tables(data_dir)


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in ROW_BUILDERS:
        write_table(data_dir / f"{name}.parquet", name, [])
    return Tables(data_dir)


@pytest.fixture(params=["sample", "odd", "empty"])
def tables(request):
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(request.param)


def get_requested_queries(item):
    """Return the (query, dataset) pairs requested by a test's `queries` marker."""
    markers = item.iter_markers("queries")
    return [
        (name, item.callspec.params["tables"])
        for marker in markers
        for name in marker.args
    ]


@pytest.fixture(scope="session")
def running_queries(request, spark):
    """Submit all queries requested by the selected tests to a thread pool and yield the futures.

    Job scheduling dominates runtime on small tables, so concurrency speeds up the suite a lot.
    """

    def run_query(name, data_dir, settings):
        session = spark.newSession()
        for setting, value in settings.items():
            session.conf.set(setting, value)
        return all_queries()[name](session, data_dir).toArrow()

    requested = dict.fromkeys(
        key for item in request.session.items for key in get_requested_queries(item)
    )
    with ThreadPoolExecutor(4) as pool:
        yield {
            (name, dataset): pool.submit(
                run_query,
                name,
                request.getfixturevalue(dataset).path,
                LARGE_INPUT_SETTINGS if dataset == "odd" else {},
            )
            for name, dataset in requested
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def results(request, tables, running_queries):
    """Map each query name in the test's `queries` marker to its result rows for `tables`."""
    requested = get_requested_queries(request.node)
    return {
        name: running_queries[name, dataset].result().to_pylist()
        for name, dataset in requested
    }
