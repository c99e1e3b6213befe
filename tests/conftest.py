import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from linkwake.operators.skew import HOT_KEY_SETTING
from linkwake.session import LOOP_ROWS_SETTING, build_session, overridden
from tests import made_up, stopping

# Force large-scale code paths on small inputs: no auto-broadcast joins, multiple chunks, and every hot key split.
LARGE_SCALE_SETTINGS = {
    HOT_KEY_SETTING: 6,
    LOOP_ROWS_SETTING: 1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
    "spark.sql.shuffle.partitions": 3,
    # Disable codegen: compiling these larger plans would take longer than running them.
    "spark.sql.codegen.wholeStage": False,
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
}


@pytest.fixture(scope="session", autouse=True)
def stoppable_writes():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("linkwake.sources.tables.publish", stopping.publish_or_stop)
        yield


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Deliberately not UTC: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        # Reduce per-job overhead, since the tests run many tiny jobs.
        "spark.buffer.pageSize": "1m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_if_large(spark):
    with overridden(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def started_cases():
    """Yield a shared thread pool and the futures of the submitted test cases, keyed by node ID."""
    pool = ThreadPoolExecutor(4)
    yield pool, {}
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def side_by_side(request, spark, started_cases):
    """Run `check(session, **params)` concurrently for the cases of a parametrized test.

    Tiny jobs leave most cores idle, so the first case submits all selected cases of the test, each in its own
    SparkSession. Each case then waits for its own result.
    """
    pool, futures = started_cases

    def run(check, as_if_large=False):
        def run_case(params):
            session = spark.newSession()
            with overridden(session, LARGE_SCALE_SETTINGS if as_if_large else {}):
                check(session, **params)

        for case in request.session.items:
            if case.function is request.function and case.nodeid not in futures:
                futures[case.nodeid] = pool.submit(run_case, case.callspec.params)
        futures[request.node.nodeid].result()

    return run


@pytest.fixture(params=["small", "as_if_large"])
def either_size(request):
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")


def sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("odd"), made_up.make_skewed_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})
