import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from saldoflow.plans.catalog import PLANS
from saldoflow.scaling.scratch import materialize
from saldoflow.session import build_session
from saldoflow.sources.warehouse import Warehouse
from tests import awkward_tables
from tests.support import write_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Directory of sample tables with typical sizes and data quality issues."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01/"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Directory of small tables with ties, duplicates, orphans, boundary values and hot keys."""
    return write_dataset(
        tmp_path_factory.mktemp("awkward"), awkward_tables.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory in which every table exists but is empty."""
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def plan_runs(request, spark, data_dir):
    """Run the plans of all selected tests concurrently, since small jobs leave cores idle."""
    callspecs = [
        item.callspec for item in request.session.items if "result" in item.fixturenames
    ]
    plan_names = dict.fromkeys(callspec.params["result"] for callspec in callspecs)

    def run_plan(name):
        return materialize(PLANS[name](spark, data_dir), name)

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_plan, name) for name in plan_names}


@pytest.fixture
def result(request, plan_runs):
    """Return the output on `data_dir` of the plan that the test selects with `uses_plan`."""
    return plan_runs[request.param].result()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
