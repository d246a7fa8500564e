import os

import pytest

from lanewise.session import build_session
from lanewise.sources.lake import Lake
from tests import awkward, building

pytest.register_assert_rewrite("tests.comparing")

# Tests run many short queries, for which the optimising JIT compiler and concurrent GC only add overhead.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.driver.extraJavaOptions": f"{JAVA_OPTIONS} -Dderby.system.home={base_dir}",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.sql.codegen.cache.maxEntries": "3000",
        "spark.sql.ui.explainMode": "simple",
        "spark.default.parallelism": "3",
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow two attempts per task so that tests can inject task failures.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_data_dir(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def cameras(spark):
    return building.table(spark, "cameras", building.cameras("camera1", "camera2"))


@pytest.fixture(scope="session")
def classes(spark):
    return building.table(spark, "object_classes", building.classes("car", "bus"))
