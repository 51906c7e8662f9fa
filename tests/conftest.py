import os
from pathlib import Path

import pytest

from driftdock import Folder, build_session
from tests.model.world import ReferenceModel
from tests.odd_inputs import write_edge_case_inputs

# Code generated by thousands of short jobs would overflow the JVM's default code cache.
JVM_OPTIONS = "-XX:ReservedCodeCacheSize=1g -XX:+UseParallelGC"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            # An offset of 12:45 or 13:45 exposes any logic that does not use UTC.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root):
    """A sample of 10,000 typical messages."""
    return ReferenceModel(data_root / "sf0.01")


@pytest.fixture(scope="session")
def untidy(data_root):
    """A copy of the sample tables with nulls, duplicate rows and duplicate keys."""
    if not (data_root / "odd").is_dir():
        pytest.skip("TEST_DATA_DIR has no folder named odd")
    return ReferenceModel(data_root / "odd")


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """A few hundred handwritten edge cases."""
    return ReferenceModel(write_edge_case_inputs(tmp_path_factory.mktemp("odd")))


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Empty tables, with only the catalog populated."""
    return ReferenceModel(
        write_edge_case_inputs(tmp_path_factory.mktemp("empty"), with_rows=False)
    )


@pytest.fixture(params=["odd", "empty", "sample"])
def world(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def work(spark, tmp_path):
    return Folder(spark, tmp_path)
