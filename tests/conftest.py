import os
from pathlib import Path

import pytest

from assaylake.sources.lake import Lake
from tests.awkward import BASELINE, make_edge_case_tables, write_data_folder
from tests.support import LARGE_SCALE_SETTINGS, create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("warehouse"))


@pytest.fixture(scope="session")
def spark_as_if_huge(spark):
    """Return a session configured to exercise the large-scale code paths on small tables."""
    session = spark.newSession()
    for key, value in LARGE_SCALE_SETTINGS.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(params=["spark", "spark_as_if_huge"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_data_folder(
        spark, str(tmp_path_factory.mktemp("awkward")), make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_data_folder(spark, str(tmp_path_factory.mktemp("empty")), {})


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def lake(tmp_path) -> Lake:
    return Lake(str(tmp_path / "lake"))


@pytest.fixture
def suite_path(tmp_path) -> str:
    path = tmp_path / "suite.json"
    path.write_text(BASELINE)
    return str(path)
