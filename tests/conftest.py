import os

import pytest

from tests import hostile
from tests.support import Tables
from tieout import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "8",
        # A time zone with DST exposes naive timestamps that are interpreted in the session zone.
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.ui.retainedExecutions": "10",
    }
    session = start_session("tieout-tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium():
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large():
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def odd(small, tmp_path_factory):
    """Small edge-case tables with nulls, extreme values, ties, cycles and hot keys."""
    return Tables(
        hostile.write(
            tmp_path_factory.mktemp("odd"), small.folder, hostile.rows(seed=1)
        )
    )


@pytest.fixture(scope="session")
def empty(small, tmp_path_factory):
    """Empty tables, except for the registry and the key constraints it requires."""
    return Tables(
        hostile.write(
            tmp_path_factory.mktemp("empty"), small.folder, hostile.make_empty_tables()
        )
    )


@pytest.fixture
def tables(request):
    """The dataset fixture selected by indirect parametrization."""
    return request.getfixturevalue(request.param)
