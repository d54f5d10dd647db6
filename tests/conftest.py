from contextlib import contextmanager

import pytest

from tests import odd_tables
from tests.support import get_sample_data_dir, write_tables
from txrisk.operators.ordered import CHUNK_ROWS_SETTING
from txrisk.session import BROADCAST_BYTES_SETTING, build_session
from txrisk.sources.model_store import ModelStore


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.showConsoleProgress": "false",
            # Use a fractional-hour UTC offset to expose any dependence on local time.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session config."""

    @contextmanager
    def override_conf(overrides: dict):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, str(value))
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def small_pieces(settings):
    """Lower the chunk size so groups of a few dozen rows are split across tasks."""
    with settings({CHUNK_ROWS_SETTING: 24}):
        yield


@pytest.fixture
def as_if_huge(settings, small_pieces):
    """Force the large-data code paths: chunked groups and shuffle joins instead of broadcasts."""
    with settings({BROADCAST_BYTES_SETTING: 0}):
        yield


@pytest.fixture(scope="session")
def sample():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.generate_tables())


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    """Return a data directory where every table except the model tables is empty."""
    tables = {
        name: rows if name.startswith("model_") else []
        for name, rows in odd_tables.generate_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **tables)


@pytest.fixture(scope="session")
def model(spark, sample):
    return ModelStore(spark, sample).load("0.1.0")


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
