"""Fixtures shared by all tests."""

import os

import pytest

from termselect.operators import counting, shuffles, tokens
from termselect.session import create_local_session
from tests import odd_rows
from tests.comparing import settings


@pytest.fixture(scope="session")
def spark():
    return create_local_session(cores=4)


@pytest.fixture(scope="session")
def data_dir():
    """Path to the medium-sized sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Path to the largest sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Path to a small edge-case dataset with nulls, duplicates, ties and malformed lines."""
    return odd_rows.write_data_set(
        tmp_path_factory.mktemp("odd"), **odd_rows.generate_tables()
    )


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Lower the broadcast and inlining thresholds to force the large-table code paths."""
    monkeypatch.setattr(shuffles, "MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr(counting, "MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr(tokens, "MAX_INLINE_WORDS", 1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.fixture(params=["data_dir", "odd_dir"])
def any_dir(request):
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def plan_of(capsys):
    """A function that returns a DataFrame's formatted physical plan."""

    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain
