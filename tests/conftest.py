import glob
import os

import duckdb
import pytest

from barhouse.session import build_session, checkpoint_dir


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[4]", app="barhouse-tests", **{"spark.sql.shuffle.partitions": "8"})
    checkpoint_dir(s)
    yield s
    s.stop()


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for f in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(f)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


@pytest.fixture(scope="session")
def duck(sf001):
    return duck_for(sf001)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    return duck_for(odd_dir)


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def folder(request, data_root) -> str:
    """A table folder: the regular tables and the copy with nulls, repeated rows and repeated keys."""
    return os.path.join(data_root, request.param)


_DUCKS = {}


@pytest.fixture(scope="session")
def duck_any(folder):
    if folder not in _DUCKS:
        _DUCKS[folder] = duck_for(folder)
    return _DUCKS[folder]
