import datetime
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from ordermill.session import local_session

TABLES = ("landed_orders", "order_feed_lines", "country_regions", "item_price_list")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.01") -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app_name="ordermill-tests",
                            checkpoint=tempfile.mkdtemp(prefix="ordermill-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def folder():
    return sf_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_folder():
    return os.path.join(data_root(), "odd")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        sample = df[c].dropna()
        if df[c].dtype == object and len(sample) and isinstance(sample.iloc[0], datetime.date):
            df[c] = pd.to_datetime(df[c])
        elif df[c].dtype.kind == "M":
            df[c] = df[c].astype("datetime64[us]")
    return df


def frames_equal(got: pd.DataFrame, expected: pd.DataFrame, rtol: float = 1e-9) -> None:
    """Compare two results as multisets of rows, floats within ``rtol``."""
    got, expected = _normalise(got), _normalise(expected)
    cols = list(got.columns)
    assert sorted(cols) == sorted(expected.columns), (cols, list(expected.columns))
    expected = expected[cols]
    assert len(got) == len(expected), (len(got), len(expected))
    g = got.sort_values(cols, na_position="first").reset_index(drop=True)
    e = expected.sort_values(cols, na_position="first").reset_index(drop=True)
    pd.testing.assert_frame_equal(g, e, check_dtype=False, rtol=rtol, atol=1e-9)
