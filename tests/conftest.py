import datetime
import os
import tempfile

import duckdb
import pytest

from marketdeck.session import local_session

TABLES = ("sellers", "product_listings", "app_sessions", "purchases", "listing_updates", "saved_listings")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    s = local_session("marketdeck-tests")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def canon(rows):
    """Order-insensitive multiset of rows with values in a stable text form."""
    def v(x):
        if isinstance(x, datetime.datetime) and x.tzinfo is not None:
            x = x.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        if isinstance(x, float):
            return repr(round(x, 9))
        return repr(x)
    return sorted(tuple(v(x) for x in r) for r in rows)
