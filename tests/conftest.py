import os
import tempfile

import duckdb
import pytest

from driverlens.session import build_session

RAW = ["gas_lines", "grid_lines", "indicator_rows", "solar_monthly", "eruption_calendar"]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8, **{"spark.checkpoint.dir": tempfile.mkdtemp(prefix="run-")})
    yield session
    session.stop()


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con
