import glob
import os
import tempfile

import duckdb
import pytest

from termweave.session import local_session


@pytest.fixture(scope="session")
def spark():
    s = local_session(cores=4, shuffle_partitions=8, app="termweave-tests")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="termweave-tests-"))
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf_medium(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def lines_df(spark, lines, file_name="feed/f.tsv", arrived_at=None):
    """Feed lines in the post_lines shape from a list of strings."""
    import datetime as dt

    ts = dt.datetime.fromisoformat(arrived_at) if arrived_at else None
    rows = [(file_name, i * 1000, ts, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, byte_offset bigint, arrived_at timestamp, line string")
