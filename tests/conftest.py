import os
import tempfile

import duckdb
import pytest

from claimsight.session import build_session

TABLES = ("claims_raw", "claim_vectors", "patients", "providers", "accounts", "login_attempts", "questions",
          "sql_log", "question_tokens")


@pytest.fixture(scope="session")
def spark():
    session = build_session("claimsight-tests", master="local[4]", shuffle_partitions=8,
                            extra={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="claimsight-tests-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def duck_small(small_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small_dir}/{t}.parquet')")
    return con
