import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

LANDED_TABLES = ["stats_docs", "metadata_docs", "curve_docs", "daily_docs", "aggregate_docs",
                 "listing_pages", "probe_pages", "run_checkpoints",
                 "media_responses", "growing_docs"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[*]")
               .appName("reelstats-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reelstats-tests-"))
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="reelstats-test-")


def duck_over(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
