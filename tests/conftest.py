import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from helpers import root_of

TABLES = [
    "sync_log", "crosswalk_lines", "graph_deltas", "state_log", "binary_records", "graph_edges",
    "visit_facts", "id_spaces", "vendor_codes", "blocklist_entries",
]


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("idweave-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="idweave-test-"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def duck_for():
    cons = {}

    def get(name: str):
        if name not in cons:
            con = duckdb.connect()
            con.execute("SET TimeZone = 'UTC'")
            for t in TABLES:
                con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root_of(name)}/{t}.parquet')")
            cons[name] = con
        return cons[name]

    return get
