import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crystal_screen.plans.inputs import Inputs
from crystal_screen.schemas import TABLE_SCHEMAS
from crystal_screen.session import build_session
from tests.brute_force.tables import ReferenceTables
from tests.odd_rows import EDGE_CASE_ROWS

DEFAULT_SAMPLE = "sf0.01"


def pytest_addoption(parser):
    parser.addoption(
        "--sample", default=DEFAULT_SAMPLE, help="folder of tables below TEST_DATA_DIR"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.default.parallelism": "8",
        "spark.sql.shuffle.partitions": "8",
        # Keep even tiny inputs in multiple partitions to exercise the cross-partition merge logic.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k",
        # Results must not depend on the session time zone, so test with a half-hour UTC offset.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample(request):
    """Return the path to the sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {DEFAULT_SAMPLE}.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption(
        "--sample", DEFAULT_SAMPLE
    )


@pytest.fixture(scope="session")
def data(sample, tmp_path_factory):
    """Write the sample tables plus edge-case rows to a temporary folder and return its ReferenceTables."""
    folder = tmp_path_factory.mktemp("tables")
    for name in TABLE_SCHEMAS:
        table = pq.read_table(sample / f"{name}.parquet")
        if name in EDGE_CASE_ROWS:
            table = pa.concat_tables(
                [table, pa.Table.from_pylist(EDGE_CASE_ROWS[name](), table.schema)]
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return ReferenceTables(folder)


@pytest.fixture(scope="session")
def database(data):
    """Yield a DuckDB connection with the test tables registered as views."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data.folder}/{name}.parquet'"
            )
        yield connection


@pytest.fixture(scope="session")
def run(spark, data):
    """Return a function that runs a predefined query against the test tables."""
    return lambda query: query(spark, data.folder)


@pytest.fixture(scope="session")
def inputs(spark, data):
    return Inputs(spark, data.folder)
