import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from ridedesk import TableStore, build_session
from ridedesk.runtime.session import overridden
from tests.awkward_tables import generate_edge_case_tables
from tests.helpers import LARGE_DATA_SETTINGS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession in a daylight saving time zone, which must not affect any result.

    It starts in a temporary directory so that its workers can't import the package, as on a cluster.
    """
    work_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(work_dir / "shared"),
        "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(work_dir)
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with overridden(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def fail_once(monkeypatch):
    """Return a function that makes the named table's next write fail just before it commits."""
    tables_to_fail = set()
    original_commit = TableStore.commit

    def patched_commit(store, name, write):
        def write_then_fail(path):
            write(path)
            tables_to_fail.remove(name)
            raise OSError("storage is down")

        return original_commit(
            store, name, write_then_fail if name in tables_to_fail else write
        )

    monkeypatch.setattr(TableStore, "commit", patched_commit)
    return tables_to_fail.add


@pytest.fixture
def written(monkeypatch):
    """Record every DataFrame written as Parquet, including intermediate results."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return written_dfs


@pytest.fixture(scope="session")
def data_folder() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_folder) -> Path:
    return data_folder / "sf0.01"


@pytest.fixture(scope="session")
def large_sample(data_folder) -> Path:
    return data_folder / "sf0.1"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> Path:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), files=3, **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def awkward_reordered(tmp_path_factory) -> Path:
    reversed_tables = {
        table: rows[::-1] for table, rows in generate_edge_case_tables().items()
    }
    return write_tables(
        tmp_path_factory.mktemp("reordered"), files=2, **reversed_tables
    )


@pytest.fixture(scope="session")
def tiny(tmp_path_factory) -> Path:
    three_row_tables = {
        table: rows[:3] for table, rows in generate_edge_case_tables(seed=2).items()
    }
    return write_tables(tmp_path_factory.mktemp("tiny"), **three_row_tables)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("empty"))
