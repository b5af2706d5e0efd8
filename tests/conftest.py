import os
import re
import uuid
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from crosswave.session import build_session
from crosswave.sources.dataset import Dataset
from crosswave.storage import Store
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # Use a non-UTC time zone to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_test_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            returncode=2,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir():
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, sample_dir):
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(Path(sample_dir), output_dir)
    return str(output_dir)


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def rules(spark, sample_dir):
    return Dataset(spark, sample_dir).rules


@pytest.fixture(scope="session")
def lists(spark, sample_dir):
    return Dataset(spark, sample_dir).lists


@pytest.fixture
def store(tmp_path):
    return Store(str(tmp_path / "store"), f"db_{abs(hash(tmp_path))}")


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing and automatic broadcast joins to simulate execution on large data."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


@pytest.fixture
def write_sorts(spark, monkeypatch):
    """Record whether each partitioned Parquet write sorts by its partition column, given the config at write time."""
    sort_flags, partition_cols = [], {}
    partition_by = DataFrameWriter.partitionBy
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        if column := partition_cols.get(writer):
            table = f"like_{uuid.uuid4().hex}"
            schema = writer._df.schema.toNullable().toDDL()
            spark.sql(
                f"CREATE TABLE {table} ({schema}) USING parquet PARTITIONED BY ({column})"
            )
            [plan] = spark.sql(
                f"EXPLAIN INSERT INTO {table} BY NAME SELECT * FROM {{rows}}",
                rows=writer._df,
            ).first()
            assert "WriteFiles" in plan
            sort_flags.append(bool(re.search(rf"Sort \[{column}#", plan)))
        original_parquet(writer, path)

    monkeypatch.setattr(
        DataFrameWriter,
        "partitionBy",
        lambda *args: partition_cols.update([args]) or partition_by(*args),
    )
    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    return sort_flags
