"""Fixtures for the shared SparkSession and for building small test tables."""

import itertools
import os
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shardwright import Repository
from shardwright.operators.lookup import BROADCAST_BYTES_SETTING
from shardwright.runtime import session_builder
from shardwright.sources.literals import create_local_df

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession with a time zone far from UTC to expose any dependence on the session time zone."""
    session = (
        session_builder("tests")
        .master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    """Return the path to the sample tables at the smallest scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a multi-partition DataFrame from tuples and a DDL schema."""
    return lambda rows, schema: create_local_df(spark, rows, schema).repartition(3)


@pytest.fixture(scope="session")
def parquet_file(spark, tmp_path_factory):
    """Return a function that writes tuples to a Parquet file in order and returns its path."""
    input_dir = tmp_path_factory.mktemp("inputs")
    file_counter = itertools.count()

    def write_parquet(rows, schema, path=None):
        spark_schema = StructType.fromDDL(schema)
        path = path or input_dir / f"{next(file_counter)}.parquet"
        records = [dict(zip(spark_schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), path
        )
        return str(path)

    return write_parquet


@pytest.fixture
def repository(spark, tmp_path):
    return Repository(spark, str(tmp_path / "repository"))


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def executed(spark, configure, monkeypatch):
    """Capture physical plans of subsequent collects, checkpoints and Parquet writes, keyed by action or output name."""
    configure("spark.sql.maxMetadataStringLength", "1000")
    plans = defaultdict(list)
    df_class = type(spark.range(0))

    def capture_plans(cls, action, get_key_and_df):
        original_method = getattr(cls, action)

        def wrapper(self, *args, **kwargs):
            key, df = get_key_and_df(self, *args)
            plans[key].append(df._jdf.queryExecution().executedPlan().toString())
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, action, wrapper)

    capture_plans(df_class, "collect", lambda df: ("collect", df))
    capture_plans(df_class, "checkpoint", lambda df: ("checkpoint", df))
    capture_plans(
        DataFrameWriter, "parquet", lambda writer, path: (Path(path).name, writer._df)
    )
    return plans


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, configure):
    """Run a test twice: with broadcast joins enabled and with them disabled."""
    if request.param == "shuffled":
        configure(BROADCAST_BYTES_SETTING, "-1")
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    return request.param
