import os
from collections.abc import Callable, Iterator

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from newsloom.operators.sentiment import Lexicon
from newsloom.session import get_session
from tests import odd_rows
from tests.running import QueryRuns, setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Yield a session with two attempts per task and an unusual time zone to expose time zone bugs."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("tests", "local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


class LazyDataFolders(dict):
    """Resolves dataset paths under ``TEST_DATA_DIR`` only when a test requests them."""

    def __missing__(self, size: str) -> str:
        scale_factor = {"small": "sf0.001", "medium": "sf0.01", "large": "sf0.1"}[size]
        return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


@pytest.fixture(scope="session")
def folders(spark, tmp_path_factory) -> dict[str, str]:
    """Return raw table directories: sample datasets by size, edge-case rows, and empty tables."""
    edge_case_tables = odd_rows.tables()
    return LazyDataFolders(
        odd=odd_rows.write(edge_case_tables, tmp_path_factory.mktemp("odd")),
        empty=odd_rows.write(
            dict.fromkeys(edge_case_tables, []), tmp_path_factory.mktemp("empty")
        ),
    )


@pytest.fixture(scope="session")
def runs(spark, folders) -> Iterator[QueryRuns]:
    with QueryRuns(spark, folders) as query_runs:
        yield query_runs


@pytest.fixture(scope="module")
def answer(runs, request) -> Callable[[str, str], pa.Table]:
    """Return a result lookup by query and dataset. The module's queries run concurrently, once each."""
    runs.start_for(request)
    return runs.result


@pytest.fixture
def lexicon(spark) -> Lexicon:
    return Lexicon(odd_rows.make_df(spark, "polarity_words"))


@pytest.fixture
def no_broadcasts(spark) -> Iterator[None]:
    """Disable auto broadcast joins and partition coalescing so small inputs run like large ones."""
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        yield
