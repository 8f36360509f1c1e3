"""Query helpers for tests. Queries run concurrently because they mostly idle on small tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import contextmanager

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from newsloom.plans import catalog


class QueryRuns:
    """Run queries in a thread pool and cache the results by query name and data folder."""

    def __init__(self, spark: SparkSession, folders: dict[str, str]) -> None:
        self._spark, self._folders = spark, folders
        self._queries = catalog.queries()
        self._pool = ThreadPoolExecutor(max_workers=5)
        self._started: dict[tuple[str, str], Future] = {}

    def __enter__(self) -> "QueryRuns":
        return self

    def __exit__(self, *exc_info) -> None:
        self._pool.shutdown(cancel_futures=True)

    def start_for(self, request: pytest.FixtureRequest) -> None:
        """Submit each ``query`` and ``folder`` pair used by the module's selected tests."""
        for item in request.session.items:
            params = getattr(getattr(item, "callspec", None), "params", {})
            if item.module is request.module and {"query", "folder"} <= params.keys():
                self._start(params["query"], params["folder"])

    def wait(self) -> None:
        wait(self._started.values())

    def result(self, query: str, folder: str) -> pa.Table:
        return self._start(query, folder).result()

    def _start(self, query: str, folder: str) -> Future:
        if (query, folder) not in self._started:
            self._started[query, folder] = self._pool.submit(self._run, query, folder)
        return self._started[query, folder]

    def _run(self, query: str, folder: str) -> pa.Table:
        return self._queries[query](self._spark, self._folders[folder]).toArrow()


def parametrize_queries(*queries: str, on: tuple[str, ...] = ("odd", "medium")):
    """Parametrize a test over every combination of ``query`` and ``folder``."""
    return pytest.mark.parametrize(
        "query, folder", [(q, folder) for q in queries for folder in on]
    )


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
