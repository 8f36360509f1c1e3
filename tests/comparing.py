"""Test helpers for comparing results row by row, ignoring row order."""

import math
from collections.abc import Callable, Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from newsloom.sources.tables import SCHEMAS


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return pa.table(connection.sql(statement))


def evaluate_column(
    spark: SparkSession,
    values: list,
    column_fn: Callable[[Column], Column],
    data_type="string",
) -> list:
    """Evaluate a column expression on each value and return the results."""
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return df.select(column_fn(df["value"])).toArrow().column(0).to_pylist()


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return list(zip(*[column.to_pylist() for column in table.columns]))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert rows are equal as multisets, tolerating floating-point error from summation order."""
    actual = to_tuples(actual) if isinstance(actual, DataFrame) else actual
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert _values_match(got, wanted), f"\n     got {got!r}\nexpected {wanted!r}"
    assert len(actual) == len(expected)


def _sort_key(row: tuple) -> tuple:
    non_floats = [value for value in row if not isinstance(value, float)]
    return repr(non_floats), [value for value in row if isinstance(value, float)]


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, (int, float)):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-12)
    if isinstance(got, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    return got == wanted
