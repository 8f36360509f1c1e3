"""Per-row array aggregations that avoid the shuffle of an explode and group-by."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    get,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from newsloom.functions.columns import let


def value_counts(values: Column) -> Column:
    """Return each distinct ``value`` of a null-free array and its ``count``, ascending by value."""
    return transform(
        _run_length_encode(sort_array(values)), lambda run: run.dropFields("start")
    )


def value_positions(values: Column) -> Column:
    """Return each distinct ``value`` of a null-free array and its zero-based ``positions``."""
    indexed_values = transform(
        values, lambda value, i: struct(value.alias("value"), i.alias("at"))
    )

    def slice_positions(runs: Column, positions: Column) -> Column:
        return transform(
            runs,
            lambda run: struct(
                run["value"].alias("value"),
                F.slice(positions, run["start"] + 1, run["count"]).alias("positions"),
            ),
        )

    return let(
        sort_array(indexed_values),
        lambda pairs: let(
            pairs["at"],
            lambda positions: slice_positions(
                _run_length_encode(pairs["value"]), positions
            ),
        ),
    )


def _run_length_encode(sorted_values: Column) -> Column:
    """Run-length encode a sorted array as ``value``, zero-based ``start`` and ``count`` structs."""

    def find_run_starts(values: Column) -> Column:
        return array_compact(
            transform(
                values, lambda value, i: when(~value.eqNullSafe(get(values, i - 1)), i)
            )
        )

    def build_runs(values: Column, starts: Column) -> Column:
        return transform(
            starts,
            lambda start, i: struct(
                values[start].alias("value"),
                start.alias("start"),
                (coalesce(get(starts, i + 1), size(values)) - start).alias("count"),
            ),
        )

    return let(
        sorted_values,
        lambda values: let(
            find_run_starts(values), lambda starts: build_runs(values, starts)
        ),
    )
