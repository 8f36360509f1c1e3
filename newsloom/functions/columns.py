"""General helpers for building column expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, from_json, lit, rint, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def large_literal(value: list | dict, data_type: str) -> Column:
    """Build a large array or map literal from one JSON string, constant-folded during planning."""
    return from_json(lit(json.dumps(value)), data_type)


def is_finite(number: Column) -> Column:
    """Return false for NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < float("inf")


def rounded_sort_key(number: Column | str) -> Column:
    """Return a sort key that compares numbers to nine decimal places. Cheaper than ``round``."""
    number = col(number) if isinstance(number, str) else number
    return rint(number * 1e9)


def or_default(value: Column | str, default: str) -> Column:
    """Replace null with a default string."""
    return coalesce(value, lit(default))
