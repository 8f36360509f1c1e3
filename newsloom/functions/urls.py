"""URL parsing. Saved requests contain unescaped quotes and spaces, which ``parse_url`` rejects."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    try_element_at,
)


def host(url: Column | str) -> Column:
    """Extract the lower-cased text between '://' and the path, query or fragment.

    Returns an empty string if the URL has no '://'.
    """
    return lower(regexp_extract(url, "://([^/?#]*)", 1))


def get_query_parameter(url: Column | str, name: str) -> Column:
    """Return a query parameter's undecoded value (the last, if repeated), or null if absent."""
    query = regexp_extract(url, r"(?s)\?(.*)", 1)
    values = regexp_extract_all(query, lit(rf"(?:^|&)\Q{name}\E=([^&]*)"), 1)
    return try_element_at(values, lit(-1))
