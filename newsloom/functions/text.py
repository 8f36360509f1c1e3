"""Text tokenization and normalization helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    transform,
    trim,
)

# Placeholders for missing values.
NO_CONTENT = "No Content"
NOT_AVAILABLE = "N/A"
NO_OUTLET = "None"
UNSCORED = "Unscored"


def terms(text: Column | str) -> Column:
    """Tokenize text into search terms: lower-cased runs of Unicode letters or digits, in order.

    Tokens are extracted first because lower-casing can turn one letter into a letter and a
    combining mark. Null input yields an empty array.
    """
    tokens = regexp_extract_all(
        coalesce(text, lit("")), lit(r"\p{javaLetterOrDigit}+"), 0
    )
    return transform(tokens, lambda token: lower(token))


def tokenize_letters(text: Column | str) -> Column:
    """Extract a-z tokens from lower-cased text for sentiment scoring; empty for null input."""
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit("[a-z]+"), 0)


def extract_quoted_phrases(text: Column | str) -> Column:
    """Extract double-quoted phrases in order. Null input yields an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit('"([^"]*)"'), 1)


def reduce_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, r"\s+", " "))
