"""Tests for approximate distinct-count and frequent-term sketches."""

from collections import Counter

import pytest
from pyspark.sql.functions import concat, expr, lit

from newsloom.operators import summaries
from tests import brute_force
from tests.comparing import to_tuples
from tests.running import parametrize_queries


@parametrize_queries("approx_distinct_articles", on=("odd", "large", "empty"))
def test_merged_sketches_estimate_distinct_counts(answer, folders, query, folder):
    sources = brute_force.group_articles_by(folders[folder], "source_domain")
    actual = to_tuples(answer(query, folder))
    assert sorted(row[:2] for row in actual) == sorted(
        (s, len(rows)) for s, rows in sources.items()
    )
    for source, _, *estimates in actual:
        exact_counts = [
            len({row[key] for row in sources[source]} - {None})
            for key in ("article_id", "url")
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.03)


@parametrize_queries("approx_frequent_terms", on=("odd", "large", "empty"))
def test_frequent_headline_terms_are_reported(answer, folders, query, folder):
    messages = brute_force.table(folders[folder], "headline_messages")
    headlines = [
        brute_force.extract_message_fields(message, "headline")[0]
        for message in messages
    ]
    exact_counts = Counter(
        term for headline in headlines for term in brute_force.terms(headline)
    )
    _assert_within_bounds(to_tuples(answer(query, folder)), exact_counts)


def test_frequent_terms_are_reported_when_vocabulary_exceeds_sketch_capacity(spark):
    term_id = expr("IF(id % 3 = 0, floor(sqrt(id % 9973)), id)")
    df = spark.range(200_000).select(concat(lit("t"), term_id).alias("text"))
    exact_counts = Counter(row[0] for row in to_tuples(df))
    _assert_within_bounds(to_tuples(summaries.frequent_terms(df, "text")), exact_counts)


def _assert_within_bounds(estimates: list[tuple], exact_counts: Counter) -> None:
    total = exact_counts.total()
    assert {term for term, n in exact_counts.items() if n >= 0.002 * total} <= {
        r[0] for r in estimates
    }
    for term, estimated_count, total_terms in estimates:
        assert total_terms == total and exact_counts[term] >= 0.001 * total
        assert abs(estimated_count - exact_counts[term]) <= 0.001 * total
