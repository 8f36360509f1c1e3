"""Tests that keyword ranking bounds partition size regardless of the total term count."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from newsloom.operators.keywords import top_terms
from tests.comparing import assert_same_rows, to_tuples
from tests.running import setting


@pytest.mark.parametrize("broadcast_limit", ["10mb", "-1"])
def test_top_terms_bounds_terms_per_partition(spark, broadcast_limit):
    rng = random.Random(1)
    documents = [
        ["the", *(f"w{rng.randrange(900)}" for _ in range(19))] for _ in range(1_000)
    ]
    doc_freqs = Counter(term for tokens in documents for term in set(tokens))
    expected = []
    for row_id, tokens in enumerate(documents):
        term_freqs = Counter(tokens)
        tfidf = {
            term: n * math.log(1_001 / (doc_freqs[term] + 1))
            for term, n in term_freqs.items()
        }
        keywords = sorted(tfidf, key=lambda term: (-round(tfidf[term], 9), term))[:5]
        expected += [
            (row_id, i, t, term_freqs[t], tfidf[t]) for i, t in enumerate(keywords, 1)
        ]

    df = spark.createDataFrame(
        list(enumerate(map(" ".join, documents))), "id long, text string"
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", broadcast_limit):
        ranked_df = top_terms(df, "id", "text", 5, terms_per_task=600)
        actual = to_tuples(ranked_df.withColumn("task", spark_partition_id()))
    assert_same_rows([row[:-1] for row in actual], expected)
    terms_per_partition = Counter()
    for row_id, partition_id in {(row[0], row[-1]) for row in actual}:
        terms_per_partition[partition_id] += len(set(documents[row_id]))
    assert max(terms_per_partition.values()) < 2 * 600
