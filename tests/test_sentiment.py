"""Tests for sentiment scoring, classification and the sinks for scored headlines."""

import json
import math
import re
from bisect import bisect_left, bisect_right

import numpy as np
import pytest
import regex
from pyspark.errors import PythonException

from newsloom.operators.scorers import rule_based_scores
from newsloom.operators.sentiment import (
    SIGN_MARGIN,
    STRICT_MARGIN,
    Lexicon,
    score_with_model,
    sentiment_class,
)
from tests import brute_force, odd_rows
from tests.comparing import assert_same_rows, evaluate_column, records, to_tuples
from tests.running import parametrize_queries, get_physical_plan

HEADLINE_KEYS = ("id", "headline", "url", "content")
SENTIMENT_KEYS = ("sentiment", "sentiment_score", "sentiment_category")


def test_scores_at_thresholds_are_neutral(spark):
    scores = [-1.0, -0.5, -0.1, 0.0, 0.1, 0.5, 1.0]
    strict_labels = evaluate_column(
        spark, scores, lambda score: sentiment_class(score, STRICT_MARGIN), "double"
    )
    sign_labels = evaluate_column(
        spark, scores, lambda score: sentiment_class(score, SIGN_MARGIN), "double"
    )
    assert strict_labels == ["Negative", *["Neutral"] * 5, "Positive"]
    assert sign_labels == [*["Negative"] * 3, "Neutral", *["Positive"] * 3]


@pytest.mark.parametrize("inline_limit", [100, 0], ids=["inlined", "joined"])
def test_scores_are_exact_means(spark, folders, no_broadcasts, inline_limit):
    texts = [
        *odd_rows.TEXTS,
        "fine " * 5 + "bad",
        "x " * 15_000 + "great",
        *["good bad"] * 20,
    ]
    lexicon = Lexicon(odd_rows.make_df(spark, "polarity_words"), inline_limit)
    scored_df = lexicon.score(
        spark.createDataFrame([(t,) for t in texts], "text string"), "text"
    )
    scorer = brute_force.make_sentiment_scorer(folders["odd"])
    assert sorted(to_tuples(scored_df), key=repr) == sorted(
        [(t, scorer(t)) for t in texts], key=repr
    )


def test_rule_based_model_handles_negations_and_intensifiers(spark, no_broadcasts):
    expected = {
        "good": 0.5,
        "not good": -0.25,
        "Isn’t very good": -0.325,
        "not. good": 0.5,
    }
    expected |= {
        "TRÈS great": 1.0,
        "not so good, very bad": -0.075,
        "not": 0.0,
        None: 0.0,
    }
    texts_df = spark.createDataFrame(list(enumerate(expected)), "id long, text string")
    scores_df = rule_based_scores(
        texts_df, "id", "text", odd_rows.make_df(spark, "sentiment_model")
    )
    assert_same_rows(scores_df, list(enumerate(expected.values())))
    assert "Python" not in get_physical_plan(scores_df)


def test_custom_model_receives_full_text_and_score_range_is_enforced(spark):
    df = spark.createDataFrame([("x" * 50_000,), (None,), (" ",)], "text string")
    scored_df = score_with_model(
        df, "text", lambda: lambda texts: [len(t) / 1e5 for t in texts]
    )
    assert [row["sentiment"] for row in records(scored_df)] == [0.5, 0.0, 0.0]
    with pytest.raises(PythonException, match="outside -1 to 1"):
        score_with_model(df, "text", lambda: lambda texts: [2.0] * len(texts)).collect()


@parametrize_queries("external_model_polarity")
def test_default_model_scores_every_record(answer, folders, query, folder):
    model = {
        row["term"]: row
        for row in brute_force.table(folders[folder], "sentiment_model")
    }
    expected = []
    for row in brute_force.table(folders[folder], "articles"):
        text = (row["content"] or "").lower().replace("’", "'")
        term_scores = []
        factors = []
        for term in regex.findall(r"[\p{L}\p{M}]+(?:'[\p{L}\p{M}]+)*|[.,;:!?]", text):
            rule = model.get(term, {})
            if rule.get("polarity") is not None:
                term_scores.append(
                    max(-1, min(1, rule["polarity"] * math.prod(factors[-2:])))
                )
            factors = [] if rule.get("factor") is None else [*factors, rule["factor"]]
        score = float(sum(term_scores) / len(term_scores)) if term_scores else 0.0
        labels = [brute_force.classify_sentiment(score, margin) for margin in (0, 0.5)]
        expected.append((row["record_id"], score, *labels))
    assert_same_rows(to_tuples(answer(query, folder)), expected)


@parametrize_queries("approx_sentiment_quantiles")
def test_approx_quantiles_are_within_rank_tolerance(answer, folders, query, folder):
    scorer = brute_force.make_sentiment_scorer(folders[folder])
    groups = brute_force.group_articles_by(folders[folder], "category")
    scores = {
        name: sorted(scorer(row["content"]) for row in rows)
        for name, rows in groups.items()
    }
    actual = to_tuples(answer(query, folder))
    assert {row[:2] for row in actual} == {
        (g, p) for g in groups for p in (5, 25, 50, 75, 95)
    }
    for category, percentile, count, value in actual:
        sorted_scores = scores[category]
        min_rank = bisect_left(sorted_scores, value) + 1
        max_rank = bisect_right(sorted_scores, value)
        assert count == len(sorted_scores) and min_rank <= max_rank
        assert min_rank - 1 <= count * percentile / 100 <= max_rank + 1


@parametrize_queries("headline_sentiment_keyed_topic")
def test_published_payload_contains_full_scored_row(answer, folders, query, folder):
    expected = _expected_scored_headlines(folders[folder])
    published = to_tuples(answer(query, folder))
    assert sorted(row[0] for row in published) == sorted(expected)
    for message_id, key, value, payload_keys, score, category in published:
        fields, expected_score, expected_category = expected[message_id]
        non_null_fields = {
            name: text for name, text in zip(HEADLINE_KEYS, fields) if text is not None
        }
        payload = json.loads(value)
        assert payload_keys == list(payload) == [*non_null_fields, *SENTIMENT_KEYS]
        assert {name: payload[name] for name in non_null_fields} == non_null_fields
        assert payload["sentiment"] == {
            "score": pytest.approx(expected_score),
            "category": expected_category,
        }
        assert (key, score, category) == (
            fields[0],
            np.float32(expected_score),
            expected_category,
        )


@parametrize_queries("headline_sentiment_doc_store")
def test_doc_store_writes_one_document_per_message(answer, folders, query, folder):
    documents = answer(query, folder)
    ids = documents["doc_id"].to_pylist()
    assert len(set(ids)) == len(ids) and all(
        re.fullmatch("[0-9a-f]{24}", i) for i in ids
    )
    expected = [
        (message_id, *fields, float(np.float32(score)), category)
        for message_id, (fields, score, category) in _expected_scored_headlines(
            folders[folder]
        ).items()
    ]
    assert_same_rows(to_tuples(documents.drop_columns("doc_id")), expected)


@parametrize_queries("headline_sentiment_console", on=("odd", "medium", "empty"))
def test_both_console_views_show_every_message_once(answer, folders, query, folder):
    scored_headlines = _expected_scored_headlines(folders[folder])
    expected = []
    for message in brute_force.table(folders[folder], "headline_messages"):
        key = message["msg_key"]
        key_text = None if key in (None, b"\xff") else key.decode()
        fields, score, category = scored_headlines[message["message_id"]]
        expected.append((message["message_id"], key_text, fields[1], score, category))
    actual = answer(query, folder)
    assert_same_rows(to_tuples(actual.drop_columns("sentiment")), expected)
    assert all(
        float(row["sentiment"]) == row["sentiment_value"] for row in actual.to_pylist()
    )


def _expected_scored_headlines(folder: str) -> dict[int, tuple]:
    scorer = brute_force.make_sentiment_scorer(folder)
    scored_headlines = {}
    for message in brute_force.table(folder, "headline_messages"):
        fields = brute_force.extract_message_fields(message, *HEADLINE_KEYS)
        score = scorer(fields[-1])
        scored_headlines[message["message_id"]] = (
            fields,
            score,
            brute_force.classify_sentiment(score, 0),
        )
    return scored_headlines
