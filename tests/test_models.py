"""Tests for trained models, evaluated on held-out data."""

import base64
import hashlib
import json
from collections import Counter

import numpy as np

from newsloom.jobs import training
from newsloom.operators import enrichment, text_models
from newsloom.operators.documents import FLAGS
from tests import brute_force, odd_rows
from tests.comparing import records, to_tuples
from tests.running import parametrize_queries

SENTIMENT_CLASSES = {"Positive", "Negative", "Neutral"}


def is_held_out(content: str) -> bool:
    return hashlib.sha256(content.encode()).hexdigest()[0] in "012"


def held_out(predictions, label_col: str) -> list[dict]:
    return [
        row
        for row in predictions.to_pylist()
        if row["held_out"] and row[label_col] is not None
    ]


@parametrize_queries("category_model", on=("odd", "medium", "empty"))
def test_articles_with_content_get_a_category_seen_in_training(
    answer, folders, query, folder
):
    articles = [
        r
        for r in brute_force.table(folders[folder], "articles")
        if r["content"] is not None
    ]
    predictions = sorted(to_tuples(answer(query, folder)))
    assert [row[:3] for row in predictions] == [
        (row["record_id"], is_held_out(row["content"]), row["category"])
        for row in articles
    ]
    assert {row[3] for row in predictions} <= {
        row[2] for row in predictions if not row[1]
    } - {None}


@parametrize_queries("category_model", on=("medium",))
def test_category_model_meets_held_out_accuracy_threshold(answer, query, folder):
    held_out_rows = held_out(answer(query, folder), "category")
    assert (
        np.mean([row["predicted"] == row["category"] for row in held_out_rows]) >= 0.6
    )


@parametrize_queries("sentiment_class_model", on=("large",))
def test_sentiment_classifier_meets_held_out_macro_recall_threshold(
    answer, query, folder
):
    by_class = brute_force.group_by(
        held_out(answer(query, folder), "label"), lambda r: r["label"]
    )
    recalls = [
        np.mean([r["predicted"] == label for r in rows])
        for label, rows in by_class.items()
    ]
    assert by_class.keys() == SENTIMENT_CLASSES and np.mean(recalls) >= 0.55


@parametrize_queries("sentiment_score_model", on=("large",))
def test_sentiment_regressor_beats_mean_baseline_on_held_out_data(
    answer, query, folder
):
    predictions = answer(query, folder)
    labelled_rows = [
        row for row in predictions.to_pylist() if row["sentiment"] is not None
    ]
    y_train = [row["sentiment"] for row in labelled_rows if not row["held_out"]]
    held_out_pairs = [
        (row["sentiment"], row["predicted"]) for row in labelled_rows if row["held_out"]
    ]
    y_true, y_pred = np.array(held_out_pairs).T
    assert np.linalg.norm(y_pred - y_true) <= 0.85 * np.linalg.norm(
        np.mean(y_train) - y_true
    )


@parametrize_queries(
    "sentiment_class_model", "sentiment_score_model", on=("odd", "empty")
)
def test_indexed_documents_with_content_get_a_prediction(answer, query, folder):
    indexed = answer("news_index_load", folder).to_pylist()
    predictions = answer(query, folder).to_pylist()
    assert sorted(r["doc_id"] for r in predictions) == sorted(
        row["doc_id"] for row in indexed if row["content"] is not None
    )
    assert all(
        r["predicted"] in SENTIMENT_CLASSES or -1 <= r["predicted"] <= 1
        for r in predictions
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [{"record_id": i, "content": f"{'ab'[i % 2]} text{i}"} for i in range(100)]
    for row in rows:
        row["category"] = "secret" if is_held_out(row["content"]) else row["content"][0]
    predictions = records(
        training.train_categories(
            odd_rows.make_df(spark, "articles", rows), str(tmp_path)
        )
    )
    assert all(row["predicted"] == "ab"[row["record_id"] % 2] for row in predictions)
    report = {
        row[0]: row[2] for row in to_tuples(spark.read.parquet(f"{tmp_path}/report"))
    }
    assert report == {"secret": 0.0, None: 0.0}


def test_flags_control_document_enrichment(spark):
    train_df = spark.createDataFrame(
        [("good", "Positive"), ("bad", "Negative")], "text string, c string"
    )
    model = text_models.fit_classifier(train_df, "text", "c")
    all_flags = dict.fromkeys(FLAGS, True)
    attachment_payload = {
        "title": " A  title",
        "_attachment": base64.b64encode(b"bad\tnews").decode(),
    }
    payloads = [
        {**attachment_payload, **all_flags},
        attachment_payload,
        {
            "plot": "good",
            "_attachment": base64.b64encode(b"\xff").decode(),
            **all_flags,
        },
        {"name": 5, "_run_ml_inference": "true"},
        {
            "plot": "good",
            "_attachment": base64.b64encode(b"\x1f\x8bcut").decode(),
            **all_flags,
        },
    ]
    documents_df = spark.createDataFrame(
        [(json.dumps(p),) for p in payloads], "payload string"
    )
    assert to_tuples(enrichment.enrich(documents_df, model).drop("payload")) == [
        ("extracted", "A title bad news", "Negative"),
        ("not_requested", " A  title", None),
        ("unreadable", "good", "Positive"),
        ("none", "", None),
        ("unreadable", "good", "Positive"),
    ]


@parametrize_queries("index_inference_enrichment", on=("odd", "empty"))
def test_every_current_document_is_enriched_once(answer, query, folder):
    load_queries = ("book_bulk_index_load", "news_index_load", "film_index_load")
    keys = ["index_name", "doc_id"]
    expected = Counter(
        row
        for load_query in load_queries
        for row in to_tuples(answer(load_query, folder).select(keys))
    )
    enriched = answer(query, folder)
    if folder == "odd":
        expected["reports", "1"] += 1
        assert ("extracted", "Q1\ngood  news") in to_tuples(
            enriched.select(["attachment", "body"])
        )
    assert Counter(to_tuples(enriched.select(keys))) == expected
    for row in enriched.to_pylist():
        inference_requested = (
            json.loads(row["payload"]).get("_run_ml_inference") is True
        )
        assert (row["inferred_class"] in SENTIMENT_CLASSES) == inference_requested


def test_classifier_supports_hundreds_of_classes(spark):
    train_df = spark.range(600).selectExpr(
        "concat('a', id, ' b', id) AS text", "string(id) AS tag"
    )
    model = text_models.fit_classifier(train_df, "text", "tag", width=4096)
    assert (
        text_models.predict(model, train_df, "text").filter("predicted = tag").count()
        == 600
    )
