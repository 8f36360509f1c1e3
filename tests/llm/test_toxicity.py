import random

import numpy as np
import pytest
from pyspark.sql.functions import pmod, xxhash64

from newsloom.llm import queries, toxicity
from newsloom.llm.tables import read_table
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    get_test_data_dir,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, insult int, abuse int"

# Made-up words that stand in for insults.
TOXIC_WORDS = ["blorgish", "snerkwit", "grubnoz"]


@pytest.fixture(scope="module")
def chain(spark):
    """Train a classifier chain where all insults are abusive but only one has abuse labels."""
    word_indices = {n: n % 9 for n in range(900)}
    texts = {
        n: " ".join([generate_text(n, 30), *TOXIC_WORDS[word_index : word_index + 1]])
        + "s" * (n % 2)
        for n, word_index in word_indices.items()
    }
    label_rows = [
        (n, int(k < 3), None if k in (1, 2) else int(k == 0))
        for n, k in word_indices.items()
    ]
    labels_df = spark.createDataFrame(
        [*label_rows, *label_rows[:50], (None, 1, 1), (-1, 1, 1)], LABELS_SCHEMA
    )
    docs_df = documents(spark, [*texts.items(), (0, texts[0]), (4, None)])
    return toxicity.train_chain(
        docs_df,
        with_conflicting_columns(labels_df, "text", "features"),
        ["insult", "abuse"],
    )


def test_single_toxic_word_is_detected_at_any_position(spark, chain):
    texts = {
        1: "You BLORGISH!",
        2: f"{generate_text('x', 150_000)} blorgish",
        3: "blorgishness",
    }
    texts |= {4: generate_text("y", 150_000), 5: "a kind word"}
    scores_by_id = index_by_id(chain.score(documents(spark, texts)))
    assert [i for i in texts if scores_by_id[i].abuse_probability > 0.5] == [1, 2, 3]


def test_downstream_models_use_upstream_probabilities(spark, chain):
    downstream_model = toxicity.LinearModel(
        np.zeros(0, np.int32), np.zeros(0), np.array([8.0]), -4.0
    )
    custom_chain = toxicity.ClassifierChain(
        {"insult": chain.models["insult"], "abuse": downstream_model}
    )
    for row in custom_chain.score(
        documents(spark, {1: "grubnoz", 2: "hello"})
    ).collect():
        expected = 1 / (1 + np.exp(4 - 8 * row.insult_probability))
        assert row.abuse_probability == pytest.approx(expected)
        assert (row.abuse_probability > 0.5) == (row.doc_id == 1)


def test_sparsely_labelled_category_learns_from_upstream_model(spark):
    insults = generate_text("insults", 30).split()
    texts = {
        n: f"{generate_text(n, 9)} {insults[n // 2 % 30] if n % 2 else ''}"
        for n in range(1_800)
    }
    labels_df = spark.createDataFrame(
        [(n, n % 2, n % 2 if n < 40 else None) for n in texts], LABELS_SCHEMA
    )
    chain = toxicity.train_chain(
        documents(spark, texts), labels_df, ["insult", "abuse"]
    )
    unseen_df = documents(spark, {1: insults[-1], 2: "hello"})
    assert [
        row.doc_id for row in chain.drop_rejected(unseen_df, ["abuse"]).collect()
    ] == [2]


def test_chained_probabilities_are_out_of_fold(spark, monkeypatch):
    """Without L1 regularization the first model overfits random labels, which must not leak."""
    monkeypatch.setattr(toxicity, "_L1", 0.0)
    fit_calls, original_fit = [], toxicity._fit
    monkeypatch.setattr(
        toxicity, "_fit", lambda *args: fit_calls.append(args) or original_fit(*args)
    )
    label_rows = [
        (n, label := random.Random(n).randrange(2), label) for n in range(300)
    ]
    docs_df = documents(spark, {n: generate_text(n, 2) for n in range(300)})
    chain = toxicity.train_chain(
        docs_df, spark.createDataFrame(label_rows, LABELS_SCHEMA), ["insult", "abuse"]
    )
    text_features, upstream_probs, is_positive, _ = fit_calls[-1]
    in_sample_probs = chain.models["insult"].predict(
        text_features, upstream_probs[:, :0]
    )
    assert ((in_sample_probs > 0.5) == is_positive).mean() > 0.95
    assert ((upstream_probs[:, 0] > 0.5) == is_positive).mean() < 0.65


def test_filter_preserves_edge_case_rows_and_input_columns(spark, chain):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "fine"), (4, "one"), (None, "blorgish")]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "abuse_probability", "_rejected"
    )
    scores = [row.abuse_probability for row in chain.score(docs_df).collect()]
    assert scores[:4] == [0] * 4 and max(scores[:-1]) < 0.5 < scores[-1]
    assert chain.drop_rejected(docs_df, ["abuse"]).collect() == docs_df.collect()[:-1]
    assert chain.score(documents(spark, [])).count() == 0


@pytest.mark.parametrize("marks", [[], [(1, 0, None)]])
def test_rejects_nothing_without_positive_examples(spark, marks):
    docs_df = documents(spark, {1: "blorgish"})
    categories = ["insult", "abuse"]
    chain = toxicity.train_chain(
        docs_df, spark.createDataFrame(marks, LABELS_SCHEMA), categories
    )
    assert chain.drop_rejected(docs_df, categories).count() == 1


def test_holdout_recall_and_false_positive_rate(spark):
    docs_df, labels_df = (
        read_table(spark, get_test_data_dir("sf0.1"), name)
        for name in ("documents", "labels")
    )
    is_holdout = pmod(xxhash64("text"), 4) == 0
    chain = queries.train_toxicity_chain(
        docs_df.filter(~is_holdout), get_test_data_dir("sf0.1")
    )
    rows = (
        chain.score(docs_df.filter(is_holdout).join(labels_df, "doc_id"))
        .drop("text")
        .collect()
    )
    # Some low-quality documents are labelled toxic but contain no toxic word, so are undetectable.
    toxic_predictions = [
        row.toxic_probability > 0.5 for row in rows if row.toxic and row.quality
    ]
    non_toxic_predictions = [
        row.toxic_probability > 0.5 for row in rows if not row.toxic
    ]
    assert np.mean(toxic_predictions) > 0.95 and np.mean(non_toxic_predictions) < 0.01
