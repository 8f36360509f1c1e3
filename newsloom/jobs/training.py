"""Training jobs: fit on the training split, save, predict with the reloaded model and evaluate.

Each supervised job writes ``model``, ``predictions`` and ``report`` under its output directory and
returns the predictions.
"""

import logging
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, greatest, least, lit, when

from newsloom.operators import term_vectors, text_models
from newsloom.operators.messages import HEADLINES
from newsloom.operators.sentiment import CLASSES, NEUTRAL
from newsloom.operators.stages import repartition_small_scan
from newsloom.storage.scratch import materialize, write_table

log = logging.getLogger(__name__)


def valid_sentiment_class() -> Column:
    """Return ``sentiment_feedback`` if it is one of the three classes, otherwise null."""
    return when(col("sentiment_feedback").isin(*CLASSES), col("sentiment_feedback"))


def train_sentiment_classes(news: DataFrame, output: str) -> DataFrame:
    """Train a classifier to predict a document's stored sentiment class from its content."""
    examples = _prepare_examples(
        news.select("doc_id", valid_sentiment_class().alias("label"), "content")
    )
    model = text_models.fit_classifier(
        _get_training_split(examples), "content", "label", NEUTRAL
    )
    predictions = text_models.predict(
        _save_and_reload_model(model, output), examples, "content"
    )
    predictions = predictions.select("doc_id", "held_out", "label", "predicted")
    return _save_evaluation(
        predictions, lambda df: text_models.recall_per_class(df, "label"), output
    )


def train_sentiment_scores(news: DataFrame, output: str) -> DataFrame:
    """Train a regressor to predict a document's stored polarity from its content."""
    examples = _prepare_examples(news.select("doc_id", "sentiment", "content"))
    train_df = _get_training_split(examples).filter(col("sentiment").isNotNull())
    train_df = train_df.withColumn("sentiment", _clip_polarity("sentiment"))
    model = text_models.fit_scorer(train_df, "content", "sentiment")
    predictions = text_models.predict(
        _save_and_reload_model(model, output), examples, "content"
    )
    predictions = predictions.select(
        "doc_id", "held_out", "sentiment", _clip_polarity("predicted")
    )
    return _save_evaluation(
        predictions, lambda df: text_models.held_out_error(df, "sentiment"), output
    )


def train_categories(
    articles: DataFrame, output: str, num_features: int = text_models.FEATURES
) -> DataFrame:
    """Train a provider category classifier on ``num_features`` hashed title and content terms."""
    examples = _with_holdout_flag(articles)
    text = concat_ws(" ", "title", "content")
    model = text_models.fit_classifier(
        _get_training_split(examples), text, "category", width=num_features
    )
    predictions = text_models.predict(
        _save_and_reload_model(model, output), examples, text
    )
    predictions = predictions.select("record_id", "held_out", "category", "predicted")
    return _save_evaluation(
        predictions, lambda df: text_models.recall_per_class(df, "category"), output
    )


def train_projection(messages: DataFrame, model: str) -> None:
    """Fit TF-IDF weights and random projections on stored headline messages, and save them."""
    term_vectors.fit_projection_model(HEADLINES.decode(messages, "content")).save(model)


def _with_holdout_flag(df: DataFrame) -> DataFrame:
    non_null_df = df.filter(col("content").isNotNull())
    return non_null_df.withColumn("held_out", text_models.is_held_out("content"))


def _prepare_examples(documents: DataFrame) -> DataFrame:
    return repartition_small_scan(
        materialize(_with_holdout_flag(documents), "examples")
    )


def _get_training_split(examples: DataFrame) -> DataFrame:
    return examples.filter(~col("held_out"))


def _clip_polarity(col_name: str) -> Column:
    return least(greatest(col_name, lit(-1.0)), lit(1.0)).alias(col_name)


def _save_and_reload_model(model: PipelineModel, output: str) -> PipelineModel:
    model.save(f"{output}/model")
    return PipelineModel.load(f"{output}/model")


def _save_evaluation(
    predictions: DataFrame, evaluate: Callable[[DataFrame], DataFrame], output: str
) -> DataFrame:
    saved_predictions = write_table(predictions, f"{output}/predictions")
    report = write_table(evaluate(saved_predictions), f"{output}/report")
    if log.isEnabledFor(logging.INFO):
        log.info("held-out results: %s", report.collect())
    return saved_predictions
