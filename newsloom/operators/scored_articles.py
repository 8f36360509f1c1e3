"""Sentiment-scored article messages, consumed downstream by collections and the news index."""

from pyspark.sql import DataFrame

from newsloom.functions.text import NO_CONTENT
from newsloom.operators.messages import ARTICLES, MessageFormat
from newsloom.operators.sentiment import STRICT_MARGIN, Lexicon, sentiment_class

SCORED = MessageFormat(
    topic="scored",
    keys={
        "article_id": "articleID",
        "source": "source",
        "title": "title",
        "content": "content",
        "sentiment": "sentiment",
        "sentiment_feedback": "sentiment_feedback",
    },
)


def scored_articles(messages: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Decode article messages and add the ``SCORED`` columns, classifying by ``STRICT_MARGIN``."""
    articles = (
        ARTICLES.decode(messages, "article_id", "source_domain", "title", "content")
        .drop("fields", "msg_value")
        .withColumnRenamed("source_domain", "source")
        .fillna({"content": NO_CONTENT})
    )
    scored = lexicon.score(articles, "content")
    return scored.withColumn(
        "sentiment_feedback", sentiment_class("sentiment", STRICT_MARGIN)
    )
