"""Sentiment queries for articles and headlines: scoring, streaming views and reports."""

import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    map_keys,
    stddev_pop,
    struct,
    to_date,
    upper,
)

from newsloom.functions.text import UNSCORED
from newsloom.operators import calibration, responses, tone
from newsloom.operators.messages import with_fields
from newsloom.operators.ranking import last_per_key
from newsloom.operators.scorers import rule_based_scores
from newsloom.operators.sentiment import (
    SIGN_MARGIN,
    STRICT_MARGIN,
    score_with_model,
    sentiment_class,
)
from newsloom.plans.inputs import (
    read_article_texts,
    indexed_news,
    load_lexicon,
    replay_topic,
    with_report_columns,
)
from newsloom.sources.collections import FolderCollection
from newsloom.sources.tables import read_table, read_texts
from newsloom.sources.topics import FolderTopic, header
from newsloom.storage.scratch import new_output_folder, output_folder, write_table
from newsloom.streaming import headline_sentiment as live


def article_sentiment_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the whole archive, apply both classification rules and write the result to a table.

    ``sign_class`` uses the sign of the score, while ``strict_class`` treats scores from -0.5 to 0.5
    as neutral. ``matched_words`` shows how many lexicon matches a score is based on.
    """
    scored_df = _with_both_classes(_scored_articles(spark, data_dir))
    result_df = scored_df.select(
        "record_id", "matched_words", "sentiment", "sign_class", "strict_class"
    )
    return write_table(result_df, f"{output_folder(spark, output, 'backfill')}/scores")


def external_model_polarity(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Score the archive with a user-supplied model, defaulting to the rules in ``sentiment_model``.

    That table defines term scores and the negators, downtoners and intensifiers that modify the
    next term. To use another model, set ``model`` to its loader, as ``package.module:function``.
    """
    articles_df = read_article_texts(spark, data_dir)
    if model:
        scored_df = score_with_model(
            articles_df, "content", pkgutil.resolve_name(model)
        )
    else:
        rules_df = read_table(spark, data_dir, "sentiment_model")
        scored_df = rule_based_scores(articles_df, "record_id", "content", rules_df)
    return _with_both_classes(scored_df).select(
        "record_id", "sentiment", "sign_class", "strict_class"
    )


def sentiment_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class counts, mean sentiment and standard deviation for each outlet.

    Classification uses the strict rule. Sources missing from ``outlets`` are kept with a null name.
    """
    stddev = stddev_pop("sentiment").alias("sd_sentiment")
    scored_df = _scored_articles(spark, data_dir)
    summary_df = scored_df.groupBy("source").agg(
        *tone.summary_aggregates(STRICT_MARGIN, "records"), stddev
    )
    outlets_df = read_table(spark, data_dir, "outlets").select(
        col("source_domain").alias("source"), "outlet_name", "source_group"
    )
    return outlets_df.join(summary_df, "source", "right")


def sentiment_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sentiment per category, with a seven-day moving average.

    The window spans seven calendar days and weights all records equally, regardless of daily volume.
    """
    return tone.daily_trend(_scored_articles(spark, data_dir), "category", "ingest_day")


def sentiment_daily_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each category's daily sentiment shift from the preceding week, in standard errors.

    This distinguishes significant shifts from noise on low-volume days.
    """
    return tone.daily_shifts(
        _scored_articles(spark, data_dir), "category", "ingest_day"
    )


def sentiment_by_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment over the distinct articles returned by each saved search.

    Articles are deduplicated per search, keeping the latest delivery, and classified by the strict
    rule.
    """
    entries_df = responses.entries(read_texts(spark, data_dir, "search_responses"))
    scored_df = _score_last_entries(
        entries_df, data_dir, ["request_id"], "articleId", "content"
    )
    summary_df = scored_df.groupBy("request_id").agg(
        *tone.summary_aggregates(STRICT_MARGIN, "articles")
    )
    requests_df = read_table(spark, data_dir, "search_requests").select(
        "request_id", "job_name"
    )
    count_cols = ["articles", "positive", "negative", "neutral"]
    return requests_df.join(summary_df, "request_id", "left").fillna(0, count_cols)


def sentiment_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sentiment of distinct top headlines by country and day.

    Headlines are deduplicated by URL within each country and day. Titles are scored because poll
    responses truncate the content. Classification uses the sign rule.
    """
    group_cols = {"country": upper("country"), "poll_day": to_date("polled_at")}
    entries_df = responses.entries(
        read_texts(spark, data_dir, "headline_polls").withColumns(group_cols)
    )
    scored_df = _score_last_entries(
        entries_df, data_dir, list(group_cols), "url", "title"
    )
    return scored_df.groupBy(*group_cols).agg(
        *tone.summary_aggregates(SIGN_MARGIN, "headlines")
    )


def class_rule_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the lexicon's classes under both rules with the classes stored in the news index.

    The result is a confusion matrix: ``share`` is the fraction of a stored class that was assigned
    each pair of predicted classes.
    """
    counts_df = (
        _with_both_classes(_labelled_news(spark, data_dir))
        .fillna({"stored_class": UNSCORED})
        .groupBy("stored_class", "sign_class", "strict_class")
        .agg(count("*").alias("docs"))
    )
    stored_class_total = F.sum("docs").over(Window.partitionBy("stored_class"))
    return counts_df.withColumn("share", col("docs") / stored_class_total)


def class_margin_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate which margin best aligns the lexicon's classes with those stored in the news index.

    A margin of 0 is the sign rule and 0.5 is the strict rule. Unlabelled documents are excluded.
    """
    return calibration.evaluate_margins(_labelled_news(spark, data_dir))


def lexicon_suggestions(
    spark: SparkSession, data_dir: str, size: int = 50
) -> DataFrame:
    """Suggest words to add to the lexicon to bring its scores closer to those in the news index.

    'Positive' words are associated with stored scores above the lexicon score, and 'Negative' words
    with stored scores below it.
    """
    polarity_words_df = read_table(spark, data_dir, "polarity_words")
    return calibration.find_missing_lexicon_words(
        _labelled_news(spark, data_dir), polarity_words_df, size
    )


def title_content_tone_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose title and content have opposite polarity.

    Such titles may be misleading. ``gap`` is the title score minus the content score.
    """
    lexicon = load_lexicon(spark, data_dir)
    title_score = col("title_score")
    content_score = col("content_score")
    # Titles are short and cheap to score, so filter on them before scoring the content.
    candidates_df = lexicon.score(
        read_article_texts(spark, data_dir), "title", "title_score"
    ).filter(title_score != 0)
    mismatched_df = lexicon.score(candidates_df, "content", "content_score").filter(
        title_score * content_score < 0
    )
    gap = (title_score - content_score).alias("gap")
    return mismatched_df.select(
        "record_id", "source_domain", "title", title_score, content_score, gap
    )


def sentiment_weightiest_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten positive and top ten negative contributing words for each category.

    A word's ``weight`` is its polarity times its occurrence count. Useful for explaining a
    category's score or finding lexicon entries that are inaccurate for that category.
    """
    articles_df = with_report_columns(read_article_texts(spark, data_dir))
    polarity_words_df = read_table(spark, data_dir, "polarity_words")
    return tone.top_contributing_words(articles_df, polarity_words_df, "category")


def sentiment_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most positive and five most negative stories of each day.

    Only scores beyond the strict margin qualify, and content is deduplicated within each day.
    """
    return tone.extremes(_scored_articles(spark, data_dir), "ingest_day")


def approx_sentiment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate score quantiles per category to help choose classification thresholds.

    There is one row per category for each of the 5th, 25th, 50th, 75th and 95th percentiles.
    """
    return tone.quantiles(_scored_articles(spark, data_dir), "category")


def headline_sentiment_json_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score all headline messages and return the contents of the JSON file sink.

    The score and its sign-based class are written as both nested and top-level fields. Malformed
    messages are kept with null fields and a neutral score.
    """
    output = f"{new_output_folder(spark, output, 'scored')}/json"
    _score_headlines(live.write_scored_json, spark, data_dir, output=output)
    return live.scored_json(output).read(spark)


def headline_sentiment_keyed_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score all headline messages and return the contents of the output topic.

    The message key is the outlet ID, and the value is the full scored row with null fields omitted.
    """
    target = FolderTopic(f"{new_output_folder(spark, output, 'scored')}/topic")
    _score_headlines(live.publish_scored, spark, data_dir, target=target)
    fields = col("fields")
    return with_fields(target.read(spark)).select(
        header("message_id", "long"),
        col("msg_key").cast("string").alias("out_key"),
        col("msg_value").cast("string").alias("out_value"),
        map_keys(fields).alias("value_keys"),
        fields["sentiment_score"].cast("float").alias("sentiment_score"),
        fields["sentiment_category"].alias("sentiment_category"),
    )


def headline_sentiment_doc_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score all headline messages and return the contents of the document collection.

    A message's ``id`` identifies its outlet, so each document gets its own ID to avoid overwriting
    others.
    """
    collection = FolderCollection(
        new_output_folder(spark, output, "scored"), "news", "headlines"
    )
    _score_headlines(live.store_scored, spark, data_dir, collection=collection)
    docs_df = collection.read(spark, f"_id string, {live.SCORED_SCHEMA}").drop(
        "sentiment"
    )
    return docs_df.select(
        "message_id", col("_id").alias("doc_id"), *docs_df.columns[2:]
    )


def headline_sentiment_console(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the joined output of the polarity and class views for each headline message.

    Both views run concurrently on the same topic. Here they write to files; the job prints to the
    console when no output path is given.
    """
    output = new_output_folder(spark, output, "views")
    _score_headlines(live.watch_sentiment, spark, data_dir, output=output)
    polarity_df, class_df = (
        live.view_folder(output, view).read(spark) for view in ("polarity", "class")
    )
    sentiment_value = col("sentiment").cast("double").alias("sentiment_value")
    scores_df = polarity_df.select(
        "message_id", "key_text", "headline", "sentiment", sentiment_value
    )
    return scores_df.join(
        class_df.select("message_id", "sentiment_category"), "message_id"
    )


def stream_hourly_sentiment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate the headline stream's sentiment by hour, including late messages.

    Messages are grouped by event time (when they were sent) and classified by the sign rule.
    """
    output = new_output_folder(spark, output, "hourly")
    _score_headlines(live.count_hourly, spark, data_dir, output=output)
    return live.hourly_table(output).read(spark)


def stream_outlet_running_sentiment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each outlet's mean sentiment, flip count and latest headline at the end of the stream.

    A flip is a change from a positive to a negative message or vice versa, ignoring neutral ones.
    Messages without an outlet are grouped under 'None'.
    """
    output = new_output_folder(spark, output, "outlets")
    _score_headlines(live.track_outlets, spark, data_dir, output=output)
    mean = (col("score_sum") / col("messages")).alias("mean_sentiment")
    state_df = live.outlet_table(output).read(spark)
    return state_df.select(
        "outlet", "messages", mean, "flips", "last_message_id", "last_headline"
    )


def _scored_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    articles_df = with_report_columns(read_article_texts(spark, data_dir))
    return load_lexicon(spark, data_dir).score(
        articles_df, "content", matched="matched_words"
    )


def _labelled_news(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indexed news with both lexicon scores and the external scorer's labels."""
    column_mapping = {"sentiment": "stored_score", "sentiment_feedback": "stored_class"}
    news_df = indexed_news(
        spark, data_dir, "content", *column_mapping
    ).withColumnsRenamed(column_mapping)
    return load_lexicon(spark, data_dir).score(news_df, "content")


def _with_both_classes(scored_df: DataFrame) -> DataFrame:
    margins = {"sign_class": SIGN_MARGIN, "strict_class": STRICT_MARGIN}
    return scored_df.withColumns(
        {name: sentiment_class("sentiment", m) for name, m in margins.items()}
    )


def _score_last_entries(
    entries_df: DataFrame,
    data_dir: str,
    group_cols: list[str],
    dedup_key: str,
    text_key: str,
) -> DataFrame:
    """Deduplicate by group and ``dedup_key``, scoring the last entry of the latest response."""
    entry = col("entry")
    keyed_df = entries_df.select(
        *group_cols,
        entry[dedup_key].alias("identity"),
        entry[text_key].alias("text"),
        struct(entries_df.columns[0], "entry_no").alias("arrival"),
    ).filter(col("identity").isNotNull())
    latest_df = last_per_key(keyed_df, [*group_cols, "identity"], "arrival")
    return load_lexicon(entries_df.sparkSession, data_dir).score(latest_df, "text")


def _score_headlines(
    job: Callable, spark: SparkSession, data_dir: str, **job_kwargs
) -> None:
    lexicon = load_lexicon(spark, data_dir)
    replay_topic(
        job, spark, data_dir, "headline_messages", lexicon=lexicon, **job_kwargs
    )
