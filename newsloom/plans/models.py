"""Models trained on the existing labels in the archive and the news index."""

from pyspark.sql import DataFrame, SparkSession

from newsloom.jobs import training
from newsloom.operators import bulk, enrichment, text_models
from newsloom.operators.documents import FILMS, NEWS, news_with_string_content
from newsloom.operators.sentiment import NEUTRAL
from newsloom.plans.inputs import read_article_texts
from newsloom.sources.tables import read_table, read_texts
from newsloom.storage.scratch import materialize, output_folder, write_table


def sentiment_class_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict a sentiment class for every indexed article, including unscored ones.

    The model is trained on the stored classes, excluding ``held_out`` content. Per-class recall is
    reported on that holdout set.
    """
    news_df = news_with_string_content(read_texts(spark, data_dir, "news_docs"))
    return training.train_sentiment_classes(
        news_df, output_folder(spark, output, "classes")
    )


def sentiment_score_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict each indexed article's polarity with a model trained on the external scorer's output.

    The saved model can score new articles without the external scorer. Its error is reported on
    the ``held_out`` content, which is excluded from training.
    """
    news_df = news_with_string_content(read_texts(spark, data_dir, "news_docs"))
    return training.train_sentiment_scores(
        news_df, output_folder(spark, output, "scores")
    )


def category_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    width: int = text_models.FEATURES,
) -> DataFrame:
    """Predict a category for every record with content, including untagged ones.

    This lets category searches match articles that the provider did not tag. Accuracy is reported
    on the ``held_out`` content. ``width`` is the number of feature weights per category.
    """
    output = output_folder(spark, output, "categories")
    return training.train_categories(read_article_texts(spark, data_dir), output, width)


def index_inference_enrichment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich the current books, reports, news and films according to their flags, and store them.

    Text is extracted from report attachments. Inference uses a sentiment classifier trained on the
    labelled news.
    """
    news_df = materialize(
        NEWS.current(read_texts(spark, data_dir, "news_docs")), "news"
    )
    labelled_df = news_df.withColumn("label", training.valid_sentiment_class())
    model = text_models.fit_classifier(labelled_df, "content", "label", NEUTRAL)

    films_df = FILMS.current(read_texts(spark, data_dir, "film_docs"))
    docs_df = bulk.build_payloads(news_df, NEWS).union(
        bulk.build_payloads(films_df, FILMS)
    )
    for bulk_table in "bulk_lines", "attachment_lines":
        versions_df = bulk.to_book_versions(
            bulk.validate_pairs(read_table(spark, data_dir, bulk_table))
        )
        docs_df = docs_df.union(
            bulk.get_latest_versions(versions_df).select(*docs_df.columns)
        )
    table_path = f"{output_folder(spark, output, 'enriched')}/documents"
    return write_table(enrichment.enrich(docs_df, model), table_path)
