"""Batch and streaming sampling queries over the archive and the topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, least, lit

from newsloom.functions.ids import DEFAULT_SEED
from newsloom.operators import sampling, tone
from newsloom.operators.stages import file_column
from newsloom.plans.inputs import load_lexicon, replay_topic, with_report_columns
from newsloom.sources.tables import read_table
from newsloom.sources.topics import FolderTopic
from newsloom.storage.scratch import new_output_folder, output_folder, write_table
from newsloom.streaming import reservoirs


def uniform_article_sample(
    spark: SparkSession, data_dir: str, size: int = 400, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible uniform sample of the whole archive.

    The sample is deterministic for a given seed, regardless of file order or layout.
    """
    columns = ["record_id", "article_id", "source_domain", "title", "content"]
    articles_df = read_table(spark, data_dir, "articles").select(
        *columns, file_column()
    )
    return sampling.uniform_sample(articles_df, size, "record_id", seed)


def per_source_sample(
    spark: SparkSession, data_dir: str, size: int = 15, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a sample stratified by outlet, with inverse-probability weights.

    Small outlets are represented alongside large ones, and the weights sum to the archive's size.
    """
    articles_df = _read_articles(spark, data_dir).select("record_id", "source", "title")
    sample_df = sampling.sample_per_group(
        articles_df, ["source"], size, "record_id", seed
    )
    population = col("population")
    weight = (population / least(population, lit(size))).alias("weight")
    return sample_df.select(
        *articles_df.columns, population.alias("source_records"), weight
    )


def merged_daily_samples(
    spark: SparkSession,
    data_dir: str,
    size: int = 400,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Write a sample for each day, then merge the daily samples into one for the whole period.

    The result is identical to sampling the whole archive with the same seed, so high-volume days
    are represented proportionally.
    """
    articles_df = _read_articles(spark, data_dir).select(
        "record_id", "ingest_day", "title"
    )
    daily_df = sampling.sample_per_group(
        articles_df, ["ingest_day"], size, "record_id", seed
    ).select("record_id", "ingest_day", col("population").alias("day_records"), "title")
    stored_df = write_table(
        daily_df, f"{output_folder(spark, output, 'samples')}/daily"
    )
    return sampling.merge_samples(stored_df, size, "record_id", seed)


def sample_sentiment_estimate(
    spark: SparkSession, data_dir: str, size: int = 400, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate each category's mean sentiment and its standard error from a sample.

    A category with at most ``size`` records is scored in full and has a standard error of 0.
    """
    articles_df = _read_articles(spark, data_dir).select(
        "record_id", "category", "content", file_column()
    )
    return tone.estimate_from_sample(
        articles_df, load_lexicon(spark, data_dir), "category", size, seed
    )


def sampled_sentiment_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sample 400 article messages from each micro-batch and return the scored records.

    Sampling keeps the downstream load constant regardless of the input rate. ``batch_rows`` is the
    size of the micro-batch that a record was sampled from.
    """
    output = new_output_folder(spark, output, "sampled")
    replay_topic(
        reservoirs.score_batch_samples,
        spark,
        data_dir,
        "article_messages",
        lexicon=load_lexicon(spark, data_dir),
        target=FolderTopic(f"{output}/topic"),
        output=output,
    )
    return reservoirs.get_batch_samples_folder(output).read(spark).drop("hashes")


def article_reservoir_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the final uniform reservoir sample of 15 articles from the article stream.

    Every parseable message has the same inclusion probability, regardless of its micro-batch.
    """
    output = new_output_folder(spark, output, "reservoir")
    replay_topic(
        reservoirs.keep_uniform_sample,
        spark,
        data_dir,
        "article_messages",
        output=output,
    )
    return reservoirs.get_uniform_reservoir_folder(output).read_newest(spark)


def headline_recent_reservoir_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the final recency-biased reservoir sample of 100 headlines from the headline stream.

    Once the reservoir is full, each new message evicts a random one, so older messages are less
    likely to remain. ``age`` is the number of messages that arrived after the sampled one.
    """
    output = new_output_folder(spark, output, "reservoir")
    replay_topic(
        reservoirs.keep_recent_sample,
        spark,
        data_dir,
        "headline_messages",
        output=output,
    )
    return reservoirs.get_recency_reservoir_folder(output).read_newest(spark)


def _read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_report_columns(read_table(spark, data_dir, "articles"))
