"""Tokenization, TF-IDF weighting and vector similarity search."""

from pyspark.ml.feature import MinHashLSHModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, arrays_zip, col, inline, size

from newsloom.jobs import training
from newsloom.operators import keywords, rewrites, term_vectors
from newsloom.operators.neighbours import nearest_neighbours
from newsloom.operators.term_vectors import TermWeights, norm, slot_values, used_slots
from newsloom.plans.inputs import read_article_texts, replay_topic
from newsloom.sources.tables import read_texts
from newsloom.storage.scratch import (
    materialize,
    new_output_folder,
    output_folder,
    write_table,
)
from newsloom.streaming import hashing


def content_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each record's content into lowercase tokens for feature hashing.

    Null content defaults to 'No Content'. As with Spark's ``Tokenizer``, punctuation is not
    stripped and consecutive whitespace produces empty tokens.
    """
    return term_vectors.with_tokens(read_article_texts(spark, data_dir)).select(
        "record_id",
        "tokens",
        size("tokens").alias("token_count"),
        size(array_distinct("tokens")).alias("distinct_tokens"),
    )


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each record's tokens into 1,024 buckets and return the non-zero counts.

    Feature hashing needs no vocabulary, so counts are comparable across batches and streams.
    Counts of colliding tokens are summed.
    """
    counts = slot_values("counts").cast("array<int>").alias("term_count")
    exploded_counts = inline(arrays_zip(used_slots("counts").alias("slot"), counts))
    return _term_counts(spark, data_dir).select("record_id", exploded_counts)


def term_idf(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the inverse document frequency of each hash bucket.

    Empty buckets are included so that downstream jobs can weight unseen text.
    """
    weights = TermWeights.fit(_term_counts(spark, data_dir))
    return write_table(
        weights.as_table(spark), f"{output_folder(spark, output, 'idf')}/weights"
    )


def tfidf_vector_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export each record's TF-IDF vector as a dense array and return its sparse representation.

    Arrays are used because other systems cannot read Spark's vector type.
    """
    tf_df = materialize(
        _term_counts(spark, data_dir).select("record_id", "counts"), "counts"
    )
    vectors = (
        TermWeights.fit(tf_df)
        .transformer()
        .transform(tf_df)
        .select(
            "record_id",
            used_slots("weights").alias("slots"),
            slot_values("weights").alias("weights"),
            norm(slot_values("weights")).alias("vector_norm"),
            col("weights").alias("vector"),
        )
    )
    table_path = f"{output_folder(spark, output, 'tfidf')}/vectors"
    return write_table(term_vectors.vectors_to_lists(vectors), table_path).drop(
        "vector"
    )


def hashed_minhash_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute a five-value MinHash signature per record and save the model for later batches.

    The probability that two records share a hash value approximates the Jaccard similarity of
    their feature indices. Records without tokens have no signature.
    """
    path = f"{output_folder(spark, output, 'minhash')}/model"
    term_vectors.minhash_model(spark).save(path)
    hashed = term_vectors.with_minhashes(
        read_article_texts(spark, data_dir), MinHashLSHModel.load(path)
    )
    return hashed.select("record_id", "used_slots", "hashes")


def article_keywords(spark: SparkSession, data_dir: str, top_n: int = 5) -> DataFrame:
    """Return each record's top keywords, ranked by TF-IDF over unhashed terms.

    No stop word list is needed: terms that occur in most records get a weight near 0.
    """
    return keywords.top_terms(
        read_article_texts(spark, data_dir), "record_id", "content", top_n
    )


def tfidf_close_pairs(
    spark: SparkSession, data_dir: str, max_distance: float = 0.5
) -> DataFrame:
    """Find near-duplicate pairs of distinct texts by the distance between their TF-IDF vectors.

    Candidates come from random-hyperplane LSH, which misses up to 2% of pairs at the threshold and
    fewer at smaller distances. Every returned ``distance`` is exact.
    """
    return rewrites.close_pairs(
        term_vectors.unit_vectors(read_article_texts(spark, data_dir)), max_distance
    )


def article_topic_clusters(
    spark: SparkSession,
    data_dir: str,
    num_clusters: int = 12,
    output: str | None = None,
) -> DataFrame:
    """Cluster distinct texts by topic and save the centroids.

    Clustering uses only the text and ignores the provider's categories. A larger ``distance``
    means that a text is less representative of its cluster.
    """
    vectors = term_vectors.unit_vectors(read_article_texts(spark, data_dir))
    assignments, centroids = rewrites.topic_clusters(vectors, num_clusters)
    centroids.write.parquet(f"{output_folder(spark, output, 'topics')}/centres")
    return assignments


def embedding_neighbours(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each embedding.

    Recall is about 90%, and the returned distances are exact. Incomplete or non-finite vectors
    are excluded.
    """
    return nearest_neighbours(read_texts(spark, data_dir, "embeddings"), k)


def headline_projection_hash_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute three random-projection LSH buckets per headline message.

    Messages with similar content get nearby bucket numbers. The model is fitted on all messages
    and saved before the stream starts, so buckets are comparable across batches and restarts.
    """
    output = new_output_folder(spark, output, "projection")
    model_path = f"{output}/model"
    hashes_path = f"{output}/hashes"
    training.train_projection(
        read_texts(spark, data_dir, "headline_messages"), model_path
    )
    job = hashing.project_headlines
    replay_topic(
        job, spark, data_dir, "headline_messages", model=model_path, output=hashes_path
    )
    schema = "message_id bigint, vector_norm double, hashes array<bigint>"
    return spark.read.schema(schema).parquet(hashes_path)


def _term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return term_vectors.with_term_counts(read_article_texts(spark, data_dir))
