"""Hashed term counts, TF-IDF weights and the locality-sensitive hashes built on them."""

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import (
    BucketedRandomProjectionLSH,
    ElementwiseProduct,
    HashingTF,
    MinHashLSH,
    MinHashLSHModel,
    Normalizer,
    RegexTokenizer,
    Tokenizer,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_max,
    array_repeat,
    col,
    explode,
    lit,
    size,
    sqrt,
    transform,
    unwrap_udt,
    when,
)

from newsloom.functions.columns import large_literal
from newsloom.functions.ids import DEFAULT_SEED
from newsloom.functions.text import NO_CONTENT
from newsloom.operators.stages import with_computed
from newsloom.storage.scratch import materialize

SLOTS = 1024
MINHASH_TABLES = 5
PROJECTION_TABLES = 3
PROJECTION_BUCKET_LENGTH = 2.0


def with_tokens(df: DataFrame) -> DataFrame:
    """Fill null ``content`` and add ``tokens`` by lowercasing it and splitting on whitespace."""
    filled = df.fillna({"content": NO_CONTENT})
    return Tokenizer(inputCol="content", outputCol="tokens").transform(filled)


def with_term_counts(df: DataFrame, num_features: int = SLOTS) -> DataFrame:
    """Add ``counts``, a sparse vector of the content's hashed term frequencies."""
    return _hashing_tf(num_features).transform(with_tokens(df)).drop("tokens")


def used_slots(vector_col: str) -> Column:
    """Return the active indices of a sparse vector in ascending order."""
    return unwrap_udt(vector_col)["indices"]


def slot_values(vector_col: str) -> Column:
    """Return the stored values of a sparse vector in index order."""
    return unwrap_udt(vector_col)["values"]


def norm(values: Column) -> Column:
    """Return the L2 norm of an array."""
    return sqrt(aggregate(values, lit(0.0), lambda acc, x: acc + x * x))


def vectors_to_lists(df: DataFrame) -> DataFrame:
    """Convert every vector column to a dense array, leaving other columns unchanged."""
    vector_cols = [
        field.name for field in df.schema if isinstance(field.dataType, VectorUDT)
    ]
    return df.withColumns({name: vector_to_array(name) for name in vector_cols})


@dataclass(frozen=True)
class TermWeights:
    """Inverse document frequency per feature index (``slot``), stored as a portable table."""

    doc_counts: list[int]
    idf: list[float]

    @classmethod
    def fit(cls, df: DataFrame, num_features: int = SLOTS) -> "TermWeights":
        """Fit IDF weights, ln((num_docs + 1) / (doc_count + 1)), on the ``counts`` vectors."""
        # Append a sentinel index to every document; its count is the total number of documents.
        indices = df.select(
            explode(array_append(used_slots("counts"), num_features)).alias("slot")
        )
        counts_by_index = dict(indices.groupBy("slot").count().collect())
        doc_counts = [counts_by_index.get(index, 0) for index in range(num_features)]
        num_docs = counts_by_index.get(num_features, 0)
        return cls(
            doc_counts, [math.log((num_docs + 1) / (count + 1)) for count in doc_counts]
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TermWeights":
        rows = sorted(
            spark.read.parquet(path).select("slot", "doc_count", "idf").collect()
        )
        return cls([row["doc_count"] for row in rows], [row["idf"] for row in rows])

    def as_table(self, spark: SparkSession) -> DataFrame:
        index = col("id").cast("int")
        return spark.range(len(self.idf), numPartitions=1).select(
            index.alias("slot"),
            large_literal(self.doc_counts, "array<bigint>")[index].alias("doc_count"),
            large_literal(self.idf, "array<double>")[index].alias("idf"),
        )

    def transformer(self) -> Transformer:
        """Return a transformer that scales ``counts`` to ``weights``, keeping active indices."""
        scaling_vec = Vectors.dense(self.idf)
        return ElementwiseProduct(
            scalingVec=scaling_vec, inputCol="counts", outputCol="weights"
        )


def unit_vectors(articles: DataFrame) -> DataFrame:
    """Return a TF-IDF ``vector`` per distinct content, with its lowest record ID as ``text_id``.

    Vectors are L2-normalised. Contents whose weights are all zero are dropped.
    """
    non_null = articles.filter(col("content").isNotNull())
    contents = non_null.groupBy("content").agg(F.min("record_id").alias("text_id"))
    tokens = RegexTokenizer(inputCol="content", outputCol="tokens").transform(contents)
    texts = materialize(
        _hashing_tf(SLOTS).transform(tokens).select("text_id", "counts"), "counts"
    )
    tfidf = TermWeights.fit(texts).transformer().transform(texts)
    normalized = Normalizer(inputCol="weights", outputCol="vector").transform(tfidf)
    normalized = with_computed(
        normalized.select("text_id", "vector"), vector=col("vector")
    )
    return normalized.filter(array_max(slot_values("vector")) > 0)


def minhash_model(
    spark: SparkSession, num_tables: int = MINHASH_TABLES, seed: int = DEFAULT_SEED
) -> MinHashLSHModel:
    """Build a MinHash LSH model. Its hash functions depend only on the seed, not on the data."""
    lsh = MinHashLSH(
        inputCol="counts", outputCol="hashes", numHashTables=num_tables, seed=seed
    )
    return lsh.fit(_dummy_vector(spark, "counts"))


def with_minhashes(df: DataFrame, model: MinHashLSHModel) -> DataFrame:
    """Add ``used_slots`` (the active feature count) and MinHash ``hashes`` (null if no tokens)."""
    hashed = model.transform(with_term_counts(df))
    num_active = size(used_slots("counts"))
    # The model fails on empty vectors, so only evaluate it inside the condition.
    hashes = when(num_active > 0, _hashes_to_longs("hashes"))
    return hashed.withColumns({"used_slots": num_active, "hashes": hashes}).drop(
        "counts"
    )


def fit_projection_model(
    corpus: DataFrame,
    num_tables: int = PROJECTION_TABLES,
    bucket_length: float = PROJECTION_BUCKET_LENGTH,
    seed: int = DEFAULT_SEED,
) -> PipelineModel:
    """Fit a pipeline of TF-IDF weighting followed by random projection LSH on the corpus."""
    lsh = BucketedRandomProjectionLSH(
        inputCol="weights",
        outputCol="hashes",
        numHashTables=num_tables,
        bucketLength=bucket_length,
        seed=seed,
    )
    weights = TermWeights.fit(with_term_counts(corpus))
    lsh_model = lsh.fit(_dummy_vector(corpus.sparkSession, "weights"))
    return PipelineModel([weights.transformer(), lsh_model])


def with_projection_hashes(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the ``vector_norm`` and LSH bucket IDs (``hashes``) of each row's content."""
    new_cols = {
        "vector_norm": norm(slot_values("weights")),
        "hashes": _hashes_to_longs("hashes"),
    }
    return (
        model.transform(with_term_counts(df))
        .withColumns(new_cols)
        .drop("counts", "weights")
    )


def _hashing_tf(num_features: int) -> HashingTF:
    return HashingTF(inputCol="tokens", outputCol="counts", numFeatures=num_features)


def _hashes_to_longs(hashes_col: str) -> Column:
    return transform(
        hashes_col, lambda vector: unwrap_udt(vector)["values"][0].cast("long")
    )


def _dummy_vector(spark: SparkSession, column: str) -> DataFrame:
    """Return one placeholder vector for fitting an LSH estimator, which only reads its size."""
    ones = array_to_vector(array_repeat(lit(1.0), SLOTS))
    return spark.range(1, numPartitions=1).select(ones.alias(column))
