"""Queries that run the corpus operators with production settings on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    trim,
)

from newsloom.llm import (
    bpe,
    decontamination,
    embeddings,
    jaccard,
    lines,
    substrings,
    token_store,
    toxicity,
)
from newsloom.llm.tables import read_table
from newsloom.llm.tokenizing import TextEncoder, get_tokenizer_path
from newsloom.operators.stages import repartition_small_scan
from newsloom.storage.scratch import new_output_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def train_toxicity_chain(docs: DataFrame, data_dir: str) -> toxicity.ClassifierChain:
    """Train a classifier chain on the stored labels: ``spam`` (low quality), then ``toxic``."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    training_labels = labels.withColumn("spam", 1 - col("quality"))
    return toxicity.train_chain(docs, training_labels, ["spam", "toxic"])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and per-category probabilities."""
    docs = _read_texts(spark, data_dir)
    scored = train_toxicity_chain(docs, data_dir).score(repartition_small_scan(docs))
    is_toxic = (col("toxic_probability") > toxicity.THRESHOLD).alias("toxic")
    return scored.select("doc_id", is_toxic, "toxic_probability", "spam_probability")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and the benchmark items it contains."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.contamination_report(docs, items)


def token_store_digests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to a token store and read back each one's offset, length and CRC-32."""
    store_dir = new_output_folder(spark, output, "token-store")
    encoder = TextEncoder(get_tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents")
    token_store.write_token_store(docs, store_dir, encoder, END_OF_DOCUMENT)
    stored_docs = token_store.read_token_store(spark, store_dir)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages and return per-document word counts and a remaining-text digest."""
    cleaned = substrings.remove_repeated_passages(_read_texts(spark, data_dir))
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    digest = sha2(coalesce(normalized_text, lit("")), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at Jaccard >= 0.75 on five-word shingles."""
    return jaccard.cluster_by_jaccard(_read_texts(spark, data_dir))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both results."""
    codec = bpe.BytePairCodec(get_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    texts = repartition_small_scan(_read_texts(spark, data_dir))
    return bpe.round_trip(texts, codec).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines, long lines and boilerplate lines, keeping the first occurrence."""
    return lines.remove_repeated_lines(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's cluster and link count at cosine similarity >= 0.93 within its label."""
    return embeddings.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
