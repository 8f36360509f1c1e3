"""Preprocess raw documents into token ids for training.

    spark-submit corpus_pipeline.py <folder of tables> <output>

The folder contains the ``documents``, ``labels`` and ``benchmark`` tables. Each stage consumes the
previous stage's output, and all but the last preserve their input columns, regardless of name.
Every stage processes texts of any length without truncation and returns no rows for empty input.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size, struct, when

from newsloom.llm import bpe, decontamination, jaccard, lines, queries
from newsloom.llm.corpus import materialize_and_free_shuffles, unique_column_name
from newsloom.llm.tables import read_table
from newsloom.llm.tokenizing import get_tokenizer_path
from newsloom.operators.stages import repartition_small_scan
from newsloom.session import get_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the labelled documents.

    Rows are classified independently. Rows without words are kept, as are all rows if there are
    no labels.
    """
    return queries.train_toxicity_chain(docs, sf_dir).drop_rejected(
        repartition_small_scan(docs), ["toxic"]
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated runs, long lines and boilerplate, and drop documents that become blank.

    ``n_chars`` is recomputed when the text changes. Rows are deduplicated by id. Rows with a null
    id, and texts that were already null or blank, pass through unchanged.
    """
    extra_cols = [
        name for name in docs.columns if name not in ("doc_id", "text", "n_chars")
    ]
    struct_col = unique_column_name(docs, "_rest")
    packed_df = docs.select(
        "doc_id",
        "text",
        "n_chars",
        struct(*map(_quote_identifier, extra_cols)).alias(struct_col),
    )
    is_changed = col("n_removed") > 0
    cleaned_df = lines.remove_repeated_lines(packed_df).filter(
        ~is_changed | col("text").rlike(r"\S")
    )
    n_chars = (
        when(is_changed, length("text")).otherwise(col("n_chars")).alias("n_chars")
    )
    return cleaned_df.select("doc_id", "text", n_chars, f"{struct_col}.*").select(
        *map(_quote_identifier, docs.columns)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates.

    Rows are deduplicated by id. Rows with a null id or no words are kept.
    """
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item.

    Rows that share an id are kept or dropped together. Rows with a null id or no words are kept.
    """
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with token ``ids``, ``n_tokens`` and a ``decodes_back`` round-trip flag.

    Rows are encoded independently, and null text is treated as empty. Other columns are preserved,
    unless they have one of these names or are named ``decoded``.
    """
    codec = bpe.BytePairCodec(get_tokenizer_path(queries.BYTE_TOKENIZER))
    is_lossless = col("decoded") == coalesce("text", lit(""))
    derived_cols = {"n_tokens": size("ids").cast("long"), "decodes_back": is_lossless}
    return (
        bpe.round_trip(repartition_small_scan(docs), codec)
        .withColumns(derived_cols)
        .drop("text", "decoded")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate tables in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for name, stage in filter_stages:
        docs = materialize_and_free_shuffles(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(get_session("corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
