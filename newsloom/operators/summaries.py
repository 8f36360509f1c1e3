"""Bounded-size sketches that can be merged without rescanning the source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    to_date,
    when,
    xxhash64,
)

from newsloom.functions.columns import or_default
from newsloom.functions.text import NOT_AVAILABLE, terms

# 2^14 registers give a standard error of 0.8% and use at most 16 KB.
_REGISTER_BITS = 14


def daily_source_summaries(articles: DataFrame) -> DataFrame:
    """Return record counts and HyperLogLog sketches of article IDs and URLs per source and day."""
    source = or_default("source_domain", NOT_AVAILABLE).alias("source")
    return articles.groupBy(source, to_date("ingested_at").alias("ingest_day")).agg(
        count("*").alias("records"),
        _hll_sketch("article_id").alias("articles"),
        _hll_sketch("url").alias("urls"),
    )


def merge_source_summaries(summaries: DataFrame) -> DataFrame:
    """Merge daily summaries into record counts and distinct article/URL estimates per source."""
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"distinct_{name}")
        for name in ("articles", "urls")
    ]
    return summaries.groupBy("source").agg(
        F.sum("records").alias("records"), *estimates
    )


def frequent_terms(df: DataFrame, text_col: str, support: float = 0.002) -> DataFrame:
    """Return all terms with a relative frequency of at least ``support``, and none below half that.

    The only state, in batch or streaming, is one frequent-items sketch with 10 / support counters.
    It overestimates counts by less than 0.35 * support of the total and never underestimates them.
    """
    num_counters = round(10 / support)
    top_k = round(2 / support)
    sketch = df.select(explode(terms(text_col)).alias("term")).agg(
        expr(f"approx_top_k(term, {top_k}, {num_counters})").alias("frequent"),
        count("*").alias("total_terms"),
    )
    counts = sketch.select(
        inline("frequent").alias("term", "occurrences"), "total_terms"
    )
    return counts.filter(col("occurrences") >= 0.9 * support * col("total_terms"))


def _hll_sketch(column: str) -> Column:
    # Hash the values first, because the sketch would otherwise skip empty strings.
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), _REGISTER_BITS
    )
