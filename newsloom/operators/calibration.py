"""Calibrate the sentiment lexicon and classification rule against an external scorer's labels.

Input has the lexicon-based ``sentiment`` and the scorer's ``stored_class`` or ``stored_score``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    sqrt,
)

from newsloom.functions.columns import rounded_sort_key
from newsloom.functions.text import tokenize_letters
from newsloom.operators.ranking import top_per_group
from newsloom.operators.sentiment import SIGN_MARGIN, CLASSES, NEUTRAL, sentiment_class
from newsloom.storage.scratch import materialize


def evaluate_margins(labelled: DataFrame, num_steps: int = 20) -> DataFrame:
    """Evaluate the classification rule against the stored classes for margins in [0, 1).

    ``accuracy`` weights documents equally and ``mean_recall`` weights classes equally. All margins
    are evaluated in a single pass.
    """
    margins = [step / num_steps for step in range(num_steps)]
    match_counts = [
        count_if(sentiment_class("sentiment", margin) == col("stored_class"))
        for margin in margins
    ]
    by_class = labelled.filter(col("stored_class").isin(*CLASSES)).groupBy(
        "stored_class"
    )
    counts = by_class.agg(
        count("*").alias("docs"),
        map_from_arrays(lit(margins), array(*match_counts)).alias("by_margin"),
    )
    return (
        counts.select("docs", explode("by_margin").alias("margin", "agreeing"))
        .groupBy("margin")
        .agg(
            F.sum("docs").alias("docs"),
            (F.sum("agreeing") / F.sum("docs")).alias("accuracy"),
            avg(col("agreeing") / col("docs")).alias("mean_recall"),
        )
    )


def find_missing_lexicon_words(
    labelled: DataFrame, lexicon: DataFrame, top_n: int = 50
) -> DataFrame:
    """Find the words outside the lexicon that best explain positive and negative residuals.

    The residual is the stored score minus the lexicon score. ``mean_gap`` is the mean residual of
    documents containing the word minus the overall mean residual. Words are ranked by the magnitude
    of ``mean_gap * sqrt(docs)`` so that a few outliers do not dominate.
    """
    residual = (col("stored_score") - col("sentiment")).alias("gap")
    residuals = materialize(
        labelled.filter(F.abs("stored_score") <= 1).select("content", residual), "gaps"
    )
    mean_residual = residuals.agg(avg("gap")).first()[0] or 0.0
    rank_score = rounded_sort_key(col("mean_gap") * sqrt("docs"))
    candidates = (
        residuals.select(
            "gap", explode(array_distinct(tokenize_letters("content"))).alias("word")
        )
        .groupBy("word")
        .agg(count("*").alias("docs"), (avg("gap") - mean_residual).alias("mean_gap"))
        .join(lexicon, "word", "left_anti")
        .withColumn("direction", sentiment_class(rank_score, SIGN_MARGIN))
        .filter(col("direction") != NEUTRAL)
    )
    ranked = top_per_group(
        candidates, ["direction"], [F.abs(rank_score).desc(), "word"], top_n
    )
    return ranked.select("direction", "place", "word", "docs", "mean_gap")
