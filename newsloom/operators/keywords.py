"""TF-IDF keyword extraction and daily trending term detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    log,
    sqrt,
    unix_date,
)

from newsloom.functions.arrays import value_counts
from newsloom.functions.columns import rounded_sort_key
from newsloom.functions.text import terms
from newsloom.operators.ranking import top_per_group, top_per_small_group
from newsloom.operators.skew import fits_broadcast, lookup_join
from newsloom.operators.stages import ROWS_PER_TASK, task_count_for_rows
from newsloom.storage.scratch import materialize


def top_terms(
    df: DataFrame,
    id_col: str,
    text_col: str,
    top_n: int,
    terms_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return each row's top terms by TF-IDF ``weight``, with ``term_count`` and rank (``place``).

    Term frequencies are computed within each row. Ranking sorts all terms in a partition, so
    partitions are sized by ``terms_per_task`` rather than by compressed bytes. If the vocabulary
    can be broadcast, each row's terms are shuffled only once, before they are exploded.
    """

    def explode_terms(counts: DataFrame) -> DataFrame:
        return counts.select(id_col, inline("uses").alias("term", "term_count"))

    term_counts = materialize(
        df.select(id_col, value_counts(terms(text_col)).alias("uses")), "terms"
    )
    doc_freqs = (
        explode_terms(term_counts).groupBy("term").agg(count("*").alias("holders"))
    )
    vocabulary = materialize(doc_freqs, "vocabulary")
    idf = log((term_counts.count() + 1) / (col("holders") + 1))
    idf_lookup = vocabulary.select("term", idf.alias("idf"))
    (num_term_rows,) = vocabulary.agg(F.sum("holders")).first()
    num_tasks = task_count_for_rows(df.sparkSession, num_term_rows or 0, terms_per_task)
    if fits_broadcast(idf_lookup):
        joined = explode_terms(term_counts.repartition(num_tasks, id_col)).join(
            broadcast(idf_lookup), "term"
        )
    else:
        joined = lookup_join(
            explode_terms(term_counts), idf_lookup, ["term"], id_col, tasks=num_tasks
        )
        joined = joined.repartition(num_tasks, id_col)
    weighted = joined.withColumn("weight", col("term_count") * col("idf"))
    ranked = top_per_small_group(
        weighted, [id_col], [rounded_sort_key("weight").desc(), "term"], top_n
    )
    return ranked.select(id_col, "place", "term", "term_count", "weight")


def trending_terms(
    df: DataFrame,
    date_col: str,
    text_col: str,
    top_n: int = 10,
    lookback_days: int = 7,
    min_records: int = 3,
) -> DataFrame:
    """Return each day's terms whose document frequency most exceeds the lookback baseline.

    ``expected`` is the term's add-one smoothed share of rows in the previous ``lookback_days``
    days, times the day's row count. ``surprise`` is the excess in Poisson standard deviations. Days
    with no rows in their lookback window are excluded.
    """

    def with_lookback_sum(daily: DataFrame, count_col: str, *keys: str) -> DataFrame:
        window = (
            Window.partitionBy(*keys)
            .orderBy(unix_date(date_col))
            .rangeBetween(-lookback_days, -1)
        )
        return daily.withColumn(
            f"past_{count_col}", coalesce(F.sum(count_col).over(window), lit(0))
        )

    # In both windows, each window partition holds only one row per day.
    totals = with_lookback_sum(
        df.groupBy(date_col).agg(count("*").alias("total")), "total"
    )
    doc_terms = df.select(
        date_col, explode(array_distinct(terms(text_col))).alias("term")
    )
    daily = doc_terms.groupBy(date_col, "term").agg(count("*").alias("records"))
    counts = with_lookback_sum(daily, "records", "term")
    expected = col("total") * (col("past_records") + 1) / (col("past_total") + 1)
    trending = (
        counts.filter(col("records") >= min_records)
        .join(totals.filter(col("past_total") > 0), date_col)
        .withColumn("expected", expected)
        .withColumn("surprise", (col("records") - col("expected")) / sqrt("expected"))
        .filter(col("surprise") > 0)
    )
    ranked = top_per_group(
        trending, [date_col], [rounded_sort_key("surprise").desc(), "term"], top_n
    )
    return ranked.select(date_col, "place", "term", "records", "expected", "surprise")
