"""Sentiment reports on news coverage. Unless noted, inputs must have a ``sentiment`` column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    last,
    lit,
    max_by,
    min_by,
    percentile_approx,
    signum,
    sqrt,
    struct,
    unix_date,
    var_samp,
    when,
)

from newsloom.functions.arrays import value_counts
from newsloom.functions.columns import rounded_sort_key
from newsloom.functions.ids import DEFAULT_SEED, digest
from newsloom.functions.text import NO_OUTLET
from newsloom.operators.history import (
    id_block,
    assign_range_blocks,
    with_preceding_aggregates,
)
from newsloom.operators.ranking import first_per_key, top_per_group
from newsloom.operators.sampling import sample_per_group
from newsloom.operators.sentiment import (
    SIGN_MARGIN,
    NEUTRAL,
    STRICT_MARGIN,
    Lexicon,
    class_counts,
    sentiment_class,
)
from newsloom.storage.scratch import materialize

OUTLET_STATE_SCHEMA = (
    "outlet string, messages bigint, score_sum double, flips bigint, first_sign int, "
    "last_sign int, last_message_id bigint, last_headline string"
)


def summary_aggregates(margin: float, count_alias: str) -> list[Column]:
    """Return the common report aggregates: row count, the three class counts and mean sentiment."""
    return [
        count("*").alias(count_alias),
        *class_counts(margin),
        avg("sentiment").alias("mean_sentiment"),
    ]


def daily_trend(
    scored: DataFrame, group_col: str, date_col: str, days: int = 7
) -> DataFrame:
    """Return each group's daily mean and its record-weighted rolling mean over ``days`` days."""
    daily = scored.groupBy(group_col, date_col).agg(
        count("*").alias("records"), F.sum("sentiment").alias("total")
    )
    window = (
        Window.partitionBy(group_col)
        .orderBy(unix_date(date_col))
        .rangeBetween(1 - days, 0)
    )
    rolling_count = F.sum("records").over(window)
    return daily.select(
        group_col,
        date_col,
        "records",
        (col("total") / col("records")).alias("mean_sentiment"),
        rolling_count.alias("week_records"),
        (F.sum("total").over(window) / rolling_count).alias("week_sentiment"),
    )


def daily_shifts(
    scored: DataFrame, group_col: str, date_col: str, days: int = 7
) -> DataFrame:
    """Compare each group's daily mean sentiment with its mean over the preceding ``days`` days.

    ``z_score`` is the difference in standard errors; an absolute value above 3 is unlikely to be
    chance. Days with no records in the lookback window are dropped.
    """
    score = col("sentiment")
    daily = scored.groupBy(group_col, date_col).agg(
        count("*").alias("n"),
        F.sum(score).alias("total"),
        F.sum(score * score).alias("squares"),
    )
    lookback = (
        Window.partitionBy(group_col)
        .orderBy(unix_date(date_col))
        .rangeBetween(-days, -1)
    )
    n, total, sum_sq = (col(name) for name in ("n", "total", "squares"))
    past_n, past_total, past_sum_sq = (
        F.sum(value).over(lookback) for value in (n, total, sum_sq)
    )
    variance = (sum_sq + past_sum_sq) / (n + past_n) - (
        (total + past_total) / (n + past_n)
    ) ** 2
    z_score = (total / n - past_total / past_n) / sqrt(variance / n + variance / past_n)
    return daily.select(
        group_col,
        date_col,
        n.alias("records"),
        (total / n).alias("mean_sentiment"),
        past_n.alias("past_records"),
        (past_total / past_n).alias("past_sentiment"),
        when(rounded_sort_key(variance) > 0, z_score).otherwise(0.0).alias("z_score"),
    ).filter(col("past_records").isNotNull())


def extremes(scored: DataFrame, date_col: str, top_n: int = 5) -> DataFrame:
    """Return each day's most positive and negative distinct texts; more matched words win ties."""
    non_neutral = scored.withColumn(
        "direction", sentiment_class("sentiment", STRICT_MARGIN)
    ).filter(col("direction") != NEUTRAL)
    columns = ["record_id", "title", "sentiment", "matched_words"]
    hashed = non_neutral.select(
        date_col, "direction", digest("content").alias("text"), *columns
    )
    order_by = [F.abs("sentiment").desc(), desc("matched_words"), "record_id"]
    ranked = top_per_group(
        first_per_key(hashed, [date_col, "text"], "record_id"),
        [date_col, "direction"],
        order_by,
        top_n,
    )
    return ranked.select(date_col, "direction", "place", *columns)


def revisions(scored: DataFrame) -> DataFrame:
    """Return records whose title or content differs from the article's previous record."""
    fields = ("title", "content")
    version = struct(
        "record_id", *[digest(name).alias(name) for name in fields], "sentiment"
    )
    versions = materialize(
        scored.select("article_id", "record_id", version.alias("now")), "versions"
    )
    with_previous = with_preceding_aggregates(
        versions,
        ["article_id"],
        ["record_id"],
        id_block("record_id"),
        before=(F.max, col("now")),
    )
    current, previous = col("now"), col("before")
    changes = with_previous.filter(previous.isNotNull()).select(
        "record_id",
        "article_id",
        previous["record_id"].alias("previous_record_id"),
        *[
            (~current[name].eqNullSafe(previous[name])).alias(f"{name}_changed")
            for name in fields
        ],
        (current["sentiment"] - previous["sentiment"]).alias("sentiment_shift"),
    )
    return changes.filter(col("title_changed") | col("content_changed"))


def top_contributing_words(
    articles: DataFrame, polarity_words: DataFrame, group_col: str, top_n: int = 10
) -> DataFrame:
    """Return each group's top positive and negative words by weight. Takes unscored articles."""
    word_counts = value_counts(Lexicon(polarity_words).candidate_words("content"))
    weighted = (
        articles.select(group_col, inline(word_counts).alias("word", "uses"))
        .groupBy(group_col, "word")
        .agg(F.sum("uses").alias("occurrences"), count("*").alias("records"))
        .join(polarity_words.filter(col("polarity") != 0), "word")
        .withColumn("weight", col("occurrences") * col("polarity"))
        .withColumn("direction", sentiment_class("weight", SIGN_MARGIN))
    )
    ranked = top_per_group(
        weighted, [group_col, "direction"], [F.abs("weight").desc(), "word"], top_n
    )
    columns = ["word", "occurrences", "records", col("weight").cast("double")]
    return ranked.select(group_col, "direction", "place", *columns)


def quantiles(
    scored: DataFrame, group_col: str, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Return sentiment percentiles per group, with a relative rank error of at most 1/10,000."""
    estimates = percentile_approx("sentiment", [p / 100 for p in percentiles], 10_000)
    return (
        scored.groupBy(group_col)
        .agg(count("*").alias("records"), estimates.alias("sentiment"))
        .withColumn("percent", lit(list(percentiles)))
        .select(group_col, "records", inline(arrays_zip("percent", "sentiment")))
        .select(group_col, "percent", "records", "sentiment")
    )


def estimate_from_sample(
    articles: DataFrame,
    lexicon: Lexicon,
    group_col: str,
    size: int = 400,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Estimate each group's mean sentiment and standard error by scoring a sample of articles."""
    sample = sample_per_group(articles, [group_col], size, "record_id", seed)
    sample_count = count("*")
    population = F.max("population")
    variance = when(sample_count > 1, var_samp("sentiment")).otherwise(0.0)
    return (
        lexicon.score(sample, "content")
        .groupBy(group_col)
        .agg(
            population.alias("records"),
            sample_count.cast("int").alias("sampled"),
            avg("sentiment").alias("mean_estimate"),
            sqrt(variance * (1 - sample_count / population) / sample_count).alias(
                "standard_error"
            ),
        )
    )


def outlet_states(scored: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Aggregate each outlet's headline messages, in order, into a row of ``OUTLET_STATE_SCHEMA``.

    Blocks of messages are aggregated in parallel and then merged, so that skew from a high-volume
    outlet does not cause a straggler task.
    """
    sign = when(col("sentiment") != 0, signum("sentiment").cast("int"))
    initial_states = scored.select(
        coalesce("id", lit(NO_OUTLET)).alias("outlet"),
        struct(*order_cols).alias("turn"),
        lit(1).alias("messages"),
        col("sentiment").alias("score_sum"),
        lit(0).alias("flips"),
        sign.alias("first_sign"),
        sign.alias("last_sign"),
        col("message_id").alias("last_message_id"),
        col("headline").alias("last_headline"),
    )
    blocks = assign_range_blocks(
        materialize(initial_states, "outlet-messages"), ["outlet", "turn"]
    )
    return merge_outlet_states(
        merge_outlet_states(blocks, "turn", ["outlet", "block"]), "block"
    )


def merge_outlet_states(
    states: DataFrame, order_col: str, keys: Sequence[str] = ("outlet",)
) -> DataFrame:
    """Merge the states of consecutive message ranges, including sign flips at their boundaries."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_boundary_flip = col("first_sign") != last("last_sign", ignorenulls=True).over(
        window
    )
    order_if_signed = when(col("first_sign").isNotNull(), col(order_col))
    return (
        states.withColumn("flips_at_seam", is_boundary_flip)
        .groupBy(*keys)
        .agg(
            F.sum("messages").alias("messages"),
            F.sum("score_sum").alias("score_sum"),
            (F.sum("flips") + count_if("flips_at_seam")).alias("flips"),
            min_by("first_sign", order_if_signed).alias("first_sign"),
            max_by("last_sign", order_if_signed).alias("last_sign"),
            max_by("last_message_id", order_col).alias("last_message_id"),
            max_by("last_headline", order_col).alias("last_headline"),
        )
    )
