"""Sentiment scoring and classification using a lexicon or a user-supplied model."""

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pandas_udf,
    pmod,
    size,
    struct,
    to_json,
    transform,
    when,
)

from newsloom.functions.columns import large_literal, let
from newsloom.functions.ids import digest
from newsloom.functions.text import tokenize_letters
from newsloom.operators.skew import lookup_join
from newsloom.operators.stages import with_computed
from newsloom.storage.scratch import materialize

CLASSES = POSITIVE, NEGATIVE, NEUTRAL = "Positive", "Negative", "Neutral"

# Thresholds for the two classification rules. Scores within the margin of 0 are neutral.
SIGN_MARGIN = 0.0
STRICT_MARGIN = 0.5

# Sum polarities as fixed-point integers so that scores do not depend on word order.
_FIXED_POINT_SCALE = 1_000_000

Scorer = Callable[[Sequence[str]], Sequence[float]]


def sentiment_class(score: Column | str, margin: float) -> Column:
    """Label a score 'Positive' above ``margin``, 'Negative' below ``-margin``, else 'Neutral'."""
    score = col(score) if isinstance(score, str) else score
    return (
        when(score > margin, POSITIVE)
        .when(score < -margin, NEGATIVE)
        .otherwise(NEUTRAL)
    )


def class_counts(margin: float, score_col: str = "sentiment") -> list[Column]:
    """Return ``positive``, ``negative`` and ``neutral`` count aggregates, ignoring null scores."""
    score = col(score_col)
    return [
        count_if(score > margin).alias("positive"),
        count_if(score < -margin).alias("negative"),
        count_if(F.abs(score) <= margin).alias("neutral"),
    ]


class Lexicon:
    """Scores a text as the mean polarity of its words found in a ``(word, polarity)`` table.

    A lexicon of up to ``inline_limit`` words is inlined in the query plan as a literal hash table,
    so scoring needs no shuffle and supports streaming. A larger lexicon is joined on ``word``
    instead, so streams must be scored per micro-batch.
    """

    def __init__(self, polarity_words: DataFrame, inline_limit: int = 100_000) -> None:
        scaled_polarity = F.round(col("polarity") * _FIXED_POINT_SCALE).cast("long")
        self._words = polarity_words.select("word", scaled_polarity.alias("units"))
        entries = self._words.withColumn("hash", F.hash("word")).take(inline_limit + 1)
        self._slots: list[dict[str, int]] | None = None
        self._tallies: dict[str, Column] = {}
        if len(entries) <= inline_limit:
            # Spark map lookups are linear scans, so hash the words into many small maps.
            self._slots = [{} for _ in range(len(entries) // 2 + 1)]
            for word, value, word_hash in entries:
                self._slots[word_hash % len(self._slots)][word] = value

    def score(
        self,
        df: DataFrame,
        text_col: str,
        score_col: str = "sentiment",
        matched: str | None = None,
    ) -> DataFrame:
        """Add the score (0 if no words match) and an optional match count named by ``matched``."""
        if self._slots is None:
            with_totals = self._tally_by_join(df, text_col)
        else:
            if text_col not in self._tallies:
                self._tallies[text_col] = self._tally(text_col)
            with_totals = with_computed(df, _tally=self._tallies[text_col])
        count = coalesce("_tally.matched", lit(0)).cast("int")
        mean = when(
            count > 0, col("_tally.units") / (count * float(_FIXED_POINT_SCALE))
        ).otherwise(0.0)
        output_cols = (
            {score_col: mean, matched: count} if matched else {score_col: mean}
        )
        return with_totals.withColumns(output_cols).drop("_tally")

    def candidate_words(self, text_col: str) -> Column:
        """Tokenize the text, dropping out-of-vocabulary words if the lexicon is inlined."""
        if self._slots is None:
            return tokenize_letters(text_col)
        return F.filter(
            tokenize_letters(text_col), lambda word: self._units(word).isNotNull()
        )

    def _units(self, word: Column) -> Column:
        hash_table = large_literal(self._slots, "array<map<string,bigint>>")
        return hash_table[pmod(F.hash(word), lit(len(self._slots)))][word]

    def _tally(self, text_col: str) -> Column:
        return let(
            array_compact(
                transform(tokenize_letters(text_col), lambda word: self._units(word))
            ),
            lambda polarities: struct(
                size(polarities).alias("matched"),
                aggregate(
                    polarities, lit(0).cast("long"), lambda acc, x: acc + x
                ).alias("units"),
            ),
        )

    def _tally_by_join(self, df: DataFrame, text_col: str) -> DataFrame:
        if df.isStreaming:
            raise ValueError(
                "this word list is too long to inline; score each batch instead"
            )
        keyed = materialize(df.withColumn("_text", digest(text_col)), "texts-to-score")
        tokens = (
            keyed.select("_text", text_col)
            .distinct()
            .select("_text", explode(tokenize_letters(text_col)).alias("word"))
        )
        totals = (
            lookup_join(tokens, self._words, ["word"], "_text")
            .groupBy("_text")
            .agg(
                struct(
                    F.count("*").alias("matched"), F.sum("units").alias("units")
                ).alias("_tally")
            )
        )
        row_json = to_json(struct(*df.columns))
        totals = materialize(totals, "text-scores")
        return lookup_join(keyed, totals, ["_text"], row_json, "left").drop("_text")


def score_with_model(
    df: DataFrame,
    text_col: str,
    load_model: Callable[[], Scorer],
    score_col: str = "sentiment",
) -> DataFrame:
    """Add a polarity score for each text using a user-supplied model.

    ``load_model`` runs once per task and returns a function that maps a list of texts to their
    polarities. Null and blank texts skip the model and score 0. A polarity outside [-1, 1] fails
    the job, since it would corrupt downstream averages.
    """

    def score_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = load_model()
        for texts in batches:
            unique_texts = [text for text in texts.dropna().unique() if text.strip()]
            scores = (
                dict(zip(unique_texts, model(unique_texts), strict=True))
                if unique_texts
                else {}
            )
            if not all(-1 <= value <= 1 for value in scores.values()):
                raise ValueError(
                    "the sentiment model returned a polarity outside -1 to 1"
                )
            yield texts.map(scores).astype("float64").fillna(0.0)

    return with_computed(
        df, **{score_col: pandas_udf(score_batches, "double")(text_col)}
    )
