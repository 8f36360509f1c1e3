"""Rule-based sentiment scoring using a lexicon with negators, diminishers and intensifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    replace,
    transform,
)

from newsloom.functions.columns import let
from newsloom.operators.skew import lookup_join

# Matches words, including inner apostrophes, and the punctuation that ends a modifier's scope.
_TERM = r"[\p{L}\p{M}]++(?:'[\p{L}\p{M}]++)*+|[.,;:!?]"


def rule_based_scores(
    df: DataFrame, id_col: str, text_col: str, model: DataFrame
) -> DataFrame:
    """Return each row's unique id and ``sentiment`` score, which is 0 if no term has a polarity.

    ``model`` maps a lowercase ``term`` to a ``polarity``, a ``factor`` or both. Each polarity is
    scaled by the factors of up to two immediately preceding terms, as in 'not very good', and
    clamped to [-1, 1]. The score is the mean of these values. The model is joined, so it can be any
    size, and only one sum per text is shuffled.
    """

    def build_context_windows(terms: Column) -> Column:
        return transform(
            terms, lambda _, i: array(*[get(terms, i - n) for n in range(3)])
        )

    def build_lookup(value_col: str, alias: str) -> DataFrame:
        return model.filter(col(value_col).isNotNull()).select(
            "term", col(value_col).alias(alias)
        )

    terms = regexp_extract_all(
        replace(lower(text_col), lit("’"), lit("'")), lit(_TERM), 0
    )
    tokens = df.select(
        id_col, explode(let(terms, build_context_windows)).alias("context")
    )
    lookups = [
        build_lookup("polarity", "polarity"),
        build_lookup("factor", "near"),
        build_lookup("factor", "far"),
    ]
    for lag, lookup in enumerate(lookups):
        tokens = tokens.withColumn("term", col("context")[lag])
        tokens = lookup_join(
            tokens, lookup, ["term"], id_col, "left" if lag else "inner"
        )

    scaled = col("polarity") * coalesce(col("near") * col("far"), "near", lit(1))
    total = F.sum(greatest(lit(-1), least(lit(1), scaled))).cast("double")
    scores = tokens.groupBy(id_col).agg((total / count("*")).alias("sentiment"))
    return df.select(id_col).join(scores, id_col, "left").fillna(0.0, "sentiment")
