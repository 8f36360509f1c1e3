"""Multi-pattern substring search that avoids a cross join of texts and phrases."""

from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    contains,
    explode,
    lit,
    regexp_extract_all,
    sort_array,
    substring,
)

from newsloom.operators.skew import lookup_join
from newsloom.operators.stages import with_computed

_PREFIX_LENGTH = 8


class PhraseFinder:
    """Substring search for the values of a ``phrase`` column.

    Up to ``inline_limit`` phrases are shipped in the task closure and matched in a single pass per
    text (Aho and Corasick, 1975); ``contains`` would need one pass per phrase. Above that limit, a
    join on phrase prefixes selects the candidates for each text, and only those are checked. On a
    stream, this fallback must run per micro-batch.
    """

    def __init__(self, phrases: DataFrame, inline_limit: int = 100_000) -> None:
        self._phrases = phrases.select("phrase").distinct()
        collected = [row["phrase"] for row in self._phrases.take(inline_limit + 1)]
        self._inline = collected if len(collected) <= inline_limit else None

    def search(self, df: DataFrame, id_col: str, **texts: Column) -> DataFrame:
        """Add a sorted array of matching phrases for each named text; empty for a null text."""
        if self._inline is not None:
            matches = {
                name: _find_phrases(text, self._inline) for name, text in texts.items()
            }
            return with_computed(df, **matches)
        df = with_computed(df, **texts)
        df = df.join(self._candidates(df, id_col, list(texts)), id_col, "left")
        candidates = coalesce("_candidates", array().cast("array<string>"))
        matches = {name: F.filter(candidates, _occurs_in(name)) for name in texts}
        return with_computed(df, **matches).drop("_candidates")

    def _candidates(
        self, df: DataFrame, id_col: str, text_cols: Sequence[str]
    ) -> DataFrame:
        prefixes = self._phrases.withColumn(
            "opening", substring("phrase", 1, _PREFIX_LENGTH)
        )
        lengths = [
            row[0] for row in prefixes.select(F.length("opening")).distinct().collect()
        ]
        ngrams = [
            regexp_extract_all(
                coalesce(text, lit("")), lit(f"(?s)(?=(.{{{length}}}))"), 1
            )
            for text in text_cols
            for length in lengths
        ]
        row_ngrams = df.select(
            id_col, explode(array_distinct(concat(*ngrams))).alias("opening")
        )
        return (
            lookup_join(row_ngrams, prefixes, ["opening"], id_col)
            .groupBy(id_col)
            .agg(sort_array(collect_list("phrase")).alias("_candidates"))
        )


def _find_phrases(text: Column, phrases: Sequence[str]) -> Column:
    always_matched = {""}.intersection(phrases)

    def match_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for phrase in filter(None, phrases):
            automaton.add_word(phrase, phrase)
        automaton.make_automaton()

        def match_phrases(value: str) -> list[str]:
            matches = automaton.iter(value) if len(automaton) else ()
            return sorted(always_matched.union(phrase for _, phrase in matches))

        for batch in batches:
            results = [
                [] if value is None else match_phrases(value)
                for value in batch.to_pylist()
            ]
            yield pa.array(results, pa.list_(pa.string()))

    return arrow_udf(match_batches, "array<string>")(text)


def _occurs_in(text_col: str):
    return lambda phrase: contains(col(text_col), phrase)
