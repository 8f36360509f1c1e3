"""Tests for text, array, date and URL column expressions."""

from collections import Counter
from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from newsloom.functions import arrays, minhash, text, urls, word_sets
from newsloom.functions.minhash import Banding
from tests import brute_force, odd_rows
from tests.comparing import evaluate_column
from tests.running import setting

TEXTS = [
    *odd_rows.TEXTS,
    "İSTANBUL ΟΔΟΣ ٣ ½ x_y",
    "a\u0085b\u3000c\u200bd\x1fe",
    "b a b " * 5000,
]


def test_word_and_term_tokenization_is_unicode_aware(spark):
    assert evaluate_column(spark, TEXTS, text.terms) == list(
        map(brute_force.terms, TEXTS)
    )
    assert evaluate_column(spark, TEXTS, word_sets.word_set) == [
        {"words": " ".join(sorted(words)), "distinct_words": len(words)}
        for words in map(brute_force.words, TEXTS)
    ]


def test_word_delimiters_match_unicode_whitespace(spark):
    characters = [chr(code_point) for code_point in range(0x3100)]
    is_space = evaluate_column(
        spark, characters, lambda col: col.rlike(r"\p{IsWhite_Space}")
    )
    words = word_sets.extract_distinct_words(
        pa.array([f"a{char}b" for char in characters])
    )
    assert [size == 2 for size in words.value_lengths().to_pylist()] == is_space


@pytest.mark.parametrize("rows_per_batch", ["1", "3", "10000"])
def test_signatures_are_independent_of_arrow_batch_size(spark, rows_per_batch):
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch):
        signatures = evaluate_column(spark, TEXTS * 3, minhash.signature)
    for content, actual in zip(TEXTS * 3, signatures, strict=True):
        hash_values = [
            int.from_bytes(value, "big") for value in actual["signature"] or []
        ]
        assert actual["distinct_words"] == len(brute_force.words(content))
        assert hash_values == (
            brute_force.signature(content) if actual["distinct_words"] else []
        )


def test_only_ascii_whitespace_is_collapsed(spark):
    actual = evaluate_column(
        spark, [" a\t\v\f\r\nb\u00a0 ", " ", None], text.reduce_whitespace
    )
    assert actual == ["a b\u00a0", "", None]


def test_array_value_counts_and_positions(spark):
    term_lists = list(map(brute_force.terms, TEXTS))
    counts = evaluate_column(spark, term_lists, arrays.value_counts, "array<string>")
    positions = evaluate_column(
        spark, term_lists, arrays.value_positions, "array<string>"
    )
    for values, row_counts, row_positions in zip(term_lists, counts, positions):
        assert [tuple(entry.values()) for entry in row_counts] == sorted(
            Counter(values).items()
        )
        expected = brute_force.group_by(range(len(values)), values.__getitem__)
        assert {
            entry["value"]: entry["positions"] for entry in row_positions
        } == expected


def test_url_components_are_extracted_without_decoding(spark):
    input_urls = [
        'x?q="a b"%20&Q=2',
        "x?q=1&aq=2&q=a=b?c",
        "x?q=",
        "x&q=1",
        "x?r=1?q=2",
    ]
    actual = evaluate_column(
        spark, input_urls, lambda url: urls.get_query_parameter(url, "q")
    )
    assert actual == ['"a b"%20', "a=b?c", "", None, None]
    hosts = evaluate_column(
        spark, ["https://A.b:80/c://d", "a://B#c", "a.example/x"], urls.host
    )
    assert hosts == ["a.b:80", "b", ""]


@pytest.mark.parametrize("bands, hashes", [(1, 10), (3, 10), (10, 10), (2, 25)])
def test_bucket_hashes_use_only_complete_bands(spark, bands, hashes):
    def hash_bands(content):
        return minhash.bucket_hashes(content, Banding(bands, hashes))

    expected = [
        brute_force.compute_bucket_hashes(content, bands, hashes) for content in TEXTS
    ]
    assert evaluate_column(spark, TEXTS, hash_bands) == expected


def test_rejects_invalid_band_and_hash_counts(spark):
    for bands in (0, 11):
        with pytest.raises(ValueError, match="cannot cut"):
            Banding(bands, 10)
    with pytest.raises(ValueError, match="at least one"):
        minhash.signature(F.col("words"), 0)
