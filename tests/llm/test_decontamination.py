import random

import pytest
import regex

from newsloom.llm import queries
from newsloom.llm.decontamination import (
    contained_items,
    contamination_report,
    decontaminate,
)
from newsloom.llm.tables import read_table
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    get_test_data_dir,
    generate_text,
    with_conflicting_columns,
    words,
)


def benchmark(spark, rows):
    return documents(spark, rows).toDF("item_id", "text")


def plain(text: str | None) -> list[str]:
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def shingle_set(text: str | None) -> set:
    tokens = plain(text)
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def phrases(text: str | None) -> set:
    tokens = plain(text)
    return {tuple(tokens[i : i + n]) for i in range(len(tokens)) for n in range(1, 6)}


def brute_force_contamination(texts: dict, items: dict) -> set:
    shingles_by_item = {
        item_id: shingles
        for item_id, text in items.items()
        if (shingles := shingle_set(text))
    }
    return {
        (doc_id, item_id, containment)
        for doc_id, doc_ngrams in zip(texts, map(phrases, texts.values()))
        for item_id, shingles in shingles_by_item.items()
        if (containment := len(shingles & doc_ngrams) / len(shingles)) >= 0.75
    }


def test_detects_items_shorter_than_a_shingle_in_longer_documents(spark):
    items = {size: generate_text(("short", size), size) for size in range(1, 6)}
    texts = {
        size: f"{generate_text(size, 300)} {item}, {generate_text(0, 40)}"
        for size, item in items.items()
    }
    texts |= {6: " ".join(items[4].split()[:3]), 7: " and ".join(items[2].split())}
    actual = contained_items(documents(spark, texts), benchmark(spark, items)).collect()
    assert sorted(actual) == [(size, size, 1.0) for size in items]


@pytest.mark.parametrize("words_per_pass", [2_000_000, 3_000])
def test_detects_complete_truncated_and_split_items_of_all_sizes(spark, words_per_pass):
    rng = random.Random(2)
    sizes = [2, 5, 6, 8, 11, 12, 20, 35, 36, 70, 140, 600, 1_500]
    items = [words(("item", size), size) for size in sizes]
    texts = []
    for doc_id in range(400):
        item = rng.choice(items)
        excerpt = item[: round(len(item) * rng.uniform(0.7, 1.05))]
        split_index = rng.choice([0, rng.randrange(len(excerpt))])
        filler = [words((doc_id, part), rng.randrange(200)) for part in range(3)]
        texts.append(
            " ".join(
                filler[0]
                + excerpt[split_index:]
                + filler[1]
                + excerpt[: split_index + 4]
                + filler[2]
            )
        )
    texts.append(f"{generate_text('long', 150_000)} {' '.join(items[1])}")
    texts = dict(enumerate([*texts, *EDGE_CASE_TEXTS]))
    items = dict(enumerate([*map(" ".join, items), *EDGE_CASE_TEXTS]))
    actual = contained_items(
        documents(spark, texts), benchmark(spark, items), words_per_pass=words_per_pass
    ).collect()
    assert (400, 1, 1.0) in actual
    assert sorted(actual) == sorted(brute_force_contamination(texts, items))


def test_threshold_is_inclusive_and_matching_ignores_case_and_punctuation(spark):
    benchmark_df = benchmark(spark, {7: "What is the tallest tree on the island?"})
    texts = {
        1: "Quiz:“WHAT is the tallest tree,\non the island”!",
        2: "so what is the tallest tree on the hill",
        3: "so what is the tallest tree on earth",
    }
    assert index_by_id(contamination_report(documents(spark, texts), benchmark_df)) == {
        1: (1, True, [7], 1.0),
        2: (2, True, [7], 0.75),
        3: (3, False, [], 0.0),
    }


def test_handles_duplicate_ids_null_ids_and_conflicting_columns(spark):
    leaked_text = generate_text("leak", 12)
    benchmark_df = with_conflicting_columns(
        benchmark(spark, [(5, leaked_text), (5, leaked_text), (None, leaked_text)]),
        "doc_id",
    )
    rows = [
        (1, leaked_text),
        (1, leaked_text),
        (2, "clean"),
        (2, "clean"),
        (None, leaked_text),
        (3, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "item_id", "containment")
    report = contamination_report(docs_df, benchmark_df).orderBy("doc_id").collect()
    assert [row.item_ids for row in report] == [[], [5], [5], [], [], []]
    clean_df = decontaminate(docs_df, benchmark_df).orderBy("doc_id")
    assert clean_df.columns == docs_df.columns
    assert [row.doc_id for row in clean_df.collect()] == [None, 2, 2, 3]


def test_handles_empty_inputs(spark):
    assert (
        contamination_report(documents(spark, []), benchmark(spark, {1: "a b"})).count()
        == 0
    )
    for items in [], [(1, None), (2, "?")]:
        assert (
            decontaminate(documents(spark, {1: "a b"}), benchmark(spark, items)).count()
            == 1
        )


def test_matches_brute_force_on_sample_data(spark):
    docs_df, benchmark_df = (
        read_table(spark, get_test_data_dir("sf0.01"), name)
        for name in ("documents", "benchmark")
    )
    expected = brute_force_contamination(
        dict(docs_df.select("doc_id", "text").collect()), dict(benchmark_df.collect())
    )
    report = queries.benchmark_contamination(
        spark, get_test_data_dir("sf0.01")
    ).collect()
    assert expected and len(report) == docs_df.count()
    assert {(row.doc_id, i) for row in report for i in row.item_ids} == {
        e[:2] for e in expected
    }
