import hashlib
import random
import re

import pytest

from newsloom.llm import queries
from newsloom.llm.substrings import remove_repeated_passages, find_candidate_windows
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


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_substring_dedup(texts: dict, window_size: int) -> dict:
    """Return the word count, removed word count and remaining words for each document."""
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        tokens = split(text)
        windows = [
            " ".join(tokens[i : i + window_size])
            for i in range(len(tokens) - window_size + 1)
        ]
        removed = {
            j
            for i, w in enumerate(windows)
            if w in seen
            for j in range(i, i + window_size)
        }
        seen.update(windows)
        result[doc_id] = (
            len(tokens),
            len(removed),
            [w for i, w in enumerate(tokens) if i not in removed],
        )
    return result


def outcome(df) -> dict:
    return {
        i: (row.n_words, row.n_removed, split(row.text))
        for i, row in index_by_id(df).items()
    }


def test_removes_only_passages_seen_in_earlier_documents(spark):
    texts = {
        1: "a b c a b c",
        2: "x\na\tb  c\n\ny z",
        3: "a b C",
        4: " b c y a b c \n",
        5: None,
    }
    assert index_by_id(remove_repeated_passages(documents(spark, texts), window=3)) == {
        1: (1, "a b c a b c", 6, 0, []),
        2: (2, "x\ny z", 6, 3, [(1, 3)]),
        3: (3, "a b C", 3, 0, []),
        4: (4, "  \n", 6, 6, [(0, 6)]),
        5: (5, None, 0, 0, []),
    }


@pytest.mark.parametrize(
    "window, counters_per_key", [(50, 4), (50, 0.01), (2, 4), (7, 4)]
)
def test_no_false_negatives_regardless_of_sketch_saturation(
    spark, no_broadcasts, window, counters_per_key
):
    rng = random.Random(window)
    shared_words = words("common", 200)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "x " * 300, "x " * 50, "x " * 49]
    for i in range(150):
        start = rng.randrange(150)
        passage = shared_words[start : start + rng.choice([30, 49, 50, 51, 120])]
        texts.append(" ".join(words(i, rng.randrange(80)) + passage + words(~i, i)))
    texts += [" ".join(rng.choices("ab", k=70)) for _ in range(20)]
    texts += [generate_text("long", 100_000), " ".join(words("long", 100_000)[-60:])]
    texts = dict(zip(rng.sample(range(-999, 999), len(texts)), texts))
    result_df = remove_repeated_passages(
        documents(spark, texts), window, counters_per_key
    )
    assert outcome(result_df) == brute_force_substring_dedup(texts, window)


def test_sketch_has_low_false_positive_rate(spark):
    docs_df = documents(
        spark, [(doc_id, generate_text(doc_id, 549)) for doc_id in range(200)]
    )
    candidate_count = sum(
        row.windows for row in find_candidate_windows(docs_df, 50, 4).collect()
    )
    assert candidate_count < 0.02 * 200 * 500


def test_handles_duplicate_ids_null_ids_and_conflicting_columns(spark):
    text = "z " + generate_text(1, 59)
    rows = [(1, text), (1, text), (1, "a"), (2, f"{text} more"), (None, text)]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "_cut", "n_words", "firsts", "_source0"
    )
    actual = index_by_id(remove_repeated_passages(docs_df))
    assert {i: (row.text, row.n_words) for i, row in actual.items()} == {
        1: (text, 60),
        2: ("more", 61),
        None: (text, 60),
    }
    assert {actual[2][name] for name in ("_cut", "firsts", "_source0", "odd.name")} == {
        "mine"
    }


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0


def test_digests_match_brute_force_on_sample_data_and_edge_cases(spark, tmp_path):
    texts = dict(
        read_table(spark, get_test_data_dir("sf0.01"), "documents")
        .select("doc_id", "text")
        .collect()
    )
    texts |= dict(enumerate(EDGE_CASE_TEXTS, 10**6))
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert index_by_id(queries.repeated_passage_removal(spark, str(tmp_path))) == {
        i: (
            i,
            n_words,
            n_removed,
            hashlib.sha256(" ".join(remaining_words).encode()).hexdigest(),
        )
        for i, (n_words, n_removed, remaining_words) in brute_force_substring_dedup(
            texts, 50
        ).items()
    }
