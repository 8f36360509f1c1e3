import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from newsloom.llm import jaccard, queries
from newsloom.llm.linking import SparseRows, compute_overlaps
from newsloom.llm.tables import read_table
from newsloom.llm.words import split_words, word_hashes
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    index_by_id,
    connected_components,
    documents,
    get_test_data_dir,
    generate_text,
    with_conflicting_columns,
    words,
)


def brute_force_clusters(texts: dict, threshold_pct: int = 75) -> dict:
    shingles = {}
    for doc_id, text in texts.items():
        tokens = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(tokens) - 4, bool(tokens)))
        shingles[doc_id] = {hash(tuple(tokens[i : i + 5])) for i in starts}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap
        >= threshold_pct * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    roots = connected_components(shingles, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return {i: (i, len(shingles[i]), roots[i], degrees[i]) for i in shingles}


def apply_random_edits(
    base_words: list[str], rng: random.Random, num_edits: int
) -> str:
    edited = list(base_words)
    for _ in range(num_edits):
        edited[rng.randrange(len(edited))] = rng.choice(
            ["", "the", f"new{rng.random()}"]
        )
    return " ".join(edited)


def test_word_hashes_match_only_for_identical_words():
    tokens = ["a" * n for n in range(1, 40)] + ["a" * n + "\0" for n in range(20)]
    tokens += ["x" * 8 + a * 8 + b * 8 for a in "pq" for b in "pq"]
    texts = pa.array([" ".join(tokens), None, "\n".join(tokens)])
    hashes = word_hashes(split_words(texts)).tolist()
    assert hashes[: len(tokens)] == hashes[len(tokens) :] and len(set(hashes)) == len(
        tokens
    )


def test_sparse_product_matches_dense_product():
    rng = np.random.default_rng(1)
    weights = rng.integers(1, 99, 3_000)
    density = rng.random(3_000) ** 4
    left, right = (rng.random((num_rows, 3_000)) < density for num_rows in (150, 170))
    sparse = [
        SparseRows(m.sum(1), m.nonzero()[1], weights[m.nonzero()[1]])
        for m in (left, right)
    ]
    assert (compute_overlaps(*sparse) == (left * weights) @ right.T).all()


def test_threshold_is_inclusive_and_clustering_is_transitive(spark):
    base_words = words("base", 30)
    sizes = {4: 20, 3: 16, 2: 13, 1: 10}
    texts = {doc_id: " ".join(base_words[:size]) for doc_id, size in sizes.items()}
    texts |= {5: "Two WORDS", 6: "two\twords", 7: "É", 8: "é", 9: "", 10: ""}
    assert sorted(jaccard.cluster_by_jaccard(documents(spark, texts)).collect()) == [
        (1, 6, 1, 0),
        (2, 9, 2, 1),
        (3, 12, 2, 2),
        (4, 16, 2, 1),
        (5, 1, 5, 1),
        (6, 1, 5, 1),
        (7, 1, 7, 0),
        (8, 1, 8, 0),
        (9, 0, 9, 0),
        (10, 0, 10, 0),
    ]


@pytest.mark.parametrize("percent, block_rows", [(75, 16), (50, 512)])
def test_matches_brute_force_on_dense_clusters_templates_and_edge_cases(
    spark, no_broadcasts, percent, block_rows
):
    rng = random.Random(3)
    base_words = words("crowd", 90)
    long_doc_words = words("long", 200_000)
    texts = [apply_random_edits(base_words, rng, rng.randrange(5)) for _ in range(300)]
    texts += [
        f"{generate_text('template', 60)} {generate_text(n, rng.randrange(25))}"
        for n in range(100)
    ]
    texts += [apply_random_edits(words(n // 3, 50), rng, n % 3) for n in range(90)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(80)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ".join(long_doc_words),
        apply_random_edits(long_doc_words, rng, 900),
    ]
    texts = dict(zip(rng.sample(range(-999, 999), len(texts)), texts)) | {
        2**63 - 1: texts[0]
    }
    result_df = jaccard.cluster_by_jaccard(
        documents(spark, texts), percent / 100, block_rows=block_rows
    )
    assert index_by_id(result_df) == brute_force_clusters(texts, percent)


def test_passage_shared_by_all_documents_adds_no_block_pairs(spark, monkeypatch):
    pair_counts = []
    original_block_pairs = jaccard._block_pairs

    def spy_block_pairs(*args):
        pair_counts.append(original_block_pairs(*args).count())
        return original_block_pairs(*args)

    monkeypatch.setattr(jaccard, "_block_pairs", spy_block_pairs)
    texts = [
        f"{generate_text('passage', 100)} {generate_text(n // 2, 30)} end{n}"
        for n in range(600)
    ]
    actual = jaccard.cluster_by_jaccard(documents(spark, enumerate(texts))).collect()
    assert {(row.doc_id - row.component_id, row.n_links) for row in actual} == {
        (0, 1),
        (1, 1),
    }
    assert pair_counts[0] <= 300


def test_handles_duplicate_ids_null_ids_and_conflicting_columns(spark):
    rows = [
        (1, "z z"),
        (1, "z z"),
        (1, "a"),
        (2, "Z Z"),
        (3, "a"),
        (None, "z z"),
        (4, None),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "component_id", "size", "pattern", "node"
    )
    expected = brute_force_clusters({1: "z z", 2: "Z Z", 3: "a", 4: None})
    assert index_by_id(jaccard.cluster_by_jaccard(docs_df)) == expected
    deduplicated_df = jaccard.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and set(
        index_by_id(deduplicated_df)
    ) == {None, 1, 3, 4}


def test_handles_empty_input(spark):
    assert jaccard.cluster_by_jaccard(documents(spark, [])).count() == 0


def test_matches_brute_force_on_sample_data(spark):
    texts = dict(
        read_table(spark, get_test_data_dir("sf0.01"), "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert index_by_id(
        queries.near_duplicate_documents(spark, get_test_data_dir("sf0.01"))
    ) == brute_force_clusters(texts)
