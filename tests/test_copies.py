"""Tests for MinHash bucketing, near-duplicate detection and story clustering."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from newsloom.operators import boilerplate, copies, stories
from newsloom.storage.scratch import materialize
from tests import brute_force, odd_rows
from tests.comparing import assert_same_rows, to_tuples
from tests.running import parametrize_queries

ALL_FOLDERS = ("odd", "medium", "empty")


@parametrize_queries("minhash_band_buckets", on=ALL_FOLDERS)
def test_each_record_has_one_bucket_per_band(answer, folders, query, folder):
    expected = [
        (row["record_id"], band, row["title"], bucket)
        for row in brute_force.table(folders[folder], "articles")
        if row["content"] is not None
        for band, bucket in enumerate(
            brute_force.compute_bucket_hashes(row["content"], bands=3)
        )
    ]
    assert_same_rows(to_tuples(answer(query, folder)), expected)


@parametrize_queries("article_minhash_bucket_stream", on=ALL_FOLDERS)
def test_each_valid_message_has_one_bucket(answer, folders, query, folder):
    expected = []
    for message in brute_force.table(folders[folder], "article_messages"):
        fields = brute_force.parse_json_object(message["msg_value"]) or {}
        if "title" in fields and isinstance(fields.get("content"), str):
            (bucket,) = brute_force.compute_bucket_hashes(fields["content"], bands=1)
            expected.append(
                (message["message_id"], brute_force.as_text(fields["title"]), bucket)
            )
    assert_same_rows(to_tuples(answer(query, folder)), expected)


@parametrize_queries("near_duplicate_pairs", on=ALL_FOLDERS)
def test_near_duplicates_have_high_recall_and_no_false_positives(
    answer, folders, query, folder
):
    articles = brute_force.table(folders[folder], "articles")
    rows_by_word_set = brute_force.group_by(
        articles, lambda row: brute_force.words(row["content"])
    )
    representatives = [
        (rows[0]["record_id"], words)
        for words, rows in rows_by_word_set.items()
        if words
    ]
    expected = {
        (a, b, brute_force.jaccard(words_a, words_b))
        for (a, words_a), (b, words_b) in combinations(representatives, 2)
        if 0.8 <= len(words_a) / len(words_b) <= 1.25
        and brute_force.jaccard(words_a, words_b) >= 0.8
    }
    actual = to_tuples(answer(query, folder))
    assert set(actual) <= expected and len(set(actual)) == len(actual) >= 0.98 * len(
        expected
    )


@pytest.mark.parametrize("texts", [10, 10**6, 10**11])
def test_banding_maintains_recall_as_corpus_grows(texts):
    banding = copies.banding_for_recall(texts, threshold=0.8, recall=0.99)
    assert 1 - (1 - 0.8**banding.size) ** banding.bands >= 0.99
    assert texts * 0.1**banding.size <= 1


def test_hot_bucket_clusters_match_all_pairs_comparison(spark, no_broadcasts):
    """Variants of one text, some too dissimilar to match, exceed the leader count and tile size."""
    rng = random.Random(4)
    common_words = [f"word{i}" for i in range(40)]
    contents = [
        " ".join(
            rng.sample(common_words, rng.randint(30, 40))
            + rng.sample("abcdefghij", i % 6)
        )
        for i in range(300)
    ]
    expected = _expected_story_clusters(contents)
    assert 5 < len({story_id for _, story_id, _ in expected}) < 200
    actual_df = stories.story_clusters(
        _make_articles_df(spark, contents), leaders=2, tile_size=8
    )
    assert_same_rows(actual_df, expected)


def test_splits_boilerplate_buckets_but_not_near_duplicate_buckets(
    spark, no_broadcasts
):
    notices = _make_templated_notices(200)
    near_duplicates = [
        " ".join(f"story{i}" for i in range(60) if i != omitted)
        for omitted in range(30)
    ]
    texts_df = materialize(
        copies.distinct_texts(_make_articles_df(spark, notices + near_duplicates)),
        "texts",
    )
    members_df = texts_df.selectExpr("text_id", f"text_id >= {len(notices)} AS bucket")
    budgets_df = members_df.groupBy("bucket").agg(
        (F.count("*") ** 2 / 2).alias("budget")
    )

    candidates_df, unsplit_df = boilerplate.split_hot_buckets(
        members_df, budgets_df, texts_df, 0.8
    )
    true_pairs = {pair[:2] for pair in _find_near_duplicate_pairs(notices)}
    candidate_pairs = set(to_tuples(candidates_df))
    assert (
        len(true_pairs) > 40
        and true_pairs <= candidate_pairs
        and len(candidate_pairs) < 2 * len(true_pairs)
    )
    assert to_tuples(unsplit_df.groupBy("bucket").count()) == [
        (True, len(near_duplicates))
    ]


@pytest.mark.parametrize("size", [100, 400])
def test_mixed_hot_bucket_has_bounded_candidate_count(spark, size):
    notices = _make_templated_notices(size)
    contents = (
        notices + _make_near_duplicates("a", size) + _make_near_duplicates("b", size)
    )
    texts_df = materialize(
        copies.distinct_texts(_make_articles_df(spark, contents)), "texts"
    )
    story_expr = f"if(text_id < {len(notices)}, text_id, -1 - (text_id - {len(notices)}) div {size})"
    members_df = texts_df.selectExpr("text_id", "0 AS bucket", f"{story_expr} AS story")
    budgets_df = members_df.groupBy("bucket").agg((10.0 * F.count("*")).alias("budget"))

    candidates_df, unsplit_df = boilerplate.split_hot_buckets(
        members_df, budgets_df, texts_df, 0.8, "story"
    )
    true_pairs = {pair[:2] for pair in _find_near_duplicate_pairs(notices)}
    candidate_pairs = set(to_tuples(candidates_df))
    assert (
        unsplit_df.isEmpty()
        and true_pairs <= candidate_pairs
        and len(candidate_pairs) < 2 * len(true_pairs)
    )


def test_finds_near_duplicates_among_boilerplate(spark):
    contents = _make_templated_notices(200) + _make_near_duplicates("a", 30)
    actual = to_tuples(
        copies.find_near_duplicates(
            _make_articles_df(spark, contents), recall=0.9999, tile_size=8
        )
    )
    assert sorted(actual) == _find_near_duplicate_pairs(contents)


def test_finds_story_clusters_among_boilerplate(spark):
    contents = _make_templated_notices(400)
    actual_df = stories.story_clusters(
        _make_articles_df(spark, contents), leaders=2, tile_size=8
    )
    assert_same_rows(actual_df, _expected_story_clusters(contents))


def _make_articles_df(spark, contents: list[str]):
    rows = [{"record_id": i, "content": content} for i, content in enumerate(contents)]
    return odd_rows.make_df(spark, "articles", rows)


def _make_near_duplicates(prefix: str, count: int) -> list[str]:
    """Generate near duplicates of one story that also contain the notice template."""
    shared_words = [f"stock{i}" for i in range(15)] + [
        f"{prefix}{i}" for i in range(20)
    ]
    return [" ".join([*shared_words, f"{prefix}-edit{i}"]) for i in range(count)]


def _make_templated_notices(count: int) -> list[str]:
    """Generate texts from one template.

    Every tenth text has variants that narrowly meet or miss the similarity threshold.
    """
    template = [f"stock{i}" for i in range(15)]
    notices = []
    for i in range(count):
        unique_words, extra_words = [f"own{i}-{j}" for j in range(5)], [
            f"added{i}-{j}" for j in range(6)
        ]
        variants = (
            [
                unique_words[:1],
                unique_words[2:] + extra_words[:2],
                unique_words + extra_words[:5],
                unique_words + extra_words,
            ]
            if i % 10 == 0
            else []
        )
        notices += [" ".join(template + words) for words in [unique_words, *variants]]
    return notices


def _find_near_duplicate_pairs(contents: list[str]) -> list[tuple[int, int, float]]:
    indexed_pairs = combinations(enumerate(map(brute_force.words, contents)), 2)
    scored_pairs = [
        (a, b, brute_force.jaccard(words_a, words_b))
        for (a, words_a), (b, words_b) in indexed_pairs
    ]
    return [pair for pair in scored_pairs if pair[2] >= 0.8]


def _expected_story_clusters(contents: list[str]) -> list[tuple[int, int, int]]:
    signatures = list(map(brute_force.signature, contents))
    roots = brute_force.components(
        (a, b)
        for a, b, _ in _find_near_duplicate_pairs(contents)
        if signatures[a][:5] == signatures[b][:5]
        or signatures[a][5:] == signatures[b][5:]
    )
    story_ids = [roots.get(i, i) for i in range(len(contents))]
    return [
        (i, story_id, story_ids.count(story_id)) for i, story_id in enumerate(story_ids)
    ]
