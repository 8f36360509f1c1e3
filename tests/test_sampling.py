"""Tests for uniform and recency-biased sampling in batch and streaming queries."""

import math
import statistics
from collections import Counter

import pytest
from pyspark.sql.functions import col, desc, expr

from newsloom.functions.ids import DEFAULT_SEED, random_int_below
from newsloom.operators import sampling
from newsloom.operators.stages import file_column
from newsloom.storage.scratch import write_table
from tests import brute_force
from tests.comparing import assert_same_rows, to_tuples
from tests.running import parametrize_queries

ALL_FOLDERS = ("odd", "medium", "empty")


def ids(df) -> set[int]:
    return {row[0] for row in df.select("id").collect()}


@pytest.mark.parametrize(
    "population, size", [(0, 5), (4, 5), (5, 5), (6, 5), (50_000, 5), (9, 0)]
)
def test_sample_size_is_capped_at_population_size(spark, population, size):
    sampled_ids = ids(sampling.uniform_sample(spark.range(population), size, "id"))
    assert len(sampled_ids) == min(population, size)


def test_sample_depends_on_seed_not_partitioning_or_order(spark):
    df = spark.range(5_000)
    baseline_ids = ids(sampling.uniform_sample(df, 50, "id"))
    for variant_df in df.coalesce(1), df.repartition(16), df.orderBy(desc("id")):
        assert ids(sampling.uniform_sample(variant_df, 50, "id")) == baseline_ids
    assert ids(sampling.uniform_sample(df, 50, "id", seed=1)) != baseline_ids

    small_df, large_df = (
        sampling.uniform_sample(df.filter(c), 50, "id") for c in ("id < 9", "id >= 9")
    )
    assert (
        ids(sampling.merge_samples(small_df.union(large_df), 50, "id")) == baseline_ids
    )


def test_file_skipping_does_not_change_sample(spark, tmp_path):
    df = spark.range(100_000, numPartitions=150).withColumn("group", col("id") % 2)
    stored_df = write_table(df, f"{tmp_path}/rows").select("*", file_column())
    for sample_fn in (
        lambda input_df: sampling.uniform_sample(input_df, 3, "id"),
        lambda input_df: sampling.sample_per_group(input_df, ["group"], 3, "id"),
    ):
        assert_same_rows(sample_fn(stored_df), to_tuples(sample_fn(df)))


def test_all_subsets_are_equally_likely(spark):
    df = spark.range(25_000).withColumn("group", expr("id div 5"))
    sampled_ids = sorted(ids(sampling.sample_per_group(df, ["group"], 2, "id")))
    pair_counts = Counter(
        (a % 5, b % 5) for a, b in zip(sampled_ids[::2], sampled_ids[1::2])
    )
    # 27.9 is the chi-squared critical value at p = 0.001 for ten pairs (9 degrees of freedom).
    assert (
        len(pair_counts) == 10
        and sum((count - 500) ** 2 / 500 for count in pair_counts.values()) < 27.9
    )


@pytest.mark.parametrize(
    "cuts", [(0, 900), (0, 3, 3, 40, 900)], ids=["one batch", "several"]
)
def test_recency_biased_sample_matches_sequential_algorithm(spark, cuts):
    size, input_df = 10, spark.range(0, 900, 3)
    slot_by_id = dict(
        input_df.select("id", random_int_below(size, "id", DEFAULT_SEED)).collect()
    )
    expected = {}
    for i, row_id in enumerate(sorted(slot_by_id)):
        expected[i if i < size else slot_by_id[row_id]] = (
            row_id,
            len(slot_by_id) - 1 - i,
        )

    sample_df = spark.createDataFrame([], "id long, slot int, age long")
    for start, end in zip(cuts, cuts[1:]):
        batch_df = input_df.filter(col("id").between(start, end - 1))
        updates_df, batch_size = sampling.latest_per_slot(
            batch_df, size, sample_df.count(), ["id"]
        )
        sample_df = sampling.replace_slots(sample_df, updates_df, batch_size)
    assert {
        row["slot"]: (row["id"], row["age"]) for row in sample_df.collect()
    } == expected


@parametrize_queries("uniform_article_sample", on=ALL_FOLDERS)
def test_archive_sample_is_uniformly_distributed(answer, folders, query, folder):
    sample = answer(query, folder)
    articles = brute_force.table(folders[folder], "articles")
    index_by_row = {
        tuple(row[name] for name in sample.column_names): i
        for i, row in enumerate(articles)
    }
    sampled_indices = {index_by_row[row] for row in to_tuples(sample)}
    assert len(sampled_indices) == sample.num_rows == min(400, len(articles))
    if len(articles) > 400:
        quartile_counts = Counter(
            4 * index // len(articles) for index in sampled_indices
        )
        assert all(55 <= quartile_counts[quartile] <= 145 for quartile in range(4))


@parametrize_queries("per_source_sample", on=ALL_FOLDERS)
def test_sample_is_stratified_by_source_with_weights(answer, folders, query, folder):
    sources = brute_force.group_articles_by(folders[folder], "source_domain")
    samples = brute_force.group_by(to_tuples(answer(query, folder)), lambda row: row[1])
    assert samples.keys() == sources.keys()
    for source, rows in sources.items():
        size = min(15, len(rows))
        candidates = {
            (r["record_id"], source, r["title"], len(rows), len(rows) / size)
            for r in rows
        }
        assert (
            len(samples[source])
            == len(candidates.intersection(samples[source]))
            == size
        )


@parametrize_queries("merged_daily_samples", on=ALL_FOLDERS)
def test_merged_daily_samples_match_global_sample(answer, folders, query, folder):
    articles = brute_force.table(folders[folder], "articles")
    daily_counts = Counter(row["ingested_at"].date() for row in articles)
    global_sample_ids = set(
        answer("uniform_article_sample", folder)["record_id"].to_pylist()
    )
    expected = [
        (
            row["record_id"],
            day := row["ingested_at"].date(),
            daily_counts[day],
            row["title"],
        )
        for row in articles
        if row["record_id"] in global_sample_ids
    ]
    assert_same_rows(to_tuples(answer(query, folder)), expected)


@parametrize_queries("sample_sentiment_estimate", on=("odd", "large", "empty"))
def test_sentiment_estimates_are_within_error_bounds(answer, folders, query, folder):
    scorer = brute_force.make_sentiment_scorer(folders[folder])
    groups = brute_force.group_articles_by(folders[folder], "category")
    estimates = to_tuples(answer(query, folder))
    assert sorted(row[0] for row in estimates) == sorted(groups)
    for category, count, sample_size, mean, std_error in estimates:
        scores = [scorer(row["content"]) for row in groups[category]]
        assert (count, sample_size) == (len(scores), min(400, len(scores)))
        stddev = statistics.stdev(scores) if count > 1 else 0
        true_std_error = stddev * math.sqrt((1 - sample_size / count) / sample_size)
        assert mean == pytest.approx(
            statistics.fmean(scores), abs=4 * true_std_error + 1e-12
        )
        assert std_error == pytest.approx(true_std_error, rel=0.25)


@parametrize_queries("sampled_sentiment_stream", on=("odd", "large", "empty"))
def test_each_batch_is_sampled_and_scored(answer, folders, query, folder):
    scorer = brute_force.make_sentiment_scorer(folders[folder])
    messages = brute_force.table(folders[folder], "article_messages")
    batches = brute_force.group_by(
        to_tuples(answer(query, folder)), lambda row: row[1:3]
    )
    assert sum(size for _, size in batches) == len(messages) and len(batches) == (
        3 if messages else 0
    )
    for (batch_no, batch_size), sample in sorted(batches.items()):
        batch = messages[:batch_size]
        messages = messages[batch_size:]
        index_by_row = {}
        for index, message in enumerate(batch):
            keys = ("articleID", "sourceDomain", "title", "content")
            *fields, content = brute_force.extract_message_fields(message, *keys)
            content = brute_force.or_default(content, "No Content")
            sentiment = (
                scorer(content),
                brute_force.classify_sentiment(scorer(content), 0.5),
            )
            index_by_row[
                message["message_id"],
                batch_no,
                batch_size,
                *fields,
                content,
                *sentiment,
            ] = index
        sampled_indices = {index_by_row[row] for row in sample}
        assert len(sampled_indices) == len(sample) == min(400, batch_size)
        assert (
            batch_size <= 400
            or 140 <= sum(index < batch_size / 2 for index in sampled_indices) <= 260
        )


@parametrize_queries("article_reservoir_stream", on=ALL_FOLDERS)
def test_streaming_reservoir_matches_global_sample(
    spark, answer, folders, query, folder
):
    messages = brute_force.table(folders[folder], "article_messages")
    valid_messages = {
        m["message_id"]: m
        for m in messages
        if brute_force.parse_json_object(m["msg_value"]) is not None
    }
    df = spark.createDataFrame(
        [(message_id,) for message_id in valid_messages], "id long"
    )
    keys = ("articleID", "title", "description", "content", "publishedDate", "url")
    expected = [
        (
            message_id,
            *brute_force.extract_message_fields(valid_messages[message_id], *keys),
        )
        for message_id in ids(sampling.uniform_sample(df, 15, "id"))
    ]
    assert_same_rows(to_tuples(answer(query, folder)), expected)


@parametrize_queries("headline_recent_reservoir_stream", on=ALL_FOLDERS)
def test_recency_biased_reservoir_favours_recent_messages(
    answer, folders, query, folder
):
    newest_first = brute_force.table(folders[folder], "headline_messages")[::-1]
    reservoir = to_tuples(answer(query, folder))
    assert sorted(row[1] for row in reservoir) == list(
        range(min(100, len(newest_first)))
    )
    for message_id, _, age, *fields in reservoir:
        message = newest_first[age]
        assert message["message_id"] == message_id
        assert tuple(fields) == brute_force.extract_message_fields(
            message, "headline", "url", "content"
        )
    ages = {row[2] for row in reservoir}
    assert len(ages) == len(reservoir) and min(ages, default=0) == 0
    assert len(newest_first) < 1000 or 60 <= statistics.fmean(ages) <= 145
