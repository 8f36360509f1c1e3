"""Tests for jobs on large inputs and on topics whose message IDs are not in arrival order."""

import json
from collections import Counter
from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path
from typing import ClassVar

import pytest
from pyspark.sql.functions import shiftleft

from newsloom.operators import history, sampling
from newsloom.operators.sentiment import Lexicon
from newsloom.sources.topics import FolderTopic, KafkaTopic, header
from newsloom.storage import files
from newsloom.streaming import alerts, headline_sentiment, replay, reservoirs, runner
from newsloom.streaming.runner import TRIGGER_AVAILABLE_NOW, await_queries
from tests import odd_rows
from tests.comparing import assert_same_rows, records, to_tuples


@dataclass(frozen=True)
class FakeBroker(FolderTopic):
    arrival_order: ClassVar = KafkaTopic.arrival_order


def delivered(spark, messages: list[dict] | None = None) -> FolderTopic:
    feed = replay.create_topic_feed(
        odd_rows.make_df(spark, "headline_messages", messages), waves=1
    )
    feed.deliver(0)
    return feed.source


def test_lexicon_too_large_to_inline_matches_inlined_results(spark, answer, tmp_path):
    padding_df = spark.range(100_001).selectExpr(
        "concat('unused', id)", "cast(1 AS decimal(3, 2))"
    )
    large_lexicon = Lexicon(odd_rows.make_df(spark, "polarity_words").union(padding_df))
    source = delivered(spark)
    output_path = f"{tmp_path}/out"
    jobs = headline_sentiment
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    temp_dirs_before = set(checkpoint_dir.glob("*-text*"))
    await_queries(
        [
            jobs.write_scored_json(
                spark,
                source,
                large_lexicon,
                f"{output_path}/json",
                f"{tmp_path}/c1",
                TRIGGER_AVAILABLE_NOW,
            ),
            jobs.count_hourly(
                spark,
                source,
                large_lexicon,
                output_path,
                f"{tmp_path}/c2",
                TRIGGER_AVAILABLE_NOW,
            ),
            *jobs.watch_sentiment(
                spark,
                source,
                large_lexicon,
                f"{tmp_path}/c3",
                output_path,
                TRIGGER_AVAILABLE_NOW,
            ),
        ]
    )
    assert set(checkpoint_dir.glob("*-text*")) == temp_dirs_before

    inlined_result = answer("headline_sentiment_json_sink", "odd")
    assert_same_rows(
        jobs.scored_json(f"{output_path}/json").read(spark), to_tuples(inlined_result)
    )
    class_columns = ["message_id", "sentiment_category"]
    view_df = jobs.view_folder(output_path, "class").read(spark).select(class_columns)
    assert_same_rows(view_df, to_tuples(inlined_result.select(class_columns)))
    expected_hourly = answer("stream_hourly_sentiment", "odd")
    assert_same_rows(
        jobs.hourly_table(output_path).read(spark), to_tuples(expected_hourly)
    )


def test_remove_session_folder_ignores_non_session_paths(spark, tmp_path):
    files.remove_session_folder(spark, str(tmp_path))
    assert tmp_path.exists()


def test_console_sink_prints_every_row_of_a_large_batch(spark, tmp_path, capsys):
    spark.range(100_500).write.parquet(f"{tmp_path}/in")
    stream_df = spark.readStream.schema("id bigint").parquet(f"{tmp_path}/in")
    await_queries(
        runner.write_to_console(stream_df, f"{tmp_path}/c", TRIGGER_AVAILABLE_NOW)
    )
    header_line, *lines = capsys.readouterr().out.splitlines()
    assert header_line == "Batch 0: id" and sorted(map(int, lines)) == list(
        range(100_500)
    )


def test_recency_reservoir_supports_many_slots(spark):
    sample_df, input_count = sampling.latest_per_slot(
        spark.range(50_000), 20_000, 0, ["id"]
    )
    rows = records(sample_df)
    assert input_count == 50_000 and sorted(row["slot"] for row in rows) == list(
        range(20_000)
    )
    assert all(row["id"] + row["age"] == 49_999 for row in rows)


def test_range_blocks_are_balanced_for_sparse_ids(spark, no_broadcasts):
    sparse_df = spark.range(10_000).select(shiftleft("id", 16).alias("id"))
    block_sizes = (
        history.assign_range_blocks(sparse_df, ["id"])
        .groupBy("block")
        .count()
        .collect()
    )
    assert len(block_sizes) == 8 and max(row["count"] for row in block_sizes) < 2_500


@pytest.fixture(scope="module")
def lopsided(spark) -> FakeBroker:
    """Return a topic with skewed offsets and alternating message sentiment.

    Messages are assigned round-robin to six partitions; partition 0 has much higher offsets.
    """
    messages = [
        {
            "message_id": (i // 6 + 10**6 * (i % 6 == 0) << 16) + i % 6,
            "partition_no": i % 6,
            "sent_at": odd_rows.START_TIME + timedelta(seconds=i),
            "msg_value": json.dumps(
                {
                    "id": "o",
                    "url": "u",
                    "headline": str(i),
                    "content": ["good", "bad"][i % 2],
                }
            ).encode(),
        }
        for i in range(6_000)
    ]
    return FakeBroker(delivered(spark, messages).path)


def test_recency_reservoir_samples_every_partition(spark, lopsided, tmp_path):
    paths = str(tmp_path), f"{tmp_path}/c"
    await_queries(
        reservoirs.keep_recent_sample(
            spark, lopsided, *paths, poll_seconds=TRIGGER_AVAILABLE_NOW
        )
    )
    sample = records(
        reservoirs.get_recency_reservoir_folder(str(tmp_path)).read_newest(spark)
    )
    assert len(Counter(row["message_id"] % 2**16 for row in sample)) == 6
    assert all(int(row["headline"]) + row["age"] == 5_999 for row in sample)


def test_first_and_last_messages_are_selected_by_timestamp(
    spark, lexicon, lopsided, tmp_path
):
    deduplicated_topic = FolderTopic(f"{tmp_path}/firsts")
    output_path = str(tmp_path)
    await_queries(
        [
            alerts.pass_first_sightings(
                spark,
                lopsided,
                deduplicated_topic,
                f"{output_path}/c1",
                TRIGGER_AVAILABLE_NOW,
            ),
            headline_sentiment.track_outlets(
                spark,
                lopsided,
                lexicon,
                output_path,
                f"{output_path}/c2",
                TRIGGER_AVAILABLE_NOW,
            ),
        ]
    )
    assert to_tuples(
        deduplicated_topic.read(spark).select(header("message_id", "long"))
    ) == [(10**6 << 16,)]
    state_df = headline_sentiment.outlet_table(output_path).read(spark)
    assert to_tuples(state_df.select("flips", "last_headline")) == [(5_999, "5999")]
