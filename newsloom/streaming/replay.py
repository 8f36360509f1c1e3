"""Backfill by replaying a stored log through a streaming job.

The log is split into ranges of consecutive IDs, called waves. After each wave is delivered, the job
starts, processes it and stops, so every wave after the first resumes from the checkpoint. A wave
has one file per scan task, so its batch uses the whole cluster.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from newsloom.operators.stages import repartition_small_scan
from newsloom.sources.landed import LandingFolder
from newsloom.sources.topics import FolderTopic
from newsloom.storage import files
from newsloom.storage.batch_folder import JSON_WRITE_OPTIONS
from newsloom.storage.scratch import scratch_folder
from newsloom.streaming.runner import await_queries

DEFAULT_NUM_WAVES = 3


@dataclass(frozen=True)
class ReplayFeed:
    """A log that is staged once and then moved into ``source`` one wave at a time."""

    spark: SparkSession
    source: FolderTopic | LandingFolder
    staging: str
    waves: int
    has_subfolders: bool = False

    def deliver(self, wave: int) -> None:
        wave_dir = f"{self.staging}/wave={wave}"
        names = files.list_names(self.spark, wave_dir)
        if self.has_subfolders:
            moves = [
                (f"{wave_dir}/{name}", f"{self.source.path}/{name}") for name in names
            ]
        else:
            moves = [(wave_dir, self.source.path)] if names else []
        for staged_dir, target_dir in moves:
            files.make_folder(self.spark, target_dir)
            files.commit_folder(
                self.spark, staged_dir, f"{target_dir}/{wave:010d}-replay"
            )


def create_topic_feed(
    messages: DataFrame, waves: int = DEFAULT_NUM_WAVES, wave_col: Column | None = None
) -> ReplayFeed:
    """Stage a message log for a scratch topic. ``wave_col`` overrides the default split by ID."""
    spark = messages.sparkSession
    folder = scratch_folder(spark, "replay")
    wave_col = assign_wave_number(messages, waves) if wave_col is None else wave_col
    repartition_small_scan(messages).withColumn("wave", wave_col).write.partitionBy(
        "wave"
    ).parquet(f"{folder}/staged")
    return ReplayFeed(spark, FolderTopic(f"{folder}/topic"), f"{folder}/staged", waves)


def create_file_feed(
    df: DataFrame,
    table: str,
    waves: int = DEFAULT_NUM_WAVES,
    folder_per: str | None = None,
) -> ReplayFeed:
    """Stage a raw table as JSON landing files, optionally partitioned by column ``folder_per``."""
    spark = df.sparkSession
    folder = scratch_folder(spark, "replay")
    partition_cols = {"wave": assign_wave_number(df, waves)}
    if folder_per:
        partition_cols["feed"] = col(folder_per)
    writer = (
        repartition_small_scan(df)
        .withColumns(partition_cols)
        .write.partitionBy(*partition_cols)
    )
    writer.options(**JSON_WRITE_OPTIONS).json(f"{folder}/staged")
    landing = LandingFolder(f"{folder}/landed", table)
    return ReplayFeed(
        spark, landing, f"{folder}/staged", waves, has_subfolders=bool(folder_per)
    )


def assign_wave_number(df: DataFrame, waves: int) -> Column:
    """Return a zero-based wave number, bucketing by approximate quantiles of the first column."""
    row_id = col(df.columns[0])
    if waves == 1:
        return lit(0)
    probabilities = [wave / waves for wave in range(1, waves)]
    boundaries = df.agg(percentile_approx(row_id, probabilities)).first()[0] or []
    return sum(((row_id > boundary).cast("int") for boundary in boundaries), lit(0))


def replay(
    start_queries: Callable[[], StreamingQuery | Sequence[StreamingQuery]],
    *feeds: ReplayFeed,
) -> None:
    """Deliver the feeds one wave at a time, running the queries after each wave.

    ``start_queries`` must start queries that process all available input and then stop.
    """
    for wave in range(max(feed.waves for feed in feeds)):
        for feed in feeds:
            feed.deliver(wave)
        await_queries(start_queries())
