"""Upserts on plain Parquet."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from newsloom.operators.skew import broadcast_if_small
from newsloom.operators.stages import file_column, prune_files
from newsloom.storage.batch_folder import BatchFolder, as_struct, label_of, sequence_of
from newsloom.storage.key_order import KEY_HASH, sort_by_key_hash, key_filter


@dataclass(frozen=True)
class _Segments:
    """Names of the snapshot and change batches that together cover a range of upserts."""

    snapshots: list[str]
    changes: list[str]

    @property
    def is_single(self) -> bool:
        return len(self.snapshots) + len(self.changes) == 1


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, where upsert cost scales with the batch size.

    ``merge`` reduces rows to one per key and must be associative and commutative, like "highest
    version wins" or a sum. An upsert appends its merged rows to ``changes``, and a read merges the
    stored segments.

    Compaction is tiered: every ``compact_after`` upserts are merged into a snapshot, that many
    snapshots into a larger one, and so on. Write amplification and the number of segments per read
    therefore grow only logarithmically with the number of upserts.

    Rows are sorted by the hash of ``looked_up_by``, so a lookup of a few keys reads only the
    Parquet pages that contain them. ``folder_per`` and ``only`` are passed to ``BatchFolder``.
    """

    path: str
    schema: StructType | str
    merge: Callable[[DataFrame], DataFrame]
    compact_after: int = 32
    folder_per: str | None = None
    only: str | None = None
    looked_up_by: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.compact_after < 2:
            raise ValueError("a snapshot is made from at least two parts")

    @property
    def changes(self) -> BatchFolder:
        """The change log, with one batch per upsert in write order."""
        return self._folder("changes")

    def has(self, spark: SparkSession, label: str) -> bool:
        return self.changes.has(spark, label)

    def upsert(self, df: DataFrame, label: str) -> None:
        """Upsert the rows, unless a batch with this label has already been applied."""
        spark = df.sparkSession
        batch_name = self.changes.append(self._arranged(df, is_snapshot=False), label)
        end, span = sequence_of(batch_name) + 1, 1
        while end % (span * self.compact_after) == 0:
            span *= self.compact_after
        if span > 1:
            df = self._rows(spark, self._live_parts(spark, end - span, end))
            self._snapshots.append(
                self._arranged(df, is_snapshot=True), f"{end - span}.{end}"
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current row for every key."""
        segments = self._live_parts(spark)
        return self._merged(self._rows(spark, segments), segments)

    def lookup(
        self, keys: DataFrame, columns: Sequence[Column | str] = ("*",)
    ) -> DataFrame:
        """Return the current rows for the given keys.

        ``columns`` must include those ``merge`` needs. Small key sets avoid shuffling the table.
        """
        return self._find(keys, self._key_filter(keys), columns)

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Like ``lookup``, but optimized for full rows with large text columns.

        For small key sets, scan the key columns first and read the text only from matching files.
        """
        predicate = self._key_filter(keys)
        should_prune = (
            predicate is not None and not self._live_parts(keys.sparkSession).is_single
        )
        return self._find(
            keys, predicate, ["*", file_column()] if should_prune else ["*"]
        )

    def versions(self, spark: SparkSession) -> DataFrame:
        """Return the unmerged row versions, at most one per key from each segment."""
        return self._rows(spark, self._live_parts(spark))

    @property
    def _snapshots(self) -> BatchFolder:
        """Compacted batches, each labelled ``<start>.<end>`` for the upsert range it covers."""
        return self._folder("snapshots")

    def _folder(self, name: str) -> BatchFolder:
        hash_fields = [StructField(KEY_HASH, LongType())] if self.looked_up_by else []
        schema = (
            StructType(as_struct(self.schema).fields + hash_fields)
            if hash_fields
            else self.schema
        )
        return BatchFolder(
            f"{self.path}/{name}", schema, "parquet", self.folder_per, self.only
        )

    def _arranged(self, df: DataFrame, is_snapshot: bool) -> DataFrame:
        merged = self.merge(df)
        return (
            sort_by_key_hash(merged, self.looked_up_by, is_snapshot)
            if self.looked_up_by
            else merged
        )

    def _key_filter(self, keys: DataFrame) -> Column | None:
        if not self.looked_up_by:
            return None
        return key_filter(
            keys.select(*self.looked_up_by), self.versions(keys.sparkSession)
        )

    def _find(
        self, keys: DataFrame, predicate: Column | None, columns: Sequence[Column | str]
    ) -> DataFrame:
        segments = self._live_parts(keys.sparkSession)
        versions = self._rows(keys.sparkSession, segments, columns, predicate)
        matched = versions.join(broadcast_if_small(keys), keys.columns, "left_semi")
        return self._merged(prune_files(matched), segments)

    def _merged(self, versions: DataFrame, segments: _Segments) -> DataFrame:
        """Merge row versions. A single segment was merged on write, so it skips the shuffle."""
        return versions if segments.is_single else self.merge(versions)

    def _rows(
        self,
        spark: SparkSession,
        segments: _Segments,
        columns: Sequence[Column | str] = ("*",),
        predicate: Column | None = None,
    ) -> DataFrame:
        def filter_and_select(segment_df: DataFrame) -> DataFrame:
            filtered = segment_df if predicate is None else segment_df.filter(predicate)
            return filtered.select(*columns).drop(KEY_HASH)

        df = filter_and_select(self.changes.read(spark, segments.changes))
        if not segments.snapshots:
            return df
        return df.unionByName(
            filter_and_select(self._snapshots.read(spark, segments.snapshots))
        )

    def _live_parts(
        self, spark: SparkSession, start: int = 0, end: float = math.inf
    ) -> _Segments:
        """Return the fewest segments covering the upserts in ``[start, end)``, by default all."""
        longest_by_start = {}
        for name in self._snapshots.batches(spark):
            range_start, range_end = map(int, label_of(name).split("."))
            if range_end <= end:
                longest_by_start[range_start] = max(
                    longest_by_start.get(range_start, ()), (range_end, name)
                )
        snapshots = []
        while start in longest_by_start:
            start, name = longest_by_start[start]
            snapshots.append(name)
        changes = [
            name
            for name in self.changes.batches(spark)
            if start <= sequence_of(name) < end
        ]
        return _Segments(snapshots, changes)
