"""Find text pairs whose sketches are close in Hamming distance, without a shuffle per hash table.

Only each text's id and sketch are shuffled, into a few coarse buckets. The many fine-grained LSH
tables that a large archive needs are built by sampling sketch bits within each bucket, so they are
never shuffled or stored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
)

from newsloom.functions.ids import random_int_below
from newsloom.operators.pairs import (
    TILE_SIZE,
    bucket_pairs,
    oversized_buckets,
    distinct_pairs,
)
from newsloom.operators.skew import lookup_join
from newsloom.operators.stages import task_count_for_rows
from newsloom.storage.scratch import materialize

SKETCH_WORDS = [f"sketch{word}" for word in range(4)]
_SKETCH_BITS = 64 * len(SKETCH_WORDS)

# Minimum recall within a bucket for pairs at the distance threshold. The fine-grained tables target
# a higher recall because they all sample the same sketch, so their misses are correlated.
BUCKET_RECALL = 0.8
_TARGET_RECALL = 0.9

# A task holds at most two splits of a bucket and buffers roughly one batch of pairs.
_SPLIT_SIZE = 2**19
_PAIRS_PER_BATCH = 2**20


@dataclass(frozen=True)
class SketchSearch:
    """LSH search for sketch pairs whose per-bit mismatch probability is at most ``separated``."""

    separated: float
    seed: int
    tile_size: int = TILE_SIZE
    share_size: int = _SPLIT_SIZE

    @property
    def most_differing_bits(self) -> int:
        expected = _SKETCH_BITS * self.separated
        return math.ceil(expected + 4 * math.sqrt(expected * (1 - self.separated)))

    def in_bucket(self, members: pa.Table) -> Iterator[pa.RecordBatch]:
        """Yield one bucket's similar pairs, then the texts in oversized collision groups.

        The latter are unpaired, with the text id in ``text_a`` and the bucket id in ``crowd``.
        """
        members = members.sort_by("text_id")
        ids = members["text_id"].to_numpy()
        bucket = members["bucket"][0].as_py()
        words = np.stack([members[word].to_numpy() for word in SKETCH_WORDS]).view(
            np.uint64
        )
        is_overflow = np.zeros(len(ids), dtype=bool)
        pair_buffer = []

        def flush_pairs() -> pa.RecordBatch:
            left, right = np.divmod(np.unique(np.concatenate(pair_buffer)), len(ids))
            pair_buffer.clear()
            return _to_pair_batch(ids[left], ids[right], None)

        num_buffered = 0
        for indices, run_sizes in self._fine_tables(words, bucket):
            is_overflow[indices[np.repeat(run_sizes > self.tile_size, run_sizes)]] = (
                True
            )
            for left, right in _pairs_within_runs(indices, run_sizes, self.tile_size):
                left, right = self._alike(words, left, right)
                pair_buffer.append(left * len(ids) + right)
                num_buffered += len(left)
                if num_buffered >= _PAIRS_PER_BATCH:
                    num_buffered = 0
                    yield flush_pairs()
        if num_buffered:
            yield flush_pairs()
        yield _to_pair_batch(ids[is_overflow], None, np.full(is_overflow.sum(), bucket))

    def _fine_tables(
        self, words: np.ndarray, bucket: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """For each table, yield row indices sorted into runs of equal hash, and the run sizes."""
        indices = np.arange(words.shape[1], dtype=np.uint64)
        num_bits = len(indices).bit_length() + 1
        index_mask = np.uint64(2**num_bits - 1)
        rng = np.random.default_rng([self.seed, bucket % 2**64])
        for _ in range(
            tables_for_recall(_TARGET_RECALL, (1 - self.separated) ** num_bits)
        ):
            masks = np.packbits(rng.permutation(_SKETCH_BITS) < num_bits).view(
                np.uint64
            )
            keys = np.zeros_like(indices)
            for word, mask in zip(words, masks):
                keys ^= word & mask
                keys ^= keys >> 32
                keys *= rng.integers(2**64, dtype=np.uint64) | 1
            # Pack the row index into the key's low bits, since sort is much faster than argsort.
            sorted_keys = np.sort(keys & ~index_mask | indices)
            starts = (
                np.flatnonzero((sorted_keys[1:] ^ sorted_keys[:-1]) > index_mask) + 1
            )
            yield (sorted_keys & index_mask).view(np.int64), np.diff(
                starts, prepend=0, append=len(indices)
            )

    def _alike(self, words: np.ndarray, left: np.ndarray, right: np.ndarray):
        """Keep the row index pairs whose sketches are within the Hamming distance threshold."""
        hamming_distance = np.zeros(len(left), dtype=np.uint16)
        for word in words:
            hamming_distance += np.bitwise_count(word[left] ^ word[right])
        is_similar = hamming_distance <= self.most_differing_bits
        return left[is_similar], right[is_similar]


def similar_pairs(members: DataFrame, search: SketchSearch) -> DataFrame:
    """Return the distinct similar pairs found in any ``bucket``, with ``text_a < text_b``.

    ``members`` must include ``text_id`` and the ``SKETCH_WORDS`` columns, and is read several
    times. Texts in oversized collision groups fall back to a tiled comparison across the cluster.
    """

    def search_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from search.in_bucket(pa.Table.from_batches(batches))

    members = members.filter(col("text_id").isNotNull())
    keys = ["bucket", "shares"]
    num_tasks = task_count_for_rows(members.sparkSession, members.count())
    groups = (
        _split_large_buckets(members, search.share_size)
        .repartition(num_tasks, *keys)
        .groupBy(*keys)
    )
    raw_results = groups.applyInArrow(
        search_bucket, "text_a long, text_b long, crowd long"
    )
    results = materialize(raw_results.distinct(), "sketch-pairs")
    pairs = results.filter(col("text_a") < col("text_b")).drop("crowd")
    overflow = results.filter(col("crowd").isNotNull())
    if overflow.isEmpty():
        return pairs

    overflow_ids = overflow.select(
        col("text_a").alias("text_id"), col("crowd").alias("bucket")
    )
    sketches = members.select("text_id", *SKETCH_WORDS).distinct()
    overflow_sketches = materialize(overflow_ids.join(sketches, "text_id"), "crowds")
    candidates = bucket_pairs(
        overflow_sketches, ["bucket"], "text_id", search.tile_size
    )
    hamming_distance = sum(
        expr(f"bit_count(a.{word} ^ b.{word})") for word in SKETCH_WORDS
    )
    overflow_pairs = distinct_pairs(
        candidates.filter(hamming_distance <= search.most_differing_bits)
    )
    return pairs.union(overflow_pairs).distinct()


def _split_large_buckets(members: DataFrame, split_size: int) -> DataFrame:
    """Split buckets too large for one task, adding ``shares`` to identify each pair of splits."""
    oversized = oversized_buckets(members, ["bucket"], split_size)
    if oversized is None:
        return members.withColumn("shares", lit(0))
    num_splits = coalesce("tiles", lit(2))
    split_id = random_int_below(num_splits, "text_id")
    other_splits = explode(array_remove(sequence(lit(0), num_splits - 1), split_id))
    joined = lookup_join(members, oversized.drop("size"), ["bucket"], "text_id", "left")
    split_pair_id = least(split_id, "other") * num_splits + greatest(split_id, "other")
    return joined.withColumn("other", other_splits).select(
        *members.columns, split_pair_id.alias("shares")
    )


def tables_for_recall(recall: float, match_prob: float) -> int:
    """Return the number of tables needed for ``recall``, given the per-table match probability."""
    return math.ceil(math.log(1 - recall) / math.log1p(-match_prob))


def _pairs_within_runs(indices: np.ndarray, run_sizes: np.ndarray, max_run_size: int):
    """Yield all index pairs within runs of at most ``max_run_size`` rows, by increasing offset."""
    remaining = (
        np.repeat(np.cumsum(run_sizes) * (run_sizes <= max_run_size), run_sizes)
        - np.arange(len(indices))
        - 1
    )
    positions = np.flatnonzero(remaining > 0)
    offset = 1
    while len(positions):
        yield indices[positions], indices[positions + offset]
        positions = positions[remaining[positions] > offset]
        offset = offset + 1


def _to_pair_batch(
    text_a: np.ndarray, text_b: np.ndarray | None, overflow_buckets: np.ndarray | None
):
    columns = [
        (
            pa.nulls(len(text_a), pa.int64())
            if values is None
            else pa.array(values, pa.int64())
        )
        for values in (text_a, text_b, overflow_buckets)
    ]
    return pa.record_batch(columns, ["text_a", "text_b", "crowd"])
