"""Benchmark decontamination using size-partitioned MinHash containment search.

A short item and a long document have almost no Jaccard similarity even if one contains the other.
Following LSH Ensemble (Zhu et al., 2016), items are partitioned by size, and for each partition a
document is split into blocks of about that size. If a document contains a fraction ``t`` of an
item's ``q`` shingles, at any positions, then each MinHash value of the item collides with that of
some block of ``b`` shingles with probability at least ``t * q / (q + b)``. This bound sets the
number of hash functions. Every candidate is then verified by exact containment in the full document.
Items shorter than a shingle are partitioned by word count and matched using shingles of that width.
"""

import math
from collections.abc import Iterator
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    sort_array,
    struct,
)

from newsloom.functions.ids import random_int_below
from newsloom.llm.corpus import (
    broadcast,
    estimate_word_count,
    select_texts_with_id,
    slice_batches,
    materialize_and_free_shuffles,
)
from newsloom.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)
from newsloom.llm.words import mix64, normalise_texts, shingles, split_words
from newsloom.operators.stages import repartition_small_scan

# Ratio between the block lengths of consecutive size partitions.
_GROWTH_FACTOR = 4
_MIN_BLOCK_LENGTH = 4
_FILTER_BITS = 22


class ContainmentIndex:
    """In-memory index of shingle sets and MinHash signatures for a bounded number of items."""

    def __init__(
        self, items: pa.Table, width: int, threshold: float, miss_rate: float
    ) -> None:
        self._width, self._threshold = width, threshold
        ngrams, counts = shingles(
            normalise_texts(items["text"].combine_chunks()), width
        )
        self._item_ids = items["item_id"].combine_chunks().filter(counts > 0)
        item_indices = parent_indices(counts[counts > 0])
        order = np.lexsort((ngrams, item_indices))
        distinct = order[find_runs(item_indices[order], ngrams[order])[0]]
        self._grams = ngrams[distinct]
        self._sizes = np.bincount(item_indices[distinct])
        self._starts = lengths_to_offsets(self._sizes)[:-1]

        # Assign each item the smallest block length that exceeds half its size.
        lengths = _MIN_BLOCK_LENGTH * _GROWTH_FACTOR ** np.arange(16)
        self._block_lengths = lengths[
            np.searchsorted(2 * lengths, self._sizes, "right")
        ]
        collision_prob = threshold * (
            self._sizes / (self._sizes + self._block_lengths)
        ).min(initial=0.5)
        num_hashes = math.ceil(math.log(miss_rate) / math.log1p(-collision_prob))
        self._multipliers = mix64(np.arange(num_hashes)).astype(np.uint32) | 1

    def matches(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        ngrams, counts = shingles(normalise_texts(docs["text"]), self._width)
        rows, items = np.divmod(
            self._candidates(ngrams, counts), max(len(self._sizes), 1)
        )
        offsets = lengths_to_offsets(counts)
        containment = np.zeros(len(rows))
        for start, count in zip(*find_runs(rows)):
            doc_ngrams = np.sort(
                ngrams[offsets[rows[start]] : offsets[rows[start] + 1]]
            )
            containment[start : start + count] = self._share(
                items[start : start + count], doc_ngrams
            )
        is_match = containment >= self._threshold
        columns = docs["doc_id"].take(rows[is_match]), self._item_ids.take(
            items[is_match]
        )
        return pa.record_batch(
            [*columns, containment[is_match]], ["doc_id", "item_id", "containment"]
        )

    def _share(self, items: np.ndarray, doc_ngrams: np.ndarray) -> np.ndarray:
        """Return the fraction of each item's shingles in ``doc_ngrams``, which must be sorted."""
        sizes = self._sizes[items]
        item_ngrams = self._grams[concat_ranges(self._starts[items], sizes)]
        is_present = (
            doc_ngrams.take(np.searchsorted(doc_ngrams, item_ngrams), mode="clip")
            == item_ngrams
        )
        return np.add.reduceat(is_present, lengths_to_offsets(sizes)[:-1]) / sizes

    def _candidates(self, ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return ``row * num_items + item`` where an item shares a MinHash with a block of a row."""
        candidates, signatures, prev_length = [np.zeros(0, np.int64)], None, 1
        for length, item_hashes, items, prefilter in self._partitions:
            block_indices, counts = _split_into_blocks(counts, length // prev_length)
            if signatures is None:
                blocks = ngrams.astype(np.uint32)[block_indices]
                signatures = np.stack(
                    [(blocks * a).min(axis=0) for a in self._multipliers], axis=1
                )
            else:
                signatures = reduce(
                    np.minimum, (signatures.take(idx, axis=0) for idx in block_indices)
                )
            prev_length = length
            block_hashes = signatures.ravel()
            positions = np.flatnonzero(
                prefilter.take(block_hashes & (len(prefilter) - 1))
            )
            hit_starts = np.searchsorted(item_hashes, block_hashes[positions])
            hit_counts = (
                np.searchsorted(item_hashes, block_hashes[positions], "right")
                - hit_starts
            )
            rows = np.repeat(
                parent_indices(counts)[positions // len(self._multipliers)], hit_counts
            )
            candidates.append(
                rows * len(self._sizes) + items[concat_ranges(hit_starts, hit_counts)]
            )
        return np.unique(np.concatenate(candidates))

    @cached_property
    def _partitions(self) -> list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Sorted MinHash values, their item indices and a low-bit prefilter per block length."""
        ngrams = self._grams.astype(np.uint32)
        partitions = []
        signatures = np.stack(
            [np.minimum.reduceat(ngrams * a, self._starts) for a in self._multipliers]
        )
        for length in np.unique(self._block_lengths):
            items = np.flatnonzero(self._block_lengths == length)
            item_hashes = signatures[:, items].ravel()
            order = np.argsort(item_hashes)
            prefilter = np.zeros(
                1 << min(len(item_hashes).bit_length() + 6, _FILTER_BITS), bool
            )
            prefilter[item_hashes & (len(prefilter) - 1)] = True
            partitions.append(
                (length, item_hashes[order], items[order % len(items)], prefilter)
            )
        return partitions


def contained_items(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    threshold: float = 0.75,
    miss_rate: float = 1e-6,
    words_per_pass: int = 2_000_000,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``containment`` for each item found in a document.

    Containment is the fraction of the item's distinct ``width``-word shingles in the document, and
    must be at least ``threshold``. Case and punctuation are ignored. A pair exactly at the threshold
    is missed with probability at most ``miss_rate``; there are no false positives. The benchmark is
    broadcast in chunks of about ``words_per_pass`` words, each needing one scan and no shuffle.

    An item of fewer than ``width`` words matches wherever all its words appear consecutively. Null
    and empty texts match nothing. Texts are never truncated. Rows with a null ``doc_id`` are
    skipped, while a null ``item_id`` is passed through. Duplicate rows in either input produce
    duplicate matches. Other columns are ignored. If either input is empty, so is the result.
    """
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("threshold must be in (0, 1] and miss_rate in (0, 1)")
    texts = repartition_small_scan(select_texts_with_id(docs))
    items = benchmark.select("item_id", "text")
    id_type = items.schema["item_id"].dataType.simpleString()
    num_passes = estimate_word_count(items) // words_per_pass + 1
    results = []
    for pass_index in range(num_passes):
        chunk = items.filter(
            random_int_below(num_passes, struct("item_id", "text")) == pass_index
        ).toArrow()
        broadcast_indexes = broadcast(
            docs.sparkSession, _build_indexes(chunk, width, threshold, miss_rate)
        )
        results.append(
            materialize_and_free_shuffles(
                _search_indexes(texts, broadcast_indexes, id_type), "contained-items"
            )
        )
        broadcast_indexes.destroy()
    return reduce(DataFrame.union, results)


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, **search_options
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``item_ids`` and max ``containment`` per ``docs`` row.

    Rows with the same id get the same result, and rows with a null id are reported as clean.
    ``search_options`` are passed to ``contained_items``.
    """
    matches = (
        contained_items(docs, benchmark, **search_options)
        .groupBy("doc_id")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("containment").alias("containment"),
        )
    )
    return (
        docs.select("doc_id")
        .join(matches, "doc_id", "left")
        .select(
            "doc_id",
            col("containment").isNotNull().alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce("containment", lit(0.0)).alias("containment"),
        )
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **search_options) -> DataFrame:
    """Drop the rows of ``docs`` that ``contamination_report`` would flag, keeping all columns."""
    return docs.join(
        contained_items(docs, benchmark, **search_options).select("doc_id"),
        "doc_id",
        "anti",
    )


def _build_indexes(
    items: pa.Table, width: int, threshold: float, miss_rate: float
) -> list[ContainmentIndex]:
    """Build one index per shingle width in use: ``width``, or the word count of a shorter item."""
    widths = np.minimum(
        split_words(normalise_texts(items["text"].combine_chunks())).counts, width
    )
    return [
        ContainmentIndex(
            items.filter(widths == item_width), item_width, threshold, miss_rate
        )
        for item_width in np.unique(widths[widths > 0]).tolist()
    ]


def _search_indexes(texts: DataFrame, indexes: Broadcast, id_type: str) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, size=1 << 19):
            yield from (index.matches(batch) for index in indexes.value)

    return texts.mapInArrow(
        search_partition, f"doc_id long, item_id {id_type}, containment double"
    )


def _split_into_blocks(
    counts: np.ndarray, block_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split lists into blocks; return element indices (one column per block) and blocks per list.

    Each list's last block is padded with its last element, which does not affect the minimum.
    """
    block_counts = -(-counts // block_length)
    offsets = lengths_to_offsets(counts)
    block_starts = np.repeat(offsets[:-1], block_counts) + block_length * concat_ranges(
        0, block_counts
    )
    last_indices = np.repeat(offsets[1:] - 1, block_counts)
    return (
        np.minimum(block_starts + np.arange(block_length)[:, None], last_indices),
        block_counts,
    )
