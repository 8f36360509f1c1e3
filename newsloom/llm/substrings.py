"""Substring deduplication across documents, with a count-min sketch as a prefilter.

A corpus has one sliding window per word, and most are unique. Two passes avoid grouping them all:

1. Build a count-min sketch (Cormode and Muthukrishnan, 2005) per batch and merge the sketches. A
   window's sketch key is its anchor (minimizer): the minimum hash of its n-grams of half the window
   length. Identical windows have the same anchor, so counts are never underestimated. Adjacent
   windows usually share an anchor, so one update covers about a dozen windows.
2. Group only the windows with an estimated count of at least two, by a 128-bit fingerprint of all
   their words. The prefilter therefore has no false negatives.

The sketch grows with the corpus and stays sharded on the executors; it is never collected or
broadcast. Duplicates found within a batch skip the lookup and are partitioned by document, so a
passage that occurs in most documents does not cause skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array, struct

from newsloom.llm.corpus import (
    estimate_word_count,
    sort_partitions,
    select_texts_with_id,
    deduplicate_by_id,
    slice_batches,
    materialize_and_free_shuffles,
    unique_column_name,
    with_derived_columns,
)
from newsloom.llm.packets import PacketLayout, choose_block_count, group_by_block
from newsloom.llm.ragged import (
    get_bytes_and_offsets,
    list_lengths,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    to_binary_array,
    to_list_array,
)
from newsloom.llm.words import (
    PADDING,
    ngram_hashes,
    mix64,
    sliding_reduce,
    split_words,
    word_hashes,
)
from newsloom.operators.stages import repartition_small_scan

_COUNT_LAYOUT = PacketLayout(cell=np.uint32, count=np.uint8)
_SPAN_LAYOUT = PacketLayout(
    anchor=np.uint64, doc=np.int64, first=np.int32, length=np.int32, known=bool
)
_WINDOW_LAYOUT = PacketLayout(
    high=np.uint64, low=np.uint64, doc=np.int64, first=np.int32, known=bool
)
_REPEATED_WINDOW_LAYOUT = PacketLayout(doc=np.int64, first=np.int32)


@dataclass(frozen=True)
class ShardedCountMin:
    """Dimensions of a sharded count-min sketch that stores all counters for a key in one shard."""

    shards: int
    width: int
    depth: int = 3

    def partial(self, keys: np.ndarray) -> pa.RecordBatch:
        """Build a sparse partial sketch of ``keys``: the nonzero counters, capped at two."""
        shard_size = self.depth * self.width
        global_cells = (keys % self.shards) * shard_size + self._cells(keys)
        cells, counts = np.unique(global_cells, return_counts=True)
        return _COUNT_LAYOUT.pack(
            cells // shard_size, cells % shard_size, np.minimum(counts, 2)
        )

    def merge(self, partials: pa.Table) -> pa.Table:
        """Merge one shard's partial sketches into a bitmap of the counters that reached two."""
        counters = np.zeros(self.depth * self.width, np.uint32)
        cells, counts = _COUNT_LAYOUT.unpack(partials)
        np.add.at(counters, cells, counts.astype(np.uint32))
        bitmap = np.packbits(counters > 1, bitorder="little").tobytes()
        return pa.table({"block": partials["block"][:1], "twice": [bitmap]})

    def may_repeat(self, shard: pa.Table, keys: np.ndarray) -> np.ndarray:
        """Return a mask of the keys whose estimated count in ``shard`` is at least two."""
        bitmap, _ = get_bytes_and_offsets(shard["twice"].combine_chunks())
        cells = self._cells(keys)
        return (bitmap[cells >> 3] >> (cells & 7) & 1).all(axis=0)

    def _cells(self, keys: np.ndarray) -> np.ndarray:
        rows = np.arange(self.depth, dtype=np.uint64)[:, None]
        return rows * self.width + mix64(keys + rows) % self.width


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, counters_per_key: float = 4
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalisation. Windows are matched
    against the original input, and repeats within one document are ignored. ``counters_per_key``
    sets the sketch width, which affects only performance.

    Returns the documents with the new ``text``, ``n_words``, ``n_removed`` and ``removed_spans``
    (in word positions). Input columns with those names are replaced and all others are preserved.
    Removing a word also removes the whitespace up to the next word. Null and empty texts have no
    words and are unchanged, and long texts are never truncated. For duplicate ``doc_id`` values,
    the row with the greatest text is kept; rows with a null id pass through unchanged. Empty input
    returns no rows.
    """
    if window < 2:
        raise ValueError("a window needs at least two words")
    docs = deduplicate_by_id(docs)
    texts = select_texts_with_id(docs)
    candidates = materialize_and_free_shuffles(
        find_candidate_windows(texts, window, counters_per_key), "suspects"
    )
    starts_col = unique_column_name(docs, "_cut")
    repeated_windows = materialize_and_free_shuffles(
        _find_repeated_windows(texts, candidates, window), "cuts"
    ).toDF("doc_id", starts_col)
    schema = (
        "text string, n_words long, n_removed long, "
        "removed_spans array<struct<start: long, length: long>>"
    )
    joined = docs.join(repeated_windows.hint("merge"), "doc_id", "left")
    cleaned = with_derived_columns(
        joined, ["text", starts_col], lambda *columns: _cut(*columns, window), schema
    )
    return cleaned.drop(starts_col)


def find_candidate_windows(
    texts: DataFrame, window: int, counters_per_key: float
) -> DataFrame:
    """Return candidate window spans (``stretches``) and counts (``windows``) per ``doc_id``."""
    estimated_keys = 4 * estimate_word_count(texts) // window
    n_shards = choose_block_count(texts.sparkSession, 2 * estimated_keys)
    sketch = ShardedCountMin(
        n_shards, int(counters_per_key * estimated_keys / n_shards) + 1
    )

    def build_partial_sketches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield sketch.partial(_find_anchor_spans(batch, window)[0])

    def build_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            anchors, doc_ids, span_starts, lengths = _find_anchor_spans(batch, window)
            _, inverse, counts = np.unique(
                anchors, return_inverse=True, return_counts=True
            )
            is_batch_duplicate = counts[inverse] > 1
            shard_ids = np.where(is_batch_duplicate, mix64(doc_ids), anchors) % n_shards
            yield _SPAN_LAYOUT.pack(
                shard_ids, anchors, doc_ids, span_starts, lengths, is_batch_duplicate
            )

    def probe_sketch(queries: pa.Table, shard: pa.Table) -> pa.Table:
        anchors, *span_fields, is_batch_duplicate = _SPAN_LAYOUT.unpack(queries)
        is_candidate = is_batch_duplicate.copy()
        is_candidate[~is_batch_duplicate] = sketch.may_repeat(
            shard, anchors[~is_batch_duplicate]
        )
        return pa.table(
            [field[is_candidate] for field in span_fields],
            ["doc_id", "first", "length"],
        )

    texts = sort_partitions(repartition_small_scan(texts))
    sketch_shards = group_by_block(
        texts.mapInArrow(build_partial_sketches, _COUNT_LAYOUT.schema)
    ).applyInArrow(lambda partials: sketch.merge(partials), "block int, twice binary")
    queries = group_by_block(texts.mapInArrow(build_queries, _SPAN_LAYOUT.schema))
    candidates = queries.cogroup(group_by_block(sketch_shards)).applyInArrow(
        probe_sketch, "doc_id long, first int, length int"
    )
    return candidates.groupBy("doc_id").agg(
        sort_array(collect_list(struct("first", "length"))).alias("stretches"),
        F.sum("length").alias("windows"),
    )


def _find_anchor_spans(docs: pa.RecordBatch, window: int) -> list[np.ndarray]:
    """Return the anchor, document id, start and length of each run of windows sharing an anchor."""
    words = split_words(docs["text"])
    half_window_hashes = ngram_hashes(word_hashes(words), window // 2)
    anchors = sliding_reduce(half_window_hashes, window - window // 2 + 1, np.minimum)
    offsets = lengths_to_offsets(words.counts)
    window_counts = np.maximum(words.counts - window + 1, 0)
    positions = concat_ranges(offsets[:-1], window_counts)
    rows = parent_indices(window_counts)
    starts, lengths = find_runs(rows, anchors[positions])
    positions, rows = positions[starts], rows[starts]
    return [
        mix64(anchors[positions]),
        docs["doc_id"].to_numpy()[rows],
        positions - offsets[rows],
        lengths,
    ]


def _find_repeated_windows(
    texts: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Return, per ``doc_id``, the starts of windows also found in a document with a smaller id."""
    n_blocks = choose_block_count(
        texts.sparkSession, candidates.agg(F.sum("windows")).first()[0] or 0
    )

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in slice_batches(batches):
            words = split_words(docs["text"])
            window_starts, lengths = (
                field.to_numpy() for field in docs["stretches"].flatten().flatten()
            )
            rows = np.repeat(parent_indices(list_lengths(docs["stretches"])), lengths)
            window_starts = concat_ranges(window_starts, lengths)
            doc_ids = docs["doc_id"].to_numpy()[rows]
            positions, hashes = lengths_to_offsets(words.counts)[
                rows
            ] + window_starts, word_hashes(words)
            high, low = (
                ngram_hashes(salted, window)[positions]
                for salted in (hashes, mix64(hashes))
            )
            is_batch_duplicate = _occurs_in_earlier_doc(high, low, doc_ids)
            block_ids = np.where(is_batch_duplicate, mix64(doc_ids), high) % n_blocks
            yield _WINDOW_LAYOUT.pack(
                block_ids,
                high * ~is_batch_duplicate,
                low * ~is_batch_duplicate,
                doc_ids,
                window_starts,
                is_batch_duplicate,
            )

    def select_duplicates(packets: pa.Table) -> pa.Table:
        high, low, doc_ids, window_starts, is_batch_duplicate = _WINDOW_LAYOUT.unpack(
            packets
        )
        is_duplicate = is_batch_duplicate | _occurs_in_earlier_doc(high, low, doc_ids)
        return pa.table(
            _REPEATED_WINDOW_LAYOUT.pack(
                mix64(doc_ids[is_duplicate]) % n_blocks,
                doc_ids[is_duplicate],
                window_starts[is_duplicate],
            )
        )

    def group_by_document(packets: pa.Table) -> pa.Table:
        doc_ids, window_starts = _REPEATED_WINDOW_LAYOUT.unpack(packets)
        order = np.lexsort((window_starts, doc_ids))
        run_starts, lengths = find_runs(doc_ids[order])
        columns = [
            doc_ids[order[run_starts]],
            to_list_array(window_starts[order], lengths),
        ]
        return pa.table(columns, ["doc_id", "firsts"])

    candidate_docs = sort_partitions(texts.join(candidates.hint("merge"), "doc_id"))
    packets = candidate_docs.mapInArrow(hash_windows, _WINDOW_LAYOUT.schema)
    duplicates = group_by_block(packets).applyInArrow(
        select_duplicates, _REPEATED_WINDOW_LAYOUT.schema
    )
    return group_by_block(duplicates).applyInArrow(
        group_by_document, "doc_id long, firsts array<int>"
    )


def _occurs_in_earlier_doc(
    high: np.ndarray, low: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    order = np.lexsort((low, high))
    starts, lengths = find_runs(high[order], low[order])
    min_doc_ids = np.empty_like(doc_ids)
    min_doc_ids[order] = np.repeat(np.minimum.reduceat(doc_ids[order], starts), lengths)
    return min_doc_ids < doc_ids


def _cut(texts: pa.Array, window_starts: pa.ListArray, window: int) -> list[pa.Array]:
    """Remove the windows that start at the given word positions and return the output columns."""
    words = split_words(texts)
    offsets = lengths_to_offsets(words.counts)
    rows = parent_indices(list_lengths(window_starts))
    positions = np.sort(offsets[rows] + window_starts.flatten().to_numpy())
    run_starts, run_lengths = find_runs(
        rows, np.cumsum(np.diff(positions, prepend=0) > window)
    )
    rows, span_starts, span_ends = (
        rows[run_starts],
        positions[run_starts],
        positions[run_starts + run_lengths - 1] + window,
    )

    byte_starts = words.starts[span_starts]
    next_word_starts = words.starts[np.minimum(span_ends, len(words.starts) - 1)]
    removed_bytes = (
        np.where(
            span_ends < offsets[rows + 1], next_word_starts, words.ends[span_ends - 1]
        )
        - byte_starts
    )
    data, byte_offsets = get_bytes_and_offsets(texts)
    data = np.delete(data, concat_ranges(byte_starts - PADDING * rows, removed_bytes))

    def sum_per_text(weights: np.ndarray | None) -> np.ndarray:
        return np.bincount(rows, weights, len(texts)).astype(np.int64)

    cleaned_texts = to_binary_array(
        data, np.diff(byte_offsets) - sum_per_text(removed_bytes)
    ).view(pa.string())
    spans = pa.StructArray.from_arrays(
        [span_starts - offsets[rows], span_ends - span_starts], ["start", "length"]
    )
    return [
        pc.if_else(texts.is_valid(), cleaned_texts, None),
        pa.array(words.counts),
        pa.array(sum_per_text(span_ends - span_starts)),
        to_list_array(spans, sum_per_text(None)),
    ]
