"""Exact Jaccard self-join of word n-gram sets, computed as a blocked sparse matrix product.

If ``A`` is the document-by-n-gram incidence matrix, ``A @ A.T`` holds every overlap count.
The matrix is first compacted without changing that product:

1. N-grams that occur in only one document are dropped. N-grams that occur in exactly the same
   documents, such as those of a shared passage, are merged into one column weighted by their count.
2. A document that shares less than ``threshold`` of its n-grams cannot be linked and is dropped.
   Documents with identical rows, such as exact duplicates, are merged into one node.
3. Rows are packed into blocks of bounded size, with similar rows grouped together.

Two blocks are multiplied only if they pass a size-based prefix filter. With each row's columns
sorted by ascending document frequency, the first column that two linked rows share must leave both
enough remaining weight to reach the overlap that their sizes require. Common phrases fall outside
this prefix, so they generate no candidate block pairs. Nothing is sampled or capped; n-grams and
columns are compared by 64-bit fingerprints.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from newsloom.functions.ids import random_int_below
from newsloom.llm.corpus import (
    estimate_word_count,
    sort_partitions,
    select_texts_with_id,
    deduplicate_by_id,
    slice_batches,
    materialize_and_free_shuffles,
    hash128,
    with_derived_columns,
)
from newsloom.llm.linking import (
    LINK_SUMMARY_SCHEMA,
    BlockMembers,
    SparseRows,
    aggregate_link_summaries,
    compute_overlaps,
    summarize_links,
)
from newsloom.llm.packets import PacketLayout, choose_block_count, group_by_block
from newsloom.llm.ragged import (
    list_lengths,
    lengths_to_offsets,
    parent_indices,
    find_runs,
    stable_argsort,
    to_list_array,
)
from newsloom.llm.words import mix64, shingles
from newsloom.operators.pairs import bucket_pairs
from newsloom.operators.skew import lookup_join
from newsloom.operators.stages import repartition_small_scan, task_count

# A group is a set of documents, keyed by the sum of their hashed ids. Each batch emits one record
# per distinct n-gram: (n-gram, its only document or else its group, document count). Blocks after
# the n-gram blocks hold group membership: (group, document, size of that document's shingle set).
_RECORDS = PacketLayout(key=np.uint64, owner=np.int64, count=np.int32)
_GROUP_FIELDS = ("group", "column", "holders", "weight", "doc_id", "size")

_ENTRIES_PER_ROW = 256


def cluster_by_jaccard(
    docs: DataFrame, threshold: float = 0.75, width: int = 5, block_rows: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Each document is a set of ``width``-word shingles, tokenised on ASCII whitespace with A-Z
    lowercased; a shorter text is one shingle. Two documents are linked if their Jaccard similarity
    is at least ``threshold``. ``component_id`` is the smallest id in the connected component.

    A null, empty or blank text has no shingles and no links. Texts are never truncated. Rows are
    deduplicated by ``doc_id``, keeping the greatest text; rows with a null id are dropped. Other
    columns are ignored. Empty input produces an empty result.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be in (0, 1]")
    share = Fraction(threshold).limit_denominator(1_000_000)
    texts = deduplicate_by_id(select_texts_with_id(docs))
    rows = materialize_and_free_shuffles(
        _build_matrix_rows(_build_shingle_groups(texts, width), share), "incidence"
    )
    candidates = rows.filter(col("pattern").isNotNull())
    nodes = materialize_and_free_shuffles(_build_nodes(candidates, share), "nodes")
    components = aggregate_link_summaries(
        _multiply_blocks(_assign_blocks(nodes, block_rows), share)
    )

    # Documents in the same node overlap on every shingle they share with any other document.
    is_linked_within_node = _meets_threshold(
        share, col("shared"), col("size"), col("size")
    )
    internal_link_count = when(is_linked_within_node, col("copies") - 1).otherwise(0)
    pattern_results = nodes.join(components, "node", "left").select(
        "pattern",
        coalesce("component_id", when(is_linked_within_node, col("node"))).alias(
            "component_id"
        ),
        (coalesce("links", lit(0)) + internal_link_count).alias("n_links"),
    )
    candidate_results = lookup_join(
        candidates,
        materialize_and_free_shuffles(pattern_results, "verdicts"),
        ["pattern"],
        "doc_id",
    )
    return candidate_results.unionByName(
        rows.filter(isnull("pattern")), allowMissingColumns=True
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(docs: DataFrame, **cluster_options) -> DataFrame:
    """Keep one row per ``cluster_by_jaccard`` component: the document with the smallest id.

    Rows with a null id are retained, and all columns are preserved.
    """
    docs = deduplicate_by_id(docs)
    duplicates = cluster_by_jaccard(docs, **cluster_options).filter(
        col("doc_id") != col("component_id")
    )
    return docs.join(
        materialize_and_free_shuffles(duplicates.select("doc_id"), "copies"),
        "doc_id",
        "anti",
    )


def _meets_threshold(share: Fraction, overlap, size, other_size):
    """Check whether Jaccard similarity is at least ``share``. Accepts columns or NumPy arrays."""
    return (
        overlap * share.denominator >= (size + other_size - overlap) * share.numerator
    )


def _build_shingle_groups(texts: DataFrame, width: int) -> DataFrame:
    """Build each group's shared-column rows and membership rows in one pass over the texts."""
    num_blocks = choose_block_count(texts.sparkSession, estimate_word_count(texts))

    def emit_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield from _build_shingle_packets(batch, width, num_blocks)

    def reduce_packets(packets: pa.Table) -> pa.Table:
        key, owner, count = _RECORDS.unpack(packets)
        if packets["block"][0].as_py() < num_blocks:
            fields = _build_shared_columns(key, owner, count)
        else:
            fields = {"group": key, "doc_id": owner, "size": count}
        null_fields = dict.fromkeys(
            _GROUP_FIELDS, pa.nulls(len(fields["group"]), pa.int64())
        )
        return pa.table(
            null_fields
            | {name: values.astype(np.int64) for name, values in fields.items()}
        )

    packets = sort_partitions(repartition_small_scan(texts)).mapInArrow(
        emit_packets, _RECORDS.schema
    )
    schema = ", ".join(f"`{field}` long" for field in _GROUP_FIELDS)
    return materialize_and_free_shuffles(
        group_by_block(packets).applyInArrow(reduce_packets, schema), "groups"
    )


def _build_shingle_packets(
    docs: pa.RecordBatch, width: int, num_blocks: int
) -> Iterator[pa.RecordBatch]:
    doc_ids = docs["doc_id"].to_numpy()
    ngrams, counts = shingles(pc.ascii_lower(docs["text"]), width)
    order = np.argsort(ngrams, kind="stable")
    ngrams = ngrams[order]
    rows = parent_indices(counts)[order]
    distinct, _ = find_runs(ngrams, rows)
    ngrams, rows = ngrams[distinct], rows[distinct]

    starts, doc_freqs = find_runs(ngrams)
    doc_hashes = mix64(doc_ids)
    groups = np.add.reduceat(doc_hashes[rows], starts)
    owners = np.where(doc_freqs == 1, doc_ids[rows[starts]], groups.view(np.int64))
    row_order = stable_argsort(rows[starts])
    keys = ngrams[starts[row_order]]
    yield _RECORDS.pack(
        keys % num_blocks, keys, owners[row_order], doc_freqs[row_order]
    )

    is_shared = doc_freqs > 1
    member_groups = np.concatenate(
        [doc_hashes, np.repeat(groups[is_shared], doc_freqs[is_shared])]
    )
    members = np.concatenate(
        [np.arange(len(docs)), rows[np.repeat(is_shared, doc_freqs)]]
    )
    order = np.lexsort((member_groups, members))
    order = order[find_runs(members[order], member_groups[order])[0]]
    member_groups = member_groups[order]
    members = members[order]
    sizes = np.bincount(rows, minlength=len(docs))
    membership_block = np.full(len(order), num_blocks + doc_hashes[0] % num_blocks)
    yield _RECORDS.pack(
        membership_block, member_groups, doc_ids[members], sizes[members]
    )


def _build_shared_columns(
    ngrams: np.ndarray, owners: np.ndarray, counts: np.ndarray
) -> dict:
    """Merge shared n-grams into columns keyed by document set and weighted by n-gram count."""
    order = np.argsort(ngrams)
    starts, lengths = find_runs(ngrams[order])
    doc_freqs = np.add.reduceat(counts[order], starts, dtype=np.int64)
    is_shared = doc_freqs > 1
    order = order[np.repeat(is_shared, lengths)]
    lengths = lengths[is_shared]
    groups = np.where(
        counts[order] == 1, mix64(owners[order]), owners[order].view(np.uint64)
    )
    columns = np.add.reduceat(groups, lengths_to_offsets(lengths)[:-1])
    # All n-grams in a column have the same groups, so emit only the first as a representative.
    _, first_indices, ngram_counts = np.unique(
        columns, return_index=True, return_counts=True
    )
    weights = np.zeros(len(columns), np.int64)
    weights[first_indices] = ngram_counts
    repeats = np.where(weights > 0, lengths, 0)
    column_fields = {
        "column": columns,
        "holders": doc_freqs[is_shared],
        "weight": weights,
    }
    return {"group": groups[np.repeat(weights > 0, lengths)]} | {
        name: np.repeat(values, repeats) for name, values in column_fields.items()
    }


def _build_matrix_rows(groups: DataFrame, share: Fraction) -> DataFrame:
    """Return each document's ``size``, plus ``entries`` and a ``pattern`` hash for link candidates."""
    grouped_columns = groups.filter(col("column").isNotNull()).groupBy(
        "group", "holders", "column"
    )
    entry = struct("holders", "column", "weight")
    entries = (
        grouped_columns.agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(collect_list(entry).alias("entries"), F.sum("weight").alias("shared"))
    )
    members = groups.filter(col("doc_id").isNotNull()).select("group", "doc_id", "size")
    rows = (
        members.join(entries, "group", "left")
        .groupBy("doc_id", "size")
        .agg(
            sort_array(flatten(collect_list("entries"))).alias("entries"),
            F.sum("shared").alias("shared"),
        )
    )
    is_candidate = _meets_threshold(share, col("shared"), col("size"), col("shared"))
    return rows.withColumns(
        {
            "entries": when(is_candidate, col("entries")),
            "pattern": when(is_candidate, hash128("size", "entries")),
        }
    )


def _build_nodes(rows: DataFrame, share: Fraction) -> DataFrame:
    """Return one row per pattern, with its prefix (``heads``) and blocking key (``family``).

    A prefix column can be the first one shared with a linked row; ``rest`` is the weight from that
    column onwards. The blocking key is the first prefix column at least half as frequent as the
    last, which near-duplicates usually have in common. It only affects which rows share a block.
    """

    def compute_prefixes(entries: pa.ListArray, size: pa.Array) -> list[pa.Array]:
        doc_freqs, columns, weights = (
            field.to_numpy() for field in entries.flatten().flatten()
        )
        lengths = list_lengths(entries)
        cumulative_weights = lengths_to_offsets(weights)
        row_indices = parent_indices(lengths)
        remaining_weight = (
            cumulative_weights[np.cumsum(lengths)][row_indices]
            - cumulative_weights[:-1]
        )
        in_prefix = _meets_threshold(
            share, remaining_weight, size.to_numpy()[row_indices], remaining_weight
        )
        prefix_lengths = np.bincount(row_indices[in_prefix], minlength=len(lengths))
        row_starts = lengths_to_offsets(lengths)[:-1]
        is_rare = (
            2 * doc_freqs < doc_freqs[row_starts + prefix_lengths - 1][row_indices]
        )
        prefixes = pa.StructArray.from_arrays(
            [columns[in_prefix], remaining_weight[in_prefix]], ["column", "rest"]
        )
        blocking_keys = columns[
            row_starts + np.bincount(row_indices[is_rare], minlength=len(lengths))
        ]
        return [to_list_array(prefixes, prefix_lengths), pa.array(blocking_keys)]

    nodes = rows.groupBy("pattern", "size", "shared", "entries").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies")
    )
    schema = "heads array<struct<`column`: long, rest: long>>, family long"
    return with_derived_columns(nodes, ["entries", "size"], compute_prefixes, schema)


def _assign_blocks(nodes: DataFrame, block_rows: int) -> DataFrame:
    """Assign one ``block`` per ``family``, salting those with too many rows or entries for one."""
    weighted_row_count = F.sum(greatest(F.size("entries") / _ENTRIES_PER_ROW, lit(1)))
    block_counts = nodes.groupBy("family").agg(
        ceil(weighted_row_count / block_rows).alias("parts")
    )
    skewed_keys = materialize_and_free_shuffles(
        block_counts.filter(col("parts") > 1), "large-families"
    )
    salt = random_int_below(coalesce("parts", lit(1)), "node")
    with_block_counts = lookup_join(nodes, skewed_keys, ["family"], "node", "left")
    return with_block_counts.withColumn("block", xxhash64("family", salt))


def _block_pairs(placed: DataFrame, share: Fraction) -> DataFrame:
    """Return the distinct (``left``, ``right``) block pairs whose product may contain a link."""
    bounds = (
        placed.select("block", "size", inline("heads"))
        .groupBy("column", "block")
        .agg(
            F.min("size").alias("size"),
            F.max("rest").alias("rest"),
            F.count("*").alias("rows"),
        )
    )
    bounds = materialize_and_free_shuffles(bounds, "block-heads")

    def can_meet_threshold(a: str, b: str) -> Column:
        max_overlap = least(f"{a}rest", f"{b}rest")
        return _meets_threshold(share, max_overlap, col(f"{a}size"), col(f"{b}size"))

    self_pairs = bounds.filter((col("rows") > 1) & can_meet_threshold("", "")).select(
        "block", "block"
    )
    cross_pairs = bucket_pairs(bounds, ["column"], "block").filter(
        can_meet_threshold("a.", "b.")
    )
    return (
        self_pairs.toDF("left", "right")
        .union(cross_pairs.select("a.block", "b.block"))
        .distinct()
    )


def _multiply_blocks(placed: DataFrame, share: Fraction) -> DataFrame:
    """Multiply all candidate block pairs and return their link summaries."""

    def multiply_pair(left: bytes, right: bytes) -> pa.RecordBatch:
        (a, a_sizes, a_matrix), (b, b_sizes, b_matrix) = _deserialize_block(
            left
        ), _deserialize_block(right)
        is_linked = _meets_threshold(
            share, compute_overlaps(a_matrix, b_matrix), a_sizes[:, None], b_sizes
        )
        return summarize_links(
            np.triu(is_linked, 1) if left == right else is_linked, a, b
        )

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for pairs in slice_batches(batches, 0):
            left, right = (side.to_pylist() for side in pairs.columns)
            yield pa.concat_batches(list(map(multiply_pair, left, right)))

    def serialize_blocks(blocks: pa.ListArray) -> list[pa.Array]:
        return [
            pa.array([_serialize_block(block.values) for block in blocks], pa.binary())
        ]

    rows = collect_list(struct("node", "copies", "size", "entries")).alias("rows")
    blocks = with_derived_columns(
        placed.groupBy("block").agg(rows), ["rows"], serialize_blocks, "rows binary"
    )
    blocks, pairs = materialize_and_free_shuffles(blocks, "blocks"), _block_pairs(
        placed, share
    )
    for side in "left", "right":
        pairs = pairs.join(blocks.toDF(side, f"{side}_rows").hint("merge"), side)
    # Repartition explicitly: AQE would size tasks by bytes, not by the cost of multiplication.
    repartitioned = pairs.repartition(task_count(placed.sparkSession), "left", "right")
    return repartitioned.select("left_rows", "right_rows").mapInArrow(
        multiply_partition, LINK_SUMMARY_SCHEMA
    )


def _serialize_block(rows: pa.StructArray) -> bytes:
    """Encode and compress a block, as it is shuffled once per pair. Near-duplicates compress well."""
    *row_fields, entries = rows.flatten()
    _, columns, weights = entries.flatten().flatten()
    payload = np.concatenate(
        [[len(rows)], *row_fields, list_lengths(entries), columns, weights]
    )
    return zstandard.compress(payload.tobytes())


def _deserialize_block(block: bytes) -> tuple[BlockMembers, np.ndarray, SparseRows]:
    payload = np.frombuffer(zstandard.decompress(block), np.int64)
    row_fields, entry_fields = np.split(payload[1:], [4 * payload[0]])
    nodes, copies, sizes, lengths = row_fields.reshape(4, -1)
    return (
        BlockMembers(nodes, copies),
        sizes,
        SparseRows(lengths, *entry_fields.reshape(2, -1)),
    )
