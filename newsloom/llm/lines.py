"""Deduplicate runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

In each window of ``run_lines`` lines, the line with the minimum hash is the fingerprint. Identical
runs select the same fingerprint, so no duplicate is missed. Fingerprints that occur once are
dropped. The rest are joined to their positions and expanded in both directions to the windows that
selected them, and each window is matched to its first occurrence. Overlapping matches cover the
full repeated run. Occurrences are never compared pairwise, so cost is linear: a run in a billion
documents produces a billion rows.

A duplicate shorter than a window may not contain a selected line. To find these, every line is used
as a fingerprint, and repeated ones are expanded to the short runs starting at that line. Short runs
are then matched in the same way.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from newsloom.functions.columns import let
from newsloom.llm.corpus import (
    select_texts_with_id,
    deduplicate_by_id,
    materialize_and_free_shuffles,
    unique_column_name,
)
from newsloom.operators.skew import lookup_join
from newsloom.operators.stages import repartition_small_scan, with_computed

_WHITESPACE_CHARS = " \t\r\f\v"


def remove_repeated_lines(
    docs: DataFrame, run_lines: int = 3, run_words: int = 10, common_docs: int = 10
) -> DataFrame:
    """Remove repeated runs of one or more lines, unless the match could be coincidental.

    A repeat is removed if it has at least ``run_lines`` lines or ``run_words`` words, contains a
    line found in at least ``common_docs`` documents, or is an entire document duplicating another.
    Words are delimited by ASCII whitespace.

    The first occurrence is determined on the input, by ``doc_id`` and then by line number. Lines
    are split on line feeds and trimmed before comparison. Blank lines do not count toward or break
    a run, and are removed when they fall inside a removed run.

    Returns the documents with updated ``text``, ``n_lines`` and ``n_removed``; input columns with
    those names are replaced and all others are preserved. Null text stays null and has no lines;
    empty text has one blank line. Text is never truncated. For duplicate ``doc_id`` values, the row
    with the greatest text is returned; rows with a null id pass through unchanged. Empty input
    returns no rows.
    """
    if min(run_lines, run_words, common_docs) < 1:
        raise ValueError("run_lines, run_words and common_docs must be positive")
    docs = deduplicate_by_id(docs)
    hashed = materialize_and_free_shuffles(
        _hash_lines(repartition_small_scan(select_texts_with_id(docs)), run_words),
        "hashed-lines",
    )
    fingerprints = materialize_and_free_shuffles(
        _select_fingerprints(hashed, run_lines), "fingerprints"
    )
    starts = materialize_and_free_shuffles(
        _get_short_run_starts(hashed, run_lines), "line-starts"
    )
    windows = (
        _expand_to_windows(_filter_repeated_fingerprints(fingerprints), run_lines)
        .union(_build_short_runs(_filter_repeated_fingerprints(starts), run_words))
        .union(_build_short_document_windows(hashed, run_lines))
    )
    deletions_col = unique_column_name(docs, "_cut")
    deletions = _find_lines_to_delete(
        materialize_and_free_shuffles(windows, "line-windows"), common_docs
    )
    deletions = materialize_and_free_shuffles(deletions, "line-cuts").toDF(
        "doc_id", deletions_col
    )

    lines = split("text", "\n")
    # Use a sort-merge join: deletions grow with the corpus, and disk size poorly predicts memory use.
    joined = docs.join(deletions.hint("merge"), "doc_id", "left")
    return joined.withColumns(
        {
            "text": when(isnull(deletions_col), col("text")).otherwise(
                _drop_lines(lines, col(deletions_col))
            ),
            "n_lines": coalesce(array_size(lines), lit(0)).cast("long"),
            "n_removed": coalesce(array_size(deletions_col), lit(0)).cast("long"),
        }
    ).drop(deletions_col)


def _hash_lines(texts: DataFrame, run_words: int) -> DataFrame:
    """Return non-blank ``lines`` with their hash, number and word count capped at ``run_words``."""

    def to_line_struct(line: Column, line_number: Column) -> Column:
        word_count = size(split(line, r"\s+", run_words)).alias("words")
        line_struct = struct(
            xxhash64(line).alias("hash"), line_number.alias("no"), word_count
        )
        return when(line != "", line_struct)

    trimmed_lines = transform(
        split("text", "\n"), lambda line: btrim(line, lit(_WHITESPACE_CHARS))
    )
    return with_computed(
        texts, lines=array_compact(transform(trimmed_lines, to_line_struct))
    ).drop("text")


def _slice_lines(first: Column, last: Column) -> Column:
    # Inside a lambda, slice would copy all lines of the document on every call.
    return transform(sequence(first, last), lambda index: col("lines")[index])


def _select_fingerprints(hashed: DataFrame, run_lines: int) -> DataFrame:
    """Select winnowing fingerprints, each with the lines its windows can span (``around``)."""
    lines = col("lines")

    def min_hash_index(start: Column) -> Column:
        return let(
            _slice_lines(start, start + run_lines - 1)["hash"],
            lambda window: start
            + array_position(window, array_min(window)).cast("int")
            - 1,
        )

    def to_fingerprint_struct(index: Column) -> Column:
        first = greatest(index - run_lines + 1, lit(0))
        context = _slice_lines(first, least(index + run_lines, size(lines)) - 1)
        return struct(
            lines[index]["hash"].alias("fingerprint"), context.alias("around")
        )

    starts = sequence(lit(0), size(lines) - run_lines)
    selected = transform(
        array_distinct(transform(starts, min_hash_index)), to_fingerprint_struct
    )
    return hashed.filter(size(lines) >= run_lines).select("doc_id", inline(selected))


def _get_short_run_starts(hashed: DataFrame, run_lines: int) -> DataFrame:
    """Return each line's hash with the longest short run starting at that line (``ahead``)."""
    lines = col("lines")

    def to_fingerprint_struct(line: Column, index: Column) -> Column:
        lookahead = _slice_lines(
            index, least(index + max(run_lines - 1, 1), size(lines)) - 1
        )
        return struct(line["hash"].alias("fingerprint"), lookahead.alias("ahead"))

    return hashed.select("doc_id", inline(transform(lines, to_fingerprint_struct)))


def _filter_repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    counts = fingerprints.groupBy("fingerprint").count()
    repeated = materialize_and_free_shuffles(
        counts.filter(col("count") > 1).drop("count"), "recurring"
    )
    return lookup_join(fingerprints, repeated, ["fingerprint"], "doc_id")


def _expand_to_windows(fingerprints: DataFrame, run_lines: int) -> DataFrame:
    """Return the hashes and line range of each window whose minimum hash is the fingerprint."""
    windows = transform(
        sequence(lit(1), size("around") - run_lines + 1),
        lambda start: F.slice("around", start, run_lines),
    )
    matching_windows = F.filter(
        windows, lambda window: array_min(window["hash"]) == col("fingerprint")
    )
    return _windows_to_runs(
        fingerprints.select("doc_id", explode(matching_windows).alias("window")),
        lit(True),
    )


def _build_short_runs(starts: DataFrame, run_words: int) -> DataFrame:
    """Build all short runs from each start, setting ``telling`` on those reaching ``run_words``."""
    lengths = sequence(lit(1), size("ahead"))
    windows = transform(lengths, lambda length: F.slice("ahead", 1, length))
    word_count = aggregate(
        "window.words", lit(0).cast("long"), lambda acc, count: acc + count
    )
    return _windows_to_runs(
        starts.select("doc_id", explode(windows).alias("window")),
        word_count >= run_words,
    )


def _build_short_document_windows(hashed: DataFrame, run_lines: int) -> DataFrame:
    """Build runs for documents shorter than a window.

    A blank-line sentinel is appended so that these runs only match each other.
    """
    short_docs = hashed.filter(size("lines").between(1, run_lines - 1))
    runs = _windows_to_runs(short_docs.withColumnRenamed("lines", "window"), lit(True))
    return runs.withColumn("run", array_append("run", xxhash64(lit(""))))


def _windows_to_runs(windows: DataFrame, is_significant: Column) -> DataFrame:
    """Return each window's hashes and position. ``telling`` marks repeats as non-coincidental."""
    window = col("window")
    return windows.select(
        window["hash"].alias("run"),
        "doc_id",
        window[0]["no"].alias("first"),
        element_at(window, -1)["no"].alias("last"),
        is_significant.alias("telling"),
    )


def _find_lines_to_delete(windows: DataFrame, common_docs: int) -> DataFrame:
    """Return ``doc_id`` and the line numbers to delete for each affected document."""
    duplicates = materialize_and_free_shuffles(
        _find_repeated_windows(windows), "later-runs"
    )
    boilerplate_candidates = duplicates.filter(~col("telling")).withColumn(
        "line", explode("run")
    )
    common_lines = materialize_and_free_shuffles(
        _find_common_lines(windows, common_docs), "common-lines"
    )
    boilerplate = lookup_join(
        boilerplate_candidates, common_lines, ["line"], "doc_id"
    ).drop("line")
    runs_to_delete = duplicates.filter("telling").unionByName(boilerplate)
    line_numbers = flatten(collect_list(sequence("first", "last")))
    return runs_to_delete.groupBy("doc_id").agg(array_distinct(line_numbers))


def _find_repeated_windows(windows: DataFrame) -> DataFrame:
    """Return duplicate windows, excluding the first occurrence of each run."""
    position = struct("doc_id", "first")
    runs = windows.groupBy("run").agg(
        F.min(position).alias("earliest"), F.count("*").alias("count")
    )
    repeated = materialize_and_free_shuffles(
        runs.filter(col("count") > 1).drop("count"), "repeated-runs"
    )
    duplicates = lookup_join(windows, repeated, ["run"], "doc_id").filter(
        position > col("earliest")
    )
    return duplicates.drop("earliest")


def _find_common_lines(windows: DataFrame, common_docs: int) -> DataFrame:
    """Return the hash of each short ``line`` found in at least ``common_docs`` documents."""
    single_line_runs = windows.filter(~col("telling") & (size("run") == 1))
    line_doc_pairs = single_line_runs.select(
        col("run")[0].alias("line"), "doc_id"
    ).distinct()
    return (
        line_doc_pairs.groupBy("line")
        .count()
        .filter(col("count") >= common_docs)
        .drop("count")
    )


def _drop_lines(lines: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return let(lines, join_remaining_lines)
