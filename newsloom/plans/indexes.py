"""Queries that load document collections into search indexes and search them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    explode,
    from_json,
    lit,
    map_keys,
    when,
)

from newsloom.functions import json_text
from newsloom.functions.text import terms
from newsloom.functions.urls import get_query_parameter
from newsloom.jobs import indexing, rescans
from newsloom.operators import bulk, documents, search
from newsloom.operators.documents import FILMS, NEWS, UNCHANGED, DocumentKind
from newsloom.operators.requests import request_phrases
from newsloom.operators.stages import with_computed
from newsloom.plans.inputs import indexed_news, landed, replay_job
from newsloom.sources.tables import tables_fingerprint, read_table, read_texts
from newsloom.storage.scratch import (
    materialize,
    new_output_folder,
    output_folder,
    scratch_folder,
    write_table,
)
from newsloom.storage.set_aside import accepted
from newsloom.streaming import index_sync
from newsloom.streaming.replay import create_file_feed


def collection_mirror_sync(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sync all film exports to an index without transformation and return its contents.

    Each ``_id`` holds the text of its latest export, and ``writes`` counts its upserts. Deletes in
    the collection are not propagated to the index.
    """
    output = new_output_folder(spark, output, "mirror")
    feed = create_file_feed(read_table(spark, data_dir, "film_docs"), "film_docs")
    replay_job(
        index_sync.sync_index,
        feed,
        exports=feed.source.path,
        kind=UNCHANGED,
        output=output,
    )
    return _index_contents(spark, output, UNCHANGED)


def collection_rescan_sync(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    scan_days: str = "2025-02-08,2025-02-15,2025-02-22",
) -> DataFrame:
    """Sync an index from repeated full scans of the film collection and return its contents.

    Snapshots are rebuilt from the write log as of the start of each day in ``scan_days``, and once
    more at the end of the log. ``versions`` counts the scans in which a document was new or
    changed, so versions overwritten between two scans are not captured.
    """
    output = new_output_folder(spark, output, "rescans")
    writes = UNCHANGED.check(read_texts(spark, data_dir, "film_docs"))
    writes = materialize(writes.drop("fields"), "writes")
    cutoffs = [lit(day).cast("timestamp_ntz") for day in scan_days.split(",")]
    for history in [
        *(writes.filter(col("exported_at") < cutoff) for cutoff in cutoffs),
        writes,
    ]:
        latest_df = documents.get_latest_versions(accepted(history)).select(
            "export_id", "doc"
        )
        invalid_df = history.filter(col("reason").isNotNull()).select(
            "export_id", "doc"
        )
        rescans.upsert_scan(latest_df.union(invalid_df), output)
    index_df = rescans.scan_index_table(output).read(spark).drop("state", "scan_no")
    index_name = lit(UNCHANGED.index_name).alias("index_name")
    return index_df.select("doc_id", index_name, *index_df.columns[1:])


def film_index_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load film exports into the film index as normalised payloads and return its contents.

    Extended JSON IDs, dates and numbers are unwrapped, ``writers`` is renamed to ``author``, and
    the latest export per ``_id`` is kept. Lines that are malformed or have no ID are quarantined.
    """
    return _load_index(spark, data_dir, "film_docs", FILMS, output)


def news_index_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load scored article exports into the news index and return its contents.

    The index is keyed by article ID rather than document ID, so an article stored several times is
    deduplicated to its latest export. Stored scores are not recomputed.
    """
    return _load_index(spark, data_dir, "news_docs", NEWS, output)


def film_news_index_search(
    spark: SparkSession,
    data_dir: str,
    index_names: str = "demo,news",
    term: str = "snow",
) -> DataFrame:
    """Load the film and news indexes, then search ``index_names`` for a single term.

    Matching is whole-term and case-insensitive over all text fields of a document's latest version.
    Each matching document is returned with its number of ``hits`` and the matched fields.
    """
    root = scratch_folder(spark, "indexes")
    for table, kind in ("film_docs", FILMS), ("news_docs", NEWS):
        exports = read_texts(spark, data_dir, table)
        indexing.load_exports(exports, kind, root, f"{root}/set_aside", table)
    return indexing.search_documents(spark, root, index_names, term)


def book_bulk_index_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the book catalogue's bulk requests and return the resulting index contents.

    The latest payload per index and ID is kept. If either line of an action/payload pair is
    invalid, both are quarantined and the rest of the request is still applied.
    """
    indexes = indexing.bulk_indexes(_load_books(spark, data_dir, output))
    return indexes.read(spark).drop("batch_id", "line_no", "payload")


def book_index_search(
    spark: SparkSession, data_dir: str, index_name: str = "books", term: str = "snow"
) -> DataFrame:
    """Apply the bulk requests, then search ``index_name`` for a single term.

    Matching is whole-term and case-insensitive over top-level string fields. Each matching document
    is returned with its number of ``hits`` and the matched fields.
    """
    return indexing.search_index(
        spark, _load_books(spark, data_dir, None), index_name, term
    )


def bulk_request_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the created, updated and failed documents for each bulk request.

    This matches the summary a search service would return when processing the requests in order.
    """
    return bulk.count_request_outcomes(
        bulk.validate_pairs(read_table(spark, data_dir, "bulk_lines"))
    )


def news_bulk_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the news index as bulk request files and return one parsed row per written line.

    The files can be posted directly to a search service: each action line is followed by its
    payload in the same file.
    """
    export_dir = f"{output_folder(spark, output, 'bulk')}/requests"
    indexing.export_bulk_requests(
        read_texts(spark, data_dir, "news_docs"), NEWS, export_dir
    )
    lines = with_computed(
        spark.read.text(export_dir), fields=json_text.fields(col("value"))
    )
    fields = col("fields")
    action_id = from_json(fields["index"], "_id string")["_id"]
    return lines.select(
        coalesce(action_id, fields["articleID"]).alias("doc_id"),
        when(fields["index"].isNotNull(), 1).otherwise(2).alias("line_no"),
        col("value").alias("line_text"),
        map_keys(fields).alias("line_keys"),
        fields["title"].alias("title"),
        fields["sentiment"].cast("double").alias("sentiment"),
    )


def extended_json_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise the top-level Extended JSON fields of all exported documents to typed values.

    The result has one row per document and key, so it supports collections with unknown schemas.
    ``kind`` indicates which of the three value columns is populated.
    """
    films, news = (
        read_texts(spark, data_dir, table).select(
            lit(collection).alias("collection"), "export_id", "doc"
        )
        for collection, table in [("films", "film_docs"), ("news", "news_docs")]
    )
    return documents.normalise_fields(films.union(news))


def collection_change_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Derive a change feed of inserts and updates from repeated full news collection exports.

    A row is emitted only if its text differs from the document's previous export, so downstream
    indexers skip unchanged documents. Deletes cannot be detected.
    """
    changes = documents.changes(read_texts(spark, data_dir, "news_docs"))
    return write_table(changes, f"{output_folder(spark, output, 'feed')}/changes").drop(
        "doc"
    )


def news_index_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate news index metrics by source and sentiment class, with subtotals.

    ``grain`` is the row's aggregation level, and '*' marks a rolled-up dimension. Sentiment
    metrics cover only the ``scored`` documents.
    """
    news = indexed_news(spark, data_dir, "source", "sentiment_feedback", "sentiment")
    return documents.compute_dashboard_metrics(news)


def stream_index_live_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the live news index counts by source and sentiment class after the last export.

    An updated document is retracted from its old group and added to its new one, so the counts
    always reflect the current index contents.
    """
    output = new_output_folder(spark, output, "counts")
    feed = create_file_feed(read_table(spark, data_dir, "news_docs"), "news_docs")
    replay_job(
        index_sync.count_indexed_news, feed, exports=feed.source.path, output=output
    )
    counts = index_sync.class_counts(output).read_newest(spark)
    return counts.drop("scored", "off_scale", "sentiment_sum")


def news_inverted_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the postings table for the news index's title and content fields.

    The result has one row per term, field and document, with the term's ``positions``. The table is
    sorted by term, so a search reads only the files that contain its terms.
    """
    news = indexed_news(spark, data_dir, *search.TEXT_FIELDS)
    return indexing.write_postings(
        news, f"{output_folder(spark, output, 'search')}/postings"
    )


def news_phrase_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inverted index, then find each saved phrase using only its postings.

    Return one row per phrase, document and field. Case and punctuation between terms are ignored.
    """
    phrases = request_phrases(read_table(spark, data_dir, "search_requests"))
    return search.find_phrases(news_inverted_index(spark, data_dir), phrases)


def news_ranked_search(spark: SparkSession, data_dir: str, size: int = 10) -> DataFrame:
    """Return the top ``size`` indexed documents for each saved search, ranked by BM25.

    Query terms come from the ``q`` parameter, excluding the 'or' operator. Documents are scored on
    their combined title and content.
    """
    tokens = array_except(
        terms(get_query_parameter("request_url", "q")), array(lit("or"))
    )
    requests = read_table(spark, data_dir, "search_requests")
    queries = requests.select("request_id", explode(tokens).alias("term"))
    return search.ranked_search(
        indexed_news(spark, data_dir, *search.TEXT_FIELDS), queries, size
    )


def news_search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the indexed documents that match each saved phrase, faceted by sentiment class.

    A phrase's terms must be consecutive within one field. ``title_docs`` counts documents with a
    title match, and ``sources`` counts the distinct sources of all matching documents.
    """
    news = indexed_news(
        spark, data_dir, "source", "sentiment_feedback", *search.TEXT_FIELDS
    )
    phrases = request_phrases(read_table(spark, data_dir, "search_requests"))
    return search.phrase_facets(news, phrases)


def _load_index(
    spark: SparkSession,
    data_dir: str,
    table: str,
    kind: DocumentKind,
    output: str | None,
) -> DataFrame:
    output = output_folder(spark, output, "index")
    export_dir = landed(spark, data_dir, table).path
    indexing.load_index(
        spark, export_dir, kind, output, tables_fingerprint(spark, data_dir, table)
    )
    return _index_contents(spark, output, kind).drop("export_id", "writes")


def _index_contents(spark: SparkSession, root: str, kind: DocumentKind) -> DataFrame:
    df = indexing.document_index(root, kind).read(spark)
    return df.select(
        "doc_id", lit(kind.index_name).alias("index_name"), *df.columns[1:]
    )


def _load_books(spark: SparkSession, data_dir: str, output: str | None) -> str:
    output = output_folder(spark, output, "books")
    lines = read_table(spark, data_dir, "bulk_lines")
    load_id = tables_fingerprint(spark, data_dir, "bulk_lines")
    indexing.load_bulk_requests(
        lines, f"{output}/indexes", f"{output}/set_aside", load_id
    )
    return f"{output}/indexes"
