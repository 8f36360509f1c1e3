"""Tests for loading without data loss: last-write-wins, incremental merges and pruned lookups."""

import json
import os

import pytest

from newsloom.jobs import rescans
from newsloom.plans import indexes, searches
from newsloom.sources import dumps
from newsloom.sources.collections import FolderCollection
from newsloom.storage.key_order import sort_by_key_hash, key_filter
from newsloom.storage.keyed_table import KeyedTable
from newsloom.storage.set_aside import quarantine_folder
from newsloom.streaming import polls
from newsloom.streaming.runner import TRIGGER_AVAILABLE_NOW, await_queries
from tests import brute_force, odd_rows
from tests.comparing import assert_same_rows, to_tuples
from tests.running import parametrize_queries


def write_files_with_same_mtime(folder, records_by_file: dict[str, list[dict]]) -> str:
    folder.mkdir()
    for name, records in records_by_file.items():
        (folder / name).write_text(
            "".join(json.dumps(record) + "\n" for record in records)
        )
        os.utime(folder / name, (1_000, 1_000))
    return str(folder)


def make_book_bulk_action(doc_id, name: str, index: str = "books") -> list[dict]:
    return [{"index": {"_index": index, "_id": str(doc_id)}}, {"name": name}]


def get_document_id(document: dict | None, key: str = "_id") -> str | None:
    value = (document or {}).get(key)
    value = value.get("$oid") if isinstance(value, dict) else value
    return value if isinstance(value, str) else None


def test_load_merges_new_input_and_skips_processed_input(spark, tmp_path):
    for name in "ab":
        body = json.dumps({"articles": [{"title": name, "url": name}]})
        response = {"response_id": 1, "request_id": 1, "http_status": 200, "body": body}
        tables = {
            "news_docs": [{"export_id": 1, "doc": json.dumps({"articleID": name})}],
            "search_requests": [{"request_id": 1, "job_name": "topic"}],
            "search_responses": [response],
        }
        (tmp_path / name).mkdir()
        odd_rows.write(tables, tmp_path / name)
    for query in indexes.news_index_load, searches.topic_search_ingest:
        output_path = f"{tmp_path}/{query.__name__}"
        assert [
            query(spark, f"{tmp_path}/{name}", output_path).count() for name in "aab"
        ] == [1, 1, 2]


def test_key_filter_prunes_parquet_pages_regardless_of_table_size(spark, tmp_path):
    keys_df = spark.range(0, 100_000, 5_000)
    for size in 100_000, 800_000:
        sorted_df = sort_by_key_hash(spark.range(size), ["id"], across_files=True)
        sorted_df.write.option("parquet.page.row.count.limit", 500).parquet(
            f"{tmp_path}/{size}"
        )
        table_df = spark.read.parquet(f"{tmp_path}/{size}")
        matched_df = table_df.filter(key_filter(keys_df, table_df))
        assert len(matched_df.collect()) == 20
        scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        assert scan.metrics().apply("numOutputRows").value() <= 20 * 500


def test_superseded_pages_are_not_parsed(spark, tmp_path, monkeypatch):
    parser_inputs = []
    original_extract = polls.page_text.extract_text
    monkeypatch.setattr(
        polls.page_text,
        "extract_text",
        lambda df: parser_inputs.append(df) or original_extract(df),
    )
    fetches = [
        {"fetch_id": i, "url": "ab"[i % 2], "http_status": 200} for i in range(6)
    ]
    polls.upsert_page_text(
        odd_rows.make_df(spark, "page_fetches", fetches), str(tmp_path), "load"
    )
    assert_same_rows(parser_inputs[0].select("fetch_id"), [(4,), (5,)])


def test_scan_numbers_auto_increment_and_are_reused_on_retry(
    spark, tmp_path, monkeypatch
):
    output_path = f"{tmp_path}/out"

    def run_scans(name: str, *documents: tuple, scans: int = 1) -> None:
        collection = FolderCollection(str(tmp_path), "db", name)
        if documents:
            collection.insert(
                spark.createDataFrame(documents, "_id string, title string"), "load"
            )
        rescans.sync_by_rescans(
            spark, collection, output_path, pause_seconds=0, scans=scans
        )

    run_scans("empty")
    run_scans("first", ("a", "old"), ("b", "same"), scans=2)
    updated_documents = ("a", "new"), ("b", "same"), ("c", "added"), (None, "no id")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "upsert", lambda *_: 1 / 0)
        run_scans("later", *updated_documents)
    run_scans("later", *updated_documents)
    index_df = rescans.scan_index_table(output_path).read(spark)
    history_df = index_df.select("doc_id", "first_scan", "changed_scan", "versions")
    assert_same_rows(history_df, [("a", 2, 4, 2), ("b", 2, 2, 1), ("c", 4, 4, 1)])
    assert quarantine_folder(f"{output_path}/set_aside").read(spark).count() == 1


@parametrize_queries("collection_rescan_sync", on=("odd", "medium", "empty"))
def test_rescans_read_point_in_time_snapshots(answer, folders, query, folder):
    writes = sorted(
        brute_force.table(folders[folder], "film_docs"), key=lambda w: w["export_id"]
    )
    index = {}
    for scan_no, cutoff in enumerate(
        ["2025-02-08", "2025-02-15", "2025-02-22", "9999"], start=1
    ):
        visible_writes = [
            write for write in writes if write["exported_at"].isoformat() < cutoff
        ]
        snapshot = {
            get_document_id(brute_force.parse_json_object(write["doc"])): write
            for write in visible_writes
        }
        for doc_id, write in snapshot.items():
            _, doc, first_scan, changed_scan, versions = index.get(
                doc_id, (None, None, scan_no, None, 0)
            )
            if doc != write["doc"]:
                changed_scan, versions = scan_no, versions + 1
            index[doc_id] = (
                write["export_id"],
                write["doc"],
                first_scan,
                changed_scan,
                versions,
            )
    expected = [
        (doc_id, "demo", *row) for doc_id, row in index.items() if doc_id is not None
    ]
    assert_same_rows(to_tuples(answer(query, folder)), expected)


@parametrize_queries("film_news_index_search", on=("odd", "medium", "empty"))
def test_search_returns_matching_documents_from_loaded_indexes(answer, query, folder):
    expected = []
    for load_query in "film_index_load", "news_index_load":
        for document in answer(load_query, folder).to_pylist():
            key = document.pop("index_name"), document.pop("doc_id")
            hits = [
                name.replace("article_id", "articleID")
                for name, value in document.items()
                for text in (value if isinstance(value, list) else [value])
                if isinstance(text, str)
                for term in brute_force.terms(text)
                if term == "snow"
            ]
            expected += [(*key, len(hits), sorted(set(hits)))] * bool(hits)
    assert_same_rows(to_tuples(answer(query, folder)), expected)
    assert expected or folder == "empty"
