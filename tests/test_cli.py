"""Tests for the CLI, run in the shared test Spark session."""

import json

import pyarrow.parquet as pq
import pytest

from newsloom import cli
from newsloom.plans import catalog
from newsloom.streaming.runner import TRIGGER_AVAILABLE_NOW
from tests import odd_rows


def run(command: str) -> None:
    cli.main(command.split())


def test_every_job_and_query_has_help(capsys):
    parser = cli.build_parser()
    for command in [
        *([job] for job in cli.JOBS),
        *(["query", q] for q in catalog.queries()),
    ]:
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([*command, "--help"])
        assert exc_info.value.code == 0
    capsys.readouterr()
    run("queries")
    assert len(capsys.readouterr().out.splitlines()) == len(catalog.queries())


@pytest.mark.parametrize(
    "command, seconds",
    [
        ("list-headlines --polls p", 60),
        ("list-headlines --polls p --poll-seconds 5", 5),
        ("list-headlines --polls p --drain", TRIGGER_AVAILABLE_NOW),
        ("sync-index --exports e --kind films", 10),
    ],
)
def test_polling_interval_is_configurable(command, seconds):
    args = cli.build_parser().parse_args(f"{command} --output o --checkpoint c".split())
    assert args.poll_seconds == seconds


def test_query_accepts_parameters_as_options(folders, tmp_path):
    run(
        f"query uniform_article_sample --data-dir {folders['odd']} --size 7 --save {tmp_path}/s"
    )
    assert pq.read_table(tmp_path / "s").num_rows == 7


def test_backfill_persists_output_and_rejects_non_empty_output_dir(folders, tmp_path):
    command = f"query article_reservoir_stream --data-dir {folders['odd']} --output {tmp_path}"
    run(command)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "reservoir",
        "set_aside",
    ]
    with pytest.raises(FileExistsError, match="not empty"):
        run(command)


def test_search_postings_finds_phrase_in_loaded_index(spark, tmp_path):
    (tmp_path / "dumps").mkdir()
    documents = [
        {"articleID": "1", "title": "No snow, snow: SNOW!"},
        {"articleID": "2"},
    ]
    (tmp_path / "dumps" / "news.json").write_text("\n".join(map(json.dumps, documents)))
    indexes_path = f"{tmp_path}/indexes"
    postings_path = f"{tmp_path}/postings"
    export_options = f"--exports {tmp_path}/dumps --plain-dumps"
    run(f"load-index {export_options} --kind news --output {indexes_path} --load-id a")
    run(f"write-postings --indexes {indexes_path} --output {postings_path}")
    run(
        f"search-postings --postings {postings_path} --phrase snow-snow --save {tmp_path}/found"
    )
    assert pq.read_table(tmp_path / "found").to_pylist() == [
        {"doc_id": "1", "field_name": "title", "occurrences": 2, "first_position": 1}
    ]


def test_downstream_job_reads_upstream_output(folders, tmp_path):
    data_dir = folders["odd"]
    topic_path = f"{tmp_path}/topic"
    run(
        f"replay-archive --articles {data_dir}/articles.parquet --target {topic_path} --load-id a"
    )
    (tmp_path / "options").write_text(f"--collection-option\npath={tmp_path}/store")
    run(
        f"store-scored --source {topic_path} --source-option maxFilesPerTrigger=1 --drain "
        f"--lexicon {data_dir}/polarity_words.parquet --checkpoint {tmp_path}/progress "
        f"--collection news.scored @{tmp_path}/options"
    )
    files = tmp_path.glob("store/news/scored/*/*.json")
    documents = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    assert len(documents) == len(odd_rows.tables()["articles"])
    assert {"score": 1.0, "category": "Positive"} in [
        doc["sentiment"] for doc in documents
    ]
