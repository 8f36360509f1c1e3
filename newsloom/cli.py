"""Command-line interface: ``newsloom <job> --option value`` and ``newsloom query <name>``.

Each job's parameters are exposed as options. Arguments can also be read from a file, one per line,
by passing ``@file``, which keeps credentials out of the process list.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from newsloom.jobs import archive, indexing, publishing, rescans, training
from newsloom.operators.documents import KINDS, DocumentKind
from newsloom.operators.sentiment import Lexicon
from newsloom.plans import catalog
from newsloom.session import get_session
from newsloom.sources.collections import Collection, open_collection
from newsloom.sources.topics import Topic, open_topic
from newsloom.streaming import (
    alerts,
    chain,
    consumers,
    delivery,
    hashing,
    headline_chain,
    headline_sentiment,
    index_sync,
    polls,
    reservoirs,
    runner,
)

JOBS: dict[str, Callable] = {
    "ingest-topic-searches": publishing.ingest_topic_searches,
    "fan-out-weekly-searches": publishing.fan_out_weekly_searches,
    "replay-archive": publishing.replay_archive,
    "merge-deliveries": archive.merge_deliveries,
    "list-headlines": polls.list_headlines,
    "follow-page-fetches": polls.follow_page_fetches,
    "publish-headlines": polls.publish_headlines,
    "publish-scraped-articles": polls.publish_scraped_articles,
    "count-by-country": polls.count_by_country,
    "match-fetches": polls.match_fetches,
    "forward-messages": delivery.forward_messages,
    "print-messages": consumers.print_messages,
    "copy-headlines": consumers.copy_headlines,
    "consume-as-group": consumers.consume_as_group,
    "track-frequent-terms": consumers.track_frequent_terms,
    "score-batch-samples": reservoirs.score_batch_samples,
    "keep-uniform-sample": reservoirs.keep_uniform_sample,
    "keep-recent-sample": reservoirs.keep_recent_sample,
    "write-scored-json": headline_sentiment.write_scored_json,
    "publish-scored": headline_sentiment.publish_scored,
    "store-scored": headline_sentiment.store_scored,
    "watch-sentiment": headline_sentiment.watch_sentiment,
    "count-hourly": headline_sentiment.count_hourly,
    "track-outlets": headline_sentiment.track_outlets,
    "bucket-articles": hashing.bucket_articles,
    "train-projection": training.train_projection,
    "project-headlines": hashing.project_headlines,
    "pass-first-sightings": alerts.pass_first_sightings,
    "flag-repeated-stories": alerts.flag_repeated_stories,
    "write-bucket-table": archive.write_bucket_table,
    "match-archive": alerts.match_archive,
    "alert-on-phrases": alerts.alert_on_phrases,
    "load-index": indexing.load_index,
    "index-collection": indexing.index_collection,
    "rescan-collection": rescans.sync_by_rescans,
    "sync-index": index_sync.sync_index,
    "forward-index": index_sync.forward_index,
    "count-indexed-news": index_sync.count_indexed_news,
    "load-bulk-files": indexing.load_bulk_files,
    "export-bulk-files": indexing.export_bulk_requests,
    "search-index": indexing.search_index,
    "search-documents": indexing.search_documents,
    "write-postings": indexing.write_news_postings,
    "search-postings": indexing.search_postings,
    "score-articles": chain.score_articles,
    "store-articles": chain.store_articles,
    "search-to-index": chain.search_to_index,
    "polls-to-store": headline_chain.polls_to_store,
}

_LOCATION_HELP = {
    Topic: "a folder, or kafka://host:port/name",
    Collection: "database.name; its options include the format and, for files, the path",
    DataFrame: "a Parquet table",
    Lexicon: "a Parquet table of word and polarity",
}


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "queries":
        for name, query in sorted(catalog.queries().items()):
            print(f"{name:34} {_get_docstring_summary(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = get_session(f"newsloom {args.command}", args.master, dict(args.conf))
    listener = runner.ProgressLoggingListener()
    spark.streams.addListener(listener)
    try:
        job_kwargs = _build_job_arguments(spark, args.function, args)
        _handle_result(args.function(**job_kwargs), args)
    finally:
        spark.streams.removeListener(listener)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "newsloom", description=__doc__, fromfile_prefix_chars="@"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    _add_key_value_option(
        parser, "--conf", "a Spark setting, such as spark.checkpoint.dir"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("queries", help="List the ready-made queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query over a folder of tables."
    )
    query_subparsers = query_parser.add_subparsers(
        dest="name", required=True, metavar="name"
    )
    for name, function in catalog.queries().items():
        _add_command(query_subparsers, name, function)
    for name, function in JOBS.items():
        _add_command(subparsers, name, function)
    return parser


def _add_command(subparsers, name: str, function: Callable) -> None:
    parser = subparsers.add_parser(
        name, help=_get_docstring_summary(function), description=function.__doc__
    )
    parser.set_defaults(function=function)
    signature = inspect.signature(function)
    for parameter in signature.parameters.values():
        if parameter.annotation is not SparkSession:
            _add_option(parser, parameter)
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--save", help="write the result as a Parquet table instead of showing"
        )


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    param_type = parameter.annotation
    required = parameter.default is parameter.empty
    common_kwargs = {"required": True} if required else {"default": parameter.default}
    if parameter.name == "poll_seconds":
        default_label = (
            "drains by default"
            if parameter.default is runner.TRIGGER_AVAILABLE_NOW
            else parameter.default
        )
        trigger_group = parser.add_mutually_exclusive_group()
        trigger_group.add_argument(
            flag,
            type=int,
            help=f"time between batches ({default_label})",
            **common_kwargs,
        )
        drain_kwargs = {
            "action": "store_const",
            "const": runner.TRIGGER_AVAILABLE_NOW,
            "dest": parameter.name,
        }
        trigger_group.add_argument(
            "--drain", help="handle what has arrived, then stop", **drain_kwargs
        )
    elif param_type in _LOCATION_HELP:
        parser.add_argument(flag, help=_LOCATION_HELP[param_type], **common_kwargs)
        if param_type in (Topic, Collection):
            _add_key_value_option(
                parser, f"{flag}-option", "passed on to Spark's connector"
            )
    elif param_type is DocumentKind:
        parser.add_argument(flag, choices=KINDS, **common_kwargs)
    elif param_type is bool:
        parser.add_argument(flag, action="store_true")
    else:
        help_text = (
            None if required or parameter.default is None else "default: %(default)s"
        )
        parser.add_argument(
            flag,
            type=param_type if param_type in (int, float) else str,
            help=help_text,
            **common_kwargs,
        )


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    append_kwargs = {
        "action": "append",
        "default": [],
        "type": _parse_key_value,
        "metavar": "KEY=VALUE",
    }
    parser.add_argument(flag, help=help_text, **append_kwargs)


def _build_job_arguments(
    spark: SparkSession, function: Callable, args: argparse.Namespace
) -> dict:
    def get_connector_options(name: str) -> dict[str, str]:
        return dict(getattr(args, f"{name}_option"))

    converters = {
        Topic: lambda name, location: open_topic(location, get_connector_options(name)),
        Collection: lambda name, location: open_collection(
            location, get_connector_options(name)
        ),
        DataFrame: lambda name, location: spark.read.parquet(location),
        Lexicon: lambda name, location: Lexicon(spark.read.parquet(location)),
        DocumentKind: lambda name, choice: KINDS[choice],
    }
    job_kwargs = {}
    for name, parameter in inspect.signature(function).parameters.items():
        value = spark if parameter.annotation is SparkSession else getattr(args, name)
        converter = converters.get(parameter.annotation)
        job_kwargs[name] = converter(name, value) if converter else value
    return job_kwargs


def _handle_result(result: object, args: argparse.Namespace) -> None:
    """Await streaming queries, or save or show a DataFrame. Other jobs log their own results."""
    if isinstance(result, (StreamingQuery, list)):
        runner.await_queries(result)
    elif isinstance(result, DataFrame) and args.save:
        result.write.parquet(args.save)
    elif isinstance(result, DataFrame):
        result.show(truncate=80)


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
