"""Parse and build bulk index requests, which alternate action lines and payload lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    lit,
    pmod,
    stack,
    struct,
    when,
)

from newsloom.functions import extended_json, json_text
from newsloom.functions.dates import iso_date
from newsloom.functions.text import reduce_whitespace
from newsloom.operators.documents import PAYLOAD_KEYS, REDUCE_WHITESPACE, DocumentKind
from newsloom.operators.ranking import last_per_key
from newsloom.operators.skew import with_group_totals
from newsloom.operators.stages import with_computed
from newsloom.storage.scratch import materialize
from newsloom.storage.set_aside import accepted

BOOK_SCHEMA = (
    "index_name string, doc_id string, batch_id bigint, line_no int, name string, author string, "
    "release_date date, page_count int, payload string"
)


def validate_pairs(lines: DataFrame) -> DataFrame:
    """Pair each action (odd) line with its payload line and set ``reason`` on invalid pairs.

    Grouping by pair also deduplicates rows and avoids sorting an entire request.
    """
    is_action = pmod("line_no", lit(2)) == 1
    action_line_no = when(is_action, col("line_no")).otherwise(col("line_no") - 1)
    pairs = lines.groupBy("batch_id", action_line_no.alias("line_no")).agg(
        F.max(when(is_action, col("line_text"))).alias("action"),
        F.max(when(~is_action, col("line_text"))).alias("payload"),
    )
    pairs = with_computed(
        pairs,
        request=json_text.typed_fields_of("action"),
        fields=json_text.typed_fields_of("payload"),
    )
    pairs = with_computed(
        pairs, target=json_text.members(col("request")["index"])
    ).withColumns(
        {
            "index_name": json_text.text_if_type(col("target")["_index"], "string"),
            "doc_id": json_text.text_if_type(col("target")["_id"], "string"),
        }
    )
    reason = (
        when(col("action").isNull(), "missing_action")
        .when(col("payload").isNull(), "missing_payload")
        .when(col("target").isNull(), "bad_action")
        .when(col("index_name").isNull(), "missing_index")
        .when(col("doc_id").isNull(), "missing_id")
        .when(col("fields").isNull(), "bad_payload")
    )
    return pairs.withColumn("reason", reason).drop("request", "target")


def pairs_to_lines(pairs: DataFrame) -> DataFrame:
    """Unpivot pairs back into their original lines, each with its pair's ``reason``."""
    stacked = stack(lit(2), "line_no", "action", col("line_no") + 1, "payload")
    lines = pairs.select("batch_id", "reason", stacked.alias("line_no", "line_text"))
    return lines.filter(col("line_text").isNotNull())


def is_flag_enabled(flag: str) -> Column:
    """Return whether a processing flag is JSON true in the payload's ``fields``."""
    return json_text.text_if_type(col("fields")[flag], "boolean").eqNullSafe("true")


def to_book_versions(pairs: DataFrame) -> DataFrame:
    """Convert valid pairs to book records, retaining the full payload for search."""
    fields = col("fields")

    def extract_text(key: str) -> Column:
        value = fields[key]["text"]
        return when(
            is_flag_enabled(REDUCE_WHITESPACE), reduce_whitespace(value)
        ).otherwise(value)

    return accepted(pairs).select(
        "index_name",
        "doc_id",
        "batch_id",
        "line_no",
        extract_text("name").alias("name"),
        extract_text("author").alias("author"),
        iso_date(fields["release_date"]["text"]).alias("release_date"),
        extended_json.parse_plain_integer(fields["page_count"]).alias("page_count"),
        "payload",
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest row per index and id, by request then line. Fields are not merged."""
    return last_per_key(
        versions, ["index_name", "doc_id"], struct("batch_id", "line_no")
    )


def count_request_outcomes(pairs: DataFrame) -> DataFrame:
    """Count the pairs in each request that created a document, updated one, or failed."""
    doc_key = ["index_name", "doc_id"]
    position = struct("batch_id", "line_no")
    pairs = materialize(
        pairs.select("batch_id", "line_no", *doc_key, "reason"), "bulk-pairs"
    )
    valid = with_group_totals(
        accepted(pairs), doc_key, position, first=(F.min, position)
    )
    outcomes = valid.select(
        "batch_id", (position == col("first")).alias("is_new")
    ).unionByName(
        pairs.filter(col("reason").isNotNull()).select("batch_id"),
        allowMissingColumns=True,
    )
    return outcomes.groupBy("batch_id").agg(
        count_if("is_new").alias("created"),
        count_if(~col("is_new")).alias("updated"),
        count_if(col("is_new").isNull()).alias("failed"),
    )


def build_payloads(documents: DataFrame, kind: DocumentKind) -> DataFrame:
    """Serialize documents to rows of ``index_name``, ``doc_id`` and a JSON ``payload``."""
    payload_cols = documents.drop("doc_id", "export_id").columns
    cols_by_key = {PAYLOAD_KEYS.get(name, name): name for name in payload_cols}
    return documents.select(
        lit(kind.index_name).alias("index_name"),
        "doc_id",
        json_text.encode(cols_by_key).alias("payload"),
    )


def format_bulk_request(documents: DataFrame) -> DataFrame:
    """Format each document's action and payload lines as one value so they stay in one file."""
    target = struct(col("index_name").alias("_index"), col("doc_id").alias("_id"))
    return documents.select(
        concat_ws("\n", json_text.encode({"index": target}), "payload").alias("value")
    )
