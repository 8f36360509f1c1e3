"""Enrich documents before indexing, according to their processing flags."""

import gzip
import zlib

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, concat_ws, lit, try_to_binary, when

from newsloom.functions import json_text
from newsloom.functions.text import reduce_whitespace
from newsloom.operators.bulk import is_flag_enabled
from newsloom.operators.documents import (
    EXTRACT_BINARY,
    REDUCE_WHITESPACE,
    RUN_INFERENCE,
)
from newsloom.operators.stages import with_computed
from newsloom.operators.text_models import predict

# Payload keys for the base64-encoded attachment and the free-text fields.
ATTACHMENT_KEY = "_attachment"
TEXT_KEYS = ("name", "title", "plot", "fullplot", "content")

_GZIP_MAGIC = b"\x1f\x8b"


def enrich(documents: DataFrame, model: PipelineModel) -> DataFrame:
    """Add enrichment columns according to the flags in each JSON ``payload``.

    ``body`` concatenates the text fields and, if extraction is enabled, the attachment text. Its
    whitespace is reduced if that flag is set. ``attachment`` is the extraction status: 'none',
    'not_requested', 'extracted', or 'unreadable' if the content is not plain or gzipped UTF-8 text.
    ``inferred_class`` is the model's prediction for the body, or null if inference is disabled.
    """
    parsed = with_computed(documents, fields=json_text.typed_fields_of("payload"))
    fields = col("fields")
    encoded = json_text.text_if_type(fields[ATTACHMENT_KEY], "string")
    decoded = when(
        is_flag_enabled(EXTRACT_BINARY), try_to_binary(encoded, lit("base64"))
    )
    decompressed = arrow_udf(_decompress_batch, "binary")(decoded)
    parsed = with_computed(parsed, extracted=json_text.utf8_text(decompressed))

    status = (
        when(encoded.isNull(), "none")
        .when(~is_flag_enabled(EXTRACT_BINARY), "not_requested")
        .when(col("extracted").isNull(), "unreadable")
        .otherwise("extracted")
    )
    text_cols = [json_text.text_if_type(fields[key], "string") for key in TEXT_KEYS]
    text = concat_ws("\n", *text_cols, "extracted")
    body = when(is_flag_enabled(REDUCE_WHITESPACE), reduce_whitespace(text)).otherwise(
        text
    )
    predictions = predict(
        model, parsed.withColumns({"attachment": status, "body": body}), "body"
    )
    inferred = when(is_flag_enabled(RUN_INFERENCE), col("predicted")).alias(
        "inferred_class"
    )
    return predictions.select(*documents.columns, "attachment", "body", inferred)


def _decompress_batch(files: pa.Array) -> pa.Array:
    return pa.array(map(_decompress, files.to_pylist()), pa.binary())


def _decompress(file: bytes | None) -> bytes | None:
    """Decompress gzip data, or return None if it is corrupt. Other input is returned unchanged."""
    if not file or not file.startswith(_GZIP_MAGIC):
        return file
    try:
        return gzip.decompress(file)
    except (OSError, EOFError, zlib.error):
        return None
