"""Readers for collection dumps and bulk request files written by external tools.

These files have no IDs, so arrival order is derived from file modification time, then path, then
line position. Files of any size are read in parallel.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dense_rank,
    monotonically_increasing_id,
    shiftleft,
    struct,
    to_json,
    unix_millis,
)

from newsloom.operators.history import numbered
from newsloom.operators.skew import lookup_join
from newsloom.storage import files
from newsloom.storage.scratch import materialize

# IDs start at the file's modification time in milliseconds, left-shifted by this many bits, so they
# increase across loads.
_TIME_SHIFT = 21
_SCAN_SHIFT = 40

# A block is the file split read by a single task.
_BLOCK = ["written", "path", "block_start"]


@dataclass(frozen=True)
class DumpFolder:
    """Collection dumps with one Extended JSON document per line. ``as_exports`` assigns IDs."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return _with_blocks(spark.read.text(self.path, recursiveFileLookup=True))

    def stream(self, spark: SparkSession, **options: str) -> DataFrame:
        files.make_folder(spark, self.path)
        reader = spark.readStream.options(**options)
        return _with_blocks(reader.text(self.path, recursiveFileLookup=True))


def as_exports(lines: DataFrame) -> DataFrame:
    """Assign an ``export_id`` to each dump line in a batch, unless the column already exists."""
    if "export_id" in lines.columns:
        return lines
    with_offsets = _with_line_offsets(
        lines, _preceding_line_count(Window.orderBy(*_BLOCK))
    )
    export_id = (col("first_id") + col("place")).alias("export_id")
    return with_offsets.select(export_id, col("value").alias("doc"))


def scan_as_exports(documents: DataFrame, scan_no: int) -> DataFrame:
    """Convert a full collection scan to export rows, with IDs in scan order after earlier scans."""
    doc = to_json(struct("*")).alias("doc")
    lines = materialize(
        documents.select(monotonically_increasing_id().alias("at"), doc), "scan"
    )
    export_id = (col("turn") + (scan_no << _SCAN_SHIFT)).alias("export_id")
    return numbered(lines, ["at"]).select(export_id, "doc")


def read_bulk_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as one bulk request, returning one row per line."""
    file_index = dense_rank().over(Window.orderBy("written", "path")) - 1
    with_offsets = _with_line_offsets(DumpFolder(path).read(spark), file_index)
    line_no = (col("skipped") + col("place") + 1).cast("int")
    return with_offsets.select("first_id", line_no, "value").toDF(
        "batch_id", "line_no", "line_text"
    )


def bulk_request(
    spark: SparkSession, batch_id: int, operations: Sequence[Mapping]
) -> DataFrame:
    """Build a DataFrame of bulk request lines from alternating actions and payloads."""
    lines = [
        (batch_id, i, json.dumps(line)) for i, line in enumerate(operations, start=1)
    ]
    return spark.createDataFrame(
        lines, "batch_id bigint, line_no int, line_text string"
    )


def _with_blocks(lines: DataFrame) -> DataFrame:
    return lines.select(
        unix_millis("_metadata.file_modification_time").alias("written"),
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_block_start").alias("block_start"),
        "value",
    )


def _with_line_offsets(lines: DataFrame, preceding_id_count: Column) -> DataFrame:
    """Add line offsets and the block's starting ID (``first_id``) to each line.

    ``place`` is the line's offset within its block, and ``skipped`` is the number of lines in
    earlier blocks of the same file.

    A block's IDs start at its shifted file modification time, or directly after the previous
    block's IDs if the ranges would overlap. ``preceding_id_count`` is the number of IDs used by all
    earlier blocks. Window functions run over one row per block.
    """
    lines = materialize(
        lines.withColumn("place", monotonically_increasing_id()), "lines"
    )
    blocks = lines.groupBy(*_BLOCK).agg(
        F.min("place").alias("first"), count("*").alias("lines")
    )
    id_offset = shiftleft("written", _TIME_SHIFT) - col("used")
    blocks = blocks.withColumn("used", preceding_id_count).withColumns(
        {
            "first_id": col("used") + F.max(id_offset).over(Window.orderBy(*_BLOCK)),
            "skipped": _preceding_line_count(
                Window.partitionBy("path").orderBy("block_start")
            ),
        }
    )
    joined = lookup_join(lines, materialize(blocks, "blocks"), _BLOCK, "place")
    return joined.withColumn("place", col("place") - col("first"))


def _preceding_line_count(block_window: WindowSpec) -> Column:
    return F.sum("lines").over(block_window) - col("lines")
