"""An append-only output folder with exactly-once batch writes."""

import logging
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import concat_ws, lit, regexp_replace, sha2, substring
from pyspark.sql.types import StructType

from newsloom.storage import files

log = logging.getLogger(__name__)

# Spark's JSON writer truncates timestamps to milliseconds by default.
JSON_WRITE_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class BatchFolder:
    """A single-writer store with one subfolder per batch, named ``<sequence number>-<label>``.

    Each batch is staged in a hidden folder and committed atomically by renaming it. Existing labels
    are skipped, so replays and repeated loads are idempotent. Data is never overwritten or deleted.
    ``folder_per`` names a string column to partition by, and ``only`` restricts reads to a single
    partition value.
    """

    path: str
    schema: StructType | str
    format: str = "parquet"
    folder_per: str | None = None
    only: str | None = None

    def batches(self, spark: SparkSession) -> list[str]:
        """List the names of committed batches, oldest first."""
        return files.list_names(spark, self.path)

    def has(self, spark: SparkSession, label: str) -> bool:
        return self.find(spark, label) is not None

    def find(self, spark: SparkSession, label: str) -> str | None:
        """Return the name of the batch with the given label, or None if it does not exist."""
        return next(
            (name for name in self.batches(spark) if label_of(name) == label), None
        )

    def append(self, df: DataFrame, label: str) -> str:
        """Write a batch unless ``label`` is already committed, and return the batch name."""
        if not re.fullmatch(r"[\w.-]+", label):
            raise ValueError(
                f"a label takes letters, digits, '_', '.' and '-', not {label!r}"
            )
        spark = df.sparkSession
        batch_names = self.batches(spark)
        name = next((name for name in batch_names if label_of(name) == label), None)
        if name is None:
            name = (
                f"{sequence_of(batch_names[-1]) + 1 if batch_names else 0:010d}-{label}"
            )
            staging_path = f"{self.path}/_pending-{uuid.uuid4().hex}"
            self._writer(df).format(self.format).options(**JSON_WRITE_OPTIONS).save(
                staging_path
            )
            files.commit_folder(spark, staging_path, f"{self.path}/{name}")
        else:
            log.info("skipped %s, which %s already holds", label, self.path)
        return name

    def read(
        self, spark: SparkSession, batch_names: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the given batches, defaulting to all currently committed batches."""
        batch_names = self.batches(spark) if batch_names is None else batch_names
        paths = [f"{self.path}/{name}" for name in batch_names]
        if self.only is not None:
            (name,) = spark.sql("SELECT 1").select(_folder_name(lit(self.only))).first()
            partition_dir = f"folder={name}"
            paths = [
                f"{path}/{partition_dir}"
                for path in paths
                if partition_dir in files.list_names(spark, path)
            ]
        reader = spark.read.format(self.format).schema(self.schema)
        return reader.load(paths, recursiveFileLookup=True)

    def read_newest(self, spark: SparkSession) -> DataFrame:
        """Read only the latest batch, for folders where each batch is a full snapshot."""
        return self.read(spark, self.batches(spark)[-1:])

    def stream(self, spark: SparkSession, **options: str) -> DataFrame:
        """Read all existing and future batches as a stream."""
        files.make_folder(spark, self.path)
        reader = spark.readStream.format(self.format).schema(self.schema)
        return reader.options(recursiveFileLookup="true", **options).load(self.path)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = df.select(*as_struct(self.schema).names)
        if self.folder_per is None:
            return df.write
        return df.withColumn("folder", _folder_name(self.folder_per)).write.partitionBy(
            "folder"
        )


def as_struct(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def sequence_of(batch_name: str) -> int:
    return int(batch_name.partition("-")[0])


def label_of(batch_name: str) -> str:
    return batch_name.partition("-")[2]


def _folder_name(value: Column | str) -> Column:
    """Build a readable, portable folder name with a hash suffix to avoid collisions."""
    sanitized = substring(regexp_replace(value, r"\W", "_"), 1, 60)
    return concat_ws("-", sanitized, substring(sha2(value, 256), 1, 32))
