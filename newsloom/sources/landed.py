"""Landing folders where fetchers and exporters write their results as JSON Lines.

Each line is one row of a raw table. The response body or document is stored as a string, so a
truncated payload keeps its ID and can be reported. Timestamps are timezone-naive UTC.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from newsloom.sources.tables import EXPORTS, SCHEMAS
from newsloom.storage import files
from newsloom.storage.batch_folder import JSON_WRITE_OPTIONS

# Fail fast on a malformed line, since it has no ID to report the error against.
_READ_OPTIONS = {"recursiveFileLookup": "true", "mode": "FAILFAST"}
_SCHEMAS = {**SCHEMAS, "exports": EXPORTS}


@dataclass(frozen=True)
class LandingFolder:
    """JSON files read recursively from ``path`` with the declared schema of ``table``."""

    path: str
    table: str

    def read(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.schema(_SCHEMAS[self.table])
            .options(**_READ_OPTIONS)
            .json(self.path)
        )

    def stream(self, spark: SparkSession, **options: str) -> DataFrame:
        """Stream files as they arrive, with file source options such as ``maxBytesPerTrigger``."""
        files.make_folder(spark, self.path)
        reader = spark.readStream.schema(_SCHEMAS[self.table]).options(
            **_READ_OPTIONS | options
        )
        return reader.json(self.path)

    def land(self, df: DataFrame) -> "LandingFolder":
        """Append existing rows to the landing folder, for example during a backfill."""
        df.write.mode("append").options(**JSON_WRITE_OPTIONS).json(self.path)
        return self
